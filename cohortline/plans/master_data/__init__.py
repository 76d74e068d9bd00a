"""Master-data repairs for stored first-visit offsets, anchor dates and cohorts."""
