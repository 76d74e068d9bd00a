"""Jobs that refresh the published tables."""
