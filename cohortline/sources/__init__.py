"""Reading the study's tables and storing results."""
