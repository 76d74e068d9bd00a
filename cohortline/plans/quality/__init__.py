"""Data-quality reports for the study's data managers and the sites."""
