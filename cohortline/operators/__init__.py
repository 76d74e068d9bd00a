"""Generic DataFrame operators with no study-specific logic."""
