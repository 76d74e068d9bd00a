"""Vaccination histories and the specimens collected before and after each shot."""
