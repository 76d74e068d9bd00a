"""Helpers that build small studies and compare results."""
