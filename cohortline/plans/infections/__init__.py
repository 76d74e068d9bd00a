"""Infections and infection rates by vaccination status."""
