"""Operators that turn a web corpus into training data for language models.

Nothing else in the library depends on this package.
"""
