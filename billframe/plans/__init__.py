"""Whole jobs: each reads a book folder and returns the DataFrame one query answers."""
