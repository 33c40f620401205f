"""Windowed counts of names and words."""
