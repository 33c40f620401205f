"""Data sources: tables, topics, text lines, whole files and databases."""
