"""Exported membership events: files that each hold one JSON array, with no fixed schema."""
