"""The event history table, with one row per key for each batch in which the key occurred."""
