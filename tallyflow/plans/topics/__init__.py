"""Jobs that consume, mirror and audit the record log."""
