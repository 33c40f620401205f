"""Jobs that ingest person records from line-delimited JSON arrays and count name occurrences."""
