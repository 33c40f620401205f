"""The student table: a row key and one struct per column family."""
