"""Data sinks: logs, tables, queues, topics, text archives and databases.

Every write has a label that acts as an idempotency key. A sink skips labels it has already
committed, so restarting a job neither loses nor duplicates rows.
"""
