"""DuckDB reference queries for the text archive jobs."""

from tallyflow.plans.shared_sql import WARNING_RECORDS, unnest_lines, unnest_warnings

TOPIC_TEXT_ARCHIVE_SQL = (
    f"SELECT {unnest_lines('payload')} AS line FROM {WARNING_RECORDS}"
)

EVENT_TEXT_LOG_APPEND_SQL = f"""
SELECT {unnest_lines("body")} AS line FROM queue_messages WHERE queue_name = 'event'
"""

_LOG_AND_ARCHIVE = f"""(
    SELECT payload, 'log' AS side FROM {WARNING_RECORDS}
    UNION ALL
    SELECT line, 'archive' FROM ({TOPIC_TEXT_ARCHIVE_SQL})
)"""

ARCHIVE_RECOUNT_SQL = f"""
SELECT tid, mid, did, count(*) FILTER (side = 'log') AS times_log,
       count(*) FILTER (side = 'archive') AS times_archive, times_log - times_archive AS difference
FROM {unnest_warnings(_LOG_AND_ARCHIVE)} GROUP BY tid, mid, did
"""
