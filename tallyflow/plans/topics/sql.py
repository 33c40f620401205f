"""DuckDB reference queries for the topic jobs."""

from tallyflow.plans.shared_sql import WARNING_RECORDS, tumbling_window_end, to_utc

TOPIC_LIST_SUBSCRIPTION_SQL = """
SELECT topic, partition_no, offset_no, record_key, payload
FROM topic_records WHERE topic IN ('test', 'edge')
QUALIFY coalesce(
    offset_no > max(offset_no) FILTER (arrived_at < TIMESTAMPTZ '2024-12-31 23:00:00Z')
                OVER (PARTITION BY topic, partition_no),
    true
)
"""

WORD_COUNTS_PER_BATCH_SQL = f"""
SELECT batch_end, word, count(*) AS n
FROM (
    SELECT {tumbling_window_end("arrived_at", 10)} AS batch_end,
           unnest(string_split(rtrim(payload, ','), ',')) AS word
    FROM topic_records WHERE topic = 'words' AND NOT regexp_full_match(payload, ',+')
)
GROUP BY ALL
"""

BATCH_PREVIEW_SQL = f"""
SELECT batch_end,
       (row_number() OVER (PARTITION BY batch_end ORDER BY partition_no, offset_no))::INT AS place,
       partition_no, offset_no, payload, count(*) OVER (PARTITION BY batch_end) > 10 AS has_more
FROM (SELECT *, {tumbling_window_end("arrived_at", 20)} AS batch_end FROM {WARNING_RECORDS})
QUALIFY place <= 10
"""

SILENT_SENDERS_SQL = f"""
SELECT record_key, arrived_at AS last_seen_at,
       lead(arrived_at) OVER (PARTITION BY record_key ORDER BY arrived_at) AS back_at
FROM (SELECT DISTINCT record_key, arrived_at FROM {WARNING_RECORDS} WHERE record_key IS NOT NULL)
QUALIFY coalesce(back_at, max(arrived_at) OVER ()) > arrived_at + INTERVAL 30 MINUTE
"""

TOPIC_OFFSET_AUDIT_SQL = """
WITH offsets AS (
    SELECT topic, partition_no, offset_no, count(*) AS copies,
           offset_no - lag(offset_no) OVER (PARTITION BY topic, partition_no ORDER BY offset_no) - 1
               AS gap
    FROM topic_records GROUP BY topic, partition_no, offset_no
)
SELECT topic, partition_no, min(offset_no) AS first_offset, max(offset_no) AS last_offset,
       count(*) AS n_records, sum(copies - 1)::BIGINT AS n_repeats,
       coalesce(sum(gap), 0)::BIGINT AS n_missing, count(*) FILTER (gap > 0) AS n_gaps,
       coalesce(max(gap), 0) AS longest_gap
FROM offsets GROUP BY ALL
"""

RECORD_DATE_LABELS_SQL = f"""
SELECT topic, partition_no, offset_no,
       strftime(sent, '%Y%m%d%H%M%S') AS flag_1, strftime(sent, '%Y-%m-%d %H:%M:%S') AS flag_2,
       strftime(sent, '%Y%m%d') AS flag_3, '' AS flag_other,
       year(sent)::VARCHAR AS year_text, month(sent)::VARCHAR AS month_text
FROM (SELECT *, {to_utc("sent_at")} AS sent FROM topic_records)
"""
