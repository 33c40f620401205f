"""DuckDB reference queries for the warning jobs."""

from tallyflow.plans.shared_sql import (
    WARNING_RECORDS,
    WARNINGS,
    json_or_null,
    normalized_json_field,
    json_object_array,
    queue_objects,
    same,
    tumbling_window_end,
    tumbling_window_start,
    to_utc,
    unnest_warnings,
)

_KEY_COLUMNS = ("tid", "mid", "did")

_WINDOW_TOTALS = f"""{WARNINGS},
spans AS (
    SELECT {tumbling_window_end("arrived_at", 20)} AS batch_end, tid, mid, did, count(*) AS n
    FROM warnings GROUP BY ALL
),
span_totals AS (
    SELECT *, (sum(n) OVER (PARTITION BY tid, mid, did ORDER BY batch_end))::BIGINT AS times
    FROM spans
)"""


def _sessions(gap_seconds: int) -> str:
    return f"""{WARNINGS},
    instants AS (SELECT tid, mid, did, arrived_at, count(*) AS n FROM warnings GROUP BY ALL),
    marked AS (
        SELECT *, arrived_at > lag(arrived_at) OVER by_time + INTERVAL {gap_seconds} SECOND AS opens
        FROM instants WINDOW by_time AS (PARTITION BY tid, mid, did ORDER BY arrived_at)
    ),
    sessions AS (
        SELECT tid, mid, did, min(arrived_at) AS first_at, max(arrived_at) AS last_at,
               sum(n)::BIGINT AS n
        FROM (
            SELECT *, count(*) FILTER (opens)
                      OVER (PARTITION BY tid, mid, did ORDER BY arrived_at) AS session_no
            FROM marked
        )
        GROUP BY tid, mid, did, session_no
    )"""


# Selects all columns except the generated ID.
WARNING_COUNT_HISTORY_SQL = f"""
WITH {_WINDOW_TOTALS}
SELECT tid, mid, did, times,
       strftime({to_utc("batch_end")}, '%Y-%m-%d %H:%M:%S') AS create_at, create_at AS update_at
FROM span_totals
"""

WARNING_COUNTS_PER_BATCH_SQL = f"WITH {_WINDOW_TOTALS} FROM spans"

WARNING_THRESHOLD_ALERTS_SQL = f"""
WITH {_WINDOW_TOTALS}
SELECT tid, mid, did, threshold, min(batch_end) AS batch_end, min(times) AS times
FROM span_totals
JOIN (SELECT (10 ** power)::BIGINT AS threshold FROM range(1, 19) powers(power))
    ON times >= threshold
GROUP BY ALL
"""

MESSAGE_TRIAGE_SQL = rf"""
SELECT partition_no, offset_no,
       CASE WHEN regexp_replace(coalesce(payload, ''), '[ \t\r\n]', '', 'g') IN ('', '[]')
                 OR json_type(value) = 'NULL' THEN 'empty'
            WHEN elements IS NOT NULL THEN 'valid'
            WHEN json_type(value) = 'ARRAY' THEN 'bad_element'
            WHEN value IS NOT NULL THEN 'not_array'
            ELSE 'unreadable' END AS status,
       coalesce(len(elements), 0)::INT AS n_elements
FROM (
    SELECT *, {json_or_null("payload")} AS value, {json_object_array("payload")} AS elements
    FROM {WARNING_RECORDS}
)
"""

WARNING_ROWS_LANDING_SQL = f"""
WITH {WARNINGS}
SELECT partition_no, offset_no, position, arrived_at, tid, mid, did FROM warnings
"""

WARNING_TOTALS_TO_MANY_SINKS_SQL = f"""
WITH {WARNINGS}
SELECT unnest(['queue', 'table', 'text']) AS sink, *
FROM (SELECT tid, mid, did, count(*) AS times FROM warnings GROUP BY ALL)
"""

WARNING_TOTALS_FROM_HISTORY_SQL = f"""
WITH {WARNINGS},
stored AS (
    SELECT tid, mid, did, times AS stored_times FROM stored_events
    QUALIFY row_number() OVER (PARTITION BY tid, mid, did ORDER BY times IS NULL, id DESC) = 1
)
SELECT tid, mid, did, coalesce(max(stored_times), 0) AS start_times, count(position) AS n_new,
       start_times + n_new AS times
FROM (FROM stored UNION ALL BY NAME FROM warnings) GROUP BY tid, mid, did
"""

_DEDUPLICATED_MESSAGES = f"""(
    SELECT payload, count(*) AS copies FROM {WARNING_RECORDS}
    GROUP BY payload, record_key, sent_at,
             CASE WHEN sent_at IS NULL THEN (partition_no, offset_no) END
)"""

WARNING_TOTALS_WITHOUT_REPEATS_SQL = f"""
SELECT tid, mid, did, count(*) AS times, sum(copies)::BIGINT AS times_raw
FROM {unnest_warnings(_DEDUPLICATED_MESSAGES)} GROUP BY ALL
"""

WARNING_COUNTS_BY_SEND_TIME_SQL = f"""
WITH {WARNINGS}
SELECT tid, {tumbling_window_start("sent_at", 60)} AS minute_start,
       count(*) FILTER (delay BETWEEN -60 AND 120) AS n_on_time,
       count(*) FILTER (delay > 120) AS n_late,
       count(*) FILTER (delay < -60 OR delay IS NULL) AS n_bad_clock
FROM (SELECT *, (epoch_us(arrived_at) - epoch_us(sent_at)) / 1e6 AS delay FROM warnings)
GROUP BY ALL
"""

WARNING_BURSTS_SQL = f"WITH {_sessions(60)} FROM sessions"

WARNING_TOTALS_WITH_EXPIRY_SQL = f"""
WITH {_sessions(3600)}
SELECT tid, mid, did, n AS times, first_at AS since_at, last_at FROM sessions
WHERE last_at >= (SELECT max(arrived_at) FROM warnings) - INTERVAL 1 HOUR
"""

NEW_WARNING_KEYS_SQL = f"""
WITH {WARNINGS}
SELECT *,
       CASE WHEN NOT EXISTS (FROM stored_events s WHERE {same("s", "k", "tid")}) THEN 'tenant'
            WHEN NOT EXISTS (FROM stored_events s WHERE {same("s", "k", "tid", "did")})
                THEN 'device'
            ELSE 'monitor' END AS novelty
FROM (SELECT tid, mid, did, min(arrived_at) AS first_at FROM warnings GROUP BY ALL) k
WHERE NOT EXISTS (FROM stored_events s WHERE {same("s", "k", *_KEY_COLUMNS)})
"""

EVENT_MESSAGE_WARNING_MATCH_SQL = f"""
WITH {WARNINGS},
messages AS (
    SELECT DISTINCT message_id, arrived_at, {normalized_json_field("fields", "tid")} AS tid,
           {normalized_json_field("fields", "mid")} AS mid, {normalized_json_field("fields", "did")} AS did
    FROM {queue_objects("event")}
)
SELECT message_id, m.tid, m.mid, m.did,
       count(w.arrived_at) AS n_warnings, max(w.arrived_at) AS last_warning_at
FROM messages m LEFT JOIN warnings w ON {same("m", "w", *_KEY_COLUMNS)}
    AND w.arrived_at BETWEEN m.arrived_at - INTERVAL 5 MINUTE AND m.arrived_at
GROUP BY ALL
"""

WARNING_ROLLUP_SQL = f"""
WITH {WARNINGS},
levels AS (
    SELECT (3 - bit_count(grouping(tid, mid, did)))::INT AS depth, tid, mid, did,
           count(*) AS n, count(DISTINCT (partition_no, offset_no)) AS n_records
    FROM warnings GROUP BY ROLLUP (tid, mid, did) HAVING n > 0
)
SELECT *, n / sum(n) OVER (
    PARTITION BY depth, CASE WHEN depth > 1 THEN tid END, CASE WHEN depth > 2 THEN mid END
) AS share
FROM levels
"""

TOP_DEVICES_PER_TENANT_SQL = f"""
WITH {WARNINGS},
devices AS (
    SELECT tid, did, sum(k)::BIGINT AS n, first(mid ORDER BY k DESC, mid NULLS LAST) AS top_mid
    FROM (SELECT tid, mid, did, count(*) AS k FROM warnings WHERE did IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
)
SELECT tid, (row_number() OVER (PARTITION BY tid ORDER BY n DESC, did))::INT AS place,
       did, n, top_mid
FROM devices QUALIFY place <= 5
"""

BATCH_LOAD_REPORT_SQL = f"""
WITH {_WINDOW_TOTALS},
traffic AS (
    SELECT {tumbling_window_end("arrived_at", 20)} AS batch_end, count(*) AS n_records,
           sum(strlen(payload))::BIGINT AS n_bytes,
           count(*) FILTER ({json_object_array("payload")} IS NULL) AS n_unused
    FROM {WARNING_RECORDS} GROUP BY ALL
),
counted AS (
    SELECT batch_end, sum(n)::BIGINT AS n_warnings, count(*) AS n_keys FROM spans GROUP BY ALL
),
batches AS (
    SELECT unnest(generate_series(min(batch_end), max(batch_end), INTERVAL 20 SECOND)) AS batch_end
    FROM traffic
)
SELECT batch_end, coalesce(n_records, 0) AS n_records, coalesce(n_bytes, 0) AS n_bytes,
       coalesce(n_unused, 0) AS n_unused, coalesce(n_warnings, 0) AS n_warnings,
       coalesce(n_keys, 0) AS n_keys,
       (SELECT count(*) FROM span_totals s WHERE s.n = s.times AND s.batch_end <= batches.batch_end)
           AS keys_so_far
FROM batches LEFT JOIN traffic USING (batch_end) LEFT JOIN counted USING (batch_end)
"""

FREQUENT_MONITOR_SETS_SQL = f"""
WITH RECURSIVE {WARNINGS},
members AS (
    SELECT DISTINCT (partition_no, offset_no) AS record, mid FROM warnings WHERE mid IS NOT NULL
),
subsets AS (
    SELECT record, [mid] AS mids FROM members
    UNION ALL
    SELECT record, list_append(mids, mid) FROM subsets JOIN members USING (record)
    WHERE len(mids) < 4 AND mid > mids[-1]
)
SELECT mids[1] AS mid_1, mids[2] AS mid_2, mids[3] AS mid_3, mids[4] AS mid_4,
       len(mids)::INT AS set_size, count(*) AS n_records,
       count(*) / (SELECT count(DISTINCT record) FROM members) AS support
FROM subsets GROUP BY mids
HAVING count(*) >= 5 AND count(*) * 1000 >= (SELECT count(DISTINCT record) FROM members)
"""
