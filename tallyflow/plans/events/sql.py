"""DuckDB reference queries for the event jobs."""

from tallyflow.plans.shared_sql import (
    parse_integer,
    json_without_nulls,
    normalized_json_field,
    queue_objects,
    parse_timestamp_sql,
    to_utc,
)

DATED_EVENTS = f"""events AS (
    SELECT *, {parse_timestamp_sql("create_at")} AS created_at, {to_utc("created_at")}::DATE AS day
    FROM stored_events
)"""

_INCREMENTS = f"""{DATED_EVENTS},
increments AS (
    SELECT *, lag(times) OVER (PARTITION BY tid, mid, did ORDER BY id) AS previous,
           CASE WHEN previous IS NULL THEN 'first' WHEN times > previous THEN 'rise'
                WHEN times = previous THEN 'repeat' ELSE 'reset' END AS kind,
           CASE WHEN kind IN ('first', 'reset') THEN times ELSE times - previous END AS increment
    FROM events WHERE times IS NOT NULL
)"""

_MESSAGE_COLUMNS = ", ".join(
    f"{normalized_json_field('fields', name)} AS {name}"
    for name in ("id", "tid", "mid", "did", "times", "create_at", "update_at")
)

DECODE_EVENT_MESSAGES_SQL = f"""
WITH decoded AS (SELECT DISTINCT message_id, {_MESSAGE_COLUMNS} FROM {queue_objects("event")})
SELECT m.message_id, {parse_integer("d.id")} AS id, tid, mid, did,
       coalesce({parse_integer("d.times")}, 0) AS times, create_at, update_at,
       CASE WHEN d.message_id IS NULL THEN 'not_object'
            WHEN d.id IS NOT NULL AND {parse_integer("d.id")} IS NULL THEN 'bad_id'
            WHEN d.times IS NOT NULL AND {parse_integer("d.times")} IS NULL THEN 'bad_times'
       END AS flaw
FROM queue_messages m LEFT JOIN decoded d ON m.message_id = d.message_id
WHERE queue_name = 'event'
"""

EVENT_QUEUE_STORE_SQL = f"""
WITH decoded AS (SELECT message_id, {_MESSAGE_COLUMNS} FROM {queue_objects("event")}),
accepted AS (
    SELECT * REPLACE (TRY_CAST(id AS BIGINT) AS id, coalesce(TRY_CAST(times AS BIGINT), 0) AS times)
    FROM decoded
    WHERE (decoded.id IS NULL OR {parse_integer("decoded.id")} IS NOT NULL)
      AND (decoded.times IS NULL OR {parse_integer("decoded.times")} IS NOT NULL)
),
adding AS (
    SELECT *, (SELECT greatest(max(id), 0) FROM stored_events) AS last_id, count(*) OVER () AS n
    FROM accepted ANTI JOIN stored_events USING (id)
),
taken AS (SELECT (id - 1 - last_id) // n AS block FROM adding WHERE id > last_id),
untaken AS (SELECT 0 AS block UNION SELECT block + 1 FROM taken EXCEPT FROM taken)
SELECT 'kept' AS origin, id AS source_id, * FROM stored_events ANTI JOIN accepted USING (id)
UNION ALL
SELECT 'replaced', id, * EXCLUDE (message_id) FROM accepted SEMI JOIN stored_events USING (id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY message_id DESC) = 1
UNION ALL
SELECT 'added', message_id,
       last_id + n * (SELECT min(block) FROM untaken) + row_number() OVER (ORDER BY message_id),
       * EXCLUDE (message_id, id, last_id, n)
FROM adding
"""

_EVENT_JSON = json_without_nulls(
    createAt="create_at",
    dId="did",
    mId="mid",
    tId="tid",
    times="coalesce(times, 0)",
    updateAt="update_at",
)

ENCODE_EVENT_MESSAGES_SQL = f"SELECT id, {_EVENT_JSON} AS message FROM stored_events"

PACK_ARRAY_MESSAGES_SQL = f"""
SELECT tid, message_no, min(id) AS first_id, max(id) AS last_id, count(*)::INT AS n_elements,
       '[' || string_agg(element, ',' ORDER BY id) || ']' AS payload
FROM (
    SELECT tid, id, (row_number() OVER (PARTITION BY tid ORDER BY id) - 1) // 100 AS message_no,
           {json_without_nulls(did="did", mid="mid", tid="tid")} AS element
    FROM stored_events
)
GROUP BY ALL
"""

EVENT_DELAY_DAYS_SQL = f"""
WITH {DATED_EVENTS},
due AS (
    SELECT id, created_at,
           (created_at AT TIME ZONE 'Europe/Berlin') + INTERVAL 30 DAY AS wall_clock,
           wall_clock AT TIME ZONE 'Europe/Berlin' AS later, later - INTERVAL 1 HOUR AS earlier
    FROM events
)
SELECT id, epoch_ms(created_at + INTERVAL 720 HOUR) AS due_ms_utc,
       epoch_ms(CASE WHEN earlier AT TIME ZONE 'Europe/Berlin' = wall_clock
                     THEN earlier ELSE later END) AS due_ms_local
FROM due
"""

EVENT_LATEST_TOTALS_SQL = f"""
WITH {DATED_EVENTS}
SELECT tid, mid, did, max(id) AS last_id, last(times ORDER BY id) AS times, count(*) AS n_rows,
       min(created_at) AS first_seen_at, max(created_at) AS last_seen_at
FROM events GROUP BY ALL
"""

EVENT_HISTORY_INCREMENTS_SQL = f"""
WITH {_INCREMENTS} SELECT id, tid, mid, did, increment, kind FROM increments
"""

EVENT_MONTHLY_REPORT_SQL = f"""
WITH {_INCREMENTS}
SELECT tid, year(day)::INT AS year_no, month(day)::INT AS month_no,
       sum(increment)::BIGINT AS n_warnings, count(*) AS n_rows, count(DISTINCT did) AS n_devices
FROM increments GROUP BY ALL
"""

EVENT_HISTORY_CLEANUP_SQL = """
SELECT *, count(*) OVER copies - 1 AS n_removed FROM stored_events WHERE create_at IS NOT NULL
WINDOW copies AS (PARTITION BY tid, mid, did, times, create_at, update_at)
QUALIFY id = min(id) OVER copies
UNION ALL
SELECT *, 0 FROM stored_events WHERE create_at IS NULL
"""

EVENT_HISTORY_RETENTION_SQL = f"""
WITH {DATED_EVENTS}
SELECT id, tid, mid, did, times, CASE WHEN moves THEN 'archive' ELSE 'live' END AS place,
       CASE WHEN moves THEN year(day)::VARCHAR END AS year_text,
       CASE WHEN moves THEN month(day)::VARCHAR END AS month_text
FROM (
    SELECT *, day < DATE '2024-12-01' AND id < max(id) OVER (PARTITION BY tid, mid, did) AS moves
    FROM events
)
"""

WARNING_VOLUME_ANOMALIES_SQL = f"""
WITH {DATED_EVENTS},
volumes AS (SELECT tid, day, count(*) AS n_rows FROM events WHERE day IS NOT NULL GROUP BY ALL),
fitted AS (
    SELECT v.tid, v.day, v.n_rows, avg(coalesce(earlier.n_rows, 0)) AS expected,
           greatest(stddev_pop(coalesce(earlier.n_rows, 0)), 1) AS spread
    FROM (SELECT *, unnest(range(1, 29))::INT AS days_back FROM volumes) v
    LEFT JOIN volumes earlier
        ON earlier.tid IS NOT DISTINCT FROM v.tid AND earlier.day = v.day - days_back
    WHERE v.day >= (SELECT min(day) + 28 FROM volumes)
    GROUP BY ALL
)
SELECT *, (n_rows - expected) / spread AS score FROM fitted WHERE score > 3.000001
"""
