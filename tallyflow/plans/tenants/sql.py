"""DuckDB reference queries for the tenant jobs."""

from tallyflow.plans.shared_sql import TENANT_EVENTS, parse_iso_timestamp_sql, to_utc

_LOCAL_TIME = f"({parse_iso_timestamp_sql('occurred_text')} + INTERVAL 8 HOUR)"

TENANT_REPLAY_NEW_EVENTS_SQL = f"""
WITH {TENANT_EVENTS}
SELECT file_path, position, 'topic-loyalty-event-' || coalesce(tenant_id, 'null') AS topic,
       event_id, event_type
FROM tenant_events
QUALIFY event_id IS NULL OR row_number() OVER (
    PARTITION BY topic, event_id ORDER BY modified_at, file_path, position
) = 1
"""

TENANT_TIME_SHIFT_SQL = f"""
WITH {TENANT_EVENTS}
SELECT file_path, position,
       CASE WHEN occurred_text IS NULL THEN 'missing'
            WHEN shifted_at IS NULL THEN 'invalid' ELSE 'ok' END AS status,
       shifted_at, {to_utc("shifted_at")}::DATE AS shifted_day
FROM (SELECT *, {_LOCAL_TIME} AS shifted_at FROM tenant_events)
"""

TENANT_DAILY_ACTIVITY_SQL = f"""
WITH {TENANT_EVENTS},
kept AS (
    FROM tenant_events
    QUALIFY event_id IS NULL OR row_number() OVER (
        PARTITION BY tenant_id, event_id ORDER BY modified_at DESC, file_path DESC, position DESC
    ) = 1
)
SELECT tenant_id, {to_utc(_LOCAL_TIME)}::DATE AS local_day, event_type,
       count(*) AS n_events, count(DISTINCT member_id) AS n_members
FROM kept GROUP BY ALL
"""

TENANT_FIELD_PROFILE_SQL = f"""
WITH {TENANT_EVENTS}
SELECT tenant_id, field.key AS field_name,
       CASE WHEN field.type = 'VARCHAR' THEN 'string'
            WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(field.type) END AS json_type,
       count(*) AS n_events, count(*) / any_value(of_tenant) AS share,
       min(modified_at) AS first_seen_at
FROM (SELECT *, count(*) OVER (PARTITION BY tenant_id) AS of_tenant FROM tenant_events),
     LATERAL json_each(element) field
GROUP BY ALL
"""
