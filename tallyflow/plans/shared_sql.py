"""Shared SQL fragments for the DuckDB reference queries that the tests compare the jobs against.

DuckDB parses only standard JSON and keeps the first value of a duplicate key, so the tests cover
lenient syntax and duplicate keys separately.
"""


def json_or_null(expr: str) -> str:
    return f"(CASE WHEN json_valid({expr}) THEN {expr} END)::JSON"


def json_object_array(expr: str) -> str:
    """Return SQL that parses a JSON array of objects into a list, or null for any other input."""
    json_expr = json_or_null(expr)
    return f"""
        CASE WHEN list_distinct(json_type({json_expr}, '$[*]')) = ['OBJECT']
             THEN json_extract({json_expr}, '$[*]') END"""


def normalized_json_field(expr: str, name: str) -> str:
    """Return SQL that extracts the last field matching ``name``, ignoring case, ``_`` and ``-``."""
    predicate = f"lambda k: lower(translate(k, '_-', '')) = '{name.replace('_', '')}'"
    return f"""({expr} ->> ('$."' || list_filter(json_keys({expr}), {predicate})[-1] || '"'))"""


def _cast_if(expr: str, pattern: str, sql_type: str) -> str:
    return f"if(regexp_full_match({expr}, '{pattern}'), TRY_CAST({expr} AS {sql_type}), NULL)"


def parse_integer(expr: str, sql_type: str = "BIGINT") -> str:
    return _cast_if(expr, "-?[0-9]+", sql_type)


def json_without_nulls(**fields: str) -> str:
    members = ", ".join(
        f"""'"{name}":' || to_json({value})""" for name, value in fields.items()
    )
    return f"'{{' || concat_ws(',', {members}) || '}}'"


def unnest_lines(expr: str) -> str:
    """Return SQL that yields one row per line of text, as if written with a trailing newline."""
    return rf"unnest(regexp_split_to_array(coalesce({expr}, '') || chr(10), '\r\n|\r|\n')[:-2])"


def tumbling_window_start(timestamp: str, seconds: int) -> str:
    return f"to_timestamp(floor(epoch({timestamp}) / {seconds}) * {seconds})"


def tumbling_window_end(timestamp: str, seconds: int) -> str:
    return f"({tumbling_window_start(timestamp, seconds)} + INTERVAL {seconds} SECOND)"


def to_utc(timestamp: str) -> str:
    return f"({timestamp} AT TIME ZONE 'UTC')"


def parse_timestamp_sql(expr: str) -> str:
    return f"""
        CASE WHEN strftime(try_strptime({expr}, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = {expr}
             THEN TRY_CAST({expr} || 'Z' AS TIMESTAMPTZ) END"""


def parse_iso_timestamp_sql(expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?Z"
    return _cast_if(expr, pattern, "TIMESTAMPTZ")


def _elements(relation: str, column: str) -> str:
    return f"""(
        SELECT * EXCLUDE (elements), unnest(elements) AS element,
               (generate_subscripts(elements, 1) - 1)::INT AS position
        FROM (SELECT * EXCLUDE ({column}), {json_object_array(column)} AS elements FROM {relation})
    )"""


def unnest_warnings(records: str) -> str:
    return f"""(
        SELECT *, element ->> 'tid' AS tid, element ->> 'mid' AS mid, element ->> 'did' AS did
        FROM {_elements(records, "payload")}
    )"""


WARNING_RECORDS = "(FROM topic_records WHERE topic = 'test')"

WARNINGS = f"warnings AS {unnest_warnings(WARNING_RECORDS)}"

PERSONS = f"""persons AS (
    SELECT *, element ->> 'name' AS name, element ->> 'sex' AS sex,
           CASE WHEN json_type(element, '$.age') = 'DOUBLE'
                THEN TRY_CAST(trunc((element ->> 'age')::DOUBLE) AS INT)
                ELSE {parse_integer("element ->> 'age'", "INT")} END AS age
    FROM {_elements("person_lines", "line_text")}
)"""

TENANT_EVENTS = f"""tenant_events AS (
    SELECT *, element ->> 'tenantId' AS tenant_id, element ->> 'eventId' AS event_id,
           element ->> 'eventType' AS event_type, element ->> 'memberId' AS member_id,
           element ->> 'occurredAt' AS occurred_text
    FROM {_elements("tenant_files", "file_text")}
)"""


def queue_objects(queue_name: str) -> str:
    """Return SQL for a queue's messages whose body is a JSON object, exposed as ``fields``."""
    return f"""(
        SELECT *, {json_or_null("body")} AS fields FROM queue_messages
        WHERE queue_name = '{queue_name}' AND json_type(fields) = 'OBJECT'
    )"""


def same(left: str, right: str, *columns: str) -> str:
    """Return a null-safe equality join condition on ``columns``."""
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}" for name in columns
    )
