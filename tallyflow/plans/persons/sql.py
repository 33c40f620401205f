"""DuckDB SQL equivalents of the person jobs."""

from tallyflow.plans.shared_sql import (
    PERSONS,
    parse_integer,
    json_without_nulls,
    queue_objects,
    same,
    tumbling_window_end,
)

_SLIDING_COUNTS = f"""{PERSONS},
sliding AS (
    SELECT {tumbling_window_end("arrived_at", 20)} + to_seconds(later) AS window_end, name, count(*) AS n
    FROM (SELECT *, unnest([0, 20, 40]) AS later FROM persons) GROUP BY ALL
)"""

PERSON_ROWS_VALIDATION_SQL = f"""
WITH {PERSONS}
SELECT line_no, position, name, sex, age,
       CASE WHEN age IS NOT NULL THEN 'ok'
            WHEN coalesce(element ->> 'age', '') = '' THEN 'missing' ELSE 'bad' END AS age_status
FROM persons
"""

PERSON_REGISTRY_AND_COUNTS_SQL = f"""
WITH {PERSONS},
totals AS (SELECT name, count(*) AS total FROM persons GROUP BY name)
SELECT 'person' AS target, name, sex, age, NULL::BIGINT AS total FROM stored_persons
UNION ALL
SELECT 'person', name, sex, age, NULL
FROM persons p ANTI JOIN stored_persons s ON {same("p", "s", "name")} WHERE age IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY name ORDER BY line_no, position) = 1
UNION ALL
SELECT 'person_count', coalesce(t.name, s.name), NULL, NULL, coalesce(t.total, s.total)
FROM stored_name_counts s FULL JOIN totals t ON {same("s", "t", "name")}
"""

PERSON_APPEND_LOAD_SQL = f"""
WITH {PERSONS}
FROM stored_persons UNION ALL SELECT name, sex, age FROM persons WHERE age IS NOT NULL
"""

NAME_COUNT_QUEUE_UPSERT_SQL = f"""
WITH latest AS (
    SELECT fields ->> 'name' AS name, {parse_integer("fields ->> 'count'")} AS total
    FROM {queue_objects("name_count")} WHERE total IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY message_id DESC) = 1
)
SELECT s.name, coalesce(l.total, s.total) AS total,
       CASE WHEN l.total IS NULL THEN 'kept' ELSE 'replaced' END AS origin
FROM stored_name_counts s LEFT JOIN latest l ON {same("s", "l", "name")}
UNION ALL
SELECT name, total, 'added' FROM latest l ANTI JOIN stored_name_counts s ON {same("s", "l", "name")}
"""

NAME_TOTALS_ALL_KEYS_SQL = f"""
WITH {PERSONS}
SELECT name, count(*) AS total, {json_without_nulls(name="name", count="total")} AS message
FROM persons GROUP BY name
"""

NAME_SLIDING_COUNTS_SQL = f"WITH {_SLIDING_COUNTS} FROM sliding"

TRENDING_NAMES_SQL = f"""
WITH {_SLIDING_COUNTS}
SELECT s.window_end,
       (row_number() OVER (PARTITION BY s.window_end ORDER BY s.n DESC, s.name NULLS LAST))::INT
           AS place,
       s.name, s.n, coalesce(b.n, 0) AS n_before
FROM sliding s LEFT JOIN sliding b
    ON {same("s", "b", "name")} AND b.window_end = s.window_end - INTERVAL 60 SECOND
QUALIFY place <= 10
"""

PERSONS_NEW_OR_STORED_SQL = f"""
WITH {PERSONS}
SELECT line_no, position, name,
       EXISTS (FROM stored_persons s WHERE {same("s", "p", "name")}) AS is_stored,
       row_number() OVER (PARTITION BY name ORDER BY line_no, position) = 1 AS is_first
FROM persons p
"""

PERSON_CONFLICTS_SQL = f"""
WITH {PERSONS}
SELECT name, first_sex, first_age, last_sex, last_age, count(*) AS n_persons,
       count(*) FILTER (sex IS DISTINCT FROM first_sex OR age <> first_age) AS n_conflicts
FROM (
    SELECT *, first(sex) OVER arrival AS first_sex, first(age) OVER arrival AS first_age,
           last(sex) OVER arrival AS last_sex, last(age) OVER arrival AS last_age
    FROM persons WHERE age IS NOT NULL
    WINDOW arrival AS (
        PARTITION BY name ORDER BY line_no, position
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
    )
)
GROUP BY ALL HAVING n_conflicts > 0
"""

PERSON_TABLES_RECONCILE_SQL = f"""
WITH names AS (
    SELECT coalesce(p.name, c.name) AS name, coalesce(p.n, 0) AS person_rows,
           coalesce(c.n, 0) AS count_rows, max_total
    FROM (SELECT name, count(*) AS n FROM stored_persons GROUP BY name) p
    FULL JOIN (
        SELECT name, count(*) AS n, max(total) AS max_total FROM stored_name_counts GROUP BY name
    ) c ON {same("p", "c", "name")}
)
SELECT name,
       CASE WHEN person_rows = 0 THEN 'no_person' WHEN count_rows = 0 THEN 'no_count'
            WHEN person_rows > 1 OR count_rows > 1 THEN 'repeated'
            WHEN max_total IS NULL OR max_total < 1 THEN 'bad_total' END AS problem,
       person_rows, count_rows, max_total
FROM names WHERE problem IS NOT NULL
"""

NAME_SPELLING_COLLISIONS_SQL = f"""
WITH {PERSONS}
SELECT name, lower(rtrim(name, ' ')) AS folded, count(*) OVER (PARTITION BY folded) AS n_spellings,
       (SELECT count(*) FROM persons p WHERE p.name = spellings.name) AS n_streamed,
       EXISTS (FROM stored_name_counts s WHERE s.name = spellings.name) AS is_stored
FROM (SELECT name FROM persons UNION SELECT name FROM stored_name_counts) spellings
WHERE name IS NOT NULL QUALIFY n_spellings > 1
"""

EXPORT_JSON_WITH_NULLS_SQL = """
SELECT json_object('name', coalesce(name, ''), 'sex', coalesce(sex, ''), 'age', age)::VARCHAR
       AS line
FROM stored_persons
"""

PERSON_BATCH_SQL_VIEW_SQL = f"""
WITH {PERSONS}
SELECT {tumbling_window_end("arrived_at", 20)} AS batch_end, name, sex, age FROM persons WHERE age IS NOT NULL
"""

TABLE_OVERVIEW_SQL = """
SELECT 'event' AS table_name, count(*) AS n_rows, count(DISTINCT [tid, mid, did]) AS n_keys,
       max(times) AS highest_total
FROM stored_events
UNION ALL
SELECT 'person', count(*), count(DISTINCT [name]), NULL FROM stored_persons
UNION ALL
SELECT 'person_count', count(*), count(DISTINCT [name]), max(total) FROM stored_name_counts
"""

PERSON_MENTIONS_SQL = f"""
WITH chosen AS (
    SELECT *, (SELECT max(total) FROM stored_name_counts c WHERE {same("c", "p", "name")}) AS total
    FROM stored_persons p
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY age NULLS LAST, sex NULLS LAST) = 1
)
SELECT sex, floor(age / 10)::BIGINT * 10 AS decade, count(*) AS n_names,
       coalesce(sum(total), 0)::BIGINT AS sightings
FROM chosen GROUP BY ALL
"""
