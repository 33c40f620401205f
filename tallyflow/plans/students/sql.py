"""DuckDB reference queries for the student jobs."""


def _current(field: str) -> str:
    wrapped_value = (
        f"CASE WHEN list_contains(set_columns, '{field}') THEN [{field}] END"
    )
    return f"(last_value({wrapped_value} IGNORE NULLS) OVER in_order)[1] AS {field}"


_STATES = f"""
writes AS (
    SELECT idcardnum, NULL::BIGINT AS upsert_id, ['name', 'identy_num', 'age'] AS set_columns,
           column1.name AS name, column1.identy_num AS identy_num, column2.age AS age
    FROM students
    UNION
    SELECT idcardnum, upsert_id, set_columns, name, identy_num, age
    FROM student_upserts WHERE idcardnum IS NOT NULL
),
states AS (
    SELECT idcardnum, upsert_id, {_current("name")}, {_current("identy_num")}, {_current("age")}
    FROM writes WINDOW in_order AS (PARTITION BY idcardnum ORDER BY upsert_id NULLS FIRST)
)"""

STUDENT_UPSERT_AND_SELECT_SQL = f"""
WITH {_STATES}
SELECT idcardnum, age, name, identy_num FROM states
QUALIFY row_number() OVER (PARTITION BY idcardnum ORDER BY upsert_id DESC NULLS LAST) = 1
"""

STUDENT_VERSIONS_SQL = f"""
WITH {_STATES},
changes AS (
    FROM states
    QUALIFY (name, identy_num, age) IS DISTINCT FROM
        lag((name, identy_num, age)) OVER (PARTITION BY idcardnum ORDER BY upsert_id NULLS FIRST)
)
SELECT idcardnum, count(upsert_id) OVER by_write AS version_no, name, identy_num, age,
       upsert_id AS from_upsert_id, lead(upsert_id) OVER by_write AS to_upsert_id
FROM changes WINDOW by_write AS (PARTITION BY idcardnum ORDER BY upsert_id NULLS FIRST)
"""
