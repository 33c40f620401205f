import logging

import pytest
from pyspark.errors import AnalysisException

from tallyflow.operators.statements import GROUPS_PER_PLAN, run_per_group
from tallyflow.plans.persons.questions import caller_sql
from tallyflow.sinks.append_log import AppendLog
from tests.awkward_rows import SPECIAL_CHARS_TEXT
from tests.comparing import assert_rows_equal, create_df

EXPECTED_ROWS_BY_QUERY = {
    "SELECT age + 1 FROM person WHERE name = 'ann'": [(1, 31), (2, 51)],
    "SELECT id FROM range(1)": [(1, 0), (2, 0)],
    "SELECT COUNT(*), MAX(age) FROM person;": [(1, 2, 40), (2, 1, 50)],
    "SELECT COUNT(*) FROM person WHERE age > 45 -- may be none": [(1, 0), (2, 1)],
    "SELECT name FROM person ORDER BY age DESC LIMIT 1": [(1, "bob"), (2, "ann")],
    "WITH a AS (SELECT '{x}' AS x FROM person) SELECT DISTINCT x FROM a": [
        (1, "{x}"),
        (2, "{x}"),
    ],
    "SELECT age, RANK() OVER (ORDER BY age) FROM person": [
        (1, 30, 1),
        (1, 40, 2),
        (2, 50, 1),
    ],
    "SELECT a.age, b.age AS other FROM person a JOIN person b USING (name) WHERE name = 'ann'": [
        (1, 30, 30),
        (2, 50, 50),
    ],
    "SELECT age FROM person WHERE age >= (SELECT AVG(age) FROM person)": [
        (1, 40),
        (2, 50),
    ],
    "SELECT age FROM person WHERE age + 10 IN (SELECT age FROM person)": [(1, 30)],
    "SELECT age FROM person p WHERE NOT EXISTS (SELECT 1 FROM person WHERE age > p.age)": [
        (1, 40),
        (2, 50),
    ],
}


@pytest.fixture
def persons(spark):
    rows = [(1, "ann", 30), (1, "bob", 40), (2, "ann", 50)]
    return create_df(spark, "batch int, name string, age int", rows)


@pytest.mark.parametrize("statement", EXPECTED_ROWS_BY_QUERY)
def test_statement_is_evaluated_per_group(persons, statement):
    with run_per_group(statement, persons, "batch", "person") as result:
        assert_rows_equal(result, EXPECTED_ROWS_BY_QUERY[statement])


def test_subquery_limits_groups_per_plan(spark, monkeypatch, caplog):
    original_append = AppendLog.append
    files_per_plan = []

    def append_and_count(log, df, label):
        files_per_plan.append(len(df.inputFiles()))
        original_append(log, df, label)

    monkeypatch.setattr(AppendLog, "append", append_and_count)
    caplog.set_level(logging.INFO, "tallyflow")
    df = spark.range(-3, 3 * GROUPS_PER_PLAN).selectExpr(
        "FLOOR(id / 3) AS batch", "id AS age"
    )
    statement = "SELECT age FROM person WHERE age > (SELECT AVG(age) FROM person)"
    with run_per_group(statement, df, "batch", "person") as result:
        assert_rows_equal(
            result, [(batch, 3 * batch + 2) for batch in range(-1, GROUPS_PER_PLAN)]
        )
    assert files_per_plan == [GROUPS_PER_PLAN, 1]
    assert "groups at a time" in caplog.text


def test_projection_requires_no_join_or_shuffle(spark, capsys):
    df = spark.range(9).selectExpr("id DIV 3 AS batch", "id AS age")
    with run_per_group(
        "SELECT *, age > 1 AS older FROM person", df, "batch", "person"
    ) as result:
        result.explain()
    plan = capsys.readouterr().out
    assert "Join" not in plan
    assert "Exchange" not in plan


def test_invalid_statement_error_names_unresolved_column(persons):
    with pytest.raises(AnalysisException, match="height"):
        with run_per_group(
            "SELECT height FROM person", persons, "batch", "person"
        ) as result:
            result.collect()


def test_arguments_are_bound_as_sql_parameters(spark, tables):
    statement = "SELECT sex FROM person WHERE name = :name"
    assert_rows_equal(
        caller_sql(spark, tables, statement, {"name": SPECIAL_CHARS_TEXT}), [("null",)]
    )
