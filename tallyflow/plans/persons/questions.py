"""Ad hoc SQL queries over the stored tables or each batch of incoming persons."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.folders import Folder
from tallyflow.functions.times import tumbling_window_end
from tallyflow.operators.frames import empty_dataframe
from tallyflow.operators.statements import run_per_group, run_statement
from tallyflow.plans.persons.lines import PERSON_COLUMNS, parse_persons
from tallyflow.scratch import create_scratch_folder
from tallyflow.sinks.append_log import AppendLog
from tallyflow.sources.tables import read_table, stream_table
from tallyflow.streaming.spans import WindowBuffer
from tallyflow.streaming.stages import Stage, catch_up, fan_out, make_sink_handler

PERSON_BATCH_SECONDS = 20

# Maps each SQL view name to its stored table.
VIEWS = {
    "event": "stored_events",
    "person": "stored_persons",
    "person_count": "stored_name_counts",
}

TABLE_OVERVIEW = """
    SELECT 'event' AS table_name, COUNT(*) AS n_rows,
           COUNT(DISTINCT STRUCT(tid, mid, did)) AS n_keys, MAX(times) AS highest_total
    FROM event
    UNION ALL
    SELECT 'person', COUNT(*), COUNT(DISTINCT STRUCT(name)), NULL FROM person
    UNION ALL
    SELECT 'person_count', COUNT(*), COUNT(DISTINCT STRUCT(name)), MAX(total) FROM person_count
"""

# Both tables may contain duplicate names, so use the youngest person and highest total per name.
MENTIONS_BY_SEX_AND_DECADE = """
    WITH youngest AS (
        SELECT name, MIN(STRUCT(age IS NULL AS no_age, age, sex IS NULL AS no_sex, sex)) AS chosen
        FROM person
        GROUP BY name
    ),
    highest AS (SELECT name, MAX(total) AS total FROM person_count GROUP BY name)
    SELECT chosen.sex AS sex,
           FLOOR(chosen.age / 10) * 10 AS decade,
           COUNT(*) AS n_names,
           SUM(COALESCE(total, 0)) AS sightings
    FROM youngest LEFT JOIN highest ON youngest.name <=> highest.name
    GROUP BY ALL
"""


class BatchQuery:
    """Runs a query on each batch of persons with a valid age, exposed as the ``person`` view.

    A batch is queried only after its window closes. Late-arriving rows are queried separately,
    under the same ``batch_end``.
    """

    def __init__(
        self,
        lines: DataFrame,
        statement: str,
        output: Folder,
        checkpoint: Folder,
        seconds: int = PERSON_BATCH_SECONDS,
    ):
        self._statement = statement
        valid_persons = parse_persons(lines).filter(F.col("age").isNotNull())
        persons = valid_persons.withColumn(
            "batch_end", tumbling_window_end(F.col("arrived_at"), seconds)
        )
        schema = persons.select("batch_end", *PERSON_COLUMNS).schema
        # Query an empty DataFrame to infer the result schema and fail fast on an invalid statement.
        with self._answer(empty_dataframe(output.spark, schema)) as empty_result:
            self._results = AppendLog(output, empty_result.schema)
        buffer = WindowBuffer(
            checkpoint / "open-span", schema, seconds, self._keep_answer
        )
        self.stage = buffer.serving(
            Stage(persons, fan_out(make_sink_handler(buffer.admit)), checkpoint)
        )

    @contextmanager
    def _answer(self, persons: DataFrame) -> Iterator[DataFrame]:
        keyed_persons = persons.withColumn("batch_end", F.unix_seconds("batch_end"))
        with run_per_group(
            self._statement, keyed_persons, "batch_end", "person"
        ) as results:
            yield results.withColumn("batch_end", F.timestamp_seconds("batch_end"))

    def _keep_answer(self, persons: DataFrame, label: str) -> None:
        with self._answer(persons) as results:
            self._results.append(results, label)

    def read(self) -> DataFrame:
        """Return the query results for all batches, with ``batch_end`` as the first column."""
        return self._results.read()


def caller_sql(
    spark: SparkSession,
    tables: str,
    statement: str = TABLE_OVERVIEW,
    arguments: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run SQL against ``event``, ``person`` and ``person_count``. Defaults to a table summary."""
    views = {view: read_table(spark, tables, table) for view, table in VIEWS.items()}
    return run_statement(statement, views, arguments)


def person_mentions_sql_report(spark: SparkSession, tables: str) -> DataFrame:
    """Count stored names and their occurrences by sex and age decade using SQL."""
    return caller_sql(spark, tables, MENTIONS_BY_SEX_AND_DECADE)


def person_batch_sql_view(
    spark: SparkSession, tables: str, statement: str = "SELECT * FROM person"
) -> DataFrame:
    """Run ``statement`` on each 20-second batch of ``person_lines`` and return all results."""
    scratch_dir = create_scratch_folder(spark, "batch-query")
    lines = stream_table(spark, tables, "person_lines")
    query = BatchQuery(
        lines, statement, scratch_dir / "results", scratch_dir / "checkpoint"
    )
    catch_up(query.stage, drain=True)
    return query.read()
