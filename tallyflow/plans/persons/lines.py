"""Person message parsing. Names are matched exactly, and missing names are grouped under null."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.json_values import json_object, variant_to_integer
from tallyflow.operators.messages import (
    mark_errors,
    explode_messages,
    explode_messages_with_errors,
)
from tallyflow.sources.tables import read_table

NAME = ["name"]
PERSON_COLUMNS = ["name", "sex", "age"]
ARRIVAL_ORDER = ["line_no", "position"]
NAME_COUNT_QUEUE = "name_count"

_LINE_COLUMNS = ("line_no", "arrived_at")
# Parse age as a variant first, because the number 34.75 is valid but the string "34.75" is not.
_RAW_PERSON_SCHEMA = "name string, sex string, age variant"


def parse_names(lines: DataFrame) -> DataFrame:
    """Return one row per person, parsing only ``name`` and ignoring the other fields."""
    return explode_messages(lines, "line_text", "name string", _LINE_COLUMNS)


def _with_typed_age(persons: DataFrame) -> DataFrame:
    raw_age = F.col("written_age")
    renamed = persons.withColumnRenamed("age", "written_age")
    typed = renamed.withColumn("age", variant_to_integer(raw_age))
    age_status = (
        F.when(F.col("age").isNotNull(), "ok")
        .when(raw_age.try_cast("string") != "", "bad")
        .otherwise("missing")
    )
    return typed.withColumn("age_status", age_status)


def parse_persons(lines: DataFrame) -> DataFrame:
    """Return one row per person, with an ``age_status`` of ``ok``, ``missing`` or ``bad``.

    A valid age is a number (truncated to an integer) or an integer string, and must fit in 32 bits.
    """
    return _with_typed_age(
        explode_messages(lines, "line_text", _RAW_PERSON_SCHEMA, _LINE_COLUMNS)
    ).drop("written_age")


def parse_and_validate_persons(
    lines: DataFrame, keep: Sequence[str] = _LINE_COLUMNS
) -> DataFrame:
    """Like :func:`parse_persons`, but flag malformed lines and missing or invalid ages as errors."""
    persons = _with_typed_age(
        explode_messages_with_errors(lines, "line_text", _RAW_PERSON_SCHEMA, keep)
    )
    age_error = F.when(F.col("age").isNull(), F.concat("age_status", F.lit("_age")))
    person_json = json_object(
        {"name": F.col("name"), "sex": F.col("sex"), "age": F.col("written_age")}
    )
    validated = mark_errors(
        persons, F.coalesce("flaw", age_error), F.coalesce("flawed_text", person_json)
    )
    return validated.drop("written_age", "age_status")


def build_name_count_messages(totals: DataFrame, message_id: Column) -> DataFrame:
    """Build name count queue messages from ``name`` and ``total``. The body omits a null name."""
    return totals.select(
        F.lit(NAME_COUNT_QUEUE).alias("queue_name"),
        message_id.alias("message_id"),
        json_object({"name": F.col("name"), "count": F.col("total")}).alias("body"),
    )


def person_rows_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Parse ``person_lines`` into typed rows and flag missing or invalid ages."""
    persons = parse_persons(read_table(spark, tables, "person_lines"))
    return persons.select(*ARRIVAL_ORDER, *PERSON_COLUMNS, "age_status")
