"""Data quality checks for ``person_lines`` and the downstream person and count tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.folders import Folder
from tallyflow.functions.json_values import json_object
from tallyflow.functions.text import normalize_for_collation
from tallyflow.operators.frames import union_by_name
from tallyflow.operators.joins import lookup_join
from tallyflow.plans.persons.lines import (
    ARRIVAL_ORDER,
    NAME,
    PERSON_COLUMNS,
    parse_names,
    parse_persons,
)
from tallyflow.scratch import materialize, create_scratch_folder
from tallyflow.sinks.text import TextLog
from tallyflow.sources.tables import read_table


def _stored_names(stored: DataFrame) -> DataFrame:
    return stored.select("name", F.lit(True).alias("stored"))


def flag_stored_names(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """Flag persons whose name is already stored, and the first occurrence of each name."""
    persons = materialize(parse_names(lines).select(*ARRIVAL_ORDER, "name"))
    arrival_key = F.struct(*ARRIVAL_ORDER)
    name_lookup = (
        union_by_name(
            persons.select("name", arrival_key.alias("arrival")), _stored_names(stored)
        )
        .groupBy("name")
        .agg(
            (F.count("stored") > 0).alias("is_stored"), F.min("arrival").alias("first")
        )
    )
    is_first = (arrival_key == F.col("first")).alias("is_first")
    return lookup_join(persons, name_lookup, NAME).select(
        *ARRIVAL_ORDER, "name", "is_stored", is_first
    )


def find_conflicts(lines: DataFrame) -> DataFrame:
    """Find names whose later records differ from the first in sex or age.

    Only records with a valid age are considered. Those matching the first record form a single
    group, so the conflict count is the total minus the size of that group.
    """
    arrival_key = F.struct(*ARRIVAL_ORDER)
    variants = (
        parse_persons(lines)
        .filter(F.col("age").isNotNull())
        .groupBy(*PERSON_COLUMNS)
        .agg(
            F.count("*").alias("n"),
            F.min(arrival_key).alias("first"),
            F.max(arrival_key).alias("last"),
        )
    )
    variant = F.struct("sex", "age", "n")
    first = F.min_by(variant, "first")
    last = F.max_by(variant, "last")
    name_stats = variants.groupBy("name").agg(
        first["sex"].alias("first_sex"),
        first["age"].alias("first_age"),
        last["sex"].alias("last_sex"),
        last["age"].alias("last_age"),
        F.sum("n").alias("n_persons"),
        (F.sum("n") - first["n"]).alias("n_conflicts"),
    )
    return name_stats.filter(F.col("n_conflicts") > 0)


def reconcile(persons: DataFrame, counts: DataFrame) -> DataFrame:
    """Report the first ``problem`` for each name that lacks exactly one valid row in each table."""
    combined = union_by_name(_stored_names(persons), counts.select("name", "total"))
    name_stats = combined.groupBy("name").agg(
        F.count("stored").alias("person_rows"),
        F.count_if(F.col("stored").isNull()).alias("count_rows"),
        F.max("total").alias("max_total"),
    )
    problem = (
        F.when(F.col("person_rows") == 0, "no_person")
        .when(F.col("count_rows") == 0, "no_count")
        .when(F.greatest("person_rows", "count_rows") > 1, "repeated")
        .when(F.zeroifnull("max_total") < 1, "bad_total")
    )
    report = name_stats.select(
        "name", problem.alias("problem"), "person_rows", "count_rows", "max_total"
    )
    return report.filter(F.col("problem").isNotNull())


def find_spelling_collisions(lines: DataFrame, counts: DataFrame) -> DataFrame:
    """Find streamed or stored names that differ only in case or trailing spaces."""
    spellings = (
        union_by_name(parse_names(lines).select("name"), _stored_names(counts))
        .filter(F.col("name").isNotNull())
        .groupBy("name")
        .agg(
            F.count_if(F.col("stored").isNull()).alias("n_streamed"),
            (F.count("stored") > 0).alias("is_stored"),
        )
        .withColumn("folded", normalize_for_collation(F.col("name")))
        .withColumn("n_spellings", F.count("*").over(Window.partitionBy("folded")))
    )
    collisions = spellings.filter(F.col("n_spellings") > 1)
    return collisions.select("name", "folded", "n_spellings", "n_streamed", "is_stored")


def export_persons(persons: DataFrame, output: Folder, label: str) -> None:
    """Write persons as JSON Lines with all fields. Null strings become empty; null ages stay null."""
    string_fields = {field: F.coalesce(field, F.lit("")) for field in ("name", "sex")}
    json_line = json_object(string_fields | {"age": F.col("age")}, keep_nulls=True)
    TextLog(output).append(persons.select(json_line.alias("line")), label)


def persons_new_or_stored(spark: SparkSession, tables: str) -> DataFrame:
    """Classify incoming persons as new or stored by name, and flag each name's first occurrence."""
    lines = read_table(spark, tables, "person_lines")
    return flag_stored_names(lines, read_table(spark, tables, "stored_persons"))


def person_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Report the conflicts hidden by keeping only the first record for each name."""
    return find_conflicts(read_table(spark, tables, "person_lines"))


def person_tables_reconcile(spark: SparkSession, tables: str) -> DataFrame:
    """List names that are inconsistent between the stored person and count tables."""
    persons = read_table(spark, tables, "stored_persons")
    return reconcile(persons, read_table(spark, tables, "stored_name_counts"))


def name_spelling_collisions(spark: SparkSession, tables: str) -> DataFrame:
    """List names that are counted separately but would collide under a case-insensitive collation."""
    lines = read_table(spark, tables, "person_lines")
    return find_spelling_collisions(
        lines, read_table(spark, tables, "stored_name_counts")
    )


def export_json_with_nulls(spark: SparkSession, tables: str) -> DataFrame:
    """Export the stored persons in the application's response format and return the JSON lines."""
    output = create_scratch_folder(spark, "person-export")
    export_persons(read_table(spark, tables, "stored_persons"), output, "export")
    return TextLog(output).read()
