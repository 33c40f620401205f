"""Version history and identity resolution reports for the student table."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.operators.components import connected_components
from tallyflow.operators.frames import union_by_name
from tallyflow.operators.joins import lookup_join
from tallyflow.operators.merges import wrap_if_listed
from tallyflow.operators.ordering import (
    PrecedingLastValue,
    LeadValue,
    PrecedingSum,
    with_ordered_scans,
)
from tallyflow.plans.students.table import FAMILIES, ROW_KEY, flat_students
from tallyflow.scratch import materialize
from tallyflow.sources.tables import read_table

# Placeholder values of identy_num that are not real identity numbers.
PLACEHOLDERS = ["", "pending"]

_FIELDS = [name for fields in FAMILIES.values() for name in fields]
_WRITE_ORDER = ["is_upsert", "upsert_id"]


def _union_as_writes(students: DataFrame, upserts: DataFrame) -> DataFrame:
    """Union existing rows with upserts, treating each row as an initial write of every field."""
    existing_rows = flat_students(students).withColumns(
        {"set_columns": F.lit(_FIELDS), "is_upsert": F.lit(0)}
    )
    valid_upserts = upserts.filter(F.col(ROW_KEY).isNotNull()).withColumn(
        "is_upsert", F.lit(1)
    )
    values = (wrap_if_listed("set_columns", name).alias(name) for name in _FIELDS)
    return union_by_name(existing_rows, valid_upserts).select(
        ROW_KEY, *_WRITE_ORDER, *values
    )


def _drop_noop_writes(writes: DataFrame) -> DataFrame:
    """Return the full row state after each key's first write and each write that changes it.

    Duplicate writes are no-ops, so no separate deduplication step is needed.
    """
    scans = {
        f"old_{name}": PrecedingLastValue(name) for name in (*_FIELDS, "is_upsert")
    }
    rows = with_ordered_scans(writes, [ROW_KEY], _WRITE_ORDER, scans)
    old = {name: F.col(f"old_{name}")["value"] for name in _FIELDS}
    new = {name: F.coalesce(name, f"old_{name}")["value"] for name in _FIELDS}
    change_flags = (~new[name].eqNullSafe(old[name]) for name in _FIELDS)
    changes = rows.filter(reduce(or_, change_flags, F.col("old_is_upsert").isNull()))
    return changes.select(
        ROW_KEY, *_WRITE_ORDER, *(new[name].alias(name) for name in _FIELDS)
    )


def build_version_history(students: DataFrame, upserts: DataFrame) -> DataFrame:
    """Return every version of each row, with the upserts that created and superseded it.

    The existing row is version 0, and upserts that change the row are numbered from 1.
    """
    versions = materialize(_drop_noop_writes(_union_as_writes(students, upserts)))
    scans = {
        "upserts_before": PrecedingSum("is_upsert"),
        "to_upsert_id": LeadValue("upsert_id"),
    }
    return with_ordered_scans(versions, [ROW_KEY], _WRITE_ORDER, scans).select(
        ROW_KEY,
        (F.col("upserts_before") + F.col("is_upsert")).alias("version_no"),
        *_FIELDS,
        F.col("upsert_id").alias("from_upsert_id"),
        "to_upsert_id",
    )


def find_identity_groups(students: DataFrame, upserts: DataFrame) -> DataFrame:
    """Group the row keys that have ever shared an identity number, directly or transitively.

    Each key is linked only to the minimum row key with the same number, avoiding all-pairs edges.
    """
    id_number = F.col("identy_num")["value"]
    valid_id_number = F.when(~id_number.isin(PLACEHOLDERS), id_number).alias("number")
    identities = _union_as_writes(students, upserts).select(ROW_KEY, valid_id_number)
    min_keys = identities.dropna().groupBy("number").agg(F.min(ROW_KEY).alias("lowest"))
    edges = lookup_join(identities, min_keys, ["number"]).select(
        F.col(ROW_KEY).alias("a"), F.coalesce("lowest", ROW_KEY).alias("b")
    )
    return connected_components(edges).toDF(ROW_KEY, "group_id", "group_size")


def student_versions(spark: SparkSession, tables: str) -> DataFrame:
    """Build each student row's version history from the pending upserts."""
    students = read_table(spark, tables, "students")
    return build_version_history(students, read_table(spark, tables, "student_upserts"))


def student_identity_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Find student rows that may refer to the same person."""
    students = read_table(spark, tables, "students")
    return find_identity_groups(students, read_table(spark, tables, "student_upserts"))
