"""Ingest warning messages: JSON arrays of objects with tenant, monitor and device IDs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.folders import Folder
from tallyflow.functions.times import utc_date
from tallyflow.operators.messages import parse_arrays, explode_messages
from tallyflow.plans.events.messages import KEY_COLUMNS
from tallyflow.scratch import materialize, create_scratch_folder
from tallyflow.sinks.quarantine import OnError, Quarantine
from tallyflow.sinks.tables import PartitionedTable
from tallyflow.sources.tables import read_table, stream_table
from tallyflow.sources.topics import RECORD_IDENTITY, subscribe

WARNING_TOPIC = "test"
BATCH_SECONDS = 20
KEY_SCHEMA = "tid string, mid string, did string"
DEVICE_KEY_COLUMNS = ["tid", "did"]


def read_warning_records(spark: SparkSession, tables: str) -> DataFrame:
    return subscribe(read_table(spark, tables, "topic_records"), WARNING_TOPIC)


def stream_warning_records(spark: SparkSession, tables: str) -> DataFrame:
    return subscribe(stream_table(spark, tables, "topic_records"), WARNING_TOPIC)


def explode_warnings(
    records: DataFrame, keep: Sequence[str] = ("arrived_at",)
) -> DataFrame:
    """Return one row per warning, skipping any payload that is not an array of only objects."""
    return explode_messages(records, "payload", KEY_SCHEMA, keep)


def triage(records: DataFrame, quarantine: Quarantine, label: str) -> DataFrame:
    """Return each record's ``status`` and ``n_elements``, and quarantine malformed records.

    The status is ``valid``, ``empty``, ``bad_element``, ``not_array`` or ``unreadable``.
    """
    parsed = parse_arrays(records, "payload", "tid string", RECORD_IDENTITY)
    n_elements = F.zeroifnull(F.array_size("elements"))
    parse_results = materialize(
        parsed.withColumn("n_elements", n_elements).drop("elements")
    )
    quarantine.screen(parse_results, RECORD_IDENTITY, label)
    status = F.coalesce(
        "flaw", F.when(F.col("n_elements") > 0, "valid").otherwise("empty")
    )
    return parse_results.select(*RECORD_IDENTITY, status.alias("status"), "n_elements")


def land_warnings(records: DataFrame, output: Folder) -> DataFrame:
    """Write one row per warning to a table partitioned by ``arrival_date``, and return the table.

    Only partitions with warnings in ``records`` are overwritten, so a day can be reprocessed.
    """
    warnings = explode_warnings(records, ["partition_no", "offset_no", "arrived_at"])
    warnings_with_date = warnings.withColumn(
        "arrival_date", utc_date(F.col("arrived_at"))
    )
    table = PartitionedTable(output, warnings_with_date.schema, "arrival_date")
    table.replace(warnings_with_date)
    return table.read()


def message_triage(
    spark: SparkSession, tables: str, on_error: OnError = OnError.QUARANTINE
) -> DataFrame:
    """Classify the warning topic's messages as valid, empty or malformed."""
    quarantine = Quarantine(create_scratch_folder(spark, "triage"), on_error)
    return triage(read_warning_records(spark, tables), quarantine, "triage").drop(
        "topic"
    )


def warning_rows_landing(spark: SparkSession, tables: str) -> DataFrame:
    """Land the topic's warnings in a typed table where each row references its source record."""
    output = create_scratch_folder(spark, "landing") / "warnings"
    landed = land_warnings(read_warning_records(spark, tables), output)
    return landed.select(
        "partition_no", "offset_no", "position", "arrived_at", *KEY_COLUMNS
    )
