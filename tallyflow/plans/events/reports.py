"""Reports on the running totals in the event history. Rows within a key are ordered by id."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.times import add_calendar_days, parse_stamp, utc_date
from tallyflow.operators.ordering import PrecedingLastValue, with_ordered_scans
from tallyflow.plans.events.messages import KEY_COLUMNS
from tallyflow.scratch import create_scratch_folder
from tallyflow.sinks.tables import SnapshotTable
from tallyflow.sources.tables import read_table


def created_at() -> Column:
    """Parse ``create_at`` as the event's emission timestamp, returning null if it is invalid."""
    return parse_stamp(F.col("create_at"))


def latest_totals(events: DataFrame) -> DataFrame:
    """Return the latest total for each key, with its first-seen and last-seen timestamps."""
    return (
        events.withColumn("created_at", created_at())
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.max("id").alias("last_id"),
            F.max_by("times", "id").alias("times"),
            F.count("*").alias("n_rows"),
            F.min("created_at").alias("first_seen_at"),
            F.max("created_at").alias("last_seen_at"),
        )
    )


def with_increments(events: DataFrame) -> DataFrame:
    """Derive ``increment`` and its ``kind`` from running totals, dropping rows with a null total.

    A decreasing total means that the count job lost its state and restarted from zero.
    """
    events_with_totals = events.filter(F.col("times").isNotNull())
    rows = with_ordered_scans(
        events_with_totals,
        KEY_COLUMNS,
        ["id"],
        {"previous": PrecedingLastValue("times")},
    )
    times = F.col("times")
    previous = F.col("previous")
    kind = (
        F.when(previous.isNull(), "first")
        .when(times > previous, "rise")
        .when(times == previous, "repeat")
        .otherwise("reset")
    )
    increment = F.when(times >= previous, times - previous).otherwise(times)
    return rows.withColumns({"increment": increment, "kind": kind}).drop("previous")


def build_monthly_report(events: DataFrame) -> DataFrame:
    """Sum increments per tenant and month. Rows without a valid timestamp get a null month."""
    increments = with_increments(events).withColumn("day", utc_date(created_at()))
    month_columns = [F.year("day").alias("year_no"), F.month("day").alias("month_no")]
    return increments.groupBy("tid", *month_columns).agg(
        F.sum("increment").alias("n_warnings"),
        F.count("*").alias("n_rows"),
        F.count_distinct("did").alias("n_devices"),
    )


def compute_due_times(events: DataFrame, days: int, zone: str) -> DataFrame:
    """Add ``days`` calendar days to each event time, in UTC and in ``zone``, as epoch millis."""
    start = F.col("created_at")
    return events.withColumn("created_at", created_at()).select(
        "id",
        F.unix_millis(add_calendar_days(start, days)).alias("due_ms_utc"),
        F.unix_millis(add_calendar_days(start, days, zone)).alias("due_ms_local"),
    )


def event_latest_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Write the latest total for each stored key to a snapshot table and return its rows."""
    totals = latest_totals(read_table(spark, tables, "stored_events"))
    table = SnapshotTable(create_scratch_folder(spark, "latest-totals"), totals.schema)
    table.replace(totals)
    return table.read()


def event_history_increments(spark: SparkSession, tables: str) -> DataFrame:
    """Convert the stored running totals to increments, flagging repeats and resets."""
    events = read_table(spark, tables, "stored_events")
    return with_increments(events).select("id", *KEY_COLUMNS, "increment", "kind")


def event_monthly_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report stored warnings per tenant and month without double-counting running totals."""
    return build_monthly_report(read_table(spark, tables, "stored_events"))


def event_delay_days(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the due time 30 calendar days after each stored event, in UTC and Europe/Berlin."""
    return compute_due_times(
        read_table(spark, tables, "stored_events"), days=30, zone="Europe/Berlin"
    )
