"""Parse exported tenant events into typed rows and build reports on them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.folders import Folder
from tallyflow.functions.json_values import (
    get_field_text,
    json_type,
    variant_to_decimal,
)
from tallyflow.functions.times import HOUR, parse_iso_instant, shift_seconds, utc_date
from tallyflow.operators.joins import lookup_join
from tallyflow.operators.merges import last_per_key
from tallyflow.operators.messages import explode_messages, explode_messages_with_errors
from tallyflow.scratch import cached, materialize
from tallyflow.sinks.append_log import AppendLog
from tallyflow.sinks.quarantine import Quarantine
from tallyflow.sources.files import read_whole_files
from tallyflow.sources.tables import read_table

# Fixed UTC offset of the tenants' local time (no daylight saving time).
UTC_OFFSET_HOURS = 8

_EVENT_FIELDS = "tenantId string, eventId string, eventType string, memberId string, occurredAt string"
_TYPED_SCHEMA = (
    "file_path string, position int, tenant_id string, event_id string, event_type string,"
    " member_id string, profile_name string, occurred_at timestamp, amount decimal(18, 2)"
)
_COLUMN_NAMES = {
    "tenantId": "tenant_id",
    "eventId": "event_id",
    "eventType": "event_type",
    "memberId": "member_id",
}


def _local_time() -> Column:
    return shift_seconds(
        parse_iso_instant(F.col("occurredAt")), UTC_OFFSET_HOURS * HOUR
    )


def parse_events(files: DataFrame) -> DataFrame:
    """Return one typed row per event and flag malformed files. Invalid fields become null."""
    schema = f"{_EVENT_FIELDS}, amount variant, profile variant"
    events = explode_messages_with_errors(files, "file_text", schema, ["file_path"])
    typed_columns = {
        "profile_name": F.try_variant_get("profile", "$.name", "string"),
        "occurred_at": parse_iso_instant(F.col("occurredAt")),
        "amount": variant_to_decimal(F.col("amount"), "decimal(18, 2)"),
    }
    return (
        events.withColumns(typed_columns)
        .withColumnsRenamed(_COLUMN_NAMES)
        .drop("profile", "occurredAt")
    )


def load_folder(
    input_dir: Folder, output: Folder, quarantine: Quarantine, label: str
) -> DataFrame:
    """Append events from all files under ``input_dir`` to a typed table and return the table."""
    table = AppendLog(output, _TYPED_SCHEMA)
    with cached(parse_events(read_whole_files(input_dir))) as events:
        table.append(quarantine.screen(events, ["file_path"], label), label)
    return table.read()


def compute_local_times(files: DataFrame) -> DataFrame:
    """Return each event's local time with a ``status`` of ``ok``, ``missing`` or ``invalid``."""
    events = explode_messages(files, "file_text", "occurredAt string", ["file_path"])
    shifted_at = F.col("shifted_at")
    status = (
        F.when(shifted_at.isNotNull(), "ok")
        .when(F.col("occurredAt").isNull(), "missing")
        .otherwise("invalid")
    )
    return events.withColumn("shifted_at", _local_time()).select(
        "file_path",
        "position",
        status.alias("status"),
        shifted_at,
        utc_date(shifted_at).alias("shifted_day"),
    )


def compute_daily_activity(files: DataFrame) -> DataFrame:
    """Count events and distinct members per tenant, local day and event type.

    A later export of the same tenant's ``eventId`` is a correction and replaces the earlier one.
    """
    export_order = ["modified_at", "file_path", "position"]
    events = explode_messages(
        files, "file_text", _EVENT_FIELDS, ["file_path", "modified_at"]
    )
    fallback_key = F.when(F.col("eventId").isNull(), F.struct("file_path", "position"))
    latest_events = last_per_key(
        events.withColumn("only_itself", fallback_key),
        ["tenantId", "eventId", "only_itself"],
        export_order,
    ).withColumnsRenamed(_COLUMN_NAMES)
    local_day = utc_date(_local_time()).alias("local_day")
    return latest_events.groupBy("tenant_id", local_day, "event_type").agg(
        F.count("*").alias("n_events"), F.count_distinct("member_id").alias("n_members")
    )


def profile_fields(files: DataFrame) -> DataFrame:
    """Count events per tenant, top-level field and JSON type."""
    fields = (
        explode_messages(files, "file_text", None, ["modified_at"])
        .withColumn("tenant_id", get_field_text(F.col("element"), "tenantId"))
        .select(
            "*", F.posexplode_outer("element").alias("index", "field_name", "value")
        )
        .withColumn("json_type", json_type(F.col("value")))
    )
    # Count each event once via its first exploded row (the index is null if it has no fields).
    counts = fields.groupBy("tenant_id", "field_name", "json_type").agg(
        F.count("*").alias("n_events"),
        F.count_if(F.zeroifnull("index") == 0).alias("n_first"),
        F.min("modified_at").alias("first_seen_at"),
    )
    counts = materialize(counts)
    tenant_totals = counts.groupBy("tenant_id").agg(F.sum("n_first").alias("of_tenant"))
    share = F.col("n_events") / F.col("of_tenant")
    profile = lookup_join(counts, tenant_totals, ["tenant_id"]).select(
        "tenant_id",
        "field_name",
        "json_type",
        "n_events",
        share.alias("share"),
        "first_seen_at",
    )
    return profile.filter(F.col("field_name").isNotNull())


def tenant_time_shift(spark: SparkSession, tables: str) -> DataFrame:
    """Return the local time and date of every exported event."""
    return compute_local_times(read_table(spark, tables, "tenant_files"))


def tenant_daily_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Report each tenant's exported events and active members per local day and event type."""
    return compute_daily_activity(read_table(spark, tables, "tenant_files"))


def tenant_field_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile the fields and types each tenant exports so consumers can detect schema drift."""
    return profile_fields(read_table(spark, tables, "tenant_files"))
