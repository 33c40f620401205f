"""Batch reports over a bounded range of the warning topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.json_values import parse_object_array
from tallyflow.operators.frames import union_by_name
from tallyflow.operators.joins import lookup_join
from tallyflow.operators.merges import sum_per_key
from tallyflow.operators.ordering import PrecedingSum, with_ordered_scans, top_n_per_key
from tallyflow.plans.events.messages import KEY_COLUMNS
from tallyflow.plans.monitoring.records import (
    BATCH_SECONDS,
    DEVICE_KEY_COLUMNS,
    KEY_SCHEMA,
    read_warning_records,
    explode_warnings,
)
from tallyflow.scratch import materialize
from tallyflow.sources.topics import RECORD_IDENTITY

_LOAD_METRICS = ["n_records", "n_bytes", "n_unused", "n_warnings", "n_keys"]


def rollup(records: DataFrame) -> DataFrame:
    """Roll up warning counts at each key ``depth``, from 0 (grand total) to 3 (per device).

    ``n_records`` is the number of distinct source records in a group, and ``share`` is the group's
    fraction of its parent group's warnings.
    """
    depth = F.lit(len(KEY_COLUMNS)) - F.bit_count(F.grouping_id())
    groups = materialize(
        explode_warnings(records, keep=RECORD_IDENTITY)
        .rollup(*KEY_COLUMNS)
        .agg(
            depth.alias("depth"),
            F.count("*").alias("n"),
            F.count_distinct(*RECORD_IDENTITY).alias("n_records"),
        )
    )
    depth = F.col("depth")
    parent_keys = {
        "parent_depth": F.greatest(depth - 1, F.lit(0)),
        "parent_tid": F.when(depth > 1, F.col("tid")),
        "parent_mid": F.when(depth > 2, F.col("mid")),
    }
    parents = groups.filter(depth < len(KEY_COLUMNS)).select("depth", "tid", "mid", "n")
    joined = lookup_join(
        groups.withColumns(parent_keys),
        parents.toDF(*parent_keys, "parent_n"),
        list(parent_keys),
    )
    share = F.col("n") / F.col("parent_n")
    return joined.select("depth", *KEY_COLUMNS, "n", "n_records", share.alias("share"))


def rank_top_devices(records: DataFrame, places: int) -> DataFrame:
    """Return each tenant's top devices by warning count, each with its most frequent monitor."""
    per_key = (
        explode_warnings(records)
        .filter(F.col("did").isNotNull())
        .groupBy(*KEY_COLUMNS)
        .count()
    )
    most_frequent_first = F.struct(-F.col("count"), F.col("mid").isNull(), "mid")
    per_device = per_key.groupBy(*DEVICE_KEY_COLUMNS).agg(
        F.sum("count").alias("n"), F.min_by("mid", most_frequent_first).alias("top_mid")
    )
    ranked = top_n_per_key(per_device, ["tid"], [F.desc("n"), "did"], places)
    return ranked.select("tid", "place", "did", "n", "top_mid")


def _aggregate_load_by_batch_and_key(
    records: DataFrame, batch_seconds: int
) -> DataFrame:
    """Aggregate load metrics by batch and key, parsing each record once.

    Record-level metrics are attributed to the first warning's key, or a null key if there is none.
    """
    exploded = records.select(
        F.floor(F.unix_seconds("arrived_at") / batch_seconds).alias("batch_no"),
        F.zeroifnull(F.octet_length("payload")).alias("size"),
        parse_object_array(F.col("payload"), KEY_SCHEMA).alias("warnings"),
    ).select(
        "batch_no", "size", F.posexplode_outer("warnings").alias("position", "key")
    )
    is_first_in_record = F.zeroifnull("position") == 0
    return exploded.groupBy("batch_no", "key").agg(
        F.count_if(is_first_in_record).alias("n_records"),
        F.sum(F.when(is_first_in_record, F.col("size"))).alias("n_bytes"),
        F.count_if(F.col("position").isNull()).alias("n_unused"),
        F.count("position").alias("n_warnings"),
    )


def build_load_report(
    records: DataFrame, batch_seconds: int = BATCH_SECONDS
) -> DataFrame:
    """Compute load metrics for every batch from the first to the last, including empty batches.

    ``keys_so_far`` is the number of running totals in the count job's state after the batch.
    """
    metrics = materialize(_aggregate_load_by_batch_and_key(records, batch_seconds))
    first, last = metrics.agg(F.min("batch_no"), F.max("batch_no")).first()
    batch_range = range(0) if first is None else range(first, last + 1)
    all_batches = records.sparkSession.range(batch_range.start, batch_range.stop).toDF(
        "batch_no"
    )

    has_key = F.col("key").isNotNull()
    first_seen = (
        metrics.filter(has_key).groupBy("key").agg(F.min("batch_no").alias("batch_no"))
    )
    combined = union_by_name(
        metrics.withColumn("n_keys", has_key.cast("long")),
        first_seen.withColumn("n_new_keys", F.lit(1)),
        all_batches,
    )
    per_batch = materialize(sum_per_key(combined.drop("key"), ["batch_no"]).fillna(0))
    scans = {"keys_before": PrecedingSum("n_new_keys")}
    return with_ordered_scans(
        per_batch, [], ["batch_no"], scans, len(batch_range)
    ).select(
        F.timestamp_seconds((F.col("batch_no") + 1) * batch_seconds).alias("batch_end"),
        *_LOAD_METRICS,
        (F.col("keys_before") + F.col("n_new_keys")).alias("keys_so_far"),
    )


def warning_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Count the topic's warnings overall, per tenant, per monitor and per device."""
    return rollup(read_warning_records(spark, tables))


def top_devices_per_tenant(spark: SparkSession, tables: str) -> DataFrame:
    """Return each tenant's top five devices by warning count, with their most frequent monitors."""
    return rank_top_devices(read_warning_records(spark, tables), places=5)


def batch_load_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report the input and state size of each 20-second batch, to show stalls and state growth."""
    return build_load_report(read_warning_records(spark, tables))
