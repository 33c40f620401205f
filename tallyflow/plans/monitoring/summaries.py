"""Approximate counts from sketches whose size is bounded regardless of device or key cardinality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.folders import Folder
from tallyflow.functions.times import HOUR, tumbling_window_start
from tallyflow.operators.frames import union_by_name
from tallyflow.operators.merges import sum_per_key
from tallyflow.operators.sketches import (
    build_misra_gries_sketches,
    build_hll_sketch,
    prune_counters,
)
from tallyflow.plans.events.messages import KEY_COLUMNS
from tallyflow.plans.monitoring.records import (
    KEY_SCHEMA,
    read_warning_records,
    stream_warning_records,
    explode_warnings,
)
from tallyflow.scratch import create_scratch_folder, spooled
from tallyflow.sinks.append_log import AppendLog
from tallyflow.streaming.carry import BatchStateStore
from tallyflow.streaming.stages import MicroBatch, Stage, catch_up


class DistinctDeviceSketches:
    """Mergeable HyperLogLog sketches of the devices with warnings, per tenant and hour."""

    def __init__(self, folder: Folder):
        schema = "tid string, hour_start timestamp, n_warnings bigint, devices binary"
        self._summaries = AppendLog(folder, schema)

    def add(self, records: DataFrame, label: str) -> None:
        """Append sketches for ``records``, which may fall in hours that already have a sketch."""
        sketches = (
            explode_warnings(records)
            .filter(F.col("did").isNotNull())
            .groupBy(
                "tid",
                tumbling_window_start(F.col("arrived_at"), HOUR).alias("hour_start"),
            )
            .agg(
                F.count("*").alias("n_warnings"),
                build_hll_sketch("did").alias("devices"),
            )
        )
        self._summaries.append(sketches, label)

    def estimates(self) -> DataFrame:
        """Estimate ``n_devices`` per tenant and hour. All-time rows have a null ``hour_start``."""
        grouping_sets = [["tid", "hour_start"], ["tid"]]
        return (
            self._summaries.read()
            .groupingSets(grouping_sets, "tid", "hour_start")
            .agg(
                F.sum("n_warnings").alias("n_warnings"),
                F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("n_devices"),
            )
        )


class HeavyHitterTracker:
    """Tracks the keys that account for at least ``1 / one_in`` of all warnings.

    Uses a Misra-Gries sketch with ``4 * one_in`` counters. There are no false negatives, and counts
    are overestimated by at most a quarter of that threshold.
    """

    def __init__(self, records: DataFrame, checkpoint: Folder, one_in: int = 1000):
        self._one_in = one_in
        self._counters = BatchStateStore(
            checkpoint / "counters", f"{KEY_SCHEMA}, n bigint"
        )
        self.stage = Stage(
            explode_warnings(records).select(*KEY_COLUMNS), self._absorb, checkpoint
        )

    def _absorb(self, batch: MicroBatch) -> None:
        counters, metadata = self._counters.load(batch.label)
        max_counters = 4 * self._one_in
        with spooled(build_misra_gries_sketches(batch.rows, max_counters)) as sketches:
            sums = (F.zeroifnull(F.sum(name)) for name in ("n_rows", "taken_off"))
            n_new, task_decrement = sketches.agg(*sums).first()
            counts = sum_per_key(
                union_by_name(sketches.select(F.inline("counters")), counters),
                KEY_COLUMNS,
            )
            pruned_counters, merge_decrement = prune_counters(
                counts, KEY_COLUMNS, max_counters
            )
            self._counters.save(
                pruned_counters,
                batch.label,
                n_all=metadata.get("n_all", 0) + n_new,
                taken_off=metadata.get("taken_off", 0)
                + task_decrement
                + merge_decrement,
            )

    def read(self) -> DataFrame:
        """Return the heavy hitters with their ``times_estimate`` and the exact total ``n_all``."""
        counters, metadata = self._counters.load()
        n_all = F.lit(metadata.get("n_all", 0)).cast("long")
        estimate = F.col("n") + metadata.get("taken_off", 0)
        heavy_hitters = counters.filter(estimate * self._one_in >= n_all)
        return heavy_hitters.select(
            *KEY_COLUMNS, estimate.alias("times_estimate"), n_all.alias("n_all")
        )


def distinct_devices_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each tenant's number of distinct devices with warnings, per hour and overall."""
    sketches = DistinctDeviceSketches(create_scratch_folder(spark, "device-summaries"))
    sketches.add(read_warning_records(spark, tables), "log")
    return sketches.estimates()


def heavy_warning_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Find keys with at least 0.1% of the topic's warnings without storing a count for every key."""
    job = HeavyHitterTracker(
        stream_warning_records(spark, tables),
        create_scratch_folder(spark, "heavy-keys"),
    )
    catch_up(job.stage)
    return job.read()
