"""Alerts for threshold crossings and previously unseen keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.folders import Folder
from tallyflow.functions.json_values import json_object, parse_lenient_json
from tallyflow.functions.times import format_timestamp, parse_stamp
from tallyflow.operators.joins import null_safe_join, lookup_join
from tallyflow.plans.events.messages import KEY_COLUMNS
from tallyflow.plans.monitoring.history import window_totals_stage
from tallyflow.plans.monitoring.records import (
    BATCH_SECONDS,
    DEVICE_KEY_COLUMNS,
    KEY_SCHEMA,
    stream_warning_records,
    explode_warnings,
)
from tallyflow.scratch import create_scratch_folder, spooled
from tallyflow.sinks.append_log import AppendLog
from tallyflow.sinks.quarantine import Quarantine
from tallyflow.sinks.queues import QueuePublisher, Queues
from tallyflow.sinks.tables import SnapshotTable
from tallyflow.sources.tables import read_table
from tallyflow.streaming.stages import MicroBatch, Stage, catch_up
from tallyflow.streaming.totals import first_sightings

ALERT_QUEUE = "alert"
THRESHOLDS = [10**power for power in range(1, 19)]
_ALERT_SCHEMA = f"{KEY_SCHEMA}, threshold bigint, batch_end string, times bigint"


def find_crossed_thresholds(totals: DataFrame) -> DataFrame:
    """Return one row per ``threshold`` newly reached or exceeded by adding ``n`` warnings."""
    times = F.col("times")
    crossed = F.filter(
        F.lit(THRESHOLDS),
        lambda threshold: threshold.between(times - F.col("n") + 1, times),
    )
    return totals.filter(times >= THRESHOLDS[0]).withColumn(
        "threshold", F.explode(crossed)
    )


def alert_stage(
    records: DataFrame,
    queues: QueuePublisher,
    quarantine: Quarantine,
    checkpoint: Folder,
    window_seconds: int = BATCH_SECONDS,
) -> Stage:
    """Publish one alert whenever a key's total reaches the next power of ten."""

    def publish_alerts(totals: DataFrame, label: str) -> None:
        fields = {name: F.col(name) for name in (*KEY_COLUMNS, "threshold", "times")}
        messages = find_crossed_thresholds(totals).select(
            F.lit(ALERT_QUEUE).alias("queue_name"),
            F.unix_seconds("batch_end").alias("message_id"),
            json_object(
                fields | {"batch_end": format_timestamp(F.col("batch_end"))}
            ).alias("body"),
        )
        queues.publish(messages, label)

    return window_totals_stage(
        records, publish_alerts, quarantine, checkpoint, window_seconds
    )


def read_alerts(queues: Queues) -> DataFrame:
    alert = parse_lenient_json(F.col("body"), _ALERT_SCHEMA).alias("alert")
    alerts = queues.read(ALERT_QUEUE).select(alert).select("alert.*")
    return alerts.withColumn("batch_end", parse_stamp(F.col("batch_end")))


class NewKeyDetector:
    """Reports each streamed key absent from ``history`` once, with ``first_at`` and ``novelty``.

    ``novelty`` is the highest unseen level of the key hierarchy: ``tenant``, ``device`` or
    ``monitor``. The historical keys are snapshotted when the job first starts.
    """

    def __init__(
        self, records: DataFrame, history: DataFrame, output: Folder, checkpoint: Folder
    ):
        self._known = SnapshotTable(checkpoint / "known-keys", KEY_SCHEMA)
        self._known.seed(history.select(*KEY_COLUMNS).distinct())
        self._reports = AppendLog(
            output, f"{KEY_SCHEMA}, first_at timestamp, novelty string"
        )
        keys = first_sightings(
            explode_warnings(records),
            KEY_COLUMNS,
            F.min("arrived_at").alias("first_at"),
        )
        self.stage = Stage(keys, self._report, checkpoint, "update")

    def _flagged(self, key_columns: list[str], flag_column: str) -> DataFrame:
        return (
            self._known.read()
            .select(*key_columns)
            .distinct()
            .withColumn(flag_column, F.lit(True))
        )

    def _report(self, batch: MicroBatch) -> None:
        new_keys = null_safe_join(
            batch.rows, self._known.read(), KEY_COLUMNS, "left_anti"
        )
        novelty = (
            F.when(F.col("device_known"), "monitor")
            .when(F.col("tenant_known"), "device")
            .otherwise("tenant")
        )
        with spooled(
            null_safe_join(
                new_keys,
                self._flagged(DEVICE_KEY_COLUMNS, "device_known"),
                DEVICE_KEY_COLUMNS,
                "left",
            )
        ) as keys:
            flagged = lookup_join(keys, self._flagged(["tid"], "tenant_known"), ["tid"])
            self._reports.append(flagged.withColumn("novelty", novelty), batch.label)

    def read(self) -> DataFrame:
        return self._reports.read()


def warning_threshold_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Publish threshold alerts for the warning topic and read them back from the alert queue."""
    work_dir = create_scratch_folder(spark, "alerts")
    queues = Queues(work_dir / "queues")
    records = stream_warning_records(spark, tables)
    stage = alert_stage(
        records, queues, Quarantine(work_dir / "quarantine"), work_dir / "checkpoint"
    )
    catch_up(stage, drain=True)
    return read_alerts(queues)


def new_warning_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Return the warning topic's keys absent from the stored events, with their ``novelty``."""
    work_dir = create_scratch_folder(spark, "new-keys")
    history = read_table(spark, tables, "stored_events")
    detector = NewKeyDetector(
        stream_warning_records(spark, tables),
        history,
        work_dir / "new",
        work_dir / "checkpoint",
    )
    catch_up(detector.stage)
    return detector.read()
