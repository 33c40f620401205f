"""The topic archive job, and reconciliation of the archive against the source log."""

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.folders import Folder
from tallyflow.operators.frames import union_by_name
from tallyflow.plans.events.messages import KEY_COLUMNS
from tallyflow.plans.monitoring.records import (
    WARNING_TOPIC,
    read_warning_records,
    explode_warnings,
)
from tallyflow.scratch import create_scratch_folder
from tallyflow.sinks.text import TextArchive
from tallyflow.sources.tables import stream_table
from tallyflow.sources.topics import subscribe
from tallyflow.streaming.stages import MicroBatch, Stage, catch_up, run_live

ARCHIVE_INTERVAL_SECONDS = 10
TARGET_FILE_BYTES = 128 * 2**20


class ArchiveJob:
    """Writes every payload from the given topics to text files that accumulate across restarts.

    If ``compact_every`` is set, small files are compacted every ``compact_every`` micro-batches.
    """

    def __init__(
        self,
        records: DataFrame,
        output: Folder,
        checkpoint: Folder,
        topics: str = WARNING_TOPIC,
        interval_seconds: float = ARCHIVE_INTERVAL_SECONDS,
        compact_every: int | None = None,
        target_bytes: int = TARGET_FILE_BYTES,
    ):
        self.archive = TextArchive(output)
        self._interval_seconds = interval_seconds
        self._compact_every = compact_every
        self._target_bytes = target_bytes
        lines = subscribe(records, topics).select(
            F.col("payload").alias("line"), "arrived_at"
        )
        self.stage = Stage(lines, self._write, checkpoint)

    def run_until(self, stop: threading.Event) -> None:
        """Archive once per interval. When ``stop`` is set, finish the running batch and return."""
        run_live(self.stage, interval_seconds=self._interval_seconds, stop=stop)

    def _write(self, batch: MicroBatch) -> None:
        self.archive.append(batch.rows, batch.label)
        if self._compact_every and (batch.number + 1) % self._compact_every == 0:
            self.archive.compact(self._target_bytes)


def reconcile_archive_counts(records: DataFrame, archive: TextArchive) -> DataFrame:
    """Compare warning counts per key between a log and its archive.

    Counts differ for multiline messages, because each archived line is parsed separately.
    """
    payloads = union_by_name(
        records.select("payload", F.lit(True).alias("in_log")),
        archive.read().select(
            F.col("line").alias("payload"), F.lit(False).alias("in_log")
        ),
    )
    log_count = F.count_if("in_log")
    archive_count = F.count_if(~F.col("in_log"))
    return (
        explode_warnings(payloads, keep=["in_log"])
        .groupBy(*KEY_COLUMNS)
        .agg(
            log_count.alias("times_log"),
            archive_count.alias("times_archive"),
            (log_count - archive_count).alias("difference"),
        )
    )


def _archive_warning_topic(spark: SparkSession, tables: str) -> TextArchive:
    scratch_dir = create_scratch_folder(spark, "archive")
    records = stream_table(spark, tables, "topic_records")
    job = ArchiveJob(records, scratch_dir / "archive", scratch_dir / "checkpoint")
    catch_up(job.stage)
    return job.archive


def topic_text_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Archive the warning topic and return the archived lines."""
    return _archive_warning_topic(spark, tables).read().select("line")


def archive_recount(spark: SparkSession, tables: str) -> DataFrame:
    """Archive the warning topic and reconcile the archive's counts against the log."""
    return reconcile_archive_counts(
        read_warning_records(spark, tables), _archive_warning_topic(spark, tables)
    )
