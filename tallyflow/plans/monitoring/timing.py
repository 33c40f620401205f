"""Windowed warning counts: per batch, per minute of send time, and per session."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.folders import Folder
from tallyflow.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    shift_seconds,
    tumbling_window_start,
)
from tallyflow.operators.merges import sum_per_key
from tallyflow.plans.events.messages import KEY_COLUMNS
from tallyflow.plans.monitoring.records import (
    BATCH_SECONDS,
    stream_warning_records,
    explode_warnings,
)
from tallyflow.scratch import create_scratch_folder
from tallyflow.sinks.append_log import AppendLog
from tallyflow.streaming.stages import MicroBatch, Stage, catch_up
from tallyflow.streaming.windows import Sessions, WindowCounts

BURST_GAP_SECONDS = 60
IDLE_TIMEOUT_SECONDS = HOUR

# A record is on time if its send-to-arrival delay, in seconds, is within these inclusive bounds.
EARLIEST_DELAY, LATEST_DELAY = -60, 120
_TIMELINESS_STATUSES = ("on_time", "late", "bad_clock")


def _classify_timeliness() -> Column:
    delay = F.unix_micros("arrived_at") - F.unix_micros("sent_at")
    return (
        F.when(delay > LATEST_DELAY * MICROS_PER_SECOND, "late")
        .when(delay >= EARLIEST_DELAY * MICROS_PER_SECOND, "on_time")
        .otherwise("bad_clock")
    )


class SendTimeCounts:
    """Counts each tenant's warnings per minute of send time.

    Sender clocks can be skewed by years, so no watermark could safely close a window. Instead, each
    micro-batch appends partial counts that are summed on read. ``irregular`` stores the records
    that are late or have an invalid send time.
    """

    def __init__(self, records: DataFrame, output: Folder, checkpoint: Folder):
        classified = records.withColumn("timeliness", _classify_timeliness())
        count_schema = ", ".join(
            f"n_{status} bigint" for status in _TIMELINESS_STATUSES
        )
        self._counts = AppendLog(
            output / "counts", f"tid string, minute_start timestamp, {count_schema}"
        )
        self.irregular = AppendLog(output / "irregular", classified.schema)
        self.stage = Stage(classified, self._count, checkpoint)

    def _count(self, batch: MicroBatch) -> None:
        timeliness = F.col("timeliness")
        self.irregular.append(batch.rows.filter(timeliness != "on_time"), batch.label)
        counts = (
            explode_warnings(batch.rows, keep=["sent_at", "timeliness"])
            .groupBy(
                "tid",
                tumbling_window_start(F.col("sent_at"), MINUTE).alias("minute_start"),
            )
            .agg(
                *(
                    F.count_if(timeliness == status).alias(f"n_{status}")
                    for status in _TIMELINESS_STATUSES
                )
            )
        )
        self._counts.append(counts, batch.label)

    def read(self) -> DataFrame:
        return sum_per_key(self._counts.read(), ["tid", "minute_start"])


def find_bursts(
    records: DataFrame,
    output: Folder,
    checkpoint: Folder,
    gap_seconds: int = BURST_GAP_SECONDS,
) -> Sessions:
    """Sessionize each key's warnings into bursts so that a flapping device yields one incident."""
    return Sessions(
        explode_warnings(records), KEY_COLUMNS, output, checkpoint, gap_seconds
    )


class ExpiringTotals:
    """Running totals per key that expire after an idle timeout to keep the state bounded.

    Each total is a session. Expired totals are written to ``output`` when evicted from the state.
    """

    def __init__(
        self,
        records: DataFrame,
        output: Folder,
        checkpoint: Folder,
        idle_seconds: int = IDLE_TIMEOUT_SECONDS,
    ):
        self._idle_seconds = idle_seconds
        self.sessions = Sessions(
            explode_warnings(records), KEY_COLUMNS, output, checkpoint, idle_seconds
        )
        self.stage = self.sessions.stage

    def read(self) -> DataFrame:
        """Return the totals that have not expired as of the latest warning."""
        # A late warning can extend a session that has already been evicted from the state.
        sessions = (
            self.sessions.open()
            if self.sessions.late().isEmpty()
            else self.sessions.read()
        )
        cutoff = sessions.agg(
            shift_seconds(F.max("last_at"), -self._idle_seconds)
        ).scalar()
        return sessions.filter(F.col("last_at") >= cutoff).select(
            *KEY_COLUMNS,
            F.col("n").alias("times"),
            F.col("first_at").alias("since_at"),
            "last_at",
        )


def warning_counts_per_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Count warnings per key in each 20-second batch. Counts are not cumulative."""
    work_dir = create_scratch_folder(spark, "batch-counts")
    warnings = explode_warnings(stream_warning_records(spark, tables))
    counts = WindowCounts(
        warnings,
        KEY_COLUMNS,
        work_dir / "counts",
        work_dir / "checkpoint",
        BATCH_SECONDS,
    )
    catch_up(counts.stage)
    return counts.read().withColumnRenamed("window_end", "batch_end")


def warning_counts_by_send_time(spark: SparkSession, tables: str) -> DataFrame:
    """Count each tenant's on-time, late and invalid-timestamp warnings per minute of send time."""
    work_dir = create_scratch_folder(spark, "send-time-counts")
    job = SendTimeCounts(
        stream_warning_records(spark, tables), work_dir, work_dir / "checkpoint"
    )
    catch_up(job.stage)
    return job.read()


def warning_bursts(spark: SparkSession, tables: str) -> DataFrame:
    """Return the topic's warning bursts, including those that are still open."""
    work_dir = create_scratch_folder(spark, "bursts")
    bursts = find_bursts(
        stream_warning_records(spark, tables),
        work_dir / "ended",
        work_dir / "checkpoint",
    )
    catch_up(bursts.stage)
    return bursts.read()


def warning_totals_with_expiry(spark: SparkSession, tables: str) -> DataFrame:
    """Return the totals for keys active within an hour of the topic's latest warning."""
    work_dir = create_scratch_folder(spark, "expiring-totals")
    records = stream_warning_records(spark, tables)
    job = ExpiringTotals(records, work_dir / "expired", work_dir / "checkpoint")
    catch_up(job.stage)
    return job.read()
