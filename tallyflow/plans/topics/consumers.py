"""Small streaming jobs that consume topics."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.folders import Folder
from tallyflow.functions.text import split_words
from tallyflow.functions.times import MINUTE, shift_seconds, tumbling_window_end
from tallyflow.operators.ordering import top_n_per_key
from tallyflow.plans.monitoring.records import BATCH_SECONDS, WARNING_TOPIC
from tallyflow.scratch import create_scratch_folder
from tallyflow.sinks.append_log import AppendLog
from tallyflow.sinks.tables import SnapshotTable
from tallyflow.sources.tables import read_table, stream_table
from tallyflow.sources.topics import (
    RECORD_IDENTITY,
    filter_after_offsets,
    get_latest_offsets,
    subscribe,
)
from tallyflow.streaming.stages import (
    Handler,
    MicroBatch,
    Stage,
    catch_up,
    make_sink_handler,
)
from tallyflow.streaming.windows import Sessions, WindowCounts

WORDS_TOPIC = "words"
WORD_BATCH_SECONDS = 10
PREVIEW_ROWS = 10
INACTIVITY_TIMEOUT_SECONDS = 30 * MINUTE


def consumer_stage(
    records: DataFrame,
    backlog: DataFrame,
    topics: str,
    joined_at: datetime,
    handler: Handler,
    checkpoint: Folder,
) -> Stage:
    """Build a stage that consumes ``topics`` from the latest offsets as of ``joined_at``.

    ``backlog`` is a batch read of the same log as ``records``. The starting offsets are saved with
    the checkpoint, so a restarted consumer keeps its position regardless of ``joined_at``.
    """
    starting_offsets = SnapshotTable(
        checkpoint / "start", "topic string, partition_no bigint, last_offset bigint"
    )
    starting_offsets.seed(get_latest_offsets(subscribe(backlog, topics), joined_at))

    def process_batch(batch: MicroBatch) -> None:
        handler(
            replace(
                batch, rows=filter_after_offsets(batch.rows, starting_offsets.read())
            )
        )

    return Stage(subscribe(records, topics), process_batch, checkpoint)


def count_words(
    records: DataFrame,
    output: Folder,
    checkpoint: Folder,
    seconds: int = WORD_BATCH_SECONDS,
) -> WindowCounts:
    """Count the comma-separated words in each batch."""
    words = records.select(
        "arrived_at", F.explode(split_words(F.col("payload"))).alias("word")
    )
    return WindowCounts(words, ["word"], output, checkpoint, seconds)


class BatchPreview:
    """Stores the first few records of each batch and prints them on arrival if ``show`` is set."""

    _ORDER = ["partition_no", "offset_no"]

    def __init__(
        self,
        records: DataFrame,
        output: Folder,
        checkpoint: Folder,
        seconds: int = BATCH_SECONDS,
        size: int = PREVIEW_ROWS,
        show: bool = False,
    ):
        self._size = size
        self._show = show
        batch_end = tumbling_window_end(F.col("arrived_at"), seconds).alias("batch_end")
        df = records.select(batch_end, *self._ORDER, "payload")
        self._leaders = AppendLog(output, df.schema)
        self.stage = Stage(df, self._keep_leaders, checkpoint)

    def _leading(self, df: DataFrame) -> DataFrame:
        # Keep one extra row to detect whether the batch exceeds the preview size.
        return top_n_per_key(df, ["batch_end"], self._ORDER, self._size + 1)

    def _keep_leaders(self, batch: MicroBatch) -> None:
        self._leaders.append(self._leading(batch.rows), batch.label)
        if self._show:
            preview = self.read([batch.label]).orderBy(F.desc("batch_end"), "place")
            preview.show(self._size, truncate=120)

    def read(self, labels: list[str] | None = None) -> DataFrame:
        """Return each batch's first records with their rank (``place``) and a ``has_more`` flag."""
        has_more = F.max("place").over(Window.partitionBy("batch_end")) > self._size
        ranked = self._leading(self._leaders.read(labels)).withColumn(
            "has_more", has_more
        )
        preview = ranked.filter(F.col("place") <= self._size)
        return preview.select("batch_end", "place", *self._ORDER, "payload", "has_more")


class InactivityMonitor:
    """Detects senders that have been inactive for more than ``seconds``."""

    def __init__(
        self,
        records: DataFrame,
        output: Folder,
        checkpoint: Folder,
        seconds: int = INACTIVITY_TIMEOUT_SECONDS,
    ):
        self._seconds = seconds
        arrivals = records.select("record_key", "arrived_at").dropna()
        self._activity = Sessions(arrivals, ["record_key"], output, checkpoint, seconds)
        self.stage = self._activity.stage

    def reported(self) -> DataFrame:
        """Return the timeouts the running job has emitted without waiting for senders to resume."""
        return self._activity.ended().select(
            "record_key", F.col("last_at").alias("last_seen_at")
        )

    def read(self) -> DataFrame:
        """Return all inactivity periods up to the latest record; ``back_at`` is null if ongoing."""
        sessions = self._activity.read()
        cutoff = sessions.agg(shift_seconds(F.max("last_at"), -self._seconds)).scalar()
        resumed_at = F.lead("first_at").over(
            Window.partitionBy("record_key").orderBy("first_at")
        )
        gaps = sessions.select(
            "record_key",
            F.col("last_at").alias("last_seen_at"),
            resumed_at.alias("back_at"),
        )
        return gaps.filter(
            F.col("back_at").isNotNull() | (F.col("last_seen_at") < cutoff)
        )


def topic_list_subscription(
    spark: SparkSession,
    tables: str,
    topics: str = "test,edge",
    joined_at: datetime = datetime(2024, 12, 31, 23, tzinfo=UTC),
) -> DataFrame:
    """Return the records a new consumer of ``topics`` receives if it joins at ``joined_at``."""
    scratch_dir = create_scratch_folder(spark, "subscription")
    records = stream_table(spark, tables, "topic_records")
    backlog = read_table(spark, tables, "topic_records")
    sink = AppendLog(scratch_dir / "received", records.schema)
    handler = make_sink_handler(sink.append)
    catch_up(
        consumer_stage(
            records, backlog, topics, joined_at, handler, scratch_dir / "checkpoint"
        )
    )
    return sink.read().select(*RECORD_IDENTITY, "record_key", "payload")


def word_counts_per_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Count the words on the words topic in each 10-second batch."""
    scratch_dir = create_scratch_folder(spark, "word-counts")
    records = subscribe(stream_table(spark, tables, "topic_records"), WORDS_TOPIC)
    counts = count_words(records, scratch_dir / "counts", scratch_dir / "checkpoint")
    catch_up(counts.stage)
    return counts.read().withColumnRenamed("window_end", "batch_end")


def batch_preview(spark: SparkSession, tables: str) -> DataFrame:
    """Return the first ten messages of each batch on the warning topic."""
    scratch_dir = create_scratch_folder(spark, "preview")
    records = subscribe(stream_table(spark, tables, "topic_records"), WARNING_TOPIC)
    preview = BatchPreview(records, scratch_dir / "leaders", scratch_dir / "checkpoint")
    catch_up(preview.stage)
    return preview.read()


def silent_senders(spark: SparkSession, tables: str) -> DataFrame:
    """Return the periods when senders on the warning topic were inactive for over 30 minutes."""
    scratch_dir = create_scratch_folder(spark, "silences")
    records = subscribe(stream_table(spark, tables, "topic_records"), WARNING_TOPIC)
    monitor = InactivityMonitor(
        records, scratch_dir / "silent", scratch_dir / "checkpoint"
    )
    catch_up(monitor.stage)
    return monitor.read()
