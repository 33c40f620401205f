"""Name counts as running totals and over one-minute sliding windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.folders import Folder
from tallyflow.functions.times import shift_seconds
from tallyflow.operators.joins import null_safe_join
from tallyflow.operators.ordering import top_n_per_key
from tallyflow.operators.sketches import build_hll_sketch
from tallyflow.plans.persons.lines import (
    NAME,
    NAME_COUNT_QUEUE,
    build_name_count_messages,
    parse_names,
)
from tallyflow.plans.persons.registry import decode_name_counts
from tallyflow.scratch import create_scratch_folder
from tallyflow.sinks.queues import QueuePublisher, Queues
from tallyflow.sources.tables import stream_table
from tallyflow.streaming.stages import MicroBatch, Stage, catch_up
from tallyflow.streaming.totals import running_totals
from tallyflow.streaming.windows import MergeableAggregate, WindowCounts

WINDOW_SECONDS = 60
SLIDE_SECONDS = 20


def all_totals_stage(
    lines: DataFrame, publisher: QueuePublisher, checkpoint: Folder
) -> Stage:
    """Build a stage that publishes all name totals, changed or not, after each micro-batch.

    All messages in a snapshot use the micro-batch number as their ``message_id``.
    """

    def publish_snapshot(batch: MicroBatch) -> None:
        publisher.publish(
            build_name_count_messages(batch.rows, F.lit(batch.number)), batch.label
        )

    return Stage(
        running_totals(parse_names(lines), NAME, "total"),
        publish_snapshot,
        checkpoint,
        "complete",
    )


def read_latest_snapshot(queues: Queues) -> DataFrame:
    """Read the latest snapshot of totals from the queue, with each raw body as ``message``."""
    messages = queues.read(NAME_COUNT_QUEUE)
    latest_messages = messages.filter(
        F.col("message_id") == messages.agg(F.max("message_id")).scalar()
    )
    return decode_name_counts(latest_messages).select(
        "name", "total", F.col("body").alias("message")
    )


def sliding_counts(
    lines: DataFrame,
    output: Folder,
    checkpoint: Folder,
    seconds: int = WINDOW_SECONDS,
    slide_seconds: int = SLIDE_SECONDS,
) -> WindowCounts:
    """Count each name over windows of length ``seconds`` that slide by ``slide_seconds``."""
    return WindowCounts(
        parse_names(lines), NAME, output, checkpoint, seconds, slide_seconds
    )


def sliding_distinct(
    lines: DataFrame, output: Folder, checkpoint: Folder
) -> WindowCounts:
    """Count persons and estimate distinct names (``n_names``) per one-minute sliding window."""
    approx_distinct_names = MergeableAggregate(
        "n_names",
        part=build_hll_sketch("name"),
        merge=lambda sketch_col: F.hll_sketch_estimate(F.hll_union_agg(sketch_col)),
    )
    return WindowCounts(
        parse_names(lines),
        [],
        output,
        checkpoint,
        WINDOW_SECONDS,
        SLIDE_SECONDS,
        [approx_distinct_names],
    )


def rank_trending_names(counts: DataFrame, places: int) -> DataFrame:
    """Return the top ``places`` names per window, with their count a minute earlier as ``n_before``."""
    top_names = top_n_per_key(
        counts, ["window_end"], [F.desc("n"), F.asc_nulls_last("name")], places
    )
    previous_counts = counts.select(
        shift_seconds(F.col("window_end"), WINDOW_SECONDS).alias("window_end"),
        "name",
        F.col("n").alias("n_before"),
    )
    joined = null_safe_join(
        top_names, previous_counts, ["window_end", "name"], "left"
    ).fillna({"n_before": 0})
    return joined.select("window_end", "place", "name", "n", "n_before")


def name_totals_all_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Publish all name totals after each micro-batch and return the final snapshot."""
    scratch_dir = create_scratch_folder(spark, "name-totals")
    queues = Queues(scratch_dir / "queues")
    lines = stream_table(spark, tables, "person_lines")
    catch_up(all_totals_stage(lines, queues, scratch_dir / "checkpoint"))
    return read_latest_snapshot(queues)


def name_sliding_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count each name in ``person_lines`` per one-minute sliding window."""
    scratch_dir = create_scratch_folder(spark, "sliding-names")
    lines = stream_table(spark, tables, "person_lines")
    counts = sliding_counts(lines, scratch_dir / "counts", scratch_dir / "checkpoint")
    catch_up(counts.stage)
    return counts.read()


def trending_names(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top ten names per one-minute sliding window, with their counts a minute earlier."""
    return rank_trending_names(name_sliding_counts(spark, tables), places=10)


def sliding_distinct_names_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the number of distinct names in ``person_lines`` per one-minute sliding window."""
    scratch_dir = create_scratch_folder(spark, "sliding-distinct")
    lines = stream_table(spark, tables, "person_lines")
    counts = sliding_distinct(lines, scratch_dir / "counts", scratch_dir / "checkpoint")
    catch_up(counts.stage)
    return counts.read().withColumnRenamed("n", "n_persons")
