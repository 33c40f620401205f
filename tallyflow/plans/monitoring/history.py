"""Main pipeline: aggregate warnings into running totals, publish them and store them as events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.folders import Folder
from tallyflow.functions.times import format_timestamp, tumbling_window_end
from tallyflow.operators.messages import explode_messages_with_errors
from tallyflow.plans.events.messages import (
    EVENT_COLUMNS,
    EVENT_QUEUE,
    KEY_COLUMNS,
    build_event_messages,
)
from tallyflow.plans.events.store import open_event_table, store_stage
from tallyflow.plans.monitoring.records import BATCH_SECONDS, KEY_SCHEMA, WARNING_TOPIC
from tallyflow.scratch import cached, create_scratch_folder
from tallyflow.sinks.entities import EntityStore
from tallyflow.sinks.quarantine import OnError, Quarantine
from tallyflow.sinks.queues import QueuePublisher, Queues
from tallyflow.sources.tables import stream_table
from tallyflow.sources.topics import RECORD_IDENTITY, subscribe
from tallyflow.streaming.relay import Acknowledgements, Relay
from tallyflow.streaming.spans import EmitCallback, WindowBuffer
from tallyflow.streaming.stages import MicroBatch, Stage, catch_up
from tallyflow.streaming.totals import totals_per_span, with_running_sums

COUNT_JOB_SENDER = "counter"
_WINDOW_COUNTS_SCHEMA = f"{KEY_SCHEMA}, batch_end timestamp, n bigint"


def _count_per_window(records: DataFrame, window_seconds: int) -> DataFrame:
    """Count warnings per key and tumbling window, with one error row per malformed record."""
    rows = explode_messages_with_errors(
        records, "payload", KEY_SCHEMA, [*RECORD_IDENTITY, "arrived_at"]
    )
    error_details = F.struct(*RECORD_IDENTITY, "flaw", "flawed_text")
    counts = rows.groupBy(
        *KEY_COLUMNS,
        tumbling_window_end(F.col("arrived_at"), window_seconds).alias("batch_end"),
        F.when(F.col("position").isNull(), error_details).alias("evidence"),
    ).agg(F.count("*").alias("n"))
    return counts.select("*", "evidence.*").drop("evidence")


def window_totals_stage(
    records: DataFrame,
    emit: EmitCallback,
    quarantine: Quarantine,
    checkpoint: Folder,
    window_seconds: int,
) -> Stage:
    """Maintain cumulative warning counts and emit one row per key and window with warnings.

    Each row has the key, ``batch_end``, the window's count ``n`` and the running total ``times``.
    Records are read and parsed once, and only their per-window counts reach the streaming state.
    Late warnings for an already emitted window produce an additional row with the current total.
    """
    relay = Relay(checkpoint, _WINDOW_COUNTS_SCHEMA)
    window_buffer = WindowBuffer(
        checkpoint / "open-span", _WINDOW_COUNTS_SCHEMA, window_seconds, relay.send
    )

    def count_batch(batch: MicroBatch) -> None:
        with cached(_count_per_window(batch.rows, window_seconds)) as counts:
            window_buffer.admit(
                quarantine.screen(counts, RECORD_IDENTITY, batch.label, "n"),
                batch.label,
            )

    def emit_totals(batch: MicroBatch) -> None:
        emit(totals_per_span(batch.rows, KEY_COLUMNS, "times"), batch.label)

    totals_stage = relay.follower(
        with_running_sums(relay.stream(), KEY_COLUMNS, "times"), emit_totals, "update"
    )
    return window_buffer.serving(
        Stage(records, count_batch, checkpoint, follower=totals_stage)
    )


def count_stage(
    records: DataFrame,
    queues: QueuePublisher,
    quarantine: Quarantine,
    checkpoint: Folder,
    window_seconds: int = BATCH_SECONDS,
) -> Stage:
    """Publish each window's updated totals to the event queue, timestamped with the window end."""

    def publish_totals(totals: DataFrame, label: str) -> None:
        timestamp = format_timestamp(F.col("batch_end"))
        events = totals.withColumn("create_at", timestamp).withColumn(
            "update_at", F.col("create_at")
        )
        queues.publish(
            build_event_messages(events, COUNT_JOB_SENDER, F.unix_seconds("batch_end")),
            label,
        )

    return window_totals_stage(
        records, publish_totals, quarantine, checkpoint, window_seconds
    )


class WarningCountJob:
    """Counts warnings from the subscribed topics and stores the history of their running totals.

    The count and store stages are decoupled by the event queue, so each can stop and resume
    independently. The history is written under ``output`` unless ``events`` is provided.

    With ``acknowledge``, messages are removed from the queue once stored, as on a message broker.
    This keeps the cost per batch constant over time, but no other consumer can read the queue.
    """

    def __init__(
        self,
        records: DataFrame,
        output: Folder,
        checkpoint: Folder,
        topics: str = WARNING_TOPIC,
        interval_seconds: int = BATCH_SECONDS,
        on_error: OnError = OnError.QUARANTINE,
        events: EntityStore | None = None,
        acknowledge: bool = False,
    ):
        acknowledgements = Acknowledgements()
        self.queues = Queues(
            output / "queues", acknowledgements.expect if acknowledge else None
        )
        self.events = events or open_event_table(output / "event")
        self.quarantine = Quarantine(output / "quarantine", on_error)
        topic_records = subscribe(records, topics)
        messages = self.queues.stream(EVENT_QUEUE)
        store = store_stage(
            messages, self.events, self.quarantine, checkpoint / "store"
        )
        self.stages = [
            count_stage(
                topic_records,
                self.queues,
                self.quarantine,
                checkpoint / "count",
                interval_seconds,
            ),
            acknowledgements.given_by(store),
        ]


def warning_count_history(spark: SparkSession, tables: str) -> DataFrame:
    """Run the count job over the topic records and return the resulting event table."""
    work_dir = create_scratch_folder(spark, "warning-history")
    records = stream_table(spark, tables, "topic_records")
    job = WarningCountJob(records, work_dir, work_dir / "checkpoint")
    catch_up(*job.stages, drain=True)
    return job.events.read().select(*EVENT_COLUMNS)
