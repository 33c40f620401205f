"""Jobs that append messages to plain text datasets and stream lines from new files."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.folders import Folder
from tallyflow.plans.events.messages import EVENT_QUEUE
from tallyflow.scratch import create_scratch_folder
from tallyflow.sinks.tables import KeyedTable, add_up
from tallyflow.sinks.text import TextLog
from tallyflow.sources.files import stream_folder_lines
from tallyflow.sources.tables import read_table
from tallyflow.streaming.stages import MicroBatch, Stage

MARKER_LINE = "1"


def append_message_bodies(
    messages: DataFrame, dataset_dir: Folder, run_id: str
) -> None:
    """Append each message's body to a text dataset. Idempotent for a given ``run_id``."""
    TextLog(dataset_dir).append(messages.select(F.col("body").alias("line")), run_id)


class LineCounter:
    """Streams text files from a folder and counts the occurrences of each ``line`` in ``copies``.

    Lines equal to ``marker`` contain no message and are dropped.
    """

    def __init__(
        self,
        input_dir: Folder,
        output: Folder,
        checkpoint: Folder,
        marker: str = MARKER_LINE,
    ):
        self._table = KeyedTable(output, "line string, copies bigint", add_up(["line"]))
        lines = stream_folder_lines(input_dir).select(F.col("line_text").alias("line"))
        self.stage = Stage(
            lines.filter(F.col("line") != marker), self._count, checkpoint
        )

    def _count(self, batch: MicroBatch) -> None:
        self._table.write(
            batch.rows.groupBy("line").agg(F.count("*").alias("copies")), batch.label
        )

    def read(self) -> DataFrame:
        return self._table.read()


def event_text_log_append(
    spark: SparkSession,
    tables: str,
    cutoff: datetime = datetime(2025, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Log the event queue in two runs, split at ``cutoff``, and return the logged lines."""
    dataset_dir = create_scratch_folder(spark, "event-log") / "logs" / "event"
    messages = read_table(spark, tables, "queue_messages").filter(
        F.col("queue_name") == EVENT_QUEUE
    )
    is_before_cutoff = F.col("arrived_at") < F.lit(cutoff)
    append_message_bodies(
        messages.filter(is_before_cutoff), dataset_dir, "before-midnight"
    )
    append_message_bodies(
        messages.filter(~is_before_cutoff), dataset_dir, "after-midnight"
    )
    return TextLog(dataset_dir).read()
