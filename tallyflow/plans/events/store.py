"""Queue consumer that writes event messages to the event table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.folders import Folder
from tallyflow.operators.frames import conform_to_schema
from tallyflow.plans.events.messages import EVENT_COLUMNS, EVENT_QUEUE, decode_events
from tallyflow.scratch import create_scratch_folder, spooled
from tallyflow.sinks.database import EntityDatabaseTable
from tallyflow.sinks.entities import EntityStore, EntityTable
from tallyflow.sinks.quarantine import Quarantine
from tallyflow.sources.database import Database
from tallyflow.sources.tables import SCHEMAS, read_table, stream_table
from tallyflow.streaming.stages import MicroBatch, Stage, catch_up

_LINEAGE_COLUMNS = ["sender", "message_id"]
_LINEAGE_SCHEMA = "sender string, message_id bigint"


def open_event_table(folder: Folder, append_only: bool = False) -> EntityTable:
    """Open an event table that tracks each inserted row's source ``sender`` and ``message_id``."""
    schema = f"{SCHEMAS['stored_events']}, {_LINEAGE_SCHEMA}"
    return EntityTable(folder, schema, _LINEAGE_COLUMNS, append_only)


def open_database_event_table(database: Database) -> EntityDatabaseTable:
    """Open the ``event`` table in a database."""
    return EntityDatabaseTable(database, "event", SCHEMAS["stored_events"])


def store_stage(
    messages: DataFrame,
    event_store: EntityStore,
    quarantine: Quarantine,
    checkpoint: Folder,
) -> Stage:
    """Save streamed event messages in ``message_id`` order, without deduplicating redeliveries."""

    def save_batch(batch: MicroBatch) -> None:
        decoded = decode_events(
            conform_to_schema(batch.rows, f"{_LINEAGE_SCHEMA}, body string")
        )
        with spooled(
            decoded.withColumn("delivery_no", F.monotonically_increasing_id())
        ) as rows:
            valid_rows = quarantine.screen(rows, _LINEAGE_COLUMNS, batch.label)
            event_store.save(valid_rows, ["message_id", "delivery_no"], batch.label)

    return Stage(messages, save_batch, checkpoint)


def read_events_with_lineage(event_table: EntityTable) -> DataFrame:
    """Read events with a ``source_id``: the message id for inserted rows, otherwise the row id."""
    source_id = F.when(F.col("origin") == "added", F.col("message_id")).otherwise(
        F.col("id")
    )
    return event_table.read().select(
        "origin", source_id.alias("source_id"), *EVENT_COLUMNS
    )


def event_queue_store(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert queued events into a copy of the stored events and return the resulting table."""
    work_dir = create_scratch_folder(spark, "event-store")
    event_table = open_event_table(work_dir / "event")
    event_table.seed(read_table(spark, tables, "stored_events"))
    queue = stream_table(spark, tables, "queue_messages").filter(
        F.col("queue_name") == EVENT_QUEUE
    )
    catch_up(
        store_stage(
            queue,
            event_table,
            Quarantine(work_dir / "quarantine"),
            work_dir / "checkpoint",
        )
    )
    return read_events_with_lineage(event_table)
