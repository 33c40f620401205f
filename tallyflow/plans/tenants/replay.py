"""Publish exported events with their full payloads to one topic per tenant."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.folders import Folder
from tallyflow.functions.json_values import (
    get_field_text,
    parse_object_fields,
    write_exactly,
)
from tallyflow.operators.frames import union_by_name
from tallyflow.operators.messages import explode_messages_with_errors
from tallyflow.scratch import cached, create_scratch_folder
from tallyflow.sinks.quarantine import Quarantine
from tallyflow.sinks.topics import TopicLog, TopicPublisher
from tallyflow.sources.files import read_whole_files
from tallyflow.sources.tables import stream_table
from tallyflow.streaming.relay import Relay
from tallyflow.streaming.stages import MicroBatch, Stage, catch_up
from tallyflow.streaming.totals import first_sightings

TOPIC_PREFIX = "topic-loyalty-event-"
# A constant key sends all of a tenant's events to one partition, which preserves their order.
RECORD_KEY = "key"

_FILE_COLUMNS = ["file_path", "modified_at"]
_SOURCE_COLUMNS = ["source", "source_position"]
_FILE_ORDER = ["sent_at", *_SOURCE_COLUMNS]


def _topic(prefix: str, tenant_id: Column) -> Column:
    return F.concat(F.lit(prefix), F.coalesce(tenant_id, F.lit("null"))).alias("topic")


def build_event_records(files: DataFrame, prefix: str) -> DataFrame:
    """Build one record per event, routed to its tenant's topic, and flag malformed files."""
    event = F.col("element")
    return explode_messages_with_errors(files, "file_text", None, _FILE_COLUMNS).select(
        _topic(prefix, get_field_text(event, "tenantId")),
        F.lit(RECORD_KEY).alias("record_key"),
        write_exactly(event).alias("payload"),
        get_field_text(event, "eventId").alias("event_id"),
        F.col("modified_at").alias("sent_at"),
        F.col("file_path").alias("source"),
        F.col("position").alias("source_position"),
        "flaw",
        "flawed_text",
    )


def replay_folder(
    input_dir: Folder,
    topics: TopicPublisher,
    quarantine: Quarantine,
    label: str,
    prefix: str = TOPIC_PREFIX,
) -> None:
    """Publish all events from the files under ``input_dir``, including duplicates."""
    with cached(build_event_records(read_whole_files(input_dir), prefix)) as records:
        topics.publish(
            quarantine.screen(records, ["source"], label), label, _FILE_ORDER
        )


def new_events_stage(
    files: DataFrame,
    topics: TopicPublisher,
    quarantine: Quarantine,
    checkpoint: Folder,
    prefix: str = TOPIC_PREFIX,
) -> Stage:
    """Build a stage that publishes a file stream's events, deduplicated by tenant and ``eventId``.

    Files are parsed once. The state store tracks seen IDs and gives each micro-batch the first
    position of every new ID. Events without an ID cannot be deduplicated and are always published.
    """
    records = build_event_records(files, prefix)
    relay = Relay(checkpoint, records.drop("flaw", "flawed_text").schema)

    def validate_batch(batch: MicroBatch) -> None:
        with cached(batch.rows):
            relay.send(
                quarantine.screen(batch.rows, ["source"], batch.label), batch.label
            )

    def publish_batch(batch: MicroBatch) -> None:
        with cached(batch.rows):
            valid_events = batch.rows.filter("debut IS NULL")
            first_positions = batch.rows.filter("debut IS NOT NULL").select("debut.*")
            new_events = valid_events.join(
                first_positions, _SOURCE_COLUMNS, "left_semi"
            )
            topics.publish(
                union_by_name(new_events, valid_events.filter("event_id IS NULL")),
                batch.label,
                _FILE_ORDER,
            )

    events = relay.stream()
    first_position = F.min(F.struct(*_FILE_ORDER)).alias("debut")
    first_seen = first_sightings(
        events.dropna(subset=["event_id"]), ["topic", "event_id"], first_position
    )
    publish_stage = relay.follower(
        union_by_name(events, first_seen.select("debut")), publish_batch, "update"
    )
    return Stage(records, validate_batch, checkpoint, follower=publish_stage)


def read_published_events(topics: TopicLog) -> DataFrame:
    """Return published records with their source file, position and parsed payload fields."""
    fields = F.col("fields")
    return (
        topics.read()
        .withColumn("fields", parse_object_fields(F.col("payload")))
        .select(
            F.col("source").alias("file_path"),
            F.col("source_position").cast("int").alias("position"),
            "topic",
            "record_key",
            "payload",
            F.try_element_at(fields, F.lit("eventId")).alias("event_id"),
            F.try_element_at(fields, F.lit("eventType")).alias("event_type"),
            F.size(F.array_compact(F.map_values(fields))).alias("n_fields"),
        )
    )


def tenant_replay_new_events(spark: SparkSession, tables: str) -> DataFrame:
    """Replay the export files with deduplication and return the published events."""
    scratch_dir = create_scratch_folder(spark, "tenant-replay")
    topics = TopicLog(scratch_dir / "topics")
    quarantine = Quarantine(scratch_dir / "quarantine")
    files = stream_table(spark, tables, "tenant_files")
    catch_up(new_events_stage(files, topics, quarantine, scratch_dir / "checkpoint"))
    return read_published_events(topics).drop("record_key", "payload", "n_fields")
