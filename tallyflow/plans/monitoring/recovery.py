"""Reprocess quarantined messages and republish the intact warnings they contain."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.folders import Folder
from tallyflow.functions.json_values import parse_object_array, parse_lenient_json
from tallyflow.operators.frames import union_by_name
from tallyflow.operators.merges import anti_join
from tallyflow.operators.rescue import recover_json_objects
from tallyflow.plans.monitoring.records import (
    KEY_SCHEMA,
    WARNING_TOPIC,
    read_warning_records,
    triage,
)
from tallyflow.scratch import create_scratch_folder, spooled
from tallyflow.sinks.append_log import AppendLog
from tallyflow.sinks.quarantine import QUARANTINE_SCHEMA, Quarantine
from tallyflow.sinks.topics import TopicLog, TopicPublisher
from tallyflow.sources.topics import RECORD_IDENTITY, subscribe
from tallyflow.streaming.stages import MicroBatch, Stage, catch_up

_RECORD_ID_SCHEMA = "topic string, partition_no bigint, offset_no bigint"
_LINEAGE_SCHEMA = f"{_RECORD_ID_SCHEMA}, damage string, positions array<int>"
_RECOVERED_SCHEMA = f"origin string, {_LINEAGE_SCHEMA}, rescued string"


class WarningRecovery:
    """Streams quarantined records and publishes one valid message per recoverable record.

    The message key identifies the source record. In a topic log, ``source`` also holds the
    corruption type and the warnings' original positions. Payloads with no intact warning are
    written unchanged to ``output/unrecoverable``. Each record is processed once, even if it was
    quarantined repeatedly or the checkpoint is lost. Records outside ``source_topics`` are ignored.
    """

    def __init__(
        self,
        quarantine: Quarantine,
        topics: TopicPublisher,
        output: Folder,
        checkpoint: Folder,
        source_topics: str = WARNING_TOPIC,
        target_topic: str = WARNING_TOPIC,
    ):
        self._topics = topics
        self._target_topic = target_topic
        self._rescued = AppendLog(output / "rescued", _RECOVERED_SCHEMA)
        self._unrecoverable = AppendLog(output / "unrecoverable", QUARANTINE_SCHEMA)
        record_id = parse_lenient_json(F.col("origin"), _RECORD_ID_SCHEMA)
        records = quarantine.stream().select("*", F.inline(F.array(record_id)))
        self.stage = Stage(subscribe(records, source_topics), self._recover, checkpoint)

    def _recover(self, batch: MicroBatch) -> None:
        processed = union_by_name(self._rescued.read(), self._unrecoverable.read())
        pending = anti_join(
            batch.rows.dropDuplicates(["origin"]), processed, ["origin"]
        )
        with spooled(recover_json_objects(pending, "flawed_text")) as results:
            self._unrecoverable.append(results.filter("damage IS NULL"), batch.label)
            self._rescued.append(results.filter("damage IS NOT NULL"), batch.label)
        messages = self._rescued.read([batch.label]).select(
            F.lit(self._target_topic).alias("topic"),
            F.col("origin").alias("record_key"),
            F.col("rescued").alias("payload"),
            F.to_json(F.struct(*RECORD_IDENTITY, "damage", "positions")).alias(
                "source"
            ),
            F.col("offset_no").alias("source_position"),
        )
        self._topics.publish(messages, batch.label, ["source_position", "record_key"])

    def unrecoverable(self) -> DataFrame:
        """Return the quarantined rows from which no warning could be recovered."""
        return self._unrecoverable.read()


def trace_recovered_warnings(published: DataFrame) -> DataFrame:
    """Return each recovered warning with its source record, ``position`` and ``flaw``."""
    parsed = published.select(
        parse_lenient_json(F.col("source"), _LINEAGE_SCHEMA).alias("trace"),
        parse_object_array(F.col("payload"), KEY_SCHEMA).alias("warning"),
    )
    return (
        parsed.select("trace.*", "warning")
        .withColumnsRenamed({"damage": "flaw", "positions": "position"})
        .select(
            "partition_no",
            "offset_no",
            "flaw",
            F.inline(F.arrays_zip("position", "warning")),
        )
        .select("partition_no", "offset_no", "position", "flaw", "warning.*")
    )


def quarantine_recovery(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine the topic's malformed messages and return the warnings recovered from them."""
    work_dir = create_scratch_folder(spark, "recovery")
    quarantine = Quarantine(work_dir / "quarantine")
    topics = TopicLog(work_dir / "topics")
    triage(read_warning_records(spark, tables), quarantine, "triage")
    catch_up(
        WarningRecovery(quarantine, topics, work_dir, work_dir / "checkpoint").stage
    )
    return trace_recovered_warnings(topics.read())
