"""Topic sinks backed by a file-based record log or a Kafka cluster.

Input records have a ``topic`` and a ``payload``, plus ``source`` and ``source_position`` to
identify their origin. ``record_key``, ``partition_no``, ``sent_at`` and ``arrived_at`` are
optional.
"""

from collections.abc import Mapping, Sequence
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.folders import Folder
from tallyflow.operators.frames import conform_to_schema, union_by_name
from tallyflow.operators.ordering import PrecedingSum, with_ordered_scans
from tallyflow.scratch import spooled
from tallyflow.sinks.append_log import AppendLog
from tallyflow.sinks.tables import KeyedTable, add_up
from tallyflow.sinks.versions import VersionStore
from tallyflow.sources.tables import SCHEMAS
from tallyflow.sources.topics import TOPIC_PARTITION

_SOURCE_COLUMNS = ("source", "source_position")
_SCHEMA = f"{SCHEMAS['topic_records']}, source string, source_position bigint"


class TopicPublisher(Protocol):
    def publish(
        self, records: DataFrame, label: str, order: Sequence[str] = _SOURCE_COLUMNS
    ) -> None:
        """Publish each record to the topic in its ``topic`` column."""


class TopicLog:
    """A single-writer log that stores multiple topics in one table.

    Files are sorted by topic, partition and offset, so consumers can skip other topics' data.
    """

    def __init__(self, folder: Folder, partitions: int = 8):
        self._partitions = partitions
        self._log = AppendLog(folder / "records", _SCHEMA)
        self._attempts = VersionStore(folder / "attempts")
        self._lengths = KeyedTable(
            folder / "lengths",
            "topic string, partition_no bigint, n_records bigint",
            add_up(TOPIC_PARTITION),
        )

    def publish(
        self, records: DataFrame, label: str, order: Sequence[str] = _SOURCE_COLUMNS
    ) -> None:
        """Append ``records`` in ``order``, with contiguous zero-based offsets per partition.

        A record uses its ``partition_no`` if set. Otherwise it is hash-partitioned by its key, or
        by its source columns if the key is null.
        """
        last_attempt = self._attempts.newest()
        if last_attempt and self._log.holds(last_attempt.label):
            # The last write may have committed its records but failed before updating the counts.
            self._add_to_lengths(last_attempt.label)
        if not self._log.holds(label):
            self._attempts.discard_before(self._attempts.add(label).number)
            self._append(self._place(conform_to_schema(records, _SCHEMA)), label, order)
            self._add_to_lengths(label)

    def _add_to_lengths(self, label: str) -> None:
        by_partition = self._log.read([label]).groupBy(*TOPIC_PARTITION)
        self._lengths.write(by_partition.agg(F.count("*").alias("n_records")), label)

    def _place(self, records: DataFrame) -> DataFrame:
        partition_no = F.col("partition_no")
        key = F.col("record_key")
        record_hash = F.when(key.isNull(), F.xxhash64(*_SOURCE_COLUMNS)).otherwise(
            F.xxhash64(key)
        )
        target_partition = (
            F.when(partition_no.isNull(), F.pmod(record_hash, F.lit(self._partitions)))
            .when(partition_no.between(0, self._partitions - 1), partition_no)
            .otherwise(
                F.raise_error(F.format_string("there is no partition %d", partition_no))
            )
        )
        arrived_at = F.coalesce("arrived_at", F.current_timestamp())
        return records.withColumns(
            {"partition_no": target_partition, "arrived_at": arrived_at}
        )

    def _append(self, records: DataFrame, label: str, order: Sequence[str]) -> None:
        # Seed each partition's running sum with a row holding its end offset, avoiding a join.
        new_records = records.withColumns(
            {"is_new": F.lit(True), "n_records": F.lit(1)}
        )
        end_offsets = self._lengths.read().withColumn("is_new", F.lit(False))
        with spooled(union_by_name(new_records.drop("offset_no"), end_offsets)) as df:
            records_with_offsets = with_ordered_scans(
                df,
                TOPIC_PARTITION,
                ["is_new", *order],
                {"offset_no": PrecedingSum("n_records")},
            )
            self._log.append(records_with_offsets.filter("is_new"), label)

    def read(self) -> DataFrame:
        return self._log.read()

    def stream(self) -> DataFrame:
        return self._log.stream()


def to_kafka_columns(records: DataFrame) -> DataFrame:
    """Convert ``records`` to the schema expected by Spark's Kafka sink."""
    return conform_to_schema(records, _SCHEMA).select(
        "topic",
        F.col("partition_no").cast("int").alias("partition"),
        F.col("record_key").cast("binary").alias("key"),
        F.col("payload").cast("binary").alias("value"),
    )


class KafkaTopics:
    """Publishes to a Kafka cluster. Requires the ``spark-sql-kafka-0-10`` package.

    A task fails unless all in-sync replicas acknowledge every record. Delivery is at-least-once,
    and ``order`` is only guaranteed within a task.
    """

    def __init__(self, servers: str, options: Mapping[str, str] | None = None):
        self._options = {
            "kafka.bootstrap.servers": servers,
            "kafka.acks": "all",
            **(options or {}),
        }

    def publish(
        self, records: DataFrame, label: str, order: Sequence[str] = _SOURCE_COLUMNS
    ) -> None:
        kafka_df = to_kafka_columns(records.sortWithinPartitions(*order))
        kafka_df.write.format("kafka").options(**self._options).save()
