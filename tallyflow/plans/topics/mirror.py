"""Mirror a record log to other topics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.plans.topics.consumers import WORDS_TOPIC
from tallyflow.scratch import create_scratch_folder
from tallyflow.sinks.topics import TopicLog
from tallyflow.sources.tables import read_table

MIRROR_PREFIX = "mirror-"
MIRROR_PARTITIONS = 8


def mirror_records(
    records: DataFrame,
    prefix: str,
    num_partitions: int,
    pinned_topics: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate records and route each to a topic named ``prefix`` plus its source topic.

    Records in ``pinned_topics`` keep their source partition, modulo ``num_partitions``. Other
    records are partitioned by key, if they have one.
    """
    pinned_partition = F.pmod("partition_no", F.lit(num_partitions))
    return records.distinct().select(
        F.concat(F.lit(prefix), "topic").alias("topic"),
        F.when(F.col("topic").isin(*pinned_topics), pinned_partition).alias(
            "partition_no"
        ),
        "record_key",
        "payload",
        "sent_at",
        "arrived_at",
        F.col("partition_no").cast("string").alias("source"),
        F.col("offset_no").alias("source_position"),
    )


def keyed_topic_publish(spark: SparkSession, tables: str) -> DataFrame:
    """Mirror the log to eight-partition topics and return the source-to-target offset mapping."""
    log = TopicLog(create_scratch_folder(spark, "mirror"), MIRROR_PARTITIONS)
    records = read_table(spark, tables, "topic_records")
    log.publish(
        mirror_records(records, MIRROR_PREFIX, MIRROR_PARTITIONS, [WORDS_TOPIC]),
        "mirror",
    )
    return log.read().select(
        F.col("topic").alias("target_topic"),
        F.col("source").cast("long").alias("source_partition"),
        F.col("source_position").alias("source_offset"),
        F.col("partition_no").cast("int").alias("target_partition"),
        F.col("offset_no").alias("target_offset"),
        "record_key",
        "payload",
    )
