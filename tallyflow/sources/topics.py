"""Subscriptions to the topics of a record log or of a Kafka cluster."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.times import time_of_reading
from tallyflow.operators.joins import lookup_join

TOPIC_PARTITION = ["topic", "partition_no"]
RECORD_IDENTITY = [*TOPIC_PARTITION, "offset_no"]


def subscribe(records: DataFrame, topics: str) -> DataFrame:
    """Filter records to a comma-separated list of topics. Names must match exactly."""
    return records.filter(F.col("topic").isin(topics.split(",")))


def get_latest_offsets(records: DataFrame, cutoff: datetime) -> DataFrame:
    """Return each partition's ``last_offset`` among records that arrived before ``cutoff``."""
    before_cutoff_df = records.filter(F.col("arrived_at") < F.lit(cutoff))
    return before_cutoff_df.groupBy(*TOPIC_PARTITION).agg(
        F.max("offset_no").alias("last_offset")
    )


def filter_after_offsets(records: DataFrame, offsets: DataFrame) -> DataFrame:
    """Keep the records after their partition's ``last_offset``, or all if it has none."""
    is_new = F.col("last_offset").isNull() | (F.col("offset_no") > F.col("last_offset"))
    return (
        lookup_join(records, offsets, TOPIC_PARTITION)
        .filter(is_new)
        .drop("last_offset")
    )


def from_kafka_columns(records: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to the record log schema.

    Kafka's timestamp is set by the producer by default, so arrival time uses processing time.
    """
    return records.select(
        "topic",
        F.col("partition").cast("long").alias("partition_no"),
        F.col("offset").alias("offset_no"),
        F.col("key").cast("string").alias("record_key"),
        F.col("value").cast("string").alias("payload"),
        F.col("timestamp").alias("sent_at"),
        time_of_reading(),
    )


def stream_kafka(
    spark: SparkSession,
    servers: str,
    topics: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Subscribe to Kafka topics, starting at the latest offsets unless overridden in ``options``.

    Requires the ``spark-sql-kafka-0-10`` package.
    """
    kafka_options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topics,
        **(options or {}),
    }
    return from_kafka_columns(
        spark.readStream.format("kafka").options(**kafka_options).load()
    )
