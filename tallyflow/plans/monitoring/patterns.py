"""Co-occurrence analysis of the devices and monitors in warning messages."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.json_values import parse_object_array
from tallyflow.operators.components import connected_components
from tallyflow.operators.itemsets import find_frequent_itemsets
from tallyflow.plans.monitoring.records import read_warning_records
from tallyflow.scratch import materialize
from tallyflow.sources.topics import RECORD_IDENTITY


def find_incident_groups(records: DataFrame) -> DataFrame:
    """Group devices into connected components, linking those that share a message.

    Linking a message's devices to just one of them yields the same components as linking all pairs.
    """
    parsed = parse_object_array(F.col("payload"), "tid string, did string")
    devices = F.filter(
        parsed, lambda device: device["tid"].isNotNull() & device["did"].isNotNull()
    )
    edges = (
        records.select(devices.alias("devices"))
        .withColumn("a", F.array_min("devices"))
        .select("a", F.explode_outer("devices").alias("b"))
        .filter(F.col("b").isNotNull())
    )
    return connected_components(edges).select(
        "node.*",
        F.col("group.tid").alias("group_tid"),
        F.col("group.did").alias("group_did"),
        "group_size",
    )


def find_frequent_monitor_sets(
    records: DataFrame, one_in: int = 1000, min_records: int = 5, max_size: int = 4
) -> DataFrame:
    """Find monitor sets with support of at least ``1 / one_in`` and ``min_records`` occurrences.

    Duplicate records count once, and records without a monitor are excluded.
    """
    monitor_ids = F.array_compact(
        parse_object_array(F.col("payload"), "mid string")["mid"]
    )
    items = F.sort_array(F.array_distinct(monitor_ids)).alias("items")
    distinct_records = records.select(*RECORD_IDENTITY, items).distinct()
    basket_counts = materialize(
        distinct_records.groupBy("items").agg(F.count("*").alias("n"))
    )
    baskets = basket_counts.filter(F.size("items") > 0)
    n_baskets = baskets.agg(F.zeroifnull(F.sum("n"))).first()[0]

    itemsets = find_frequent_itemsets(
        baskets, max(min_records, math.ceil(n_baskets / one_in)), max_size
    )
    return itemsets.select(
        *(F.get("items", index).alias(f"mid_{index + 1}") for index in range(max_size)),
        F.size("items").alias("set_size"),
        F.col("n").alias("n_records"),
        (F.col("n") / n_baskets).alias("support"),
    )


def device_incident_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Group devices that co-occur in warning messages to identify site-wide failures."""
    return find_incident_groups(read_warning_records(spark, tables))


def frequent_monitor_sets(spark: SparkSession, tables: str) -> DataFrame:
    """List monitors that frequently co-occur in a message and may share a root cause."""
    return find_frequent_monitor_sets(read_warning_records(spark, tables))
