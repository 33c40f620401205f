"""Message delivery, with reports on dead letters and binding usage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.folders import Folder
from tallyflow.operators.frames import union_by_name
from tallyflow.operators.joins import lookup_join
from tallyflow.operators.merges import sum_per_key
from tallyflow.operators.routing import BINDING_COLUMNS, ROUTE_COLUMNS, Router
from tallyflow.scratch import materialize, create_scratch_folder
from tallyflow.sinks.append_log import AppendLog
from tallyflow.sinks.queues import QueuePublisher, Queues
from tallyflow.sources.tables import SCHEMAS, read_table, stream_table
from tallyflow.streaming.stages import MicroBatch, Stage, catch_up

_DEAD_LETTER_SCHEMA = f"{SCHEMAS['exchange_messages']}, reason string"


def delivery_stage(
    messages: DataFrame, router: Router, queues: QueuePublisher, checkpoint: Folder
) -> Stage:
    """Publish one copy of each message to every matching queue, dropping unroutable messages."""

    def deliver_batch(batch: MicroBatch) -> None:
        routed_messages = router.deliver(batch.rows).withColumnRenamed(
            "exchange_name", "sender"
        )
        queues.publish(routed_messages, batch.label)

    return Stage(messages, deliver_batch, checkpoint)


def dead_letters(messages: DataFrame, router: Router) -> DataFrame:
    """Return unroutable messages with a ``reason`` of ``no_bindings`` or ``no_match``."""
    unmatched = materialize(
        router.match(messages).filter(F.size("matches") == 0).drop("matches")
    )
    bound_exchanges = router.bindings.select(
        "exchange_name", F.lit("no_match").alias("reason")
    ).distinct()
    return lookup_join(unmatched, bound_exchanges, ["exchange_name"]).fillna(
        {"reason": "no_bindings"}
    )


def count_dead_letters_by_route(messages: DataFrame) -> DataFrame:
    """Count the distinct dead letters per exchange and routing key."""
    return messages.groupBy(*ROUTE_COLUMNS, "reason").agg(
        F.count_distinct("message_id").alias("n_messages"),
        F.min("arrived_at").alias("first_at"),
        F.max("arrived_at").alias("last_at"),
    )


def compute_binding_usage(messages: DataFrame, router: Router) -> DataFrame:
    """Compute the distinct message count and total bytes for each binding.

    ``n_alone`` counts messages that reach the queue only through this binding. Messages are
    pre-aggregated by routing key, so each key is matched only once.
    """
    sizes = messages.select(
        "message_id", *ROUTE_COLUMNS, F.octet_length("body").alias("size")
    ).distinct()
    route_totals = sizes.groupBy(*ROUTE_COLUMNS).agg(
        F.count("*").alias("n_matched"), F.sum("size").alias("n_bytes")
    )
    matches = router.match(route_totals).select(
        "matches", "n_matched", "n_bytes", F.inline_outer("matches")
    )
    same_queue_matches = F.filter(
        "matches", lambda binding: binding["queue_name"] == F.col("queue_name")
    )
    n_exclusive = F.when(F.size(same_queue_matches) == 1, F.col("n_matched")).alias(
        "n_alone"
    )
    traffic = matches.dropna(subset=["queue_name"]).select(
        *BINDING_COLUMNS, "n_matched", "n_bytes", n_exclusive
    )
    return sum_per_key(union_by_name(traffic, router.bindings), BINDING_COLUMNS).fillna(
        0
    )


def exchange_delivery(spark: SparkSession, tables: str) -> DataFrame:
    """Route exchange messages using the bindings table and return each queue's messages."""
    work_dir = create_scratch_folder(spark, "exchange-delivery")
    queues = Queues(work_dir / "queues")
    router = Router(read_table(spark, tables, "queue_bindings"))
    messages = stream_table(spark, tables, "exchange_messages")
    catch_up(delivery_stage(messages, router, queues, work_dir / "checkpoint"))
    return queues.read().select("queue_name", "message_id", "routing_key", "body")


def unroutable_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Write unroutable messages to a dead-letter table and return their counts per route."""
    router = Router(read_table(spark, tables, "queue_bindings"))
    table = AppendLog(create_scratch_folder(spark, "dead-letters"), _DEAD_LETTER_SCHEMA)
    table.append(
        dead_letters(read_table(spark, tables, "exchange_messages"), router), "backlog"
    )
    return count_dead_letters_by_route(table.read())


def binding_usage(spark: SparkSession, tables: str) -> DataFrame:
    """Measure traffic per binding to identify unused or redundant bindings."""
    router = Router(read_table(spark, tables, "queue_bindings"))
    return compute_binding_usage(read_table(spark, tables, "exchange_messages"), router)
