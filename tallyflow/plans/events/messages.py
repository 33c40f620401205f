"""Encoding and decoding of event rows as JSON messages for queues and topics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.json_values import json_object
from tallyflow.functions.text import parse_integer
from tallyflow.operators.messages import (
    decode_objects,
    mark_errors,
    batch_into_messages,
)
from tallyflow.scratch import create_scratch_folder
from tallyflow.sinks.queues import Queues
from tallyflow.sources.tables import read_table

EVENT_QUEUE = "event"
KEY_COLUMNS = ["tid", "mid", "did"]
EVENT_COLUMNS = ["id", *KEY_COLUMNS, "times", "create_at", "update_at"]
WARNINGS_PER_MESSAGE = 100

# Maps event message fields to their source columns, in serialization order.
MESSAGE_FIELDS = {
    "createAt": "create_at",
    "dId": "did",
    "mId": "mid",
    "tId": "tid",
    "times": "times",
    "updateAt": "update_at",
}


def encode_event_body() -> Column:
    """Serialize an event row to JSON. Null strings are omitted and a null ``times`` becomes 0."""
    fields = {field: F.col(column) for field, column in MESSAGE_FIELDS.items()}
    return json_object(fields | {"times": F.zeroifnull("times")})


def build_event_messages(
    events: DataFrame, sender: str, message_id: Column
) -> DataFrame:
    """Convert event rows to messages for the event queue."""
    return events.select(
        F.lit(EVENT_QUEUE).alias("queue_name"),
        F.lit(sender).alias("sender"),
        message_id.alias("message_id"),
        encode_event_body().alias("body"),
    )


def decode_events(messages: DataFrame) -> DataFrame:
    """Replace each message's ``body`` with the parsed event columns.

    Field naming varies by sender, so case, ``_`` and ``-`` are ignored. A message is flagged in
    ``flaw`` if it is not a JSON object, or if a non-null ``id`` or ``times`` is not a 64-bit integer.
    """
    decoded_df = decode_objects(messages, "body", EVENT_COLUMNS, loose_names=True)
    integer_cols = {name: parse_integer(F.col(name)) for name in ("id", "times")}
    error = F.when(~F.col("is_object"), "not_object")
    for name, parsed_value in integer_cols.items():
        error = error.when(
            F.col(name).isNotNull() & parsed_value.isNull(), f"bad_{name}"
        )
    typed_cols = integer_cols | {"times": F.zeroifnull(integer_cols["times"])}
    return (
        mark_errors(decoded_df, error, F.col("body"))
        .withColumns(typed_cols)
        .drop("body", "is_object")
    )


def encode_event_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Republish the stored events as the count job would, and return the queued messages."""
    queues = Queues(create_scratch_folder(spark, "republished-events"))
    events = read_table(spark, tables, "stored_events")
    queues.publish(build_event_messages(events, "history", F.col("id")), "history")
    published_df = queues.read(EVENT_QUEUE)
    return published_df.select(
        F.col("message_id").alias("id"), F.col("body").alias("message")
    )


def decode_event_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Decode the event queue's messages as the listener does, flagging those it would reject."""
    messages = read_table(spark, tables, "queue_messages")
    decoded_df = decode_events(messages.filter(F.col("queue_name") == EVENT_QUEUE))
    return decoded_df.select("message_id", *EVENT_COLUMNS, "flaw")


def batch_warnings(events: DataFrame, size: int = WARNINGS_PER_MESSAGE) -> DataFrame:
    """Batch each tenant's events, ordered by id, into JSON arrays for the warning topic."""
    return batch_into_messages(events, ["tid"], "id", sorted(KEY_COLUMNS), size)


def pack_array_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Batch the stored events into messages of up to 100 warnings, ready to be recounted."""
    return batch_warnings(read_table(spark, tables, "stored_events"))
