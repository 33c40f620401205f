"""Jobs that maintain the person table and the count table."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.folders import Folder
from tallyflow.functions.text import parse_integer
from tallyflow.operators.frames import union_by_name
from tallyflow.operators.merges import last_per_key
from tallyflow.operators.messages import decode_objects, mark_errors
from tallyflow.plans.persons.lines import (
    ARRIVAL_ORDER,
    NAME,
    NAME_COUNT_QUEUE,
    PERSON_COLUMNS,
    parse_and_validate_persons,
    build_name_count_messages,
)
from tallyflow.scratch import cached, write_and_reload, create_scratch_folder
from tallyflow.sinks.quarantine import Quarantine
from tallyflow.sinks.tables import KeyedTable, keep_first, overwrite_matches
from tallyflow.sources.tables import SCHEMAS, read_table, stream_table
from tallyflow.streaming.stages import (
    MicroBatch,
    Stage,
    catch_up,
    fan_out,
    make_sink_handler,
    with_preview,
)

PERSON_SCHEMA = SCHEMAS["stored_persons"]
COUNT_SCHEMA = SCHEMAS["stored_name_counts"]
PREVIEW_LINES = 10


class MergeTable(Protocol):
    """A file- or database-backed table with its own merge strategy. Writes are idempotent per label."""

    def write(self, changes: DataFrame, label: str) -> None: ...


def person_table(folder: Folder) -> KeyedTable:
    """Open a person table that keeps the first row written for each name."""
    return KeyedTable(folder, PERSON_SCHEMA, keep_first(NAME))


def count_table(folder: Folder) -> KeyedTable:
    """Open a count table that upserts totals by name, updating every matching row."""
    return KeyedTable(folder, COUNT_SCHEMA, overwrite_matches(NAME))


def _aggregate_by_name(lines: DataFrame) -> DataFrame:
    """Aggregate lines into each name's ``first`` valid person and count ``n``, plus the invalid rows.

    Lines with the same ``line_no`` come from a single file split or socket batch, so ties are
    broken by read order.
    """
    indexed_lines = lines.withColumn("read_no", F.monotonically_increasing_id())
    persons = parse_and_validate_persons(indexed_lines, keep=["line_no", "read_no"])
    error_details = F.when(
        F.col("flaw").isNotNull(), F.struct(*ARRIVAL_ORDER, "flaw", "flawed_text")
    )
    aggregated = persons.groupBy("name", error_details.alias("evidence")).agg(
        F.min_by(
            F.struct(*PERSON_COLUMNS), F.struct("line_no", "read_no", "position")
        ).alias("first"),
        F.count("*").alias("copies"),
        F.count("position").alias("n"),
    )
    return aggregated.select("*", "evidence.*").drop("evidence")


def append_stage(
    lines: DataFrame,
    target_table: MergeTable,
    quarantine: Quarantine,
    checkpoint: Folder,
) -> Stage:
    """Build a stage that writes every person with a valid age to a table, including duplicates."""

    def append_batch(batch: MicroBatch) -> None:
        with cached(batch.rows):
            target_table.write(
                quarantine.screen(batch.rows, ARRIVAL_ORDER, batch.label), batch.label
            )

    return Stage(parse_and_validate_persons(lines), append_batch, checkpoint)


def decode_name_counts(messages: DataFrame) -> DataFrame:
    """Parse ``name`` and ``total`` from count messages, flagging those without a valid 64-bit count."""
    decoded = decode_objects(messages, "body", ["name", "count"])
    typed = decoded.withColumn("total", parse_integer(F.col("count")))
    error_code = F.when(~F.col("is_object"), "not_object").when(
        F.col("total").isNull(), "bad_count"
    )
    return mark_errors(typed, error_code, F.col("body")).drop("is_object", "count")


class NameCountConsumer:
    """Upserts totals from a queue into a count table, keeping the highest ``message_id`` per name."""

    def __init__(
        self, messages: DataFrame, stored: DataFrame, output: Folder, checkpoint: Folder
    ):
        change_schema = f"{COUNT_SCHEMA}, message_id bigint"
        self._table = KeyedTable(
            output / "person_count",
            f"{change_schema}, was_stored boolean",
            overwrite_matches(NAME, order="message_id"),
            change_schema,
        )
        self._table.seed(stored.withColumn("was_stored", F.lit(True)))
        self.quarantine = Quarantine(output / "quarantine")
        self.stage = Stage(
            decode_name_counts(messages).drop("body"), self._apply, checkpoint
        )

    def _apply(self, batch: MicroBatch) -> None:
        with cached(batch.rows):
            valid_messages = self.quarantine.screen(
                batch.rows, ["message_id"], batch.label
            )
            totals = valid_messages.select("name", "total", "message_id")
            self._table.write(last_per_key(totals, NAME, ["message_id"]), batch.label)

    def read(self) -> DataFrame:
        """Return the table's rows with their ``origin``: ``kept``, ``replaced`` or ``added``."""
        origin = (
            F.when(F.col("message_id").isNull(), "kept")
            .when(F.col("was_stored"), "replaced")
            .otherwise("added")
        )
        return self._table.read().select("name", "total", origin.alias("origin"))


def union_persons_and_counts(persons: DataFrame, counts: DataFrame) -> DataFrame:
    """Union the person and count tables, tagging each row with its table name in ``target``."""
    return union_by_name(
        persons.select(F.lit("person").alias("target"), *PERSON_COLUMNS),
        counts.select(F.lit("person_count").alias("target"), "name", "total"),
    )


def name_count_queue_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert queued name counts into a copy of the stored counts and return the resulting table."""
    scratch_dir = create_scratch_folder(spark, "count-follower")
    messages = stream_table(spark, tables, "queue_messages")
    count_messages = messages.filter(F.col("queue_name") == NAME_COUNT_QUEUE)
    stored_counts = read_table(spark, tables, "stored_name_counts")
    consumer = NameCountConsumer(
        count_messages, stored_counts, scratch_dir, scratch_dir / "checkpoint"
    )
    catch_up(consumer.stage)
    return consumer.read()
