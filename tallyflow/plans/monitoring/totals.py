"""Jobs that maintain a running total per warning key."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.folders import Folder
from tallyflow.functions.json_values import parse_object_array
from tallyflow.functions.times import format_timestamp
from tallyflow.operators.frames import union_by_name
from tallyflow.operators.merges import sum_per_key
from tallyflow.plans.events.messages import (
    EVENT_QUEUE,
    KEY_COLUMNS,
    decode_events,
    encode_event_body,
    build_event_messages,
)
from tallyflow.plans.monitoring.history import COUNT_JOB_SENDER
from tallyflow.plans.monitoring.records import (
    KEY_SCHEMA,
    stream_warning_records,
    explode_warnings,
)
from tallyflow.scratch import create_scratch_folder
from tallyflow.sinks.append_log import AppendLog
from tallyflow.sinks.queues import Queues
from tallyflow.sinks.tables import KeyedTable, add_up, keep_latest
from tallyflow.sinks.text import TextLog
from tallyflow.sources.tables import read_table
from tallyflow.sources.topics import RECORD_IDENTITY
from tallyflow.streaming.relay import Relay
from tallyflow.streaming.stages import (
    Handler,
    MicroBatch,
    Stage,
    catch_up,
    fan_out,
    make_sink_handler,
)
from tallyflow.streaming.totals import running_totals, with_running_sums

TOTALS_SCHEMA = f"{KEY_SCHEMA}, times bigint"


def changed_totals_stage(
    records: DataFrame, handler: Handler, checkpoint: Folder
) -> Stage:
    """Build a stage that emits the running total ``times`` for each key in a micro-batch."""
    return Stage(
        running_totals(explode_warnings(records), KEY_COLUMNS, "times"),
        handler,
        checkpoint,
        "update",
    )


class ResumableTotals:
    """Running totals that resume across runs, with a log of each run's output.

    The checkpoint stores the totals and source offsets. A run without one starts from scratch.
    """

    def __init__(self, output: Folder, checkpoint: Folder):
        self._emitted = AppendLog(output, f"{TOTALS_SCHEMA}, run_no int")
        self._checkpoint = checkpoint

    def run(self, records: DataFrame, run_no: int) -> None:
        """Count the records that earlier runs have not read, then stop."""

        def append_batch(batch: MicroBatch) -> None:
            self._emitted.append(
                batch.rows.withColumn("run_no", F.lit(run_no)), batch.label
            )

        catch_up(changed_totals_stage(records, append_batch, self._checkpoint))

    def changes_since(self, run_no: int) -> DataFrame:
        """Return each key's total as of ``run_no``, its current total and whether it was re-emitted."""
        is_later_run = F.col("run_no") > run_no
        return (
            self._emitted.read()
            .groupBy(*KEY_COLUMNS)
            .agg(
                F.max(F.when(is_later_run, 0).otherwise(F.col("times"))).alias(
                    "times_at_stop"
                ),
                F.max("times").alias("times"),
                F.bool_or(is_later_run).alias("emitted_again"),
            )
        )


class MultiSinkTotals:
    """Writes each batch of updated totals to a queue, a keyed table and a text log."""

    def __init__(self, records: DataFrame, output: Folder, checkpoint: Folder):
        self.queues = Queues(output / "queues")
        self.table = KeyedTable(
            output / "totals", TOTALS_SCHEMA, keep_latest(KEY_COLUMNS)
        )
        self.text = TextLog(output / "text")
        now = format_timestamp(F.current_timestamp())
        totals = running_totals(explode_warnings(records), KEY_COLUMNS, "times")
        events = totals.withColumns({"create_at": now, "update_at": now})
        write_to_sinks = fan_out(self._to_queue, self._to_table, self._to_text)
        self.stage = Stage(events, write_to_sinks, checkpoint, "update")

    def _to_queue(self, batch: MicroBatch) -> None:
        self.queues.publish(
            build_event_messages(batch.rows, COUNT_JOB_SENDER, F.lit(batch.number)),
            batch.label,
        )

    def _to_table(self, batch: MicroBatch) -> None:
        self.table.write(batch.rows, batch.label)

    def _to_text(self, batch: MicroBatch) -> None:
        self.text.append(
            batch.rows.select(encode_event_body().alias("line")), batch.label
        )

    def read(self) -> DataFrame:
        """Return the maximum total for each ``sink`` and key."""
        outputs_by_sink = {
            "queue": decode_events(self.queues.read(EVENT_QUEUE)),
            "table": self.table.read(),
            "text": decode_events(self.text.read().toDF("body")),
        }
        totals = (
            df.select(F.lit(sink).alias("sink"), *KEY_COLUMNS, "times")
            for sink, df in outputs_by_sink.items()
        )
        return (
            union_by_name(*totals)
            .groupBy("sink", *KEY_COLUMNS)
            .agg(F.max("times").alias("times"))
        )


class BootstrappedTotals:
    """Running totals bootstrapped from event history, for recovering from a lost checkpoint.

    The stored totals are loaded into state as a one-off stream, so the checkpoint ensures that they
    are added exactly once.
    """

    def __init__(
        self, records: DataFrame, history: DataFrame, output: Folder, checkpoint: Folder
    ):
        seed_log = AppendLog(
            checkpoint / "start", f"{KEY_SCHEMA}, start_times bigint, n_new bigint"
        )
        latest_total = F.max_by(
            "times", F.when(F.col("times").isNotNull(), F.col("id"))
        )
        initial_totals = history.groupBy(*KEY_COLUMNS).agg(
            F.zeroifnull(latest_total).alias("start_times")
        )
        if (checkpoint / "offsets").is_empty():
            seed_log.append(initial_totals.withColumn("n_new", F.lit(0)), "history")

        increments = explode_warnings(records).select(
            *KEY_COLUMNS, F.lit(0).alias("start_times"), F.lit(1).alias("n_new")
        )
        totals = sum_per_key(
            union_by_name(seed_log.stream(), increments), KEY_COLUMNS
        ).withColumn("times", F.col("start_times") + F.col("n_new"))
        self._table = KeyedTable(output, totals.schema, keep_latest(KEY_COLUMNS))
        self.stage = Stage(
            totals, make_sink_handler(self._table.write), checkpoint, "update"
        )

    def read(self) -> DataFrame:
        """Return each key's ``start_times``, new warning count ``n_new`` and their sum ``times``."""
        return self._table.read()


def _message_digest() -> Column:
    """Hash the payload with its sender and send time, or its log position if ``sent_at`` is null."""
    sent_at = F.col("sent_at")
    envelope = F.when(
        sent_at.isNull(), F.to_json(F.struct(*RECORD_IDENTITY))
    ).otherwise(F.to_json(F.struct(F.unix_micros(sent_at), "record_key")))
    return F.unhex(F.sha2(F.concat_ws("", envelope, "payload"), 256))


class DistinctMessageTotals:
    """Deduplicated totals: each message counts once, however often it was captured or sent.

    The state holds a digest and a count per message, with no TTL. Each payload is hashed once, and
    parsed once per micro-batch regardless of how many duplicates the batch contains.
    """

    def __init__(self, records: DataFrame, output: Folder, checkpoint: Folder):
        self._table = KeyedTable(
            output, f"{TOTALS_SCHEMA}, times_raw bigint", add_up(KEY_COLUMNS)
        )
        schema = f"digest binary, n bigint, keys array<struct<{KEY_SCHEMA}>>"
        self._relay = Relay(checkpoint, schema)
        digest_counts = with_running_sums(
            self._relay.stream(), ["digest"], "copies_ever"
        )
        downstream_stage = self._relay.follower(digest_counts, self._count, "update")
        self.stage = Stage(
            records, self._identify, checkpoint, follower=downstream_stage
        )

    def _identify(self, batch: MicroBatch) -> None:
        messages = batch.rows.groupBy(
            _message_digest().alias("digest"), "payload"
        ).count()
        keys = parse_object_array(F.col("payload"), KEY_SCHEMA).alias("keys")
        self._relay.send(
            messages.select("digest", F.col("count").alias("n"), keys), batch.label
        )

    def _count(self, batch: MicroBatch) -> None:
        messages = batch.rows.groupBy("digest").agg(
            F.any_value("keys", ignoreNulls=True).alias("keys"),
            (F.max("copies_ever") == F.sum("n")).cast("long").alias("times"),
            F.sum("n").alias("times_raw"),
        )
        warnings = messages.select(F.inline("keys"), "times", "times_raw")
        self._table.write(sum_per_key(warnings, KEY_COLUMNS), batch.label)

    def read(self) -> DataFrame:
        """Return each key's deduplicated ``times`` and its ``times_raw``, which includes duplicates."""
        return self._table.read()


def warning_totals_to_many_sinks(spark: SparkSession, tables: str) -> DataFrame:
    """Write the topic's totals to three sinks and return the totals stored in each."""
    scratch_dir = create_scratch_folder(spark, "mirrored-totals")
    job = MultiSinkTotals(
        stream_warning_records(spark, tables), scratch_dir, scratch_dir / "checkpoint"
    )
    catch_up(job.stage)
    return job.read()


def warning_totals_from_history(spark: SparkSession, tables: str) -> DataFrame:
    """Count the topic's warnings, starting from the totals in the stored events."""
    scratch_dir = create_scratch_folder(spark, "recovered-totals")
    records = stream_warning_records(spark, tables)
    history = read_table(spark, tables, "stored_events")
    job = BootstrappedTotals(
        records, history, scratch_dir / "totals", scratch_dir / "checkpoint"
    )
    catch_up(job.stage)
    return job.read()


def warning_totals_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Count the topic's warnings with and without message deduplication."""
    scratch_dir = create_scratch_folder(spark, "distinct-totals")
    records = stream_warning_records(spark, tables)
    job = DistinctMessageTotals(
        records, scratch_dir / "totals", scratch_dir / "checkpoint"
    )
    catch_up(job.stage)
    return job.read()
