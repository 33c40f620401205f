"""Match event messages to the warnings expected to have triggered them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.folders import Folder
from tallyflow.functions.times import MICROS_PER_SECOND, MINUTE
from tallyflow.operators.frames import union_by_name
from tallyflow.operators.intervals import count_preceding
from tallyflow.operators.merges import sum_per_key
from tallyflow.operators.messages import decode_objects
from tallyflow.plans.events.messages import EVENT_QUEUE, KEY_COLUMNS
from tallyflow.plans.monitoring.records import (
    KEY_SCHEMA,
    stream_warning_records,
    explode_warnings,
)
from tallyflow.scratch import create_scratch_folder, spooled
from tallyflow.sinks.append_log import AppendLog
from tallyflow.sources.tables import stream_table
from tallyflow.streaming.carry import BatchStateStore
from tallyflow.streaming.stages import MicroBatch, Stage, catch_up

LOOKBACK_SECONDS = 5 * MINUTE
_ENTRY_COLUMNS = ["message_id", *KEY_COLUMNS, "arrived_at"]
_MESSAGE_SCHEMA = f"message_id bigint, {KEY_SCHEMA}, arrived_at timestamp"
_WARNING_SCHEMA = f"{KEY_SCHEMA}, arrived_at timestamp, n bigint"
_MATCH_SCHEMA = f"message_id bigint, {KEY_SCHEMA}, n bigint, last_at timestamp"


def _is_message() -> Column:
    return F.col("message_id").isNotNull()


def _get_arrival_bounds(entries: DataFrame) -> dict[str, list[int]]:
    """Return the min and max arrival time, in microseconds, for ``messages`` and ``warnings``."""
    side = F.when(_is_message(), "messages").otherwise("warnings")
    arrival_micros = F.unix_micros("arrived_at")
    bounds_df = (
        entries.groupBy(side).agg(F.min(arrival_micros), F.max(arrival_micros)).dropna()
    )
    return {name: bounds for name, *bounds in bounds_df.collect()}


class WarningMatcher:
    """Counts the warnings with the same key in each event message's lookback window.

    Uses running counts because a stream-stream join would pair every message of a hot key with
    each of its warnings. Either stream may be ahead, so a message stays in state and is recounted
    until the warning stream passes its arrival time. Each micro-batch's warnings are written once,
    read only when they overlap the messages' lookback range, and deleted once they can no longer
    match any message.
    """

    def __init__(
        self,
        messages: DataFrame,
        records: DataFrame,
        output: Folder,
        checkpoint: Folder,
        lookback_seconds: int = LOOKBACK_SECONDS,
    ):
        self._look_back = lookback_seconds
        self._matches = AppendLog(output, _MATCH_SCHEMA)
        self._waiting = BatchStateStore(checkpoint / "waiting", _MESSAGE_SCHEMA)
        self._warnings = AppendLog(checkpoint / "warnings", _WARNING_SCHEMA)
        self._written: dict[str, Folder] = {}
        events = decode_objects(messages, "body", KEY_COLUMNS, loose_names=True).filter(
            "is_object"
        )
        warnings = explode_warnings(records).select(
            *KEY_COLUMNS, "arrived_at", F.lit(1).alias("n")
        )
        self.stage = Stage(
            union_by_name(events.select(*_ENTRY_COLUMNS), warnings),
            self._match,
            checkpoint,
        )

    def _match(self, batch: MicroBatch) -> None:
        pending, metadata = self._waiting.load(batch.label)
        batch_bounds: dict[str, list[int]] = metadata.get("extents", {})
        for label in self._written.keys() - batch_bounds.keys() - {batch.label}:
            self._written.pop(label).discard()

        lookback_micros = self._look_back * MICROS_PER_SECOND
        with spooled(
            sum_per_key(union_by_name(batch.rows, pending), _ENTRY_COLUMNS)
        ) as entries:
            messages, arrival_bounds = entries.filter(_is_message()).drop(
                "n"
            ), _get_arrival_bounds(entries)
            if "warnings" in arrival_bounds:
                batch_bounds[batch.label] = arrival_bounds["warnings"]
                if folder := self._warnings.append(
                    entries.filter(~_is_message()), batch.label
                ):
                    self._written[batch.label] = folder
            if "messages" in arrival_bounds:
                first, last = arrival_bounds["messages"]
                warnings = self._warnings.read(
                    [
                        name
                        for name, (start, end) in batch_bounds.items()
                        if start <= last and end >= first - lookback_micros
                    ]
                )
                matches = count_preceding(
                    messages, warnings, KEY_COLUMNS, self._look_back
                )
                self._matches.append(matches, batch.label)

            max_arrivals = metadata.get("clocks", {})
            max_arrivals |= {
                side: max(last, max_arrivals.get(side, last))
                for side, (_, last) in arrival_bounds.items()
            }
            if len(max_arrivals) == 2:
                # No pending or future message is older than the slower stream's latest arrival.
                cutoff = min(max_arrivals.values()) - lookback_micros
                batch_bounds = {
                    name: bounds
                    for name, bounds in batch_bounds.items()
                    if bounds[1] >= cutoff
                }
                messages = messages.filter(
                    F.unix_micros("arrived_at") >= max_arrivals["warnings"]
                )
            self._waiting.save(
                messages, batch.label, clocks=max_arrivals, extents=batch_bounds
            )

    def read(self) -> DataFrame:
        """Return ``n_warnings`` and ``last_warning_at`` for each message."""
        return (
            self._matches.read()
            .groupBy("message_id", *KEY_COLUMNS)
            .agg(
                F.max("n").alias("n_warnings"),
                F.max("last_at").alias("last_warning_at"),
            )
        )


def event_message_warning_match(spark: SparkSession, tables: str) -> DataFrame:
    """Match each event message to warnings with the same key in the preceding five minutes."""
    work_dir = create_scratch_folder(spark, "warning-match")
    messages = stream_table(spark, tables, "queue_messages").filter(
        F.col("queue_name") == EVENT_QUEUE
    )
    records = stream_warning_records(spark, tables)
    job = WarningMatcher(
        messages, records, work_dir / "matches", work_dir / "checkpoint"
    )
    catch_up(job.stage)
    return job.read()
