"""Aggregates over tumbling, sliding and session windows of ``arrived_at``.

Late rows are never dropped: reads return the same windows regardless of input order.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.folders import Folder
from tallyflow.functions.times import MICROS_PER_SECOND, MINUTE, shift_seconds
from tallyflow.operators.frames import union_by_name
from tallyflow.scratch import cached
from tallyflow.sinks.append_log import AppendLog
from tallyflow.streaming.carry import BatchStateStore
from tallyflow.streaming.relay import Relay
from tallyflow.streaming.stages import MicroBatch, Stage, make_sink_handler


@dataclass(frozen=True)
class MergeableAggregate:
    """A partial aggregate computed per micro-batch (``part``) and combined on read (``merge``)."""

    name: str
    part: Column
    merge: Callable[[str], Column]


class WindowCounts:
    """Computes the row count ``n`` per key and window, plus any aggregates in ``extras``.

    Each micro-batch appends partial aggregates, which are merged on read. This needs no state or
    watermark, and the output is always up to date.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        output: Folder,
        checkpoint: Folder,
        seconds: int,
        slide_seconds: int | None = None,
        extras: Sequence[MergeableAggregate] = (),
    ):
        self._group = ["window_end", *keys]
        self._aggregates = [MergeableAggregate("n", F.count("*"), F.sum), *extras]
        window = F.window(
            "arrived_at", f"{seconds} seconds", f"{slide_seconds or seconds} seconds"
        )
        windowed_df = rows.withColumn("window_end", window["end"])
        self._log = AppendLog(output, self._parts(windowed_df).schema)
        self.stage = Stage(windowed_df, self._count, checkpoint)

    def _parts(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self._group).agg(
            *(agg.part.alias(agg.name) for agg in self._aggregates)
        )

    def _count(self, batch: MicroBatch) -> None:
        self._log.append(self._parts(batch.rows), batch.label)

    def read(self) -> DataFrame:
        """Return one row for each ``window_end`` and key."""
        merge_exprs = (agg.merge(agg.name).alias(agg.name) for agg in self._aggregates)
        return self._log.read().groupBy(*self._group).agg(*merge_exprs)


class Sessions:
    """Groups each key's rows into sessions, with at most ``gap_seconds`` between consecutive rows.

    A session has its key, ``first_at``, ``last_at`` and its row count ``n``. Once the stream is
    ``lateness_seconds`` past a session's end, the session is evicted from the state store and
    appended to ``output/ended``. Rows that lag the stream by at least that much are stored in
    ``output/late``, and :meth:`read` merges them into the sessions.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        output: Folder,
        checkpoint: Folder,
        gap_seconds: int,
        lateness_seconds: int = MINUTE,
    ):
        self._keys = keys
        self._gap_seconds = gap_seconds
        self._disorder_seconds = lateness_seconds
        arrivals_schema = self._arrivals(rows).schema
        self._late = AppendLog(output / "late", arrivals_schema)
        self._clock = BatchStateStore(checkpoint / "clock")
        self._relay = Relay(checkpoint, arrivals_schema)

        on_time_df = self._relay.stream().withWatermark(
            "arrived_at", f"{lateness_seconds} seconds"
        )
        sessions_df = self._sessions(on_time_df)
        self._ended = AppendLog(output / "ended", sessions_df.schema)
        downstream = self._relay.follower(
            sessions_df, make_sink_handler(self._ended.append), "append"
        )
        self.stage = Stage(rows, self._sort_out, checkpoint, follower=downstream)

    def _arrivals(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self._keys, "arrived_at").agg(F.count("*").alias("n"))

    def _sessions(self, arrivals_df: DataFrame) -> DataFrame:
        session_window = F.session_window("arrived_at", f"{self._gap_seconds} seconds")
        bounds = F.min("arrived_at").alias("first_at"), F.max("arrived_at").alias(
            "last_at"
        )
        sessions_df = arrivals_df.groupBy(session_window, *self._keys).agg(
            *bounds, F.sum("n").alias("n")
        )
        return sessions_df.drop("session_window")

    def _sort_out(self, batch: MicroBatch) -> None:
        """Route rows that may be behind the watermark to the late log, bypassing the state store."""
        latest_micros = self._clock.notes(batch.label).get("latest")
        arrival_micros = F.unix_micros("arrived_at")
        lag_micros = F.lit(latest_micros).cast("long") - arrival_micros
        is_late = (lag_micros >= self._disorder_seconds * MICROS_PER_SECOND).eqNullSafe(
            True
        )
        with cached(self._arrivals(batch.rows)) as arrivals_df:
            self._relay.send(arrivals_df.filter(~is_late), batch.label)
            self._late.append(arrivals_df.filter(is_late), batch.label)
            latest_micros = arrivals_df.agg(
                F.greatest(F.max(arrival_micros), F.lit(latest_micros))
            ).first()[0]
        self._clock.save(None, batch.label, latest=latest_micros)

    def ended(self) -> DataFrame:
        """Return the closed sessions as of their eviction from the state store."""
        return self._ended.read()

    def late(self) -> DataFrame:
        """Return the rows too late for the state store, as a count ``n`` per key and timestamp."""
        return self._late.read()

    def open(self) -> DataFrame:
        """Return the sessions that are still in the state store."""
        checkpoint = self.stage.follower.checkpoint
        if (checkpoint / "commits").is_empty():
            return self.ended().limit(0)
        state_df = checkpoint.spark.read.format("statestore").load(checkpoint.path)
        return (
            state_df.select("value.*")
            .drop("session_window")
            .toDF(*self._ended.schema.names)
        )

    def read(self) -> DataFrame:
        """Return all closed and open sessions, including late rows. The stage should be idle."""
        sessions_df = union_by_name(self.ended(), self.open())
        late_df = self.late()
        if late_df.isEmpty():
            return sessions_df
        return self._joined_up(union_by_name(sessions_df, self._sessions(late_df)))

    def _joined_up(self, sessions_df: DataFrame) -> DataFrame:
        """Merge sessions at most one gap apart. Even a hot key has at most two per gap interval."""
        window_spec = Window.partitionBy(*self._keys).orderBy("first_at")
        max_previous_end = F.max("last_at").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = F.col("first_at") > shift_seconds(
            max_previous_end, self._gap_seconds
        )
        flagged_df = sessions_df.withColumn("opens", is_new_session)
        numbered_df = flagged_df.withColumn(
            "number", F.count_if("opens").over(window_spec)
        )
        bounds = F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
        merged_df = numbered_df.groupBy(*self._keys, "number").agg(
            *bounds, F.sum("n").alias("n")
        )
        return merged_df.drop("number")
