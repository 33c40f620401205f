"""A job is a list of stages. The same stages can process a backlog or run continuously."""

from __future__ import annotations

import logging
import math
import threading
import time
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyflow.folders import Folder
from tallyflow.scratch import cached
from tallyflow.session import overriding, runs_in_one_process

logger = logging.getLogger(__name__)

_STREAMING_CONF_PREFIX = "spark.sql.streaming"
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_POLL_SECONDS = 0.1
_DOWNSTREAM_TRIGGER_SECONDS = 1

# Streaming query defaults. Explicit session settings take precedence.
_COMMON_CONF = {
    # Merge sessions within each partition before the shuffle to reduce skew from hot keys.
    f"{_STREAMING_CONF_PREFIX}.sessionWindow.merge.sessions.in.local.partition": "true",
}
_CLUSTER_CONF = {
    # Keep state off-heap, and checkpoint only what a micro-batch changed.
    f"{_STREAMING_CONF_PREFIX}.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    f"{_STREAMING_CONF_PREFIX}.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_LOCAL_CONF = {
    # On a local disk the default manager spawns several subprocesses for each file it renames.
    f"{_STREAMING_CONF_PREFIX}.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}
_NON_APPEND_CONF = {
    # A no-data micro-batch would only evict state, which the next micro-batch does anyway.
    f"{_STREAMING_CONF_PREFIX}.noDataMicroBatches.enabled": "false",
}


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch of a stream.

    ``label`` is an idempotency key that stays the same on replay. It differs between stages and
    between checkpoints, so a fresh checkpoint never makes a sink mistake new rows for a replay.
    """

    rows: DataFrame
    number: int
    label: str


Handler = Callable[[MicroBatch], None]


@dataclass(frozen=True)
class Stage:
    """A stream, its micro-batch handler and its checkpoint location.

    ``drain`` flushes any rows that the stage has buffered while awaiting more input. In live mode,
    ``on_clock`` receives a lower bound on the start time of future micro-batches. ``follower`` is a
    downstream stage that consumes this stage's output and is run together with it.
    """

    stream: DataFrame
    handle: Handler
    checkpoint: Folder
    output_mode: str = "append"
    drain: Callable[[], None] | None = None
    on_clock: Callable[[datetime], None] | None = None
    follower: Stage | None = None

    def with_followers(self) -> Iterator[Stage]:
        yield self
        if self.follower:
            yield from self.follower.with_followers()


def make_sink_handler(write: Callable[[DataFrame, str], None]) -> Handler:
    """Create a handler that passes each micro-batch's rows and label to a sink's ``write``."""
    return lambda batch: write(batch.rows, batch.label)


def fan_out(*handlers: Handler) -> Handler:
    """Create a handler that caches a micro-batch and passes it to several handlers.

    If interrupted partway, all handlers run again, and sinks that already committed the label skip it.
    """

    def handle(batch: MicroBatch) -> None:
        with cached(batch.rows):
            for handler in handlers:
                handler(batch)

    return handle


def with_preview(stage: Stage, n_rows: int, order: Sequence[str] = ()) -> Stage:
    """Wrap a stage to first print ``n_rows`` of each batch, sorted by ``order``, then input order."""

    def show_batch(batch: MicroBatch) -> None:
        print(f"Batch {batch.number}")
        batch.rows.orderBy(*order, F.monotonically_increasing_id()).show(
            n_rows, truncate=120
        )

    return replace(stage, handle=fan_out(show_batch, stage.handle))


def _get_default_conf(stage: Stage) -> dict[str, str]:
    spark = stage.stream.sparkSession
    if runs_in_one_process(spark):
        cores = str(spark.sparkContext.defaultParallelism)
        defaults = _COMMON_CONF | _LOCAL_CONF | {"spark.sql.shuffle.partitions": cores}
    else:
        defaults = _COMMON_CONF | _CLUSTER_CONF
    # Cap listing parallelism, or every trigger launches one task per folder of the source log.
    defaults[_LISTING_PARALLELISM_KEY] = str(spark.sparkContext.defaultParallelism)
    if stage.output_mode != "append":
        defaults |= _NON_APPEND_CONF
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def _start(stage: Stage, **trigger) -> StreamingQuery:
    spark = stage.stream.sparkSession
    started_batch_ids = set((stage.checkpoint / "offsets").names())
    aqe_conf = {_AQE_ENABLED_KEY: spark.conf.get(_AQE_ENABLED_KEY)}
    query_id: Future[str] = Future()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if str(batch_id) in started_batch_ids:
            # Sinks may skip a replayed batch, but streaming state advances only if it is evaluated.
            batch_df.write.format("noop").mode("append").save()
        # Spark disables AQE for stateful streams; restore the setting for the handler's own jobs.
        with overriding(batch_df.sparkSession, aqe_conf):
            stage.handle(
                MicroBatch(batch_df, batch_id, f"{query_id.result()}-{batch_id:010d}")
            )

    writer = stage.stream.writeStream.outputMode(stage.output_mode).foreachBatch(
        process_batch
    )
    with overriding(spark, _get_default_conf(stage)):
        query = writer.trigger(**trigger).start(
            checkpointLocation=stage.checkpoint.path
        )
        query_id.set_result(query.id)
    return query


def catch_up(*stages: Stage, drain: bool = False) -> None:
    """Run the stages sequentially over all available input, then stop.

    Set ``drain`` if the input is complete, so that the last window is emitted too.
    """
    for stage in (chained for root in stages for chained in root.with_followers()):
        query = _start(stage, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if drain and stage.drain:
            stage.drain()


class _RunningStage:
    """A running stage whose ``on_clock`` receives the latest trigger time between micro-batches."""

    def __init__(self, stage: Stage, interval_seconds: float):
        self._stage = stage
        self._turn = threading.Lock()
        self._told: str | None = None
        trigger = f"{interval_seconds} seconds"
        self.query = _start(replace(stage, handle=self._handle), processingTime=trigger)

    def _handle(self, batch: MicroBatch) -> None:
        # Deliberately keep the lock on failure: a partially processed batch must be replayed first.
        self._turn.acquire()
        self._stage.handle(batch)
        self._turn.release()

    def tell_the_time(self) -> None:
        if self._stage.on_clock is None or not self._turn.acquire(blocking=False):
            return
        try:
            if (trigger_time := self._last_trigger()) != self._told:
                self._stage.on_clock(datetime.fromisoformat(trigger_time))
                self._told = trigger_time
        finally:
            self._turn.release()

    def stop_between_batches(self) -> None:
        previous_trigger = self._last_trigger()
        while self._is_working() and self._last_trigger() == previous_trigger:
            time.sleep(_POLL_SECONDS)
        self.query.stop()

    def _is_working(self) -> bool:
        return self.query.isActive and self.query.status["isTriggerActive"]

    def _last_trigger(self) -> str | None:
        progress = self.query.lastProgress
        return progress.timestamp if progress else None


def run_live(*stages: Stage, interval_seconds: float, stop: threading.Event) -> None:
    """Run all stages concurrently until ``stop`` is set or one of them fails.

    Each stage finishes its current micro-batch before it stops.
    """
    running_stages: list[_RunningStage] = []
    try:
        for root in stages:
            for stage in root.with_followers():
                # Downstream stages trigger more often to keep end-to-end latency low.
                trigger_seconds = min(
                    interval_seconds,
                    math.inf if stage is root else _DOWNSTREAM_TRIGGER_SECONDS,
                )
                running_stages.append(_RunningStage(stage, trigger_seconds))
                logger.info("started the stage that saves to %s", stage.checkpoint.path)
        while all(
            running.query.isActive for running in running_stages
        ) and not stop.wait(_POLL_SECONDS):
            for running in running_stages:
                running.tell_the_time()
    finally:
        for running in running_stages:
            running.stop_between_batches()
    for running in running_stages:
        running.query.awaitTermination()
