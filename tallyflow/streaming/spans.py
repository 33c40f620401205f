"""Regroup micro-batches with arbitrary boundaries into complete arrival-time windows."""

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.folders import Folder
from tallyflow.functions.times import uses_processing_time
from tallyflow.operators.frames import Schema, conform_to_schema
from tallyflow.streaming.carry import BatchStateStore
from tallyflow.streaming.stages import Stage

EmitCallback = Callable[[DataFrame, str], None]


class WindowBuffer:
    """Buffers rows and calls ``emit(df, label)`` once per window, with all of its rows.

    ``batch_end`` identifies a row's window. The latest window may continue in the next micro-batch,
    so it is buffered until a row for a later window arrives or the buffer is drained. Late rows are
    never reassigned: they are emitted immediately, as a supplement to their original window.
    """

    def __init__(
        self, folder: Folder, schema: Schema, seconds: int, emit: EmitCallback
    ):
        self._held = BatchStateStore(folder / "held", schema)
        self._drained = folder / "drained"
        self._seconds = seconds
        self._release = emit

    def serving(self, stage: Stage) -> Stage:
        """Attach drain callbacks to a stage. Its stream must retain the source's ``arrived_at``.

        An idle stream says nothing about recorded arrival times, so the wall clock closes a window
        only if the rows are stamped with processing time.
        """
        on_clock = self.drain if uses_processing_time(stage.stream) else None
        return replace(stage, drain=self.drain, on_clock=on_clock)

    def admit(self, batch_df: DataFrame, label: str) -> None:
        """Process a micro-batch. It is read several times, so it should be cached."""
        buffered_df, metadata = self._held.load(label)
        open_end = metadata.get("open_end")
        if open_end is not None and (self._drained / metadata["held_by"]).exists():
            self._release_held(buffered_df, metadata)
            buffered_df = buffered_df.limit(0)
            open_end = open_end + self._seconds

        window_end = F.unix_seconds("batch_end")
        combined_df = conform_to_schema(batch_df, buffered_df.schema).union(buffered_df)
        open_end = batch_df.agg(F.greatest(F.max(window_end), F.lit(open_end))).first()[
            0
        ]
        self._release(combined_df.filter(window_end < F.lit(open_end)), label)
        open_window_df = combined_df.filter(window_end == F.lit(open_end))
        self._held.save(open_window_df, label, open_end=open_end, held_by=label)

    def drain(self, until: datetime | None = None) -> None:
        """Emit the open window once its input is complete. Skip it if it ends after ``until``."""
        buffered_df, metadata = self._held.load()
        if metadata.get("open_end") is None or (
            until and until.timestamp() < metadata["open_end"]
        ):
            return
        # Write the marker first, so that the next run can complete an interrupted drain.
        drain_marker = self._drained / metadata["held_by"]
        if not drain_marker.exists():
            with drain_marker.publishing() as staging:
                staging.write_notes(metadata)
        self._release_held(buffered_df, metadata)

    def _release_held(self, buffered_df: DataFrame, metadata: dict) -> None:
        self._release(buffered_df, f"{metadata['held_by']}-end")
