"""Helpers for streaming a table in chunks and injecting crashes after commits."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from itertools import pairwise
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tallyflow.folders import Folder
from tallyflow.sources.tables import stream_table

SIMULATED_CRASH_MESSAGE = "simulated stop"


class IncrementalFeed:
    """Each iteration writes the next chunk of a table to a folder and yields a stream over it.

    The table is split at the arrival times in ``cuts``, or in half by default.
    """

    def __init__(
        self,
        tables: str,
        name: str,
        work: Folder,
        order: Sequence[str] = ("arrived_at",),
        cuts: Sequence[datetime] = (),
    ):
        self._name = name
        self._folder = work / "feed"
        table = pq.read_table(Path(tables, f"{name}.parquet"))
        self._table = table.sort_by([(column, "ascending") for column in order])
        split_indices = [self._row_within(split_time) for split_time in cuts] or [
            len(table) // 2
        ]
        self._bounds = [0, *split_indices, len(table)]

    def _row_within(self, split_time: datetime) -> int:
        """Return the index halfway through the rows that arrive exactly at ``split_time``."""
        arrivals = self._table["arrived_at"].to_pylist()
        return (
            sum(arrival < split_time for arrival in arrivals)
            + arrivals.count(split_time) // 2
        )

    def stream(self) -> DataFrame:
        return stream_table(
            self._folder.spark, self._folder.path, self._name, files_per_batch=1
        )

    def __iter__(self) -> Iterator[DataFrame]:
        folder = Path(self._folder.path, f"{self._name}.parquet")
        folder.mkdir(parents=True)
        for chunk_index, (start, end) in enumerate(pairwise(self._bounds)):
            pq.write_table(self._table[start:end], folder / "_incoming")
            (folder / "_incoming").rename(folder / f"piece-{chunk_index}.parquet")
            yield self.stream()


def run_with_simulated_crashes[Result](run: Callable[[], Result]) -> Result:
    """Retry ``run`` until it succeeds, injecting a crash after its first commit to each folder."""
    original_publishing = Folder.publishing
    crashed_folders = set()

    @contextmanager
    def publish_then_crash(folder: Folder) -> Iterator[Folder]:
        with original_publishing(folder) as staging:
            yield staging
        parent = Path(folder.path).parent
        if parent not in crashed_folders:
            crashed_folders.add(parent)
            raise RuntimeError(SIMULATED_CRASH_MESSAGE)

    with patch.object(Folder, "publishing", publish_then_crash):
        while True:
            try:
                result = run()
            except Exception as error:
                if SIMULATED_CRASH_MESSAGE not in str(error):
                    raise
            else:
                assert crashed_folders, "the job committed nothing"
                return result
