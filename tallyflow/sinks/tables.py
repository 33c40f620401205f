"""Mutable Parquet tables supporting full overwrite, partition overwrite and merge by key."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyflow.folders import Folder
from tallyflow.operators import merges
from tallyflow.operators.frames import (
    Schema,
    as_struct,
    conform_to_schema,
    empty_dataframe,
    union_by_name,
)
from tallyflow.sinks.append_log import AppendLog
from tallyflow.sinks.versions import Version, VersionStore

CHANGE_NO = "change_no"
_SNAPSHOT = "snapshot"
_CHANGES, _BUNDLE = "changes-", "bundle-from-"

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


class SnapshotTable:
    """A table that is overwritten atomically. Readers always see one complete snapshot."""

    def __init__(self, folder: Folder, schema: Schema):
        self.folder = folder
        self.schema = as_struct(schema)
        self._versions = VersionStore(folder)

    def version(self) -> int | None:
        """Return the current version number, which increases with every overwrite."""
        latest = self._versions.newest()
        return latest.number if latest else None

    def seed(self, rows: DataFrame) -> None:
        """Load the initial rows. No-op if the table has been written to."""
        if self.version() is None:
            self.replace(rows)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        new_version = self._versions.add(
            _SNAPSHOT, conform_to_schema(rows, self.schema)
        )
        # Retain the previous snapshot for in-flight reads.
        self._versions.discard_before(new_version.number - 1)

    def read(self) -> DataFrame:
        latest = self._versions.newest()
        return (
            latest.read(self.schema)
            if latest
            else empty_dataframe(self.folder.spark, self.schema)
        )


class PartitionedTable:
    """A table partitioned by one column, with dynamic partition overwrite.

    A write atomically replaces the partitions it has rows for. Old files are ignored, not deleted.
    """

    def __init__(self, folder: Folder, schema: Schema, column: str):
        self._log = AppendLog(folder, schema, partition_by=[column])

    def replace(self, rows: DataFrame) -> None:
        last_batch_no = max(map(int, self._log.labels()), default=-1)
        self._log.append(rows, f"{last_batch_no + 1:012d}")

    def read(self) -> DataFrame:
        latest_paths = {
            partition: f"{label}/{partition}"
            for label in self._log.labels()
            for partition in self._log.batch_folder(label).names()
        }
        return self._log.read(list(latest_paths.values()))


class KeyedTable:
    """A merge-on-read table whose write cost scales with the changes rather than the table size.

    It is stored as a snapshot plus deltas. ``merge(snapshot, changes)`` returns the current rows;
    changes carry an increasing ``change_no``. Every ``fold_every`` writes, deltas are compacted
    into a bundle to limit the file count. The snapshot is rewritten only once the accumulated
    changes reach half its size, which avoids rewriting a large table for a few changes.
    """

    def __init__(
        self,
        folder: Folder,
        schema: Schema,
        merge: MergeFunction,
        change_schema: Schema | None = None,
        fold_every: int = 32,
    ):
        self.folder = folder
        self.schema = as_struct(schema)
        self._change_schema = as_struct(change_schema or self.schema)
        self._merge = merge
        self._fold_every = fold_every
        self._versions = VersionStore(folder)

    def _current(self) -> tuple[list[Version], list[Version], list[Version]]:
        """Return the latest snapshot (if any), the bundles after it and the uncompacted deltas."""
        snapshot, bundles, deltas = [], [], []
        for version in self._versions.all():
            if version.label == _SNAPSHOT:
                snapshot, bundles, deltas = [version], [], []
            elif version.label.startswith(_BUNDLE):
                start_version = int(version.label.removeprefix(_BUNDLE))
                earlier_bundles = [
                    bundle for bundle in bundles if bundle.number < start_version
                ]
                bundles, deltas = [*earlier_bundles, version], []
            else:
                deltas.append(version)
        return snapshot, bundles, deltas

    def seed(self, rows: DataFrame) -> None:
        """Load the initial rows. No-op if the table has been written to."""
        if self._versions.newest() is None:
            self._versions.add(_SNAPSHOT, conform_to_schema(rows, self.schema))

    def write(self, changes: DataFrame, label: str) -> None:
        """Merge ``changes`` into the table, unless a recent write had the same ``label``."""
        label = f"{_CHANGES}{label}"
        if any(version.label == label for version in self._versions.all()):
            return
        self._versions.add(label, conform_to_schema(changes, self._change_schema))
        snapshot, bundles, deltas = self._current()
        if len(deltas) >= self._fold_every:
            compacted = self._fold(snapshot, bundles, deltas)
            # Retain the compaction inputs for in-flight reads and to detect replayed writes.
            retained = [*snapshot, *bundles, *deltas, compacted]
            self._versions.keep_only({version.number for version in retained})

    def _fold(
        self, snapshot: list[Version], bundles: list[Version], deltas: list[Version]
    ) -> Version:
        def total_bytes(versions: list[Version]) -> int:
            return sum(version.folder.size() for version in versions)

        if 2 * total_bytes(bundles + deltas) >= total_bytes(snapshot):
            return self._versions.add(_SNAPSHOT, self.read())
        # Skip larger bundles to limit write amplification.
        while bundles and total_bytes(bundles[-1:]) <= 2 * total_bytes(deltas):
            bundles, deltas = bundles[:-1], bundles[-1:] + deltas
        bundle_df = self._changes(deltas).hint("rebalance")
        return self._versions.add(f"{_BUNDLE}{deltas[0].number}", bundle_df)

    def _changes(self, versions: list[Version]) -> DataFrame:
        # Only bundles store change_no; uncompacted deltas use their version number.
        schema = StructType([*self._change_schema]).add(CHANGE_NO, "long")
        change_dfs = (
            version.read(schema).withColumn(
                CHANGE_NO, F.coalesce(CHANGE_NO, F.lit(version.number))
            )
            for version in versions
        )
        return union_by_name(*change_dfs)

    def read(self) -> DataFrame:
        snapshot, bundles, deltas = self._current()
        spark = self.folder.spark
        table = (
            snapshot[0].read(self.schema)
            if snapshot
            else empty_dataframe(spark, self.schema)
        )
        if not bundles and not deltas:
            return table
        return conform_to_schema(
            self._merge(table, self._changes(bundles + deltas)), self.schema
        )


def keep_latest(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function that keeps the latest row per key."""
    return lambda table, changes: merges.last_per_key(
        union_by_name(table, changes), keys, [CHANGE_NO]
    )


def add_up(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function that sums counts per key, treating changes as increments."""
    return lambda table, changes: merges.sum_per_key(
        union_by_name(table, changes.drop(CHANGE_NO)), keys
    )


def keep_first(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function that keeps existing rows and inserts the first row per new key."""

    def merge(table: DataFrame, changes: DataFrame) -> DataFrame:
        return merges.insert_if_absent(
            table, merges.first_per_key(changes, keys, [CHANGE_NO]), keys
        )

    return merge


def overwrite_matches(keys: Sequence[str], order: str = CHANGE_NO) -> MergeFunction:
    """Return a merge function that upserts the latest change per key, sorted by ``order``.

    Keys need not be unique; all matching rows are updated. If the table stores the ``order``
    column, late-arriving changes older than the stored row are ignored.
    """

    def merge(table: DataFrame, changes: DataFrame) -> DataFrame:
        if order in table.columns:
            changes = changes.union(
                conform_to_schema(table.dropna(subset=[order]), changes.schema)
            )
        latest = merges.last_per_key(changes, keys, [order]).drop(CHANGE_NO)
        return merges.upsert(table, latest, keys)

    return merge
