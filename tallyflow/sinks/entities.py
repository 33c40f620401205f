"""An entity table with auto-generated ids and upserts by id."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.folders import Folder
from tallyflow.operators.frames import Schema, union_by_name
from tallyflow.operators.joins import lookup_join
from tallyflow.operators.merges import last_per_key
from tallyflow.operators.ordering import with_row_number
from tallyflow.scratch import cached
from tallyflow.sinks.append_log import AppendLog
from tallyflow.sinks.tables import KeyedTable, SnapshotTable, keep_latest
from tallyflow.sinks.versions import VersionStore

_MAX_ID = 2**63 - 1


class EntityStore(Protocol):
    """A table with generated ids, backed by files or a database."""

    def save(self, df: DataFrame, order: Sequence[str], label: str) -> None: ...

    def read(self) -> DataFrame: ...


def find_free_id_range(
    last_id: int, count: int, excluded_df: DataFrame | None = None
) -> int:
    """Return the first of ``count`` consecutive ids above ``last_id`` and not in ``excluded_df``.

    Excluding the ids that a batch references prevents any row from matching one inserted by the
    same batch. Saving the whole batch is then equivalent to saving its rows sequentially.
    """
    first_id = last_id + 1
    if excluded_df is not None:
        higher_ids = excluded_df.filter(F.col("id") > last_id)
        occupied = higher_ids.selectExpr(
            f"(id - 1 - {last_id}L) DIV {count}L AS block"
        ).distinct()
        candidates = excluded_df.sparkSession.range(1).union(
            occupied.selectExpr("block + 1")
        )
        first_id += count * candidates.subtract(occupied).agg(F.min("id")).first()[0]
    if first_id + count - 1 > _MAX_ID:
        raise OverflowError(f"there are no {count} ids left above {last_id}")
    return first_id


class EntityTable:
    """A table keyed by a 64-bit ``id``. Inserts and updates do not rewrite historical data.

    The ``provenance`` columns record who inserted a row and are preserved on update. With
    ``append_only``, incoming ids are ignored.
    """

    def __init__(
        self,
        folder: Folder,
        schema: Schema,
        provenance: Sequence[str] = (),
        append_only: bool = False,
    ):
        self._initial = SnapshotTable(folder / "initial", schema)
        self._added = AppendLog(folder / "added", schema)
        self._replacements = KeyedTable(
            folder / "replaced", schema, keep_latest(["id"])
        )
        self._reservations = VersionStore(folder / "ids")
        self._lasting = ("id", *provenance)
        self._append_only = append_only

    def seed(self, df: DataFrame) -> None:
        """Load the initial rows, preserving their ids. No-op if the table has been written to."""
        if self._reservations.newest() is None:
            self._initial.seed(df)

    def read(self) -> DataFrame:
        """Return all rows with an ``origin`` column.

        Rows with generated ids are ``added``, even if they were later updated. Seed rows are
        ``replaced`` if they were updated and ``kept`` otherwise.
        """
        base_df = union_by_name(
            self._initial.read(), self._added.read().withColumn("_added", F.lit(True))
        )
        updates_df = self._replacements.read().select("id", F.struct("*").alias("_new"))
        new = F.col("_new")
        mutable_columns = (
            name for name in self._added.schema.names if name not in self._lasting
        )
        values = {name: F.nvl2(new, new[name], F.col(name)) for name in mutable_columns}
        origin = (
            F.when(F.col("_added"), "added")
            .when(new.isNull(), "kept")
            .otherwise("replaced")
        )
        current_df = base_df.join(updates_df, "id", "left").withColumns(
            {**values, "origin": origin}
        )
        return current_df.drop("_added", "_new")

    def save(self, df: DataFrame, order: Sequence[str], label: str) -> None:
        """Upsert ``df`` in ``order``: update rows whose id exists and insert the rest.

        New ids exceed all previous ones and increase with ``order``. ``df`` is read several times,
        so it must be materialized, and the ``order`` columns should uniquely identify each row.
        """
        if self._added.holds(label):
            return
        count, min_id, max_id = df.agg(F.count("*"), F.min("id"), F.max("id")).first()
        if min_id is None or self._append_only:
            self._add(df, order, label, count)
            return
        # Ids increase over time, so min/max statistics let this scan skip most files.
        stored_ids = union_by_name(self._initial.read(), self._added.read()).select(
            "id"
        )
        stored_ids = stored_ids.filter(F.col("id").between(min_id, max_id))
        stored_ids = stored_ids.distinct().withColumn("_is_stored", F.lit(True))
        with cached(
            lookup_join(df.filter("id IS NOT NULL"), stored_ids, ["id"])
        ) as joined:
            matched = joined.filter("_is_stored")
            unmatched = joined.filter("_is_stored IS NULL")
            self._replacements.write(last_per_key(matched, ["id"], order), label)
            inserts = union_by_name(df.filter("id IS NULL"), unmatched)
            self._add(inserts, order, label, count - matched.count(), unmatched)

    def _add(
        self,
        df: DataFrame,
        order: Sequence[str],
        label: str,
        count: int,
        excluded_df: DataFrame | None = None,
    ) -> None:
        """Reserve ids for ``df`` and append its rows. A failed write leaves a gap in the ids."""
        if not count:
            return
        first_id = find_free_id_range(self._last_id(), count, excluded_df)
        reservation = self._reservations.add("reserved", last_id=first_id + count - 1)
        self._reservations.discard_before(reservation.number)
        numbered_df = with_row_number(df, [], order, "_row_no", count)
        self._added.append(
            numbered_df.withColumn("id", F.col("_row_no") + first_id), label
        )

    def _last_id(self) -> int:
        if latest := self._reservations.newest():
            return latest.folder.read_notes()["last_id"]
        if self._initial.version() is None:
            return 0
        return max(self._initial.read().agg(F.max("id")).first()[0] or 0, 0)
