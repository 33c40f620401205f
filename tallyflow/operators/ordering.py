"""Skew-tolerant window operations: running sums, previous and next values, and ranks.

A plain window sends all rows of a key to one task. Here, hot keys are split into range buckets by
sort order. Each bucket is scanned independently, then combined with one-row summaries of the rest.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallyflow.operators.hot_keys import HotKey, find_hot_keys, is_hot_key, place
from tallyflow.operators.joins import null_safe_join


class Scan(Protocol):
    """A window computation over a key's rows that can be split across range buckets."""

    column: str

    def over(self, window: WindowSpec) -> Column:
        """Evaluate the scan over a window of rows or bucket summaries."""

    def summary(self, order_by: Column) -> Column:
        """Return the aggregate that summarises one bucket."""

    def combine(self, within_bucket: Column, across_buckets: Column) -> Column:
        """Combine the result from the row's own bucket with the result from the other buckets."""


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class PrecedingSum:
    """The sum of a column over all preceding rows, defaulting to 0."""

    column: str

    def over(self, window: WindowSpec) -> Column:
        return F.zeroifnull(F.sum(self.column).over(_preceding_rows_window(window)))

    def summary(self, order_by: Column) -> Column:
        return F.sum(self.column)

    def combine(self, within_bucket: Column, across_buckets: Column) -> Column:
        return within_bucket + F.zeroifnull(across_buckets)


@dataclass(frozen=True)
class PrecedingLastValue:
    """The last non-null value of a column in the preceding rows."""

    column: str

    def over(self, window: WindowSpec) -> Column:
        return F.last(self.column, ignorenulls=True).over(
            _preceding_rows_window(window)
        )

    def summary(self, order_by: Column) -> Column:
        return F.max_by(self.column, F.when(F.col(self.column).isNotNull(), order_by))

    def combine(self, within_bucket: Column, across_buckets: Column) -> Column:
        return F.coalesce(within_bucket, across_buckets)


@dataclass(frozen=True)
class LeadValue:
    """The value of a column in the next row. The column must not contain nulls."""

    column: str

    def over(self, window: WindowSpec) -> Column:
        return F.lead(self.column).over(window)

    def summary(self, order_by: Column) -> Column:
        return F.min_by(self.column, order_by)

    def combine(self, within_bucket: Column, across_buckets: Column) -> Column:
        return F.coalesce(within_bucket, across_buckets)


def _small_partition_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``keys``, for data known to have few rows per key."""
    # An unpartitioned window would make Spark log a performance warning on every micro-batch.
    return Window.partitionBy(*keys or [F.hash(*order_by) % 1]).orderBy(*order_by)


def _with_range_bucket(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], hot_keys: list[HotKey]
) -> DataFrame:
    """Add ``_slice``: for hot-key rows, the number of boundaries at or before their sort key."""
    sort_key_df = df.withColumn("_place", place(keys, order_by))
    json_bounds = [bound for hot_key in hot_keys for bound in hot_key.cuts]
    bounds_type = ArrayType(sort_key_df.schema["_place"].dataType)
    bounds = F.sort_array(F.from_json(F.lit(f"[{','.join(json_bounds)}]"), bounds_type))

    # Binary search as a fold, so the boundaries are referenced only once and planning stays fast.
    def advance(index: Column, step: Column) -> Column:
        can_advance = F.try_element_at(bounds, index + step) <= F.col("_place")
        return F.when(can_advance, index + step).otherwise(index)

    steps = F.lit([1 << bit for bit in reversed(range(len(json_bounds).bit_length()))])
    bucket_id = F.when(
        is_hot_key(keys, hot_keys), F.aggregate(steps, F.lit(0), advance)
    )
    return sort_key_df.withColumn("_slice", bucket_id).drop("_place")


def with_ordered_scans(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    scans: Mapping[str, Scan],
    row_count: int | None = None,
) -> DataFrame:
    """Add one column per scan, partitioned by ``keys`` and sorted ascending by ``order_by``.

    The input is shuffled once but read several times, so it should be materialized.
    """
    hot_keys = find_hot_keys(df, keys, order_by, row_count)
    if not hot_keys:
        key_window = _small_partition_window(keys, order_by)
        return df.withColumns(
            {name: scan.over(key_window) for name, scan in scans.items()}
        )

    bucketed_df = _with_range_bucket(df, keys, order_by, hot_keys)
    summary_df = (
        bucketed_df.filter(is_hot_key(keys, hot_keys))
        .groupBy(*keys, "_slice")
        .agg(
            *(
                scan.summary(F.struct(*order_by)).alias(name)
                for name, scan in scans.items()
            )
        )
    )
    summary_window = _small_partition_window(keys, ["_slice"])
    cross_bucket_df = summary_df.withColumns(
        {
            f"_others_{name}": replace(scan, column=name).over(summary_window)
            for name, scan in scans.items()
        }
    ).drop(*scans)

    bucket_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    scanned_df = bucketed_df.withColumns(
        {name: scan.over(bucket_window) for name, scan in scans.items()}
    )
    # Safe to broadcast: there is one row per hot-key bucket, and find_hot_keys caps their number.
    joined_df = null_safe_join(
        scanned_df, F.broadcast(cross_bucket_df), [*keys, "_slice"], "left"
    )
    return joined_df.select(
        *df.columns,
        *(
            scan.combine(F.col(name), F.col(f"_others_{name}")).alias(name)
            for name, scan in scans.items()
        ),
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    row_count: int | None = None,
) -> DataFrame:
    """Add consecutive zero-based row numbers per key as ``output_col``, sorted by ``order_by``."""
    ones_df = df.withColumn("_one", F.lit(1))
    return with_ordered_scans(
        ones_df, keys, order_by, {output_col: PrecedingSum("_one")}, row_count
    ).drop("_one")


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Keep the first ``n`` rows per key by ``order_by``, with their one-based rank in ``place``.

    Spark also applies the limit before the shuffle, so each task sends at most ``n`` rows per key.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= n)
