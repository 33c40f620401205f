"""Detect hot keys, which have too many rows for a single task.

Sampling only affects how work is partitioned. Every row is still processed, so an unrepresentative
sample can slow a job down but never affects correctness.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.session import parallelism

SLICES_PER_TASK = 4
MIN_SLICES, MAX_SLICES = 32, 50_000
MIN_ROWS_PER_SLICE = 10_000
SAMPLES_PER_SLICE = 20


@dataclass(frozen=True)
class HotKey:
    """A skewed key whose rows should be split into ``len(cuts) + 1`` slices.

    Each split point in ``cuts`` is the JSON-encoded :func:`place` value at which a slice starts.
    """

    key_hash: int
    cuts: list[str]


def _key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*keys) if keys else F.lit(0).cast("long")


def is_hot_key(keys: Sequence[str], hot_keys: Sequence[HotKey]) -> Column:
    return _key_hash(keys).isin([hot_key.key_hash for hot_key in hot_keys])


def place(keys: Sequence[str], order_by: Sequence[str]) -> Column:
    """Return a sort key that orders rows by key hash, then by the ``order_by`` columns."""
    return F.struct(_key_hash(keys).alias("_key_hash"), *order_by)


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    row_count: int | None = None,
) -> list[HotKey]:
    """Find the keys that exceed one slice of ``df``, and their split points along ``order_by``.

    There are fewer than ``2 * MAX_SLICES`` split points in total, regardless of input size. ``df``
    is scanned twice, or once if ``row_count`` is provided, so it should be materialized.
    """
    if row_count is None:
        row_count = df.count()
    if row_count <= SAMPLES_PER_SLICE:
        return []
    n_slices = min(
        SLICES_PER_TASK * parallelism(df.sparkSession), row_count // MIN_ROWS_PER_SLICE
    )
    sample_size = min(max(n_slices, MIN_SLICES), MAX_SLICES) * SAMPLES_PER_SLICE
    sample = (
        df.sample(min(1.0, sample_size / row_count), seed=0)
        .select(place(keys, order_by).alias("place"))
        .orderBy("place")
        .select("place._key_hash", F.to_json("place"))
        .take(2 * sample_size)
    )
    hot_keys = []
    for key_hash, group in groupby(sample, key=lambda row: row[0]):
        split_points = [row[1] for row in group][SAMPLES_PER_SLICE::SAMPLES_PER_SLICE]
        if split_points:
            hot_keys.append(HotKey(key_hash, split_points))
    return hot_keys
