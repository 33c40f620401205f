"""Null-safe joins, in which null keys match each other."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.operators.hot_keys import HotKey, find_hot_keys, is_hot_key


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _estimated_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _can_skip_salting(df: DataFrame, lookup: DataFrame) -> bool:
    """Return whether ``lookup`` will be broadcast or ``df`` is small enough for a single task."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        _estimated_bytes(df) <= threshold // 10 or _estimated_bytes(lookup) <= threshold
    )


def _salt_bucket_count(keys: Sequence[str], hot_keys: list[HotKey]) -> Column:
    """Round each key's slice count up to a power of two, so a few ``isin`` checks suffice."""
    by_bucket_count = defaultdict(list)
    for hot_key in hot_keys:
        by_bucket_count[1 << len(hot_key.cuts).bit_length()].append(hot_key)
    cases = (
        F.when(is_hot_key(keys, group), n_buckets)
        for n_buckets, group in by_bucket_count.items()
    )
    return F.coalesce(*cases, F.lit(1))


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a ``lookup`` table with one row per key.

    Unless ``lookup`` is small enough for Spark to broadcast, each hot key's rows are spread across
    salt buckets and its lookup row is replicated to each. ``df`` must be read directly from
    storage: it is sampled first, and a retried task must see its rows in the same order.
    """
    hot_keys = [] if _can_skip_salting(df, lookup) else find_hot_keys(df, keys)
    if not hot_keys:
        return null_safe_join(df, lookup, keys, how)
    n_buckets = _salt_bucket_count(keys, hot_keys)
    salted = df.withColumn(
        "_salt", F.pmod(F.hash(F.monotonically_increasing_id()), n_buckets)
    )
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    return null_safe_join(salted, replicated, [*keys, "_salt"], how).drop("_salt")
