"""Inverted index utilities for finding keys shared between items and searching a block of items."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.llm.arrays import (
    RaggedArray,
    mix64,
    is_run_start,
    concat_ranges,
    run_bounds,
    sorted_set,
)
from tallyflow.llm.tasks import Columns, rebatch_by_keys, map_partitions, slices
from tallyflow.session import parallelism

KeyExtractor = Callable[[pa.RecordBatch], np.ndarray]
"""Returns a row of uniformly distributed uint64 keys for each item in a batch."""

POSTINGS_PER_BATCH = 2**20
_LONG_LIST_THRESHOLD = 6
_PACKET_SCHEMA = "route long, shard long, keys binary, items binary"
_LISTS_PER_SKIP, _PROBES_PER_SKIP = 16, 1024
_MERGES_PER_PROBE = 2


def _build_packets(
    keys: np.ndarray, items: np.ndarray, n_shards: int
) -> Iterator[Columns]:
    """Pack postings by shard. A key's upper 32 bits select the shard; only the lower 32 are sent.

    To avoid skew, only the first few postings of a key that is hot in this batch go to its shard.
    The rest are already known to be shared and are sent to a separate overflow route.
    """
    order = np.argsort(keys.ravel())
    keys, items = keys.ravel()[order], items[order // keys.shape[1]]
    is_overflow = np.zeros(len(keys), bool)
    is_overflow[_LONG_LIST_THRESHOLD:] = (
        keys[_LONG_LIST_THRESHOLD:] == keys[:-_LONG_LIST_THRESHOLD]
    )
    for mask, overflow_route in ((~is_overflow, None), (is_overflow, -1 - items.min())):
        shards = ((keys[mask] >> 32) * n_shards >> 32).astype(np.int64)
        bounds = run_bounds(shards)
        shards = shards[bounds[:-1]]
        yield {
            "route": (
                shards
                if overflow_route is None
                else np.full(len(shards), overflow_route)
            ),
            "shard": shards,
            "keys": RaggedArray(keys[mask].astype(np.uint32), bounds).as_binary(),
            "items": RaggedArray(items[mask], bounds).as_binary(),
        }


def _emit_postings(
    keys_of: KeyExtractor, n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    keys, items = [], []
    for batch in slices(batches):
        keys.append(keys_of(batch))
        items.append(batch["item"].to_numpy().copy())
        if sum(chunk.size for chunk in keys) >= POSTINGS_PER_BATCH:
            yield from _build_packets(
                np.concatenate(keys), np.concatenate(items), n_shards
            )
            keys, items = [], []
    if keys:
        yield from _build_packets(np.concatenate(keys), np.concatenate(items), n_shards)


def _filter_shared_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for packets in rebatch_by_keys(batches, ["route"]):
        keys = RaggedArray.of_bytes(packets["keys"])
        shards = np.repeat(
            packets["shard"].to_numpy(), keys.lengths // np.uint32().nbytes
        )
        bucket_ids = shards.astype(np.uint64) << 32 | keys.values.view(np.uint32)
        items = RaggedArray.of_bytes(packets["items"]).values.view(np.int64)
        sizes = np.full(len(items), POSTINGS_PER_BATCH)
        if packets["route"][0].as_py() >= 0:
            # Within a shard, 32 bits identify a key, so pack key and index into a uint64 to sort.
            order = np.sort(
                bucket_ids << 32 | np.arange(len(bucket_ids), dtype=np.uint64)
            ).astype(np.uint32)
            is_start = is_run_start(bucket_ids[order])
            shared_idx = order[~(is_start & np.append(is_start[1:], True))]
            bucket_ids = bucket_ids[shared_idx]
            items = items[shared_idx]
            # Short lists are complete here. Key them by a hash of their items to merge duplicates.
            lists = RaggedArray(mix64(items), run_bounds(bucket_ids))
            is_short = lists.lengths < _LONG_LIST_THRESHOLD
            bucket_ids = lists.spread(
                np.where(is_short, lists.sums(np.uint64), bucket_ids[lists.starts])
            )
            sizes = lists.spread(lists.lengths)
        postings = pa.table(
            {"bucket": bucket_ids.view(np.int64), "item": items, "size": sizes}
        )
        merged = postings.group_by(["bucket", "item"], use_threads=False)
        merged = merged.aggregate([("size", "count"), ("size", "max")]).combine_chunks()
        for batch in merged.to_batches():
            yield dict(zip(("bucket", "item", "times", "rough_size"), batch.columns))


def find_shared_buckets(
    items: DataFrame, keys_of: KeyExtractor, n_postings: int, min_shared: int = 1
) -> DataFrame:
    """Index each ``item`` (a unique non-negative id) by its keys and keep the shared posting lists.

    Return ``bucket``, ``item``, ``times`` (the number of the item's keys that map to the bucket)
    and ``rough_size``, which is large for a long list. Items that share a key always share its
    bucket. Key collisions occur about once per few thousand postings and can cause false positives,
    but never false negatives. Items with fewer than ``min_shared`` shared keys in total cannot be
    candidates and are dropped.

    Nearly all keys are unique, so postings are shuffled as packed arrays rather than individual
    rows. ``n_postings`` is only used to size the shards. ``items`` must be a materialized table so
    that a retried task packs the same postings together.
    """
    n_shards = max(
        2 * parallelism(items.sparkSession), -(-n_postings // POSTINGS_PER_BATCH)
    )
    packets = map_partitions(
        items, partial(_emit_postings, keys_of, n_shards), _PACKET_SCHEMA
    )
    partitioned_df = packets.repartition("route").sortWithinPartitions("route")
    schema = "bucket long, item long, times int, rough_size int"
    shared_df = map_partitions(partitioned_df, _filter_shared_postings, schema)
    agg_exprs = F.sum("times").cast("int").alias("times"), F.max("rough_size").alias(
        "rough_size"
    )
    if min_shared == 1:
        return shared_df.groupBy("bucket", "item").agg(*agg_exprs)
    # Partition by item so both sums share one shuffle. An item has at most one row per key.
    merged_df = shared_df.repartition("item").groupBy("bucket", "item").agg(*agg_exprs)
    counted_df = merged_df.withColumn(
        "n_shared", F.sum("times").over(Window.partitionBy("item"))
    )
    return counted_df.filter(F.col("n_shared") >= min_shared).drop("n_shared")


class InvertedIndex:
    """Posting lists for a block of items, each identified by its row index in ``buckets``."""

    def __init__(self, buckets: RaggedArray):
        self._n_items = len(buckets)
        self._names = sorted_set(buckets.values)
        list_ids = self._names.searchsorted(buckets.values)
        self._postings = sorted_set(list_ids * self._n_items + buckets.owners())
        self._bounds = run_bounds(self._postings // self._n_items)

    def search(
        self, buckets: np.ndarray, min_shared: int, allowed: np.ndarray
    ) -> np.ndarray:
        """Return ``allowed`` items in at least ``min_shared`` of the buckets, most matches first.

        A qualifying item must appear outside the ``min_shared - 1`` longest lists, so only the
        shorter lists are merged. The long lists are probed by binary search, and candidates that
        can no longer reach the threshold are pruned (DivideSkip: Li, Lu and Lu, ICDE 2008).
        If few items are allowed, the short lists are also probed, as that is cheaper than merging.
        """
        list_ids = self._names.searchsorted(buckets)
        list_ids = list_ids[self._names.take(list_ids, mode="clip") == buckets]
        lengths = self._bounds[list_ids + 1] - self._bounds[list_ids]
        order = np.argsort(lengths)
        n_short = max(len(list_ids) - min_shared + 1, 0)
        short_idx = order[:n_short]
        probe_lists = list_ids[order[n_short:]]

        candidates = np.flatnonzero(allowed)
        if _MERGES_PER_PROBE * len(candidates) * n_short < lengths[short_idx].sum():
            counts = np.zeros(self._n_items, np.int64)
            probe_lists = list_ids[order]
        else:
            merged = self._postings[
                concat_ranges(self._bounds[list_ids[short_idx]], lengths[short_idx])
            ]
            counts = (
                np.bincount(merged % self._n_items, minlength=self._n_items) * allowed
            )
            candidates = np.flatnonzero(counts)
        while len(probe_lists) and len(candidates):
            n_lists = max(_LISTS_PER_SKIP, _PROBES_PER_SKIP // len(candidates))
            probes = probe_lists[:n_lists, None] * self._n_items + candidates
            found = self._postings.take(
                self._postings.searchsorted(probes), mode="clip"
            )
            counts[candidates] += (found == probes).sum(axis=0)
            probe_lists = probe_lists[n_lists:]
            candidates = candidates[counts[candidates] + len(probe_lists) >= min_shared]
        return candidates[np.argsort(-counts[candidates], kind="stable")]
