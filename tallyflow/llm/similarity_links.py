"""Link similar texts without enumerating all pairs within a bucket.

Two items are candidates if they share at least ``min_shared`` keys, and are linked if their full
shingle sets are similar. The returned links form the same connected components as all such links.

1. Prefix filtering: sort each item's buckets by ascending frequency. Candidates share a bucket in
   their prefixes, which exclude the ``min_shared - 1`` most frequent keys (e.g. from boilerplate).
2. Anchor matching: compare each item with one anchor, the highest-weight item in its prefix
   buckets. Matching items form the anchor's cluster (``in_clan``) and need no pairwise comparison,
   so a duplicate group of any size takes linear work. The rest form the anchor's unmatched group.
3. Tile search: split clusters and unmatched groups into blocks (the build side). An item probes
   the blocks of larger groups that contain one of its prefix buckets; an unmatched item also probes
   its own group. A block and one partition of its probes (a ``lane``) form a bounded-size tile,
   searched by one task: bitmaps prune pairs that cannot be similar, the block's inverted index
   finds candidates among the rest, and full shingle sets verify them. The task emits only links
   that merge two components of the tile.

Posting lists are never truncated, so many texts just below the similarity threshold are still
compared pairwise in step 3, though nearly always by bitmap only. That work is distributed across
all tasks and produces no rows.
"""

from collections.abc import Iterator
from functools import cache, partial
from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.arrays import RaggedArray, sorted_set
from tallyflow.llm.groups import with_group_aggregates
from tallyflow.llm.minhash import BitmapFilter, are_similar, is_similar
from tallyflow.llm.postings import InvertedIndex
from tallyflow.llm.tables import Store
from tallyflow.llm.tasks import (
    SLICE_BYTES,
    Columns,
    rebatch_by_keys,
    key_bounds,
    map_partitions,
    map_slices,
    slices,
)
from tallyflow.operators.joins import lookup_join
from tallyflow.session import parallelism

BLOCK_BYTES, BLOCK_ITEMS = 2**22, 2048
_TILE_KEYS = ["group", "block", "lane"]
_IN_CLAN, _STRAY, _VISITOR = range(3)


class Similarity(Protocol):
    min_percent: int
    """The minimum Jaccard similarity of shingle sets, in percent, for linking two texts."""

    @property
    def min_shared(self) -> int:
        """The number of keys that two texts must share to be compared."""

    def shingles(self, texts: pa.Array) -> RaggedArray:
        """Return the hashes of each text's shingles, in any order."""


def _ordered_buckets(postings: DataFrame, min_shared: int) -> DataFrame:
    """Return ``buckets``, rarest first, and a ``weight`` for each item with enough shared keys."""

    def repeat_bucket(entry: Column) -> Column:
        return F.array_repeat(
            entry["bucket"], F.least(entry["times"], F.lit(min_shared))
        )

    # If one shared key is enough, the prefix includes every bucket, so no global order is needed.
    if min_shared == 1:
        with_sizes = postings.withColumnRenamed("rough_size", "size")
    else:
        with_sizes = with_group_aggregates(
            postings, ["bucket"], ["item"], size=F.count("*")
        )
    entries = F.sort_array(F.collect_list(F.struct("size", "bucket", "times")))
    items = with_sizes.groupBy("item").agg(
        F.flatten(F.transform(entries, repeat_bucket)).alias("buckets"),
        F.sum(F.col("size").cast("long") * F.col("times")).alias("weight"),
    )
    return items.filter(F.size("buckets") >= min_shared)


def _choose_anchors(item_buckets: DataFrame, min_shared: int) -> DataFrame:
    """Return the ``anchor`` and shared ``prefix`` buckets of each item that shares any."""
    prefix = F.array_distinct(F.slice("buckets", 1, F.size("buckets") - min_shared + 1))
    postings = item_buckets.select("item", "weight", F.explode(prefix).alias("bucket"))
    best = F.max(F.struct("weight", "item"))
    with_stats = with_group_aggregates(
        postings, ["bucket"], ["item"], best=best, size=F.count("*")
    )
    by_item = with_stats.filter("size > 1").groupBy("item")
    return by_item.agg(
        F.max("best")["item"].alias("anchor"), F.collect_list("bucket").alias("prefix")
    )


def _match_anchor(similarity: Similarity, batch: pa.RecordBatch) -> Columns:
    anchors = batch["anchor_text"].dictionary_encode()
    shingles = similarity.shingles(batch["text"])
    anchor_shingles = similarity.shingles(anchors.dictionary)
    anchor_sets = list(map(sorted_set, anchor_shingles))
    anchor_indices = anchors.indices.to_pylist()
    is_match = batch["is_candidate"].to_numpy(zero_copy_only=False)
    for row in np.flatnonzero(is_match).tolist():
        anchor_set = anchor_sets[anchor_indices[row]]
        is_match[row] = is_similar(
            anchor_set, sorted_set(shingles[row]), similarity.min_percent
        )
    return {"in_clan": is_match}


def _compare_to_anchors(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Flag members that match their anchor (``in_clan``) and add a ``cost`` for block sizing."""
    cost = F.greatest(F.octet_length("text"), F.lit(BLOCK_BYTES // BLOCK_ITEMS)).cast(
        "long"
    )
    members = members.withColumn("cost", cost)
    anchors = members.select("item", "text", "buckets").toDF(
        "anchor", "anchor_text", "theirs"
    )
    n_shared = F.size(
        F.filter("buckets", lambda bucket: F.array_contains("theirs", bucket))
    )
    pairs = lookup_join(members.filter("item != anchor"), anchors, ["anchor"], "inner")
    pairs = pairs.withColumn("is_candidate", n_shared >= similarity.min_shared)
    pairs = pairs.drop("buckets", "theirs")
    schema = "item long, anchor long, prefix array<long>, cost long, in_clan boolean"
    compared = map_slices(pairs, partial(_match_anchor, similarity), schema)
    self_anchored = members.filter("item = anchor").withColumn("in_clan", F.lit(True))
    return compared.unionByName(self_anchored.select(*compared.columns))


def _partition_by_load(load: str) -> Column:
    """Hash-partition items so that each partition gets about ``BLOCK_BYTES`` of ``load``."""
    return F.pmod(F.xxhash64("item", F.lit(load)), F.ceil(F.col(load) / BLOCK_BYTES))


def _assign_blocks(members: DataFrame) -> DataFrame:
    with_group = members.withColumn(
        "group", F.col("anchor") * 2 + F.col("in_clan").cast("long")
    )
    with_load = with_group_aggregates(
        with_group, ["group"], ["item"], load=F.sum("cost")
    )
    return with_load.withColumn("block", _partition_by_load("load")).drop("salt")


def _plan_probes(block_items: DataFrame) -> DataFrame:
    """Return a row for each ``item`` and each ``group`` and ``block`` that it must probe."""
    postings = block_items.withColumn("bucket", F.explode("prefix")).drop("prefix")
    targets = postings.groupBy("bucket", F.struct("load", "group").alias("host")).agg(
        F.min("block").alias("first"),
        F.max("block").alias("last"),
        F.count("*").alias("size"),
        F.min("item").alias("holder"),
        F.min("anchor").alias("their_anchor"),
    )
    is_same_group = F.col("host.group") == F.col("group")
    needs_self_join = is_same_group & ~F.col("in_clan") & (F.col("size") > 1)
    candidates = lookup_join(postings, targets, ["bucket"], "inner")
    candidates = candidates.filter(
        (F.col("host") > F.struct("load", "group")) | needs_self_join
    )
    # Skip item-anchor pairs in either direction, as they have already been compared.
    candidates = candidates.filter(
        "(size > 1 OR holder != anchor) AND their_anchor != item"
    )
    last_block = F.when(is_same_group, F.col("block")).otherwise(F.col("last"))
    probes = candidates.groupBy("item", "cost", F.col("host.group").alias("group"))
    probes = probes.agg(F.sequence(F.min("first"), F.max(last_block)).alias("blocks"))
    return probes.select("item", "cost", "group", F.explode("blocks").alias("block"))


def _assign_lanes(block_items: DataFrame, probes: DataFrame) -> DataFrame:
    """Partition each block's probes into lanes, and replicate the block's items to every lane."""
    probes = with_group_aggregates(
        probes, ["group", "block"], ["item"], demand=F.sum("cost")
    )
    probe_side = probes.withColumn("lane", _partition_by_load("demand")).select(
        *_TILE_KEYS, "item"
    )
    build_side = block_items.join(
        probe_side.select(*_TILE_KEYS).distinct(), ["group", "block"]
    )
    role = F.when(F.col("in_clan"), _IN_CLAN).otherwise(_STRAY)
    probe_side = probe_side.withColumn("role", F.lit(_VISITOR))
    return probe_side.union(build_side.select(*_TILE_KEYS, "item", role))


def _search_tile(
    similarity: Similarity,
    roles: np.ndarray,
    items: list[int],
    buckets: RaggedArray,
    shingles: list,
) -> Iterator[tuple[int, int]]:
    """Link probe rows to build rows. Build rows must come first, with each side sorted by item."""
    n_build_rows = np.count_nonzero(roles != _VISITOR)
    build_sets = [sorted_set(row) for row in shingles[:n_build_rows]]
    bitmaps = BitmapFilter(build_sets, similarity.min_percent)
    get_index = cache(lambda: InvertedIndex(buckets.span(0, n_build_rows)))
    components = np.arange(n_build_rows) * (roles[0] == _STRAY)
    build_row_by_item = {item: row for row, item in enumerate(items[:n_build_rows])}

    for probe_row in range(n_build_rows, len(items)):
        build_row = build_row_by_item.get(items[probe_row], -1)
        probe_component = components[build_row] if build_row >= 0 else probe_row
        probe_set = (
            build_sets[build_row] if build_row >= 0 else sorted_set(shingles[probe_row])
        )
        pending = bitmaps.near(probe_set, build_row + 1)
        chunk_size = 2
        while len(pending := pending[components[pending] != probe_component]):
            mask = np.zeros(n_build_rows, bool)
            mask[pending[:chunk_size]] = True
            pending = pending[chunk_size:]
            chunk_size = 4 * chunk_size
            candidates = get_index().search(
                buckets[probe_row], similarity.min_shared, mask
            )
            if not len(candidates):
                continue
            is_match = are_similar(
                probe_set,
                [build_sets[row] for row in candidates],
                similarity.min_percent,
            )
            for match in candidates[is_match]:
                if components[match] != probe_component:
                    components[components == components[match]] = probe_component
                    yield items[probe_row], items[match]


def _search_tiles(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for tiles in rebatch_by_keys(batches, _TILE_KEYS, min_bytes=SLICE_BYTES):
        roles = tiles["role"].to_numpy()
        items = tiles["item"].to_pylist()
        buckets, links = RaggedArray.of_lists(tiles["buckets"]), []
        shingles = [
            row
            for chunk in slices([tiles])
            for row in similarity.shingles(chunk["text"])
        ]
        for start, stop in pairwise(key_bounds(tiles, _TILE_KEYS)):
            rows = slice(start, stop)
            tile = roles[rows], items[rows], buckets.span(start, stop), shingles[rows]
            links += _search_tile(similarity, *tile)
        yield {"a": [a for a, _ in links], "b": [b for _, b in links]}


def link_similar(
    postings: DataFrame, texts: DataFrame, similarity: Similarity, store: Store
) -> DataFrame:
    """Return verified links between items as an edge list with columns ``a`` and ``b``.

    ``postings`` is the materialized result of :func:`tallyflow.llm.postings.find_shared_buckets`,
    and ``texts`` contains the ``text`` of each ``item``.
    """
    item_buckets = store(_ordered_buckets(postings, similarity.min_shared))
    item_anchors = _choose_anchors(item_buckets, similarity.min_shared)
    members = store(
        item_anchors.join(item_buckets.drop("weight"), "item").join(texts, "item")
    )
    compared = store(_compare_to_anchors(members, similarity))
    block_items = store(_assign_blocks(compared))
    tile_assignments = _assign_lanes(block_items, store(_plan_probes(block_items)))
    tiles = tile_assignments.join(members.select("item", "buckets", "text"), "item")
    # Tiles are compute-heavy for their size, so their partitions must not be coalesced.
    tiles = tiles.repartition(parallelism(texts.sparkSession), *_TILE_KEYS)
    tiles = tiles.sortWithinPartitions(*_TILE_KEYS, "role", "item")
    tile_links = map_partitions(
        tiles, partial(_search_tiles, similarity), "a long, b long"
    )
    return tile_links.union(
        compared.filter("in_clan AND item != anchor").select("item", "anchor")
    )
