"""Tests for the components shared by line-level and document-level deduplication."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyflow.llm import similarity_links
from tallyflow.llm.arrays import RaggedArray, mix64, sorted_set
from tallyflow.llm.groups import with_group_aggregates
from tallyflow.llm.minhash import BitmapFilter, are_similar, compute_signatures
from tallyflow.llm.near_duplicates import DocumentSimilarity
from tallyflow.llm.postings import InvertedIndex, find_shared_buckets
from tallyflow.llm.tables import workspace
from tallyflow.llm.tasks import rebatch_by_rows, rebatch_by_keys
from tallyflow.llm.union_find import find_roots
from tests.comparing import assert_rows_equal, create_df, collect_rows
from tests.llm import brute_force
from tests.llm.corpus import replace_random_words, prose


def partition(pairs) -> set[frozenset]:
    groups = defaultdict(set)
    for member, group in pairs:
        groups[group].add(member)
    return set(map(frozenset, groups.values()))


@pytest.mark.parametrize("links_per_task", [150, 100_000])
def test_union_find_handles_chain_star_and_random_graphs(spark, links_per_task):
    randrange = random.Random(0).randrange
    links = [(node, node + 1) for node in range(400)] + [
        (500, node) for node in range(500, 900)
    ]
    links += [(randrange(900, 1300), randrange(900, 1300)) for _ in range(200)] * 2
    expected = brute_force.find_connected_components(1300, links)
    nodes = {node for link in links for node in link}
    with workspace(spark) as store:
        roots = collect_rows(
            find_roots(create_df(spark, "a long, b long", links), store, links_per_task)
        )
    assert len(roots) == len(nodes)
    assert partition(roots) == partition((node, expected[node]) for node in nodes)


def test_shared_buckets_are_complete_regardless_of_size(spark):
    def compute_keys(batch):
        items = batch["item"].to_numpy()
        pair_keys = items // 2
        skewed_keys = np.where(items % 3, items, -1)
        return mix64(
            np.column_stack([pair_keys, pair_keys, skewed_keys, items]) * 4
            + np.arange(4)
        )

    postings = find_shared_buckets(
        spark.range(900).toDF("item"), compute_keys, n_postings=3600
    )
    pairs = {frozenset({item, item + 1}) for item in range(0, 900, 2)}
    postings_by_count = {
        n: postings.filter(f"times = {n}").select("item", "bucket") for n in (1, 2)
    }
    actual = {
        count: partition(collect_rows(df)) for count, df in postings_by_count.items()
    }
    assert actual == {1: {frozenset(range(0, 900, 3))}, 2: pairs}


def test_items_below_min_shared_produce_no_postings(spark):
    def compute_keys(batch):
        items = batch["item"].to_numpy()
        pair_keys = np.where(items < 40, items // 2, items)
        group_keys = np.where(items < 9, 0, items)
        return mix64(
            np.column_stack([0 * items, pair_keys, group_keys, items]) * 4
            + np.arange(4)
        )

    postings = find_shared_buckets(
        spark.range(900).toDF("item"), compute_keys, 3600, min_shared=3
    )
    assert_rows_equal(
        postings.groupBy("item").sum("times"), [(item, 3) for item in range(9)]
    )


keys = st.lists(st.integers(0, 60), min_size=1, max_size=50)


@given(st.lists(keys, min_size=1, max_size=12), keys, st.integers(1, 30))
@settings(deadline=None)
def test_prefix_and_skip_merge_matches_full_merge(items, probe, min_shared):
    index = InvertedIndex(RaggedArray.of_lists(pa.array(items)))
    allowed = np.arange(len(items)) != 1
    counts = np.array([sum(key in item for key in probe) for item in items]) * allowed
    matches = index.search(np.array(probe), min_shared, allowed)
    assert sorted(matches) == list(np.flatnonzero(counts >= min_shared))


@pytest.mark.parametrize("n_allowed", [0, 1, 30, 300])
def test_search_with_restricted_candidates_matches_full_merge(n_allowed):
    items = [random.Random(seed).sample(range(80), 60) for seed in range(300)]
    index = InvertedIndex(RaggedArray.of_lists(pa.array(items)))
    matches = index.search(np.array(items[0]), 45, np.arange(300) < n_allowed)
    assert sorted(matches) == [
        n for n in range(n_allowed) if len({*items[0]} & {*items[n]}) >= 45
    ]


@given(
    st.lists(keys, min_size=1, max_size=12),
    keys,
    st.integers(0, 12),
    st.integers(1, 100),
)
@settings(deadline=None)
def test_bitmap_filter_has_no_false_negatives(items, probe, start, min_percent):
    probe_set, *sets = (
        sorted_set(mix64(np.array(members))) for members in (probe, *items, probe)
    )
    similar = set(np.flatnonzero(are_similar(probe_set, sets, min_percent)))
    candidates = set(range(start, len(sets)))
    assert (
        similar & candidates
        <= set(BitmapFilter(sets, min_percent).near(probe_set, start))
        <= candidates
    )


def test_near_threshold_cluster_needs_few_comparisons_and_preserves_components(
    monkeypatch,
):
    comparison_counts = []

    def spy_are_similar(probe_set, candidates, min_percent):
        comparison_counts.append(len(candidates))
        return are_similar(probe_set, candidates, min_percent)

    monkeypatch.setattr(similarity_links, "are_similar", spy_are_similar)
    # Synthetic variants of one text, edited so most pairs fall just below the similarity threshold.
    texts = [
        " ".join(replace_random_words(prose(0, 300), seed, 5 + seed % 3))
        for seed in range(1, 301)
    ]
    similarity = DocumentSimilarity(shingle_words=4)
    items = [*range(len(texts))]
    shingles = similarity.shingles(pa.array(texts * 2))
    buckets = RaggedArray.of_buffers(
        [row.tobytes() for row in compute_signatures(shingles, 128)], np.int64
    )
    roles = np.repeat([similarity_links._STRAY, similarity_links._VISITOR], len(texts))
    links = [
        *similarity_links._search_tile(
            similarity, roles, items * 2, buckets, [*shingles]
        )
    ]
    expected = brute_force.cluster_by_similarity(
        [brute_force.word_shingles(t, 4) for t in texts]
    )
    assert (
        links and brute_force.find_connected_components(len(texts), links) == expected
    )
    assert sum(comparison_counts) < 2 * len(texts)


def test_hot_key_is_distributed_across_salts(spark):
    skewed_df = spark.range(4000).withColumn("key", F.least(F.col("id"), F.lit(1)))
    result_df = with_group_aggregates(skewed_df, ["key"], ["id"], size=F.count("*"))
    assert_rows_equal(
        result_df.groupBy("key", "size").count(), [(0, 1, 1), (1, 3999, 3999)]
    )
    assert (
        max(size for _, size in collect_rows(result_df.groupBy("salt").count())) < 700
    )


def test_rebatching_ignores_input_batch_boundaries():
    parts = [1, 1], [], [1, 2, 3], [3]
    batches = [pa.record_batch({"k": pa.array(part, pa.int64())}) for part in parts]
    groups = rebatch_by_keys(batches, ["k"])
    assert [group["k"].to_pylist() for group in groups] == [[1, 1, 1], [2], [3, 3]]
    assert [chunk["k"].to_pylist() for chunk in rebatch_by_rows(batches, 4)] == [
        [1, 1, 1, 2],
        [3, 3],
    ]
