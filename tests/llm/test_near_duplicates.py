from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyflow.llm import near_duplicates, queries
from tallyflow.llm.minhash import compute_signatures, word_shingles
from tallyflow.llm.near_duplicates import (
    DocumentSimilarity,
    drop_near_duplicates,
    find_near_duplicates,
)
from tallyflow.llm.sql import NEAR_DUPLICATES_SQL
from tests.comparing import assert_rows_equal, query_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    replace_random_words,
    sort_by_id,
    prose,
    add_clashing_columns,
)


def make_edge_case_documents() -> list[tuple[int, str]]:
    base = prose(1, 150)
    passage = prose(2, 60)
    chain_words = prose(3, 700)
    texts = [
        # Variants ranging from identical to well below the threshold, plus variants of those.
        *(variants := [replace_random_words(base, 100 + n, n % 9) for n in range(120)]),
        *(
            replace_random_words(words, 300 + n, 2)
            for n, words in enumerate(variants[::2])
        ),
        # Documents that share a passage, some with little other content.
        *(passage + prose(500 + n, n % 30) for n in range(60)),
        # A chain of sliding windows in which only neighbouring windows are similar.
        *(chain_words[start : start + 100] for start in range(0, 600, 9)),
        # Pairs exactly at and just below the threshold for four-word shingles.
        *(prose(4, 103)[:size] for size in (103, 83)),
        *(prose(5, 103)[:size] for size in (103, 82)),
        [word.encode().upper().decode() for word in prose(5, 103)],
    ]
    return [(i * 7919 % 1009, " ".join(words)) for i, words in enumerate(texts)]


def leaders(rows, shingle_words):
    shingle_sets = [brute_force.word_shingles(text, shingle_words) for _, text in rows]
    return shingle_sets, brute_force.cluster_by_similarity(shingle_sets)


def test_components_match_brute_force(spark, small_blocks):
    rows = sort_by_id(make_edge_case_documents() + EDGE_CASE_DOCUMENTS)
    shingle_sets, roots = leaders(rows, 4)
    component_sizes = Counter(roots)
    expected = [
        (
            doc_id,
            len(shingles),
            rows[root][0],
            doc_id == rows[root][0],
            component_sizes[root],
        )
        for (doc_id, _), shingles, root in zip(rows, shingle_sets, roots)
    ]
    docs = documents(spark, reversed(rows))
    assert_rows_equal(
        find_near_duplicates(docs, DocumentSimilarity(shingle_words=4)), expected
    )


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    rows = sort_by_id(make_edge_case_documents()[::3] + EDGE_CASE_DOCUMENTS)
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        deduplicated_df,
        add_clashing_columns(rows[root] for root in set(leaders(rows, 5)[1])),
    )


def test_query_matches_reference_sql(spark, corpus_tables):
    result_df = queries.near_duplicates(spark, str(corpus_tables))
    assert_rows_equal(result_df, query_rows(NEAR_DUPLICATES_SQL, corpus_tables))


def test_large_cluster_produces_about_one_link_per_document(spark, monkeypatch):
    original_find_roots = near_duplicates.find_roots
    link_counts = []

    def spy_find_roots(links, store):
        link_counts.append(links.count())
        return original_find_roots(links, store)

    monkeypatch.setattr(near_duplicates, "find_roots", spy_find_roots)
    rows = [
        (doc_id, " ".join(replace_random_words(prose(0, 200), doc_id, 1)))
        for doc_id in range(1, 1501)
    ]
    components_df = find_near_duplicates(documents(spark, rows))
    assert_rows_equal(
        components_df.select("component_id", "component_size").distinct(), [(1, 1500)]
    )
    assert link_counts[0] < 2 * len(rows)


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(find_near_duplicates(documents(spark, [])), [])


@given(st.lists(st.text("aAbÉé \n\t\xa0", max_size=40), max_size=6), st.integers(1, 5))
@settings(deadline=None)
def test_hashing_preserves_shingle_overlap(texts, size):
    hashed = [set(row) for row in word_shingles(pa.array(texts, pa.string()), size)]
    raw = [brute_force.word_shingles(text, size) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in raw for b in raw
    ]


def test_minhash_collisions_follow_binomial_distribution_assumed_by_threshold():
    texts = [
        " ".join(prose(seed, 104)[:size]) for seed in range(2000) for size in (104, 84)
    ]
    similarity = DocumentSimilarity()
    signatures = compute_signatures(
        similarity.shingles(pa.array(texts)), similarity.coordinates
    )
    collisions = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert abs(collisions.mean() - 128 * 0.8) < 0.5
    assert abs(collisions.std() - np.sqrt(128 * 0.8 * 0.2)) < 0.3
    assert 70 < similarity.min_shared < collisions.min()
