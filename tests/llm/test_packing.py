from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyflow.llm.packing import assemble_sequences, tokenize_and_split, pack_sequences
from tallyflow.llm.packing_plan import best_fit_decreasing, plan_packing
from tallyflow.llm.queries import TRAINING_VOCABULARY
from tallyflow.llm.tokenizing import vocabulary_path
from tests.comparing import assert_rows_equal, create_df, collect_rows
from tests.llm.corpus import documents

histograms = st.dictionaries(
    st.integers(1, 60), st.integers(1, 40) | st.integers(1, 10**12)
)


def count_sequences(plan) -> int:
    return sum(pattern.count for pattern in plan)


def assert_gapless(packed_df, capacity: int) -> int:
    """Assert that sequences are contiguous and within capacity, and return the sequence count."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in collect_rows(
        packed_df.select("sequence_id", "offset", "length")
    ):
        sequences[sequence_id].append((offset, length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    return len(sequences)


@given(histograms, st.integers(1, 30))
@settings(deadline=None, max_examples=200)
def test_plan_assigns_each_piece_once_within_capacity(histogram, n_groups):
    assigned_counts = Counter()
    for pattern in plan_packing(histogram, 60, n_groups):
        assert 0 < sum(pattern.lengths) <= 60 and pattern.count > 0
        for length in pattern.lengths:
            assigned_counts[length] += pattern.count
    assert assigned_counts == histogram


@given(st.lists(st.integers(1, 60)))
def test_histogram_best_fit_matches_per_item_best_fit(lengths):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max((load for load in loads if load + length <= 60), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    plan = best_fit_decreasing([], Counter(lengths), 60)
    assert sorted(sum(p.lengths) for p in plan for _ in range(p.count)) == sorted(loads)


def test_plan_outperforms_best_fit_on_its_worst_case():
    histogram = {510: 6000, 270: 6000, 260: 6000, 230: 12000}
    assert count_sequences(best_fit_decreasing([], histogram, 1000)) == 11000
    assert count_sequences(plan_packing(histogram, 1000)) < 9000 * 1.01


def test_splits_only_oversized_documents_and_packs_efficiently(spark, corpus):
    path = vocabulary_path(TRAINING_VOCABULARY)
    capacity = 256
    rows = [
        *corpus,
        *((-n, " a" * n) for n in (capacity - 1, capacity, 2 * capacity - 1)),
    ]
    packed_df = pack_sequences(
        tokenize_and_split(documents(spark, rows), path, 2, capacity), capacity
    )

    expected = []
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        boundaries = [0, *reversed(range(len(ids), 0, -capacity))]
        for piece_index, (start, end) in enumerate(pairwise(boundaries)):
            expected.append(
                (doc_id, piece_index, start, end - start, ids[start:end].tobytes())
            )
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)
    assert (
        assert_gapless(packed_df, capacity)
        < sum(row[3] for row in expected) / capacity * 1.01
    )

    expected_bytes = b"".join(
        row[0]
        for row in collect_rows(packed_df.orderBy("sequence_id", "offset")[["ids"]])
    )
    sequences = collect_rows(assemble_sequences(packed_df).orderBy("sequence_id"))
    assert b"".join(ids for _, ids, _, _ in sequences) == expected_bytes
    assert all(len(ids) == 4 * sum(lengths) for _, ids, lengths, _ in sequences)


def test_duplicate_rows_with_skewed_length_get_distinct_positions(spark):
    clashing_columns = dict.fromkeys(
        ["rank", "salt", "piece", "each", "draw", "offset"], F.lit("mine")
    )
    pieces_df = (
        spark.range(3000).select(F.lit(3).alias("length")).withColumns(clashing_columns)
    )
    packed_df = pack_sequences(
        pieces_df.withColumn("tags", F.create_map(F.lit(1), F.lit(2))), 10
    ).drop("tags")
    assert assert_gapless(packed_df, 10) == 1000
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset").distinct(), [(3, *["mine"] * 5)]
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_sequences(create_df(spark, "length int", [(5,), (length,)]), 10)


def test_empty_input_returns_no_sequences(spark):
    pieces_df = tokenize_and_split(
        documents(spark, []), vocabulary_path(TRAINING_VOCABULARY), 2, 16
    )
    assert_rows_equal(assemble_sequences(pack_sequences(pieces_df, 16)), [])
