from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tallyflow.llm.arrays import RaggedArray
from tallyflow.llm.piece_lattice import PieceModel
from tallyflow.llm.piece_sampling import decode_pieces, sample_pieces
from tallyflow.llm.queries import PIECE_MODEL
from tallyflow.llm.tokenizing import vocabulary_path
from tests.comparing import assert_rows_equal, create_df, collect_rows
from tests.llm.corpus import documents


@pytest.fixture(scope="module")
def path() -> str:
    return vocabulary_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def model(path) -> PieceModel:
    return PieceModel(Path(path).read_bytes())


@pytest.fixture(scope="module")
def library(path) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=path)


def sample(model, texts, seeds, alpha=0.2) -> list[list[int]]:
    text_bytes = RaggedArray.of_bytes(pa.array(texts, pa.string()))
    return [
        row.tolist()
        for row in model.sample(text_bytes, np.array(seeds, np.int64), alpha)
    ]


def enumerate_segmentations(processor, text):
    if not text:
        yield ()
    for end in range(1, len(text) + 1):
        if (piece_id := processor.piece_to_id(text[:end])) != processor.unk_id():
            yield from (
                (piece_id, *rest)
                for rest in enumerate_segmentations(processor, text[end:])
            )


@pytest.mark.parametrize("alpha", [0, 0.2, 1])
def test_sampled_segmentations_match_exact_distribution(model, library, alpha):
    n_samples = 60_000
    segmentations = list(enumerate_segmentations(library, "▁thé▁and"))
    weights = np.array(
        [
            np.exp(alpha * model.log_probability[list(ids)].sum())
            for ids in segmentations
        ]
    )
    observed = Counter(
        map(tuple, sample(model, ["thé and"] * n_samples, range(n_samples), alpha))
    )
    assert len(segmentations) > 20 and observed.keys() <= set(segmentations)
    expected = n_samples * weights / weights.sum()
    assert np.all(
        np.abs([observed[ids] for ids in segmentations] - expected)
        < 5 * np.sqrt(expected) + 2
    )


@given(texts=st.lists(st.text() | st.text(" \n▁ab<>s/"), max_size=5))
@settings(deadline=None)
def test_sampling_round_trips_and_is_batch_independent(model, library, texts):
    batch_ids = sample(model, texts, range(len(texts)))
    assert [library.decode(ids) if ids else "" for ids in batch_ids] == texts
    assert [
        sample(model, [text], [seed])[0] for seed, text in enumerate(texts)
    ] == batch_ids


def test_document_sampling_round_trips_and_is_deterministic_per_key_and_seed(
    spark, corpus, path
):
    docs = documents(spark, corpus)
    encoded_df = sample_pieces(docs, path)
    assert_rows_equal(
        decode_pieces(encoded_df, path),
        [(doc_id, text or "") for doc_id, text in corpus],
    )

    def count_samples(df):
        return Counter(
            collect_rows(df.selectExpr("doc_id", "xxhash64(piece_ids)", "lossless"))
        )

    baseline = count_samples(encoded_df)
    assert all(lossless for *_, lossless in baseline)
    assert count_samples(sample_pieces(docs.repartition(3), path)) == baseline
    assert (count_samples(sample_pieces(docs, path, seed=1)) & baseline).total() < 20


def test_decode_handles_nulls_control_pieces_and_invalid_bytes(spark, library, path):
    word_id = library.piece_to_id("▁the")
    invalid_byte_id = library.piece_to_id("<0xFF>")
    rows = [(1, None), (2, []), (3, [1, word_id, None, 2]), (None, [invalid_byte_id])]
    decoded_df = decode_pieces(
        create_df(spark, "doc_id long, piece_ids array<int>", rows), path
    )
    assert_rows_equal(decoded_df, [(1, ""), (2, ""), (3, "the"), (None, "\ufffd")])


def test_decode_rejects_out_of_vocabulary_id(model):
    with pytest.raises(ValueError, match="piece ids"):
        model.decode(RaggedArray.of_lists(pa.array([[-1]])))


def test_empty_input_returns_no_rows(spark, path):
    assert_rows_equal(
        decode_pieces(sample_pieces(documents(spark, []), path), path), []
    )
