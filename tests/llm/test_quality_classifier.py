import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyflow.llm import queries
from tallyflow.llm.arrays import RaggedArray, lengths_to_bounds
from tallyflow.llm.attention import AttentionModel
from tallyflow.llm.passages import PASSAGE_WORDS, encode_passages
from tallyflow.llm.quality_classifier import (
    fit_classifier,
    filter_by_score,
    score_documents,
)
from tests.comparing import assert_rows_equal, create_df, collect_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    prose,
    read_stored_rows,
    add_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, label int"


def encode_texts(texts) -> RaggedArray:
    return encode_passages(RaggedArray.of_bytes(pa.array(texts)))


def make_text_with_bad_passage(seed: int, bad_index: int | None) -> str:
    """Generate a ten-passage text with the passage at ``bad_index``, if any, in uppercase."""
    words = enumerate(prose(seed, 10 * PASSAGE_WORDS))
    return " ".join(
        word.upper() if n // PASSAGE_WORDS == bad_index else word for n, word in words
    )


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_classifier_is_accurate_on_held_out_documents(spark, data_dir):
    tables_dir = data_dir / "sf0.01"
    labels = dict(read_stored_rows(tables_dir, "labels", "doc_id", "quality"))
    rows = collect_rows(queries.quality_scores(spark, str(tables_dir)))
    assert len(rows) == len(read_stored_rows(tables_dir, "documents", "doc_id"))
    for doc_id, held_out, score, predicted, *_ in rows:
        assert (held_out, predicted) == (
            is_held_out(doc_id),
            score >= 0.5,
        ) and 0 <= score <= 1
    assert (
        np.mean(
            [labels[row[0]] == row[3] for row in rows if row[1] and row[0] in labels]
        )
        > 0.97
    )


def test_held_out_labels_do_not_leak_into_training(spark, corpus_tables, tmp_path):
    labels = read_stored_rows(corpus_tables, "labels", "doc_id", "quality")
    flipped_labels = [
        {"doc_id": doc_id, "quality": label ^ is_held_out(doc_id)}
        for doc_id, label in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    docs = spark.read.parquet(str(corpus_tables / "documents.parquet"))
    baseline = queries.fit_quality_model(docs, str(corpus_tables))
    retrained = queries.fit_quality_model(docs.repartition(3), str(tmp_path))
    assert all(
        np.array_equal(baseline.weights[name], retrained.weights[name])
        for name in baseline.weights
    )


def test_attention_is_highest_on_bad_passage():
    bad_indices = [i // 2 % 10 if i % 2 else None for i in range(240)]
    bags = encode_texts(
        [
            make_text_with_bad_passage(seed, index)
            for seed, index in enumerate(bad_indices)
        ]
    )
    labels = np.array([index is None for index in bad_indices], float)
    predictions = AttentionModel.fit(bags.span(0, 200), labels[:200]).apply(
        bags.span(200, 240)
    )
    assert np.array_equal(predictions.scores >= 0.5, labels[200:])
    assert (
        predictions.attention.reshape(-1, 10).argmax(axis=1)[1::2].tolist()
        == bad_indices[201::2]
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    bags = RaggedArray(rng.normal(size=(9, 4)), lengths_to_bounds([1, 5, 3]))
    labels = np.array([1, 0, 0.5])
    model = AttentionModel.untrained(4)
    model.weights["classify"] += rng.normal(size=model.weights["classify"].shape)

    def compute_loss() -> float:
        scores = model.apply(bags).scores
        return -np.mean(labels * np.log(scores) + (1 - labels) * np.log(1 - scores))

    for name, gradient in model.apply(bags).gradients(labels).items():
        delta = 1e-7 * rng.normal(size=gradient.shape)
        loss_before = compute_loss()
        model.weights[name] += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3, abs=1e-13
        )


def test_passage_encoding_covers_full_text_and_is_batch_independent():
    texts = [text or "" for _, text in EDGE_CASE_DOCUMENTS]
    for text, bag in zip(texts, encode_texts(texts), strict=True):
        assert len(bag) == max(-(-len(brute_force.words(text)) // PASSAGE_WORDS), 1)
        assert np.allclose(bag, encode_texts([text])[0])


def test_scoring_and_filtering_handle_edge_case_rows_and_labels(spark):
    examples = [
        (n, make_text_with_bad_passage(n, 9 if n % 2 else None)) for n in range(60)
    ]
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(50)]
    labels += [
        (0, 1),
        (2, None),
        (None, 0),
        (404, 1),
        (4, 7),
        (2_000_000, 1),
        (1_000_000, 0),
    ]
    rows = examples + EDGE_CASE_DOCUMENTS
    docs = documents(spark, rows)
    model = fit_classifier(docs, create_df(spark, LABELS_SCHEMA, labels))

    scores = model.apply(encode_texts([text or "" for _, text in rows])).scores
    assert (scores[50:60] >= 0.5).tolist() == [True, False] * 5
    score_rows = collect_rows(score_documents(docs, model).select("score"))
    assert np.allclose(sorted(score for (score,) in score_rows), sorted(scores))
    filtered_df = filter_by_score(docs, model)
    assert filtered_df.columns == docs.columns
    assert_rows_equal(
        filtered_df,
        add_clashing_columns(row for row, score in zip(rows, scores) if score >= 0.5),
    )


@pytest.mark.parametrize("bound", [{"max_documents": 7}, {"max_passages": 75}])
def test_training_sample_respects_limits_without_truncating_documents(
    spark, monkeypatch, bound
):
    monkeypatch.setattr(
        AttentionModel, "fit", lambda bags, labels, seed: bags.lengths.tolist()
    )
    docs = documents(
        spark,
        [(doc_id, make_text_with_bad_passage(doc_id, None)) for doc_id in range(30)],
    )
    labels_df = create_df(spark, LABELS_SCHEMA, [(doc_id, 1) for doc_id in range(300)])
    assert fit_classifier(docs, labels_df, **bound) == [10] * 7


def test_score_is_one_half_without_training_labels(spark):
    model = fit_classifier(documents(spark, []), create_df(spark, LABELS_SCHEMA, []))
    assert_rows_equal(
        score_documents(documents(spark, [(1, None)]), model), [(1, 0.5, 1, 1.0)]
    )
    assert_rows_equal(score_documents(documents(spark, []), model), [])
