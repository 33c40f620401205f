import numpy as np
import pyarrow as pa
import pytest

from tallyflow.llm.arrays import RaggedArray
from tallyflow.llm.line_dedup import (
    LineSimilarity,
    deduplicate_lines,
    drop_repeated_lines,
)
from tallyflow.llm.minhash import compute_fast_signatures
from tests.comparing import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    replace_random_words,
    sort_by_id,
    prose,
    add_clashing_columns,
)


def without_repeats(rows):
    """Yield each document's ID, deduplicated text, non-blank line count and removed line count."""
    rows = sort_by_id(rows)
    all_lines = (line for _, text in rows for line in (text or "").split("\n"))
    distinct_lines = list(dict.fromkeys(filter(brute_force.words, all_lines)))
    roots = brute_force.cluster_by_similarity(
        [brute_force.shingles(line, 5) for line in distinct_lines]
    )
    unseen = {distinct_lines[root] for root in roots}
    for doc_id, text in rows:
        lines, retained_lines = (text or "").split("\n"), []
        for line in lines:
            if line in unseen or not brute_force.words(line):
                retained_lines.append(line)
                unseen.discard(line)
        n_lines = sum(bool(brute_force.words(line)) for line in lines)
        yield doc_id, text and "\n".join(retained_lines), n_lines, len(lines) - len(
            retained_lines
        )


def make_repetitive_documents():
    footer, chain_words = prose(1, 40), prose(2, 400)
    for i in range(100):
        lines = [
            ["Menu"],
            prose(100 + i, 12),
            [],
            replace_random_words(footer, i, i % 8),
        ]
        lines += [chain_words[3 * i : 3 * i + 40], lines[1]]
        yield i * 37 % 101, "\n".join(map(" ".join, lines))


def test_line_deduplication_matches_brute_force(spark, small_blocks):
    rows = [
        *make_repetitive_documents(),
        *(row for row in EDGE_CASE_DOCUMENTS if row[1] != LONG_TEXT),
    ]
    assert_rows_equal(deduplicate_lines(documents(spark, rows)), without_repeats(rows))


def test_drops_document_only_if_all_lines_are_duplicates(spark):
    single_line = LONG_TEXT.replace("\n", " ")[::-1]
    retained_rows = [(1, LONG_TEXT), (2, single_line), (4, None), (5, ""), (6, " \n ")]
    duplicate_rows = [
        (1, LONG_TEXT),
        (3, single_line + " and more"),
        (None, f"\n{LONG_TEXT}"),
    ]
    docs = documents(
        spark, [*duplicate_rows, *retained_rows, (7, f"{LONG_TEXT}\nonly this is new")]
    )
    deduplicated_df = drop_repeated_lines(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        deduplicated_df, add_clashing_columns([*retained_rows, (7, "only this is new")])
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(deduplicate_lines(documents(spark, [])), [])


def test_lsh_bands_have_high_recall_at_threshold_and_exclude_unrelated_lines():
    lines = [
        " ".join(prose(seed, 30))[:size] for seed in range(3000) for size in (104, 84)
    ]
    keys = LineSimilarity().keys(pa.record_batch({"text": lines}))
    assert (keys[::2] == keys[1::2]).any(axis=1).mean() > 0.997
    assert not (keys[:-2] == keys[2:]).any()


@pytest.mark.parametrize("size", [5, 60, 300, 3000])
def test_fast_signatures_estimate_jaccard_and_are_batch_independent(size):
    sets = np.random.default_rng(size).integers(
        2**32, size=(600, size), dtype=np.uint32
    )
    rows = [
        members[:length].tobytes()
        for members in sets
        for length in (size, size * 4 // 5)
    ]
    signatures = compute_fast_signatures(RaggedArray.of_buffers(rows, np.uint32), 224)
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert abs(estimates.mean() - 0.8) < 0.005 and estimates.std() < 1.1 * np.sqrt(
        0.8 * 0.2 / 224
    )
    single_row_with_duplicates = RaggedArray.of_buffers([rows[0] * 9], np.uint32)
    assert np.array_equal(
        compute_fast_signatures(single_row_with_duplicates, 224), signatures[:1]
    )


def test_invalid_utf8_does_not_fail_job(spark):
    # The text is deliberately invalid UTF-8.
    docs = spark.range(2).selectExpr(
        "id AS doc_id", "CAST(X'61FF62' AS STRING) AS text"
    )
    assert_rows_equal(deduplicate_lines(docs), [(0, "a\ufffdb", 1, 0), (1, "", 1, 1)])
