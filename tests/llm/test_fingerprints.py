import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyflow.llm.bloom_lookup import Sketch, InvertibleBloomTable
from tallyflow.llm.fingerprints import (
    compare_fingerprints,
    compare_versions,
    fingerprint_documents,
    paragraph_digest,
)
from tests.comparing import assert_rows_equal, create_df, collect_rows
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_DOCUMENTS, documents

digests = st.sets(st.integers(0, 2**64 - 1), max_size=120)


@given(digests, digests, digests)
@settings(deadline=None)
def test_sketch_difference_recovers_added_and_removed_digests(shared, removed, added):
    old, new = shared | removed, shared | added
    difference = Sketch.parse(str(Sketch.of(old))).difference(
        Sketch.parse(str(Sketch.of(new)))
    )
    assert (difference.removed, difference.added) == (
        sorted(old - new),
        sorted(new - old),
    )
    assert difference.likeness == (len(old & new) / len(old | new) if old | new else 1)


@given(digests)
def test_folded_table_matches_table_built_at_smaller_size(members):
    assert InvertibleBloomTable.of(members, 64).folded(8) == InvertibleBloomTable.of(
        members, 8
    )


def test_small_diff_decodes_in_one_attempt_and_large_diff_retries():
    old = Sketch.of(set(range(5000)))
    assert old.difference(Sketch.of(set(range(1, 5001)))).attempts == 1
    large_diff = old.difference(Sketch.of(set(range(3000, 8000))))
    assert large_diff.attempts > 5 and large_diff.likeness == 2000 / 8000


@pytest.mark.parametrize(
    "text", ["", "iblt1:0:", "iblt1:1:AAAA", str(Sketch.of({1})).replace(":1:", ":2:")]
)
def test_parse_rejects_malformed_sketch(text):
    with pytest.raises(ValueError):
        Sketch.parse(text)


def test_fingerprints_match_iff_paragraph_sets_match(spark):
    texts = [text for _, text in EDGE_CASE_DOCUMENTS] + ["a\nb", " b\r\n\na\na"]
    fingerprints = dict(
        collect_rows(fingerprint_documents(documents(spark, enumerate(texts))))
    )
    paragraph_sets = [
        frozenset(map(bytes.strip, (text or "").encode().split(b"\n"))) - {b""}
        for text in texts
    ]
    pairs = {
        (fingerprints[doc_id], paragraphs)
        for doc_id, paragraphs in enumerate(paragraph_sets)
    }
    assert len(pairs) == len(set(paragraph_sets)) == len(set(fingerprints.values()))
    assert fingerprint_documents(documents(spark, EDGE_CASE_DOCUMENTS)).count() == len(
        EDGE_CASE_DOCUMENTS
    )


def test_stored_fingerprints_identify_changed_paragraphs(spark):
    versions = [(1, "a\nb\nc", "a\n é \nc"), (2, None, ""), (None, "b", None)]
    versions.append((3, LONG_TEXT, f"é\n{LONG_TEXT}"))
    docs = create_df(spark, "doc_id long, text string, later string", versions)
    lines_df = create_df(spark, "line string", [("b\r",), ("é",)])
    (b_digest,), (e_digest,) = collect_rows(
        lines_df.select(paragraph_digest(F.col("line")))
    )
    expected = [
        (1, 0.5, [b_digest], [e_digest]),
        (2, 1, [], []),
        (None, 0, [b_digest], []),
        (3, 1500 / 1501, [], [e_digest]),
    ]

    version_diff_df = compare_versions(
        docs.withColumn("fingerprint", F.lit(0)), ["later"]
    )
    assert (
        collect_rows(
            version_diff_df.select("doc_id", "later.*").drop("fingerprint", "attempts")
        )
        == expected
    )
    fingerprint_diff_df = compare_fingerprints(
        version_diff_df, "fingerprint", "later.fingerprint"
    )
    assert collect_rows(fingerprint_diff_df.drop("attempts")) == expected


def test_empty_input_returns_no_fingerprints(spark):
    assert_rows_equal(fingerprint_documents(documents(spark, [])), [])
