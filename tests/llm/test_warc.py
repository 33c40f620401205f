"""WARC read/write tests using synthetic pages and deliberately corrupted archives."""

import base64
import gzip
import hashlib
import io
from datetime import UTC, datetime
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyflow.llm import queries
from tallyflow.llm.sql import ARCHIVED_PAGES_SQL
from tallyflow.llm.warc import read_archives, resolve_revisits, write_archives
from tallyflow.llm.warc_records import (
    CorruptSpan,
    Record,
    encode_record,
    recover_records,
)
from tests.comparing import assert_rows_equal, create_df, query_rows
from tests.llm.corpus import LONG_TEXT, make_paragraphs

PAGES_SCHEMA = "page_id long, url string, html string"
FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:test>",
    "WARC-Date": "2025-01-01",
}
BLOCKS = [make_paragraphs(number, 2).encode() for number in range(4)]


def encode_records(compress: bool) -> list[bytes]:
    return [encode_record(FIELDS, block, compress) for block in BLOCKS]


def read(content: bytes) -> tuple[list[bytes], list[CorruptSpan]]:
    entries = list(recover_records(io.BytesIO(content)))
    blocks = [entry.block for entry in entries if isinstance(entry, Record)]
    return blocks, [entry for entry in entries if isinstance(entry, CorruptSpan)]


def get_length_and_digest(html: str) -> tuple[int, str]:
    return (
        len(html.encode()),
        base64.b32encode(hashlib.sha1(html.encode()).digest()).decode(),
    )


@pytest.mark.parametrize("compress", [True, False])
def test_round_trip_deduplicates_payloads_and_preserves_all_pages(
    spark, work, compress
):
    embedded_warc = (
        encode_record(FIELDS, b"inner", compress=False).decode() + "\r\n\r\né"
    )
    pages = [
        *((9, "http://a/ é\r\nX: y", "same"), (3, None, "same"), (3, None, "same")),
        *((None, "http://b", "same"), (5, "", None), (4, "http://c", "")),
        *(
            (6, "http://d", embedded_warc),
            (7, "http://e", LONG_TEXT),
            (None, None, "alone"),
        ),
    ]
    folder = work / "odd name%41"
    captured_at = datetime(2025, 1, 2, 3, tzinfo=UTC)
    conflicting_columns = dict.fromkeys(
        ["page", "payload", "digest", "salt", "first"], F.lit(0)
    )
    write_archives(
        create_df(spark, PAGES_SCHEMA, pages).withColumns(conflicting_columns),
        folder,
        captured_at,
        compress,
    )
    result = read_archives(spark, folder.path)

    responses = {3: "same", 4: "", 6: embedded_warc, 7: LONG_TEXT, None: "alone"}
    revisits = [(9, 3), (3, 3), (None, 3), (5, 4)]
    assert_rows_equal(
        resolve_revisits(result.records),
        [
            (page_id, *get_length_and_digest(html), "response", None)
            for page_id, html in responses.items()
        ]
        + [
            (
                page_id,
                *get_length_and_digest(responses[original_id]),
                "revisit",
                original_id,
            )
            for page_id, original_id in revisits
        ],
    )
    responses_df = result.records.filter("record_type = 'response'")[
        "page_id", "payload", "captured_at"
    ]
    assert_rows_equal(
        responses_df,
        [(page_id, html.encode(), captured_at) for page_id, html in responses.items()],
    )
    uri_df = result.records.filter("page_id = 9").select("target_uri")
    assert_rows_equal(uri_df, [("http://a/%20%C3%A9%0D%0AX:%20y",)])
    assert (
        result.records.select("record_id").distinct().count() == result.records.count()
    )
    assert_rows_equal(result.gaps, [])


def test_corrupt_response_is_reported_and_its_revisit_is_retained(spark, work):
    pages_df = create_df(
        spark,
        PAGES_SCHEMA,
        [(1, "u", "precious"), (2, "v", "precious"), (3, "w", "other")],
    )
    write_archives(pages_df, work / "out", compress=False)
    (path,) = (
        p for p in Path(work.path).rglob("*.warc") if b"precious" in p.read_bytes()
    )
    content = path.read_bytes()
    path.write_bytes(content.replace(b"precious", b"prXcious"))

    result = read_archives(spark, work.path)
    end = content.index(b"precious") + len(b"precious\r\n\r\n")
    start = content.rindex(b"WARC/1.1", 0, end)
    assert_rows_equal(
        result.gaps, [(f"file:{path}", None, start, end - start, "bad_digest")]
    )
    expected = [
        (2, None, None, "revisit", None),
        (3, *get_length_and_digest("other"), "response", None),
    ]
    assert_rows_equal(resolve_revisits(result.records), expected)


def test_archived_pages_matches_reference_sql(spark, corpus_tables):
    result_df = queries.archived_pages(spark, str(corpus_tables))
    assert_rows_equal(result_df, query_rows(ARCHIVED_PAGES_SQL, corpus_tables))


def test_empty_input_produces_no_records(spark, work):
    write_archives(create_df(spark, PAGES_SCHEMA, []), work / "out")
    assert_rows_equal(
        resolve_revisits(read_archives(spark, (work / "out").path).records), []
    )


@given(st.booleans(), st.integers(0, 3), st.floats(0.05, 0.9), st.binary(max_size=30))
@settings(deadline=None)
def test_recovery_skips_only_the_corrupt_record(
    compress, corrupt_index, keep_fraction, garbage
):
    records = encode_records(compress)
    records[corrupt_index] = (
        records[corrupt_index][: int(len(records[corrupt_index]) * keep_fraction)]
        + garbage
    )
    blocks, corrupt_spans = read(b"".join(records))
    assert blocks == BLOCKS[:corrupt_index] + BLOCKS[corrupt_index + 1 :]
    start = sum(map(len, records[:corrupt_index]))
    assert [(span.offset, span.length) for span in corrupt_spans] == [
        (start, len(records[corrupt_index]))
    ]


@pytest.mark.parametrize(
    ("sound", "damaged", "reason"),
    [
        (b"WARC/1.1", b"WORC/1.1", "no_record"),
        (b"WARC-Type:", b"WARC-Type", "bad_header"),
        (b"WARC-Date", b"WARC-Fate", "bad_header"),
        (b"Content-Length: ", b"Content-Length: -", "bad_header"),
        (b"Content-Length: 3", b"Content-Length: 4", "bad_length"),
        (b"Content-Length: ", b"Content-Length: 99999999999", "truncated"),
    ],
)
def test_validation_reports_failure_reason(sound, damaged, reason):
    first, *others = encode_records(compress=False)
    blocks, corrupt_spans = read(first.replace(sound, damaged) + b"".join(others))
    assert (blocks, [span.reason for span in corrupt_spans]) == (BLOCKS[1:], [reason])


def test_bad_checksum_and_spurious_markers_merge_into_one_corrupt_span():
    first, second, third, _ = encode_records(compress=True)
    spurious_markers = bytes(40_000) + b"WARC/1.0\r\n" + gzip.compress(b"no")
    corrupt_bytes = second[:-6] + b"??" + second[-4:] + spurious_markers
    blocks, corrupt_spans = read(
        first + corrupt_bytes + third + encode_records(compress=False)[3]
    )
    assert blocks == [BLOCKS[0], *BLOCKS[2:]]
    assert corrupt_spans == [
        CorruptSpan("bad_gzip", offset=len(first), length=len(corrupt_bytes))
    ]


def test_recovers_records_within_single_gzip_member():
    large_record = encode_record(FIELDS, LONG_TEXT.encode(), compress=False)
    blocks, corrupt_spans = read(
        gzip.compress(
            b"junk" + large_record * 10 + encode_records(False)[0], compresslevel=1
        )
    )
    assert blocks == [LONG_TEXT.encode()] * 10 + BLOCKS[:1]
    assert corrupt_spans == [CorruptSpan("no_record", offset=0, length=4, member=0)]
