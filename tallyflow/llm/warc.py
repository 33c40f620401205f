"""WARC archives: a writer that deduplicates payloads and a reader that tolerates corruption."""

import io
import logging
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.folders import Folder
from tallyflow.llm.documents import sanitize_text
from tallyflow.llm.files import creating, open_file
from tallyflow.llm.groups import with_group_aggregates
from tallyflow.llm.tables import stored, workspace
from tallyflow.llm.tasks import SLICE_BYTES, Columns, map_partitions, slices
from tallyflow.llm.warc_records import (
    CorruptSpan,
    Record,
    encode_record,
    recover_records,
    sha1_base32,
)
from tallyflow.operators.joins import lookup_join
from tallyflow.session import parallelism

_log = logging.getLogger(__name__)

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URI = "about:blank"
_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"

_SPAN_COLUMNS = {"path": "string", "member": "long", "offset": "long", "length": "long"}
_RECORD_COLUMNS = {
    "record_type": "string",
    "record_id": "string",
    "target_uri": "string",
    "captured_at": "string",
    "refers_to": "string",
    "page_id": "string",
    "payload_bytes": "long",
    "payload_digest": "string",
    "fields": "map<string, string>",
    "payload": "binary",
}
_ENTRY_COLUMNS = _SPAN_COLUMNS | {"reason": "string"} | _RECORD_COLUMNS


def _target_uri(url: str | None) -> str:
    return quote(url, safe=_URI_PUNCTUATION) if url else UNKNOWN_URI


def _record_id(page: dict[str, Any], digest: str, date: str, copy_no: int) -> str:
    name = repr((page["page_id"], page["url"], digest, date, copy_no))
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _page_record(row: dict[str, Any], date: str, compress: bool) -> bytes:
    page = row["page"]
    first_page = row["first"]
    payload = row["payload"]
    digest = sha1_base32(payload)
    is_response = page == first_page and row["copy_no"] == 1
    fields = {
        "WARC-Type": "response" if is_response else "revisit",
        "WARC-Record-ID": _record_id(page, digest, date, row["copy_no"]),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if not is_response:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(first_page, digest, date, 1),
            "WARC-Refers-To-Target-URI": _target_uri(first_page["url"]),
            "WARC-Refers-To-Date": date,
        }
    http_header = _HTTP_HEADER.format(len(payload)).encode()
    return encode_record(
        fields, http_header + payload if is_response else http_header, compress
    )


def _warcinfo_record(folder: str, name: str, date: str, compress: bool) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{folder}/{name}').urn}>",
        "WARC-Date": date,
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    return encode_record(
        fields, b"software: tallyflow\r\nformat: WARC 1.1\r\n", compress
    )


def _with_first_page_per_payload(pages: DataFrame) -> DataFrame:
    """Add each payload's ``first`` page and a ``copy_no`` that distinguishes duplicate rows."""
    page_id = F.col("page_id").cast("long")
    page = F.struct(
        page_id.isNull().alias("lacks_id"),
        page_id.alias("page_id"),
        sanitize_text("url").alias("url"),
    )
    df = pages.select(
        page.alias("page"), sanitize_text("html").cast("binary").alias("payload")
    )
    df = df.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    df = with_group_aggregates(df, ["digest"], ["page"], first=F.min("page"))
    copy_no = F.row_number().over(Window.partitionBy("digest", "salt").orderBy("page"))
    return df.select("page", "first", "payload", copy_no.alias("copy_no"))


def write_archives(
    pages: DataFrame,
    folder: Folder,
    captured_at: datetime | None = None,
    compress: bool = True,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new ``folder``.

    Pages are deduplicated by payload: the one with the smallest id (nulls last), then the smallest
    URL, is written as a response. The rest, including duplicate rows, are revisits of it. Null
    html becomes an empty payload, a null or empty URL becomes ``UNKNOWN_URI``, and other columns
    are ignored. The id is stored in the extension field ``Page-ID``. The folder is published only
    once it is complete, with one file per non-empty partition.
    """
    date = (
        (captured_at or datetime.now()).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with folder.publishing() as staging, workspace(pages.sparkSession) as store:
        staging_path = staging.qualified_path

        def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            rows = chain.from_iterable(batch.to_pylist() for batch in slices(batches))
            if (first_row := next(rows, None)) is None:
                return
            name = f"part-{TaskContext.get().partitionId():06d}.warc{'.gz' if compress else ''}"
            with creating(f"{staging_path}/{name}") as file:
                file.write(_warcinfo_record(staging_path, name, date, compress))
                for row in chain([first_row], rows):
                    file.write(_page_record(row, date, compress))
            yield {"name": [name]}

        store(
            map_partitions(
                _with_first_page_per_payload(pages), write_partition, "name string"
            )
        )


@dataclass(frozen=True)
class ArchiveReadResult:
    """The valid records and corrupt byte ranges found in a set of archives.

    Both DataFrames have ``path``, ``member``, ``offset`` and ``length``. The last two give a byte
    range in the file or, if ``member`` is set, in the decompressed gzip member at that file offset.
    """

    records: DataFrame
    gaps: DataFrame
    """The quarantined byte ranges, each with the ``reason`` for its first read failure."""


def _entry_row(
    path: str, entry: Record | CorruptSpan, with_content: bool
) -> dict[str, Any]:
    span = {
        "path": path,
        "member": entry.member,
        "offset": entry.offset,
        "length": entry.length,
    }
    if isinstance(entry, CorruptSpan):
        _log.warning("Quarantined %s of %s", entry, path)
        return span | {"reason": entry.reason}
    fields, payload = entry.fields, entry.payload
    return span | {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "target_uri": fields.get("warc-target-uri"),
        "captured_at": fields["warc-date"],
        "refers_to": fields.get("warc-refers-to"),
        "page_id": fields.get("page-id"),
        "payload_bytes": len(payload),
        "payload_digest": sha1_base32(payload),
        "fields": fields if with_content else None,
        "payload": payload if with_content else None,
    }


def _read_file(path: str, with_content: bool) -> Iterator[Columns]:
    with io.BufferedReader(open_file(path), SLICE_BYTES) as file:
        rows, batch_bytes = [], 0
        for entry in recover_records(file):
            rows.append(_entry_row(path, entry, with_content))
            batch_bytes += entry.length
            if batch_bytes >= SLICE_BYTES:
                yield {name: [row.get(name) for row in rows] for name in _ENTRY_COLUMNS}
                rows, batch_bytes = [], 0
        yield {name: [row.get(name) for row in rows] for name in _ENTRY_COLUMNS}


def read_archives(
    spark: SparkSession, path: str, with_content: bool = True
) -> ArchiveReadResult:
    """Read each ``.warc`` and ``.warc.gz`` file under ``path`` once, quarantining corrupt data.

    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) are computed from the bytes stored in
    each record. If ``with_content`` is false, ``payload`` and the header ``fields`` are null.
    """
    reader = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    files = (
        reader.load(path, "binaryFile").select("path").repartition(parallelism(spark))
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for file_path in chain.from_iterable(
            batch["path"].to_pylist() for batch in batches
        ):
            yield from _read_file(file_path, with_content)

    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _ENTRY_COLUMNS.items()
    )
    entries = stored(map_partitions(files, read_partition, schema))
    casts = {
        "page_id": F.col("page_id").try_cast("long"),
        "captured_at": F.col("captured_at").try_cast("timestamp"),
    }
    return ArchiveReadResult(
        records=entries.filter("reason IS NULL").drop("reason").withColumns(casts),
        gaps=entries.filter("reason IS NOT NULL").select(*_SPAN_COLUMNS, "reason"),
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return payload metadata for responses and revisits, resolving each revisit to its response.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and
    ``refers_to``, the page id of a revisit's response. If that response is missing, only
    ``page_id`` and ``record_type`` are populated.
    """
    captures = records.filter(F.col("record_type").isin("response", "revisit"))
    is_revisit = F.col("record_type") == "revisit"
    payload_info = F.struct("page_id", "payload_bytes", "payload_digest")
    responses = captures.filter(~is_revisit).withColumn("source", payload_info)
    sources = (
        responses.groupBy("record_id")
        .agg(F.min(payload_info))
        .toDF("refers_to", "source")
    )
    resolved = lookup_join(captures.filter(is_revisit), sources, ["refers_to"])
    return responses.unionByName(resolved).select(
        "page_id",
        "source.payload_bytes",
        "source.payload_digest",
        "record_type",
        F.when(is_revisit, F.col("source.page_id")).alias("refers_to"),
    )
