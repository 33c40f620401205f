"""Document fingerprints that support paragraph-level diffs between versions.

A paragraph is a non-blank line with surrounding whitespace stripped. A fingerprint is an
invertible Bloom lookup sketch of the digests of a text's distinct paragraphs. Fingerprints are
deterministic and ignore paragraph order and repetition. Null, empty and blank texts all have the
fingerprint of the empty set.
"""

from collections.abc import Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from tallyflow.llm.bloom_lookup import Sketch
from tallyflow.llm.documents import sanitize_text, select_texts
from tallyflow.llm.tasks import Columns, map_slices

_WHITESPACE = " \t\n\v\f\r"
_SPARK_HASH_SEED = 42
_DIFF_SCHEMA = "likeness double, removed array<long>, added array<long>, attempts int"


def paragraph_digest(line: Column) -> Column:
    """Return the digest that identifies a line in ``removed`` and ``added``."""
    return F.xxhash64(F.btrim(line, F.lit(_WHITESPACE)))


def _build_sketch(text: str) -> Sketch:
    paragraphs = filter(None, map(bytes.strip, text.encode().split(b"\n")))
    return Sketch.of(
        {xxh64_intdigest(paragraph, _SPARK_HASH_SEED) for paragraph in paragraphs}
    )


def _diff_sketches(old: Sketch, new: Sketch) -> dict[str, Any]:
    def to_signed_int64(digests: list[int]) -> list[int]:
        return [digest - (digest >> 63 << 64) for digest in digests]

    difference = old.difference(new)
    return {
        "likeness": difference.likeness,
        "removed": to_signed_int64(difference.removed),
        "added": to_signed_int64(difference.added),
        "attempts": difference.attempts,
    }


def fingerprint_documents(docs_df: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a ``fingerprint`` string for every row, without a shuffle."""

    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        return {
            "fingerprint": [
                str(_build_sketch(text)) for text in batch["text"].to_pylist()
            ]
        }

    return map_slices(
        select_texts(docs_df), fingerprint_batch, "doc_id long, fingerprint string"
    )


def compare_fingerprints(df: DataFrame, old: str, new: str) -> DataFrame:
    """Compare the serialized fingerprints in two columns, treating null as an empty text.

    Return ``doc_id``, the ``removed`` and ``added`` paragraph digests, the number of decoding
    ``attempts``, and ``likeness``: the paragraph sets' Jaccard similarity, or 1 if both are empty.
    """

    def compare_batch(batch: pa.RecordBatch) -> Columns:
        old_sketches, new_sketches = (
            map(Sketch.parse, batch[name].to_pylist()) for name in ("old", "new")
        )
        return {"difference": list(map(_diff_sketches, old_sketches, new_sketches))}

    fingerprint_cols = [
        F.coalesce(name, F.lit(str(_build_sketch("")))) for name in (old, new)
    ]
    pairs_df = df.select(F.col("doc_id").cast("long"), *fingerprint_cols).toDF(
        "doc_id", "old", "new"
    )
    diff_df = map_slices(
        pairs_df, compare_batch, f"doc_id long, difference struct<{_DIFF_SCHEMA}>"
    )
    return diff_df.select("doc_id", "difference.*")


def compare_versions(
    docs_df: DataFrame,
    version_cols: Sequence[str],
    passthrough_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Fingerprint ``text`` and diff it against each of ``version_cols`` in a single pass.

    Return ``passthrough_cols``, the ``fingerprint`` of ``text``, and a struct named after each
    version column with its ``fingerprint`` and the diff fields of :func:`compare_fingerprints`.
    """

    def compare_batch(batch: pa.RecordBatch) -> Columns:
        old_sketches = list(map(_build_sketch, batch["text"].to_pylist()))
        columns = {"fingerprint": list(map(str, old_sketches))}
        for name in version_cols:
            pairs = zip(old_sketches, map(_build_sketch, batch[name].to_pylist()))
            columns[name] = [
                {"fingerprint": str(new), **_diff_sketches(old, new)}
                for old, new in pairs
            ]
        return columns

    schema = StructType([*docs_df.select(*passthrough_cols).schema]).add(
        "fingerprint", "string"
    )
    for name in version_cols:
        schema.add(name, StructType.fromDDL(f"fingerprint string, {_DIFF_SCHEMA}"))
    texts_df = docs_df.select(
        *passthrough_cols,
        *(sanitize_text(name).alias(name) for name in ("text", *version_cols)),
    )
    return map_slices(texts_df, compare_batch, schema)
