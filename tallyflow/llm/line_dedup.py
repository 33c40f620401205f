"""Remove exact and near-duplicate lines across a corpus.

Exact duplicates are first reduced to their earliest occurrence. Each distinct line gets a MinHash
signature of its character shingles, candidates that collide in an LSH band are verified on their
full shingle sets, and union-find merges the matches. Only the earliest line of each connected
component is retained.
"""

from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.arrays import GOLDEN_GAMMA, RaggedArray, mix64
from tallyflow.llm.documents import (
    WORD_PATTERN,
    alias_passthrough_columns,
    let,
    add_row_numbers,
    restore_columns,
)
from tallyflow.llm.groups import with_group_aggregates
from tallyflow.llm.minhash import character_shingles, compute_fast_signatures
from tallyflow.llm.postings import find_shared_buckets
from tallyflow.llm.similarity_links import link_similar
from tallyflow.llm.tables import Store, stored, workspace
from tallyflow.llm.union_find import find_roots


@dataclass(frozen=True)
class LineSimilarity:
    """Jaccard threshold and MinHash LSH parameters for line deduplication.

    A line is represented by its distinct shingles of ``shingle_characters`` code points, without
    normalization. A shorter line is a single shingle. With the default bands, recall is 99.95% for
    pairs with a similarity of exactly 0.8, and 99.9996% at 0.85.
    """

    shingle_characters: int = 5
    min_percent: int = 80
    bands: int = 32
    rows_per_band: int = 7
    min_shared: ClassVar[int] = 1

    def shingles(self, texts: pa.Array) -> RaggedArray:
        return character_shingles(texts, self.shingle_characters)

    def keys(self, batch: pa.RecordBatch) -> np.ndarray:
        shingles = character_shingles(batch["text"], self.shingle_characters, np.uint32)
        signatures = compute_fast_signatures(shingles, self.bands * self.rows_per_band)
        band_keys = mix64(np.arange(self.bands))
        for band_row in np.hsplit(signatures, self.rows_per_band):
            band_keys = band_keys * GOLDEN_GAMMA + band_row
        return mix64(band_keys)


def _split_lines() -> Column:
    return F.split(F.coalesce("text", F.lit("")), "\n")


def _has_word(line: Column) -> Column:
    # The first-character check nearly always short-circuits, avoiding decoding for the regex.
    return (F.ascii(line) > ord(" ")) | line.rlike(WORD_PATTERN)


def _distinct_lines(df: DataFrame) -> DataFrame:
    """Return distinct non-blank lines, each with an ``item`` ID and its ``first`` occurrence."""
    lines_df = df.select(
        "place", F.posexplode_outer(_split_lines()).alias("line_no", "text")
    )
    distinct_lines = lines_df.filter(_has_word(F.col("text"))).groupBy("text")
    distinct_lines = distinct_lines.agg(
        F.min(F.struct("place.*", "line_no")).alias("first")
    )
    return distinct_lines.withColumn("item", F.monotonically_increasing_id())


def _get_retained_lines(
    df: DataFrame, similarity: LineSimilarity, materialize: Store
) -> DataFrame:
    """Return the retained non-blank line numbers as ``survivors`` for each ``row_no`` with any."""
    lines_df = materialize(_distinct_lines(df))
    texts_df = lines_df.drop("first")
    positions_df = lines_df.drop("text")
    postings_df = materialize(
        find_shared_buckets(
            texts_df, similarity.keys, lines_df.count() * similarity.bands
        )
    )
    roots_df = find_roots(
        link_similar(postings_df, texts_df, similarity, materialize), materialize
    )

    members_df = materialize(positions_df.join(roots_df.toDF("item", "root"), "item"))
    members_df = with_group_aggregates(
        members_df, ["root"], ["item"], winner=F.min_by("item", "first")
    )
    retained_df = positions_df.join(
        members_df.filter("item != winner"), "item", "left_anti"
    )
    return retained_df.groupBy("first.row_no").agg(
        F.collect_list("first.line_no").alias("survivors")
    )


def _remove_duplicate_lines(
    docs_df: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Remove duplicate lines from ``text`` and add the ``n_lines`` and ``n_removed`` counts."""
    numbered_df = stored(add_row_numbers(docs_df))
    with workspace(docs_df.sparkSession) as materialize:
        retained_df = stored(_get_retained_lines(numbered_df, similarity, materialize))
    retained_indices = F.coalesce("survivors", F.array())

    def rewrite_lines(lines: Column) -> Column:
        index_if_blank = F.transform(lines, lambda line, i: F.when(~_has_word(line), i))
        return let(
            F.array_compact(index_if_blank),
            lambda indices: build_result(lines, indices),
        )

    def build_result(lines: Column, blank_indices: Column) -> Column:
        output_lines = F.transform(
            F.sort_array(F.concat(retained_indices, blank_indices)), lambda i: lines[i]
        )
        n_lines = (F.size(lines) - F.size(blank_indices)).cast("long")
        return F.struct(
            F.when(F.col("text").isNotNull(), F.array_join(output_lines, "\n")).alias(
                "new_text"
            ),
            n_lines.alias("n_lines"),
            (n_lines - F.size(retained_indices)).alias("n_removed"),
        )

    result_cols = F.inline(F.array(let(_split_lines(), rewrite_lines)))
    joined_df = (
        numbered_df.drop("place")
        .join(retained_df, "row_no", "left")
        .select("*", result_cols)
    )
    return joined_df.withColumn("text", F.col("new_text"))


def deduplicate_lines(
    docs_df: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, ``n_lines`` and ``n_removed`` for every row.

    Lines are split on ``\\n``. The first occurrence by document ID and line number is retained, so
    only one of several identical rows keeps its lines. Blank lines are always retained and are
    excluded from the counts. A null text stays null.
    """
    deduped_df = _remove_duplicate_lines(docs_df.select("doc_id", "text"), similarity)
    return deduped_df.select("doc_id", "text", "n_lines", "n_removed")


def drop_repeated_lines(
    docs_df: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Deduplicate lines like :func:`deduplicate_lines`, but return the input columns.

    Documents that lose all of their non-blank lines are dropped.
    """
    deduped_df = _remove_duplicate_lines(alias_passthrough_columns(docs_df), similarity)
    return restore_columns(
        deduped_df.filter("n_removed = 0 OR n_removed < n_lines"), docs_df
    )
