"""Near-duplicate document detection using an inverted index over MinHash signatures.

Documents with identical shingle sets are first reduced to one representative, which is indexed by
each (position, value) pair of its signature. Two documents match at a position with probability
equal to their Jaccard similarity, so similar documents share many posting lists. Candidate pairs
with enough collisions are found by prefix and skip merging, then verified on their full sets.
"""

from dataclasses import dataclass
from functools import cached_property
from hashlib import blake2b
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.arrays import RaggedArray, mix64, sorted_set
from tallyflow.llm.documents import (
    alias_passthrough_columns,
    add_row_numbers,
    sanitize_text,
    restore_columns,
)
from tallyflow.llm.groups import with_group_aggregates
from tallyflow.llm.minhash import compute_signatures, word_shingles
from tallyflow.llm.postings import find_shared_buckets
from tallyflow.llm.similarity_links import link_similar
from tallyflow.llm.tables import Store, stored, workspace
from tallyflow.llm.tasks import Columns, map_slices
from tallyflow.llm.union_find import find_roots
from tallyflow.operators.joins import lookup_join


@dataclass(frozen=True)
class DocumentSimilarity:
    """Jaccard threshold and MinHash parameters for near-duplicate document detection.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A document is represented by its
    distinct shingles of ``shingle_words`` words. A shorter document is a single shingle.
    """

    shingle_words: int = 5
    min_percent: int = 80
    coordinates: int = 128
    miss_probability: float = 1e-7
    """The false negative rate at exactly ``min_percent``. It drops sharply at higher similarity."""

    @cached_property
    def min_shared(self) -> int:
        """The highest collision threshold that satisfies ``miss_probability``, and at least 1."""
        n, p = self.coordinates, self.min_percent / 100
        binomial_cdf = accumulate(
            comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return max(
            sum(probability <= self.miss_probability for probability in binomial_cdf), 1
        )

    def shingles(self, texts: pa.Array) -> RaggedArray:
        return word_shingles(texts, self.shingle_words)

    def profile(self, batch: pa.RecordBatch) -> Columns:
        buffers = [sorted_set(row).tobytes() for row in self.shingles(batch["text"])]
        shingle_sets = RaggedArray.of_buffers(buffers, np.uint64)
        return {
            "n_shingles": shingle_sets.lengths,
            "digest": [blake2b(buffer, digest_size=16).digest() for buffer in buffers],
            "signature": [
                row.tobytes()
                for row in compute_signatures(shingle_sets, self.coordinates)
            ],
        }

    def keys(self, batch: pa.RecordBatch) -> np.ndarray:
        signatures = RaggedArray.of_bytes(batch["signature"]).values.view(np.uint64)
        return mix64(
            signatures.reshape(-1, self.coordinates)
            + mix64(np.arange(self.coordinates))
        )


def _group(
    rows: DataFrame, similarity: DocumentSimilarity, materialize: Store
) -> DataFrame:
    """Return each row's connected component with its minimum sort key (``first``) and ``size``.

    ``rows`` must be the materialized output of :func:`add_row_numbers`.
    """
    texts = rows.select(
        F.col("row_no").alias("item"), "place", sanitize_text("text").alias("text")
    )
    sort_key_type = rows.schema["place"].dataType.simpleString()
    schema = f"place {sort_key_type}, n_shingles long, digest binary, signature binary"
    profiles_df = materialize(map_slices(texts, similarity.profile, schema))
    representative_aggs = F.min("place.row_no").alias("item"), F.first(
        "signature"
    ).alias("signature")
    distinct_sets_df = materialize(
        profiles_df.filter("n_shingles > 0").groupBy("digest").agg(*representative_aggs)
    )

    n_postings = distinct_sets_df.count() * similarity.coordinates
    signatures_df = distinct_sets_df.drop("digest")
    postings_df = materialize(
        find_shared_buckets(
            signatures_df, similarity.keys, n_postings, similarity.min_shared
        )
    )
    roots_df = find_roots(
        link_similar(postings_df, texts.drop("place"), similarity, materialize),
        materialize,
    )

    digest_roots_df = distinct_sets_df.join(
        roots_df, F.col("item") == F.col("node"), "left"
    )
    digest_roots_df = digest_roots_df.select(
        "digest", F.coalesce("root", "item").alias("root")
    )
    members_df = lookup_join(
        profiles_df.drop("signature"), digest_roots_df, ["digest"]
    ).drop("digest")
    members_df = materialize(
        members_df.withColumn("root", F.coalesce("root", "place.row_no"))
    )
    return with_group_aggregates(
        members_df, ["root"], ["place"], first=F.min("place"), size=F.count("*")
    )


def find_near_duplicates(
    docs_df: DataFrame, similarity: DocumentSimilarity = DocumentSimilarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``component_size`` per row.

    A component contains transitively connected near duplicates. Its ID is their smallest
    ``doc_id``, or null if all are null. ``kept`` is true when ``doc_id`` equals the component ID,
    so duplicate rows get the same result. Blank and null texts never match. Rows that share an ID
    are connected only if their texts are.
    """
    with workspace(docs_df.sparkSession) as materialize:
        components_df = _group(
            materialize(add_row_numbers(docs_df.select("doc_id", "text"))),
            similarity,
            materialize,
        )
        return stored(
            components_df.selectExpr(
                "place.doc_id",
                "n_shingles",
                "first.doc_id AS component_id",
                "place.doc_id <=> first.doc_id AS kept",
                "size AS component_size",
            )
        )


def drop_near_duplicates(
    docs_df: DataFrame, similarity: DocumentSimilarity = DocumentSimilarity()
) -> DataFrame:
    """Keep exactly one row per component, the first by ``doc_id``, preserving all columns."""
    numbered_df = stored(add_row_numbers(alias_passthrough_columns(docs_df)))
    with workspace(docs_df.sparkSession) as materialize:
        components_df = _group(numbered_df, similarity, materialize)
        duplicates_df = stored(
            components_df.filter("place.row_no != first.row_no").select("place.row_no")
        )
    return restore_columns(
        numbered_df.join(duplicates_df, "row_no", "left_anti"), docs_df
    )
