"""Document quality classifier with attention pooling over passages.

Labels are document-level. The attention layer learns which passages determine the label, so a short
low-quality section can have a disproportionate effect on the score of a long document.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyflow.llm.arrays import RaggedArray
from tallyflow.llm.attention import AttentionModel
from tallyflow.llm.documents import (
    alias_passthrough_columns,
    restore_columns,
    select_texts,
)
from tallyflow.llm.passages import N_FEATURES, encode_passages
from tallyflow.llm.tables import workspace
from tallyflow.llm.tasks import Columns, map_slices

_SCORE_SCHEMA = "score double, n_passages long, top_attention double"


def _encode(batch: pa.RecordBatch) -> Columns:
    bags = encode_passages(RaggedArray.of_bytes(batch["text"]))
    flat_features = RaggedArray(bags.values.ravel(), bags.bounds * N_FEATURES)
    return {"n_passages": bags.lengths, "features": flat_features.as_binary()}


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_documents: int, seed: int
) -> DataFrame:
    """Sample labelled ids by hash and return their distinct texts with ``draw`` and ``label``."""
    sample_hash = F.xxhash64(F.lit(seed), "doc_id")
    sampled_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .join(select_texts(docs).select("doc_id").distinct(), "doc_id")
        .orderBy(sample_hash, "doc_id")
        .limit(max_documents)
    )
    examples = select_texts(docs).join(F.broadcast(sampled_labels), "doc_id")
    return examples.select(
        F.xxhash64(sample_hash, "text").alias("draw"), "label", "text"
    ).distinct()


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 4_000,
    max_passages: int = 40_000,
    seed: int = 0,
) -> AttentionModel:
    """Train a classifier on ``labels``, which has ``doc_id`` and ``label`` (1 = good, 0 = bad).

    The model is fitted on a reproducible sample of at most ``max_documents`` whole documents and
    ``max_passages`` passages in total. Only the sample's features are collected to the driver,
    about 1.3 kB per passage. Other label values and labels for unknown or null ids are ignored.
    Multiple labels for an id are averaged. With no labelled documents, every text scores 0.5.
    """
    schema = "draw long, label double, n_passages long, features binary"
    examples = _sample_labelled_texts(docs, labels, max_documents, seed)
    with workspace(docs.sparkSession) as materialize:
        encoded_df = materialize(map_slices(examples, _encode, schema))
        passage_counts = encoded_df.select("draw", "n_passages").filter(
            F.col("n_passages") <= max_passages
        )
        within_limits_df = (
            passage_counts.orderBy("draw")
            .limit(max_documents)
            .withColumn("so_far", F.sum("n_passages").over(Window.orderBy("draw")))
            .filter(F.col("so_far") <= max_passages)
        )
        sample = encoded_df.join(
            F.broadcast(within_limits_df), "draw", "left_semi"
        ).toArrow()
    if not sample.num_rows:
        return AttentionModel.untrained(N_FEATURES, seed)
    sample = sample.sort_by("draw").combine_chunks()
    feature_bytes = RaggedArray.of_bytes(sample["features"].chunk(0))
    features = feature_bytes.values.view(np.float32).reshape(-1, N_FEATURES)
    bags = RaggedArray(features, feature_bytes.bounds // features[0].nbytes)
    return AttentionModel.fit(bags, sample["label"].to_numpy(), seed)


def _with_scores(
    df: DataFrame, model: AttentionModel, passthrough_schema: StructType
) -> DataFrame:
    def score_batch(batch: pa.RecordBatch) -> Columns:
        bags = encode_passages(RaggedArray.of_bytes(batch["text"].fill_null("")))
        output = model.apply(bags)
        top_attention = np.maximum.reduceat(output.attention, bags.starts)
        return {
            "score": output.scores,
            "n_passages": bags.lengths,
            "top_attention": top_attention,
        }

    return map_slices(
        df,
        score_batch,
        StructType([*passthrough_schema, *StructType.fromDDL(_SCORE_SCHEMA)]),
    )


def score_documents(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """Return ``doc_id``, ``score``, ``n_passages`` and ``top_attention`` for every row.

    The score ranges from 0 to 1 and depends only on the text. ``top_attention`` is the maximum
    attention weight across passages. A null or empty text is scored as one empty passage. No
    shuffle is required.
    """
    df = select_texts(docs)
    return _with_scores(df, model, df.select("doc_id").schema)


def filter_by_score(
    docs: DataFrame, model: AttentionModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``threshold``, preserving all input columns."""
    df = alias_passthrough_columns(docs).withColumn(
        "text", F.col("text").cast("string")
    )
    return restore_columns(
        _with_scores(df, model, df.schema).filter(F.col("score") >= threshold), docs
    )
