"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Every stage except the last preserves its input columns, including any extra ones. All stages
accept an empty DataFrame.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.documents import read_corpus_table
from tallyflow.llm.line_dedup import drop_repeated_lines
from tallyflow.llm.near_duplicates import drop_near_duplicates
from tallyflow.llm.packing import assemble_sequences, pack_sequences
from tallyflow.llm.quality_classifier import filter_by_score
from tallyflow.llm.quality_rules import filter_by_policy
from tallyflow.llm.queries import SEQUENCE_TOKENS, fit_quality_model, training_pieces
from tallyflow.llm.tables import workspace
from tallyflow.session import build_session


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the ``labels`` table and drop documents that score below 0.5.

    Null text is scored as empty text, and duplicate rows are kept or dropped together. If there
    are no usable labels, no documents are dropped.
    """
    return filter_by_score(docs, fit_quality_model(docs, sf_dir))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the default quality policy, including null and empty texts."""
    return filter_by_policy(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines, and recompute ``n_chars``.

    Documents with no remaining lines are dropped, so at most one of several identical rows is
    kept. Null and empty texts have no lines to deduplicate and are kept.
    """
    deduplicated_df = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Null ids sort last. Null texts and texts with no words are not clustered and are always kept.
    """
    return drop_near_duplicates(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a sequence.

    Every row is packed; null or empty text yields only the end token. Extra columns are dropped.
    """
    return pack_sequences(training_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", quality_classifier),
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing intermediate results as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    with workspace(spark) as materialize:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        # Packing materializes its own chunks, so its result stays valid after workspace cleanup.
        return last_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="new folder for one row of token ids per sequence"
    )
    options = parser.parse_args()
    assemble_sequences(
        run(build_session("corpus-pipeline"), options.tables)
    ).write.parquet(options.output)
