"""Queries that run the operators on a directory of corpus tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.attention import AttentionModel
from tallyflow.llm.documents import read_corpus_table
from tallyflow.llm.line_dedup import deduplicate_lines
from tallyflow.llm.near_duplicates import DocumentSimilarity, find_near_duplicates
from tallyflow.llm.packing import tokenize_and_split, pack_sequences
from tallyflow.llm.piece_sampling import sample_pieces
from tallyflow.llm.quality_classifier import fit_classifier, score_documents
from tallyflow.llm.quality_rules import (
    BASE_POLICY,
    compute_ablations,
    apply_policy,
    build_ledger,
)
from tallyflow.llm.tables import stored
from tallyflow.llm.token_counts import count_tokens
from tallyflow.llm.token_files import read_token_files, write_token_files
from tallyflow.llm.tokenizing import vocabulary_path
from tallyflow.llm.warc import read_archives, resolve_revisits, write_archives
from tallyflow.scratch import create_scratch_folder

COUNTING_VOCABULARY = "word_bpe_49k.json"
TRAINING_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 2
TOKEN_LIMIT = 2048
SEQUENCE_TOKENS = 1024


def _read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_corpus_table(spark, tables_dir, "documents")


def _leading(df: DataFrame, *columns: str) -> DataFrame:
    return df.select(*columns, *(name for name in df.columns if name not in columns))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingle sets have at least 80% Jaccard similarity."""
    return find_near_duplicates(
        _read_documents(spark, tables_dir), DocumentSimilarity(shingle_words=4)
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC files, then read back each page's record metadata."""
    folder = create_scratch_folder(spark, "web-archives") / "pages"
    write_archives(read_corpus_table(spark, tables_dir, "pages"), folder)
    return resolve_revisits(
        read_archives(spark, folder.path, with_content=False).records
    )


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    counts = count_tokens(
        _read_documents(spark, tables_dir), vocabulary_path(COUNTING_VOCABULARY)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def quality_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Materialize the quality ledger and evaluate the base and standard policies against it."""
    evaluated = apply_policy(stored(build_ledger(_read_documents(spark, tables_dir))))
    return _leading(
        evaluated.withColumn("base_failed", ~BASE_POLICY.keeps()),
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept"),
    )


def quality_rule_ablations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report how many documents and words each rule removes, or would remove, per policy."""
    return compute_ablations(build_ledger(_read_documents(spark, tables_dir)))


def sampled_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample a SentencePiece segmentation of each document and check that it round-trips."""
    return sample_pieces(
        _read_documents(spark, tables_dir), vocabulary_path(PIECE_MODEL)
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def fit_quality_model(docs: DataFrame, tables_dir: str) -> AttentionModel:
    """Train a classifier on ``labels.quality``, holding out a third of the ids for evaluation."""
    labels = read_corpus_table(docs.sparkSession, tables_dir, "labels").filter(
        ~_is_held_out()
    )
    return fit_classifier(
        docs, labels.select("doc_id", F.col("quality").alias("label"))
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a classifier trained without the ``held_out`` labels."""
    docs = _read_documents(spark, tables_dir)
    scores = score_documents(docs, fit_quality_model(docs, tables_dir))
    eval_columns = {
        "held_out": _is_held_out(),
        "predicted": (F.col("score") >= 0.5).cast("int"),
    }
    return _leading(
        scores.withColumns(eval_columns), "doc_id", "held_out", "score", "predicted"
    )


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset and checksum."""
    folder = create_scratch_folder(spark, "token-files") / "corpus"
    tokenizer_path = vocabulary_path(TRAINING_VOCABULARY)
    write_token_files(
        _read_documents(spark, tables_dir), folder, tokenizer_path, END_ID
    )
    return read_token_files(folder).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize ``docs``, split them into pieces that fit a sequence, and add ``ids_crc32``."""
    pieces = tokenize_and_split(
        docs, vocabulary_path(TRAINING_VOCABULARY), END_ID, SEQUENCE_TOKENS
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each document piece to a training sequence and an offset within it."""
    return pack_sequences(
        training_pieces(_read_documents(spark, tables_dir)).drop("ids"), SEQUENCE_TOKENS
    )


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    return deduplicate_lines(_read_documents(spark, tables_dir))
