"""Helpers for loading documents and normalizing them to the schema that operators expect."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus_table(
    spark: SparkSession, tables_dir: str, table_name: str
) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table_name}.parquet")


def sanitize_text(text_col: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(text_col).cast("string"), F.lit("")))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``, avoiding per-element re-evaluation inside lambdas."""
    return F.transform(F.array(value), body)[0]


def select_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a sanitized, non-null ``text`` column."""
    return docs_df.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        sanitize_text("text").alias("text"),
    )


def _passthrough_names(docs_df: DataFrame) -> list[str]:
    return [
        name.lower() if name.lower() in ("doc_id", "text") else f"carried_{index}"
        for index, name in enumerate(docs_df.columns)
    ]


def alias_passthrough_columns(docs_df: DataFrame) -> DataFrame:
    """Alias all columns except ``doc_id`` and ``text`` to avoid collisions with internal columns."""
    return docs_df.toDF(*_passthrough_names(docs_df))


def restore_columns(df: DataFrame, docs_df: DataFrame) -> DataFrame:
    """Select only the original ``docs_df`` columns from ``df`` and restore their names.

    ``df`` must be derived from ``alias_passthrough_columns(docs_df)``.
    """
    return df.select(*_passthrough_names(docs_df)).toDF(*docs_df.columns)


def add_row_numbers(docs_df: DataFrame) -> DataFrame:
    """Add a unique row ID, ``row_no``, and a unique document sort key, ``place``.

    The IDs depend on partitioning and read order, so materialize the result before reusing it.
    """
    doc_id = F.col("doc_id").cast("long")
    sort_key = F.struct(
        doc_id.isNull().alias("lacks_id"),
        doc_id.alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
        "row_no",
    )
    return docs_df.withColumn("row_no", F.monotonically_increasing_id()).withColumn(
        "place", sort_key
    )
