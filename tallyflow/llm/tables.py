"""Intermediate tables in shared storage that truncate lineage and survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyflow.folders import Folder
from tallyflow.scratch import write_and_reload, create_scratch_folder
from tallyflow.session import overriding

Store = Callable[[DataFrame], DataFrame]

_WRITE_CONFIG = {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    # Once a table is written, its upstream shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def _write(df: DataFrame, folder: Folder) -> DataFrame:
    with overriding(df.sparkSession, _WRITE_CONFIG):
        return write_and_reload(df, folder / "data")


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to a retained scratch table and return a DataFrame that reads it."""
    return _write(df, create_scratch_folder(df.sparkSession, "corpus"))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like :func:`stored` whose tables are deleted when the context exits."""
    folder = create_scratch_folder(spark, "corpus-work")
    try:
        yield lambda df: _write(df, folder.make_child("table"))
    finally:
        folder.discard()
