"""Temporary storage and caching for DataFrames that are read more than once."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tallyflow.folders import Folder


@cache
def _local_root() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tallyflow-", ignore_cleanup_errors=True)


def create_scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """Create a new folder below ``spark.checkpoint.dir``, which all executors share.

    Without that setting, a session on a single machine gets a temporary folder that lasts as long
    as the process. A cluster has no such folder, so there the setting is required.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = f"file://{_local_root().name}"
    return Folder(spark, root).make_child(purpose)


def write_and_reload(rows: DataFrame, folder: Folder) -> DataFrame:
    """Write ``rows`` to a new Parquet folder and read them back."""
    rows.write.parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of ``rows`` by writing to Parquet, which survives executor loss."""
    return write_and_reload(
        rows, create_scratch_folder(rows.sparkSession, "rows") / "data"
    )


@contextmanager
def spooled(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files when the context exits."""
    folder = create_scratch_folder(rows.sparkSession, "spool")
    try:
        yield write_and_reload(rows, folder / "data")
    finally:
        folder.discard()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
