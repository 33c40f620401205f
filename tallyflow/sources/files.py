"""Text sources: files (one row per file or per line) and sockets."""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tallyflow.folders import Folder
from tallyflow.functions.times import time_of_reading
from tallyflow.sources.tables import ANY_FILE_AGE

BYTE_ORDER_MARK = "\ufeff"
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_ALL_FILES_OPTIONS = {"recursiveFileLookup": "true", **ANY_FILE_AGE}


def _load_whole_files(
    reader: DataFrameReader | DataStreamReader, folder: Folder
) -> DataFrame:
    files = reader.load(folder.path, "binaryFile", _FILE_SCHEMA, **_ALL_FILES_OPTIONS)
    return files.select(
        F.substr("path", F.lit(len(folder.qualified_path) + 2)).alias("file_path"),
        F.col("modificationTime").alias("modified_at"),
        F.col("content").cast("string").alias("file_text"),
    )


def read_whole_files(folder: Folder) -> DataFrame:
    """Read each UTF-8 file as a row of relative ``file_path``, ``modified_at`` and ``file_text``."""
    return _load_whole_files(folder.spark.read, folder)


def stream_whole_files(folder: Folder) -> DataFrame:
    """Like :func:`read_whole_files`, but stream files as they arrive."""
    return _load_whole_files(folder.spark.readStream, folder)


def restore_bom(line_col: str) -> Column:
    """Restore the byte order mark (BOM) that Spark strips from the start of a text file.

    Text sinks store lines with N leading BOMs in a ``marks=N`` partition. In any other file, a
    leading BOM is an encoding signature rather than data and is not restored.
    """
    bom_count = F.regexp_extract(
        "_metadata.file_path", "/marks=([1-9][0-9]*)/[^/]*$", 1
    )
    bom_prefix = F.repeat(F.lit(BYTE_ORDER_MARK), bom_count.try_cast("int"))
    restored = F.concat(bom_prefix, F.ltrim(line_col, F.lit(BYTE_ORDER_MARK)))
    has_no_bom = F.col("_metadata.file_path").contains("/marks=0/")
    return F.when(has_no_bom, F.col(line_col)).otherwise(F.coalesce(restored, line_col))


def stream_folder_lines(folder: Folder) -> DataFrame:
    """Stream lines from text files as they arrive, splitting on LF, CR or CRLF.

    ``arrived_at`` is the file's modification time. The text source has no line offsets, so
    ``line_no`` is a struct that orders file splits; lines within a split are read in order.
    """
    lines = folder.spark.readStream.load(folder.path, "text", **_ALL_FILES_OPTIONS)
    split_keys = ("file_modification_time", "file_path", "file_block_start")
    return lines.select(
        F.struct(*(F.col("_metadata")[name].alias(name) for name in split_keys)).alias(
            "line_no"
        ),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        restore_bom("value").alias("line_text"),
    )


def stream_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream lines from a TCP socket. Sockets are not replayable, so a crash loses in-flight lines.

    Lines in a micro-batch share the same ``line_no`` and stay in order in a single partition.
    """
    reader = spark.readStream.format("socket").options(
        host=host, port=port, numPartitions=1
    )
    line_no = F.unix_micros(F.current_timestamp()).alias("line_no")
    return reader.load().select(
        line_no, time_of_reading(), F.col("value").alias("line_text")
    )
