"""Run the library's Python code on executors over Arrow batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

import tallyflow
from tallyflow.llm.arrays import lengths_to_bounds, is_run_start, chunk_row_ranges
from tallyflow.operators.frames import Schema, as_struct
from tallyflow.scratch import create_scratch_folder

Columns = Mapping[str, Any]

SLICE_BYTES = 2**20
_BYTES_PER_ROW = 64
_ARCHIVE_NAME = "tallyflow-sources.zip"


def _ship_library(spark: SparkSession) -> None:
    """Make the library importable on executors where it is not installed, once per application."""
    if any(path.endswith(_ARCHIVE_NAME) for path in spark.sparkContext.listFiles):
        return
    package_dir = Path(tallyflow.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.write(source, source.relative_to(package_dir.parent))
    folder = create_scratch_folder(spark, "library")
    folder.write_file(_ARCHIVE_NAME, buffer.getvalue())
    spark.sparkContext.addPyFile((folder / _ARCHIVE_NAME).qualified_path)


def _row_bytes(batch: pa.RecordBatch) -> np.ndarray:
    sizes = np.full(batch.num_rows, _BYTES_PER_ROW)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
        elif pa.types.is_list(column.type):
            sizes += (
                pc.list_value_length(column).fill_null(0).to_numpy().astype(np.int64)
                * 8
            )
    return sizes


def slices(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split Spark's row-limited batches at row boundaries into slices of about ``target_bytes``."""
    for batch in batches:
        for start, stop in chunk_row_ranges(
            lengths_to_bounds(_row_bytes(batch)), target_bytes
        ):
            yield batch.slice(start, stop - start)


def rebatch_by_rows(
    batches: Iterable[pa.RecordBatch], n_rows: int
) -> Iterator[pa.RecordBatch]:
    """Regroup batches into chunks of exactly ``n_rows`` rows. The last chunk may be smaller."""
    pending, remaining = [], n_rows
    for batch in batches:
        while batch.num_rows >= remaining:
            yield pa.concat_batches([*pending, batch.slice(0, remaining)])
            pending, remaining, batch = [], n_rows, batch.slice(remaining)
        pending.append(batch)
        remaining -= batch.num_rows
    if remaining < n_rows:
        yield pa.concat_batches(pending)


def key_bounds(batch: pa.RecordBatch, keys: Sequence[str]) -> list[int]:
    """Return the boundary offsets of runs of consecutive rows with equal integer ``keys``."""
    is_group_start = np.any(
        [is_run_start(batch[key].to_numpy()) for key in keys], axis=0
    )
    return [*np.flatnonzero(is_group_start).tolist(), batch.num_rows]


def rebatch_by_keys(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], min_bytes: int = 1
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``keys``, flushing at a key change once ``min_bytes`` is reached."""
    pending, pending_bytes, current_key = [], 0, None
    for batch in batches:
        key_columns, start = [batch[key].to_numpy() for key in keys], 0
        byte_offsets = lengths_to_bounds(_row_bytes(batch))
        for run_start, run_stop in pairwise(key_bounds(batch, keys)):
            key = [column[run_start] for column in key_columns]
            if key != current_key and pending_bytes >= min_bytes:
                yield pa.concat_batches(
                    [*pending, batch.slice(start, run_start - start)]
                )
                pending, pending_bytes, start = [], 0, run_start
            current_key = key
            pending_bytes = (
                pending_bytes + byte_offsets[run_stop] - byte_offsets[run_start]
            )
        pending.append(batch.slice(start))
    if pending_bytes:
        yield pa.concat_batches(pending)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: Schema,
) -> DataFrame:
    """Like ``mapInArrow``, but ``func`` yields mappings of ``schema`` column names to values."""
    _ship_library(df.sparkSession)
    schema = as_struct(schema).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: Schema,
    target_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply a row-preserving ``func`` to each slice. Columns it omits are taken from the input."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slices(batches, target_bytes):
            yield {**dict(zip(batch.column_names, batch.columns)), **func(batch)}

    return map_partitions(df, process_partition, schema)
