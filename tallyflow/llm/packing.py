"""Pack tokenized documents into training sequences, splitting only those that exceed the capacity."""

from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.llm.arrays import RaggedArray, lengths_to_bounds
from tallyflow.llm.documents import select_texts
from tallyflow.llm.groups import add_salt
from tallyflow.llm.packing_plan import PackingPattern, plan_packing
from tallyflow.llm.tables import stored
from tallyflow.llm.tasks import Columns, map_partitions, slices
from tallyflow.llm.tokenizing import (
    TEXT_BYTES_PER_SLICE,
    broadcast_vocabulary,
    worker_encoder,
)

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "each",
    "first_sequence",
    "first_offset",
)


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: int
) -> DataFrame:
    """Tokenize documents, append ``eos_id`` to each, and split those longer than ``capacity``.

    Return ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset in the document),
    ``length`` and ``ids`` (binary, little-endian uint32). Only a document's first piece can be
    shorter than ``capacity``. A null or empty text produces one piece containing only ``eos_id``.
    Rows are processed independently, so duplicate rows produce duplicate pieces.
    """
    vocab_broadcast = broadcast_vocabulary(docs.sparkSession, tokenizer_path)

    def tokenize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slices(batches, TEXT_BYTES_PER_SLICE):
            ids = worker_encoder(vocab_broadcast.value).encode(batch["text"], eos_id)
            n_pieces = -(-ids.lengths // capacity)
            doc_idx = np.repeat(np.arange(len(ids)), n_pieces)
            piece_idx = RaggedArray(doc_idx, lengths_to_bounds(n_pieces)).positions()
            starts = np.maximum(
                ids.lengths[doc_idx] - (n_pieces[doc_idx] - piece_idx) * capacity, 0
            )
            pieces = RaggedArray(
                ids.values, np.append(ids.starts[doc_idx] + starts, len(ids.values))
            )
            yield {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx,
                "start": starts,
                "length": pieces.lengths,
                "ids": pieces.as_binary(),
            }

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_partitions(select_texts(docs), tokenize_partition, schema)


def _iter_slots(plan: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield ``_SLOT_COLUMNS`` tuples that map rank ranges of each piece length to sequences."""
    next_rank, sequence_id = Counter(), 0
    for pattern in plan:
        offset = 0
        for length, run in groupby(pattern.lengths):
            pieces_per_sequence = len(list(run))
            first_rank = next_rank[length]
            next_rank[length] += pieces_per_sequence * pattern.count
            yield length, first_rank, next_rank[
                length
            ], pieces_per_sequence, sequence_id, offset
            offset += pieces_per_sequence * length
        sequence_id += pattern.count


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` per length, using per-salt row numbers plus a cumulative offset."""
    salt_counts = pieces.groupBy("length", "salt").count()
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    salt_offsets = salt_counts.select(
        "length", "salt", (running_total - F.col("count")).alias("base")
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy("draw")
    )
    return pieces.join(salt_offsets, ["length", "salt"]).withColumn(
        "rank", F.col("base") + row_number - 1
    )


def pack_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Sequences are numbered from 0 and filled contiguously from offset 0, using as few as
    :func:`plan_packing` can find. Existing ``sequence_id`` and ``offset`` columns are overwritten,
    and all other columns are preserved. Pieces of equal length are assigned in row hash order.
    """
    pieces = pieces.drop("sequence_id", "offset")
    passthrough_cols = [f"carried_{i}" for i in range(len(pieces.columns))]
    df = pieces.select("*", F.col("length").cast("long")).toDF(
        *passthrough_cols, "length"
    )
    hashable_cols = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    df = stored(add_salt(df.withColumn("draw", F.xxhash64(*hashable_cols)), ["draw"]))

    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    slots = np.array(list(_iter_slots(plan_packing(histogram, capacity))), np.int64)
    columns = dict(zip(_SLOT_COLUMNS, slots.reshape(-1, len(_SLOT_COLUMNS)).T))
    # Safe to broadcast: the plan has only a few slots per length, regardless of the piece count.
    plan_df = F.broadcast(pieces.sparkSession.createDataFrame(pa.table(columns)))

    assigned_df = (
        _rank_within_length(df)
        .join(plan_df, "length")
        .filter("first_rank <= rank AND rank < end_rank")
    )
    return assigned_df.selectExpr(
        *passthrough_cols,
        "first_sequence + (rank - first_rank) DIV each",
        "first_offset + (rank - first_rank) % each * length",
    ).toDF(*pieces.columns, "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per ``sequence_id``, with ``ids``, ``lengths`` and ``doc_ids``.

    ``lengths`` gives the piece boundaries for attention masking. A sequence has at most as many
    pieces as tokens, so group sizes are bounded.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "length", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part)
        ).alias("ids"),
        F.col("parts.length").alias("lengths"),
        F.col("parts.doc_id").alias("doc_ids"),
    )
