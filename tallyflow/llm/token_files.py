"""Read and write a tokenized corpus as flat binary files that a trainer can memory-map.

The folder contains one shard per range of document ids. All numbers are little-endian.

- ``shard-N.tokens``: the concatenated token ids of the shard's documents, as uint16 if the
  vocabulary fits, otherwise uint32.
- ``shard-N.offsets``: each document's uint64 start offset in the shard, plus the final end offset.
- ``shard-N.docs``: each document's int64 id and a one-byte flag that is 1 if the id is null.
- ``index``: a Parquet table with one row per shard. Its ``base`` is the number of tokens in all
  earlier shards, so ``base + offset`` is a global offset into the corpus.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.folders import Folder
from tallyflow.llm.arrays import RaggedArray, chunk_row_ranges
from tallyflow.llm.documents import select_texts
from tallyflow.llm.files import creating, open_file
from tallyflow.llm.tables import workspace
from tallyflow.llm.tasks import Columns, map_partitions, slices
from tallyflow.llm.tokenizing import (
    ID_TYPE,
    TEXT_BYTES_PER_SLICE,
    Encoder,
    load_tokenizer,
    broadcast_vocabulary,
    worker_encoder,
)
from tallyflow.session import parallelism

OFFSET_TYPE = np.dtype("<u8")
DOC_TYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?")])
_SHARD_SCHEMA = "shard int, id_type string, n_documents long, n_tokens long"
_TOKENS_PER_BATCH = 2**20


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:06d}"


def _write_shard(
    path: str,
    batches: Iterator[pa.RecordBatch],
    encoder: Encoder,
    end_id: int,
    id_type: str,
) -> Columns:
    n_documents = n_tokens = 0
    with (
        creating(f"{path}.tokens") as tokens_file,
        creating(f"{path}.offsets") as offsets_file,
        creating(f"{path}.docs") as docs_file,
    ):
        offsets_file.write(np.zeros(1, OFFSET_TYPE))
        for batch in batches:
            token_ids, doc_ids = encoder.encode(batch["text"], end_id), batch["doc_id"]
            tokens_file.write(token_ids.values.astype(id_type))
            offsets_file.write((n_tokens + token_ids.bounds[1:]).astype(OFFSET_TYPE))
            entries = np.rec.fromarrays(
                [doc_ids.fill_null(0), doc_ids.is_null()], DOC_TYPE
            )
            docs_file.write(entries.tobytes())
            n_documents += len(token_ids)
            n_tokens += len(token_ids.values)
    return {"id_type": [id_type], "n_documents": [n_documents], "n_tokens": [n_tokens]}


def write_token_files(
    docs: DataFrame,
    folder: Folder,
    tokenizer_path: str,
    end_id: int,
    n_shards: int | None = None,
) -> None:
    """Tokenize documents, appending ``end_id``, and write them to a new ``folder`` in id order.

    Null or empty text is written as just ``end_id``. Duplicate rows are preserved, and null ids
    sort last. The folder is published only when complete. ``n_shards`` defaults to the number of
    shuffle partitions. Each shard is written by one task and is deterministic across task attempts.
    """
    definition = broadcast_vocabulary(docs.sparkSession, tokenizer_path)
    max_token_id = max(end_id, *load_tokenizer(definition.value).get_vocab().values())
    id_type = "<u2" if max_token_id < 2**16 else "<u4"
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    partitioned = select_texts(docs).repartitionByRange(
        n_shards or parallelism(docs.sparkSession), *sort_keys
    )
    sorted_docs = partitioned.sortWithinPartitions(*sort_keys)

    with folder.publishing() as staging, workspace(docs.sparkSession) as store:
        staging_path = staging.qualified_path

        def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            chunks = slices(batches, TEXT_BYTES_PER_SLICE)
            shard = TaskContext.get().partitionId()
            if (first_chunk := next(chunks, None)) is not None:
                path = _shard_path(staging_path, shard)
                encoder = worker_encoder(definition.value)
                stats = _write_shard(
                    path, chain([first_chunk], chunks), encoder, end_id, id_type
                )
                yield {"shard": [shard], **stats}

        shards = store(map_partitions(sorted_docs, write_partition, _SHARD_SCHEMA))
        # The window input is small: one row per shard, not per document.
        running_total = F.sum("n_tokens").over(
            Window.partitionBy("id_type").orderBy("shard")
        )
        shards.withColumn("base", running_total - F.col("n_tokens")).write.parquet(
            (staging / "index").path
        )


def _read_shard(path: str, id_type: np.dtype, base_offset: int) -> Iterator[Columns]:
    with (
        open_file(f"{path}.tokens") as tokens_file,
        open_file(f"{path}.offsets") as offsets_file,
        open_file(f"{path}.docs") as docs_file,
    ):
        offsets = np.frombuffer(offsets_file.read_buffer(), OFFSET_TYPE).astype(
            np.int64
        )
        docs = np.frombuffer(docs_file.read_buffer(), DOC_TYPE)
        for start, stop in chunk_row_ranges(offsets, _TOKENS_PER_BATCH):
            bounds, entries = (
                offsets[start : stop + 1] - offsets[start],
                docs[start:stop],
            )
            raw_ids = np.frombuffer(
                tokens_file.read_buffer(bounds[-1] * id_type.itemsize), id_type
            )
            token_ids = RaggedArray(raw_ids.astype(ID_TYPE), bounds)
            if len(raw_ids) != bounds[-1]:
                raise EOFError(f"{path}.tokens is shorter than its offsets say")
            yield {
                "doc_id": pa.array(
                    entries["doc_id"].copy(), mask=entries["is_null"].copy()
                ),
                "start": base_offset + offsets[start:stop],
                "n_tokens": token_ids.lengths,
                "ids": token_ids.as_binary(),
            }


def read_token_files(folder: Folder) -> DataFrame:
    """Return each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian uint32 values, regardless of the width on disk.
    """
    spark = folder.spark
    source_path = folder.qualified_path
    index = spark.read.schema(f"{_SHARD_SCHEMA}, base long").parquet(
        (folder / "index").path
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            path = _shard_path(source_path, entry["shard"])
            yield from _read_shard(path, np.dtype(entry["id_type"]), entry["base"])

    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_partitions(index.repartition(parallelism(spark)), read_partition, schema)
