"""Sample and decode SentencePiece segmentations for subword regularization."""

from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.arrays import RaggedArray
from tallyflow.llm.documents import select_texts
from tallyflow.llm.piece_lattice import PieceModel
from tallyflow.llm.tasks import Columns, map_slices
from tallyflow.llm.tokenizing import broadcast_vocabulary


@lru_cache(maxsize=1)
def _get_worker_model(definition: bytes) -> PieceModel:
    return PieceModel(definition)


def sample_pieces(
    docs: DataFrame, model_path: str, alpha: float = 0.2, seed: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``piece_ids``, ``n_pieces`` and ``lossless`` for every row.

    Each segmentation is sampled in proportion to its probability to the power ``alpha``: 0 samples
    uniformly, and large values select the most likely one. Sampling depends only on ``seed``,
    ``doc_id`` and the text, so it is deterministic across retries and repartitioning, and duplicate
    rows get the same pieces. A null id is a valid key. Pass a different ``seed`` for each epoch.

    ``lossless`` is true if decoding the ids reproduces the text byte for byte. Null and empty texts
    have no pieces.
    """
    model_broadcast = broadcast_vocabulary(docs.sparkSession, model_path)

    def sample_batch(batch: pa.RecordBatch) -> Columns:
        model = _get_worker_model(model_broadcast.value)
        texts = RaggedArray.of_bytes(batch["text"])
        ids = model.sample(texts, batch["seed"].to_numpy(), alpha)
        lossless = pc.equal(model.decode(ids).as_binary(), texts.as_binary())
        return {
            "piece_ids": ids.as_lists(),
            "n_pieces": ids.lengths,
            "lossless": lossless,
        }

    seeded_df = select_texts(docs).withColumn(
        "seed", F.xxhash64(F.lit(seed).cast("long"), "doc_id")
    )
    schema = "doc_id long, piece_ids array<int>, n_pieces long, lossless boolean"
    return map_slices(seeded_df, sample_batch, schema)


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode rows of ``doc_id`` and ``piece_ids`` into ``doc_id`` and ``text``.

    Null arrays decode to empty text, and null piece ids are skipped. Byte pieces that are not valid
    UTF-8 decode to U+FFFD.
    """
    model_broadcast = broadcast_vocabulary(encoded.sparkSession, model_path)

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        ids = RaggedArray.of_lists(batch["piece_ids"])
        return {
            "text": _get_worker_model(model_broadcast.value).decode(ids).as_binary()
        }

    ids = F.coalesce(F.array_compact("piece_ids"), F.array()).cast("array<int>")
    df = encoded.select(F.col("doc_id").cast("long"), ids.alias("piece_ids"))
    return select_texts(map_slices(df, decode_batch, "doc_id long, text binary"))
