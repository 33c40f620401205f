"""Helpers for running Hugging Face ``tokenizers`` inside Spark tasks.

Most words in a corpus repeat, so texts are split into words and each worker caches the tokenizer
output per word. The resulting token IDs match those from encoding each text as a whole.
"""

import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import islice, pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from tallyflow.llm.arrays import RaggedArray, lengths_to_bounds
from tallyflow.llm.words import Words, split_into_words

ID_TYPE = np.dtype("<u4")
"""The dtype of token IDs in the binary ``ids`` columns that operators return."""
TEXT_BYTES_PER_SLICE = 4 * 2**20
MAX_CACHED_WORDS = 600_000
MAX_CACHED_WORD_LENGTH = 32
_PHRASE_LENGTH = 300


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a vocabulary file to the executors. Its size is independent of the corpus."""
    return spark.sparkContext.broadcast(Path(path).read_bytes())


def load_tokenizer(definition: bytes) -> Tokenizer:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encodes_word_by_word(tokenizer: Tokenizer) -> bool:
    """Check whether per-word and full-text encoding match on sample words and separators."""
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    samples = ["of", "The", "'s", "12", ".", "é", "\u0301", "字", *added_tokens[:4]]
    separators = [" ", "  ", "\n", "\n\n", " \n ", "\t ", "\r\n"]
    probe = "".join(map("".join, product(samples, separators, samples)))
    words = split_into_words(RaggedArray.of_bytes(pa.array([probe])))
    word_texts = (
        words.distinct.take(words.by_text.values).cast(pa.large_string()).to_pylist()
    )
    full, *per_word = tokenizer.encode_batch_fast(
        [probe, *word_texts], add_special_tokens=False
    )
    return full.ids == [token_id for encoding in per_word for token_id in encoding.ids]


class WordCache[Answer]:
    """Bounded cache of per-word results. Nothing is evicted, since frequent words appear early."""

    def __init__(self, compute_batch: Callable[[list[str]], list[Answer]]):
        self._answer_all = compute_batch
        self._known: dict[bytes, Answer] = {}

    def answers(self, words: Words) -> list[Answer]:
        """Return the result for each distinct word, computing cache misses in batches."""
        distinct = words.distinct.to_numpy(zero_copy_only=False).tolist()
        results = list(map(self._known.get, distinct))
        miss_indices = iter(
            [index for index, result in enumerate(results) if result is None]
        )
        while batch_indices := list(islice(miss_indices, 2048)):
            batch_results = self._answer_all(
                [distinct[index].decode() for index in batch_indices]
            )
            has_capacity = len(self._known) < MAX_CACHED_WORDS
            for index, result in zip(batch_indices, batch_results):
                results[index] = result
                if has_capacity and len(distinct[index]) <= MAX_CACHED_WORD_LENGTH:
                    self._known[distinct[index]] = result
        return results


def _bytes_per_token(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return token byte lengths by ID, or ``None`` unless the tokenizer is plain byte-level BPE."""
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    model = tokenizer.model
    splitter = tokenizer.pre_tokenizer
    if not (isinstance(model, BPE) and isinstance(splitter, ByteLevel)):
        return None
    affixes = (
        splitter.add_prefix_space,
        model.end_of_word_suffix,
        model.continuing_subword_prefix,
    )
    if (
        tokenizer.normalizer
        or any(affixes)
        or not vocabulary.keys() >= set(ByteLevel.alphabet())
    ):
        return None
    added_tokens = tokenizer.get_added_tokens_decoder()
    lengths = np.zeros(max(*vocabulary.values(), *added_tokens) + 1, np.int64)
    lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    lengths[list(added_tokens)] = [
        len(token.content.encode()) for token in added_tokens.values()
    ]
    return lengths


def _join_into_phrases(words: list[str]) -> Iterator[str]:
    """Concatenate words into phrases that split back into the same words."""
    phrase = ""
    for word in words:
        if (
            len(phrase) > _PHRASE_LENGTH
            or word[0] not in " \n"
            or phrase[-1:].isspace()
        ):
            yield phrase
            phrase = ""
        phrase += word
    yield phrase


class Encoder:
    """Encodes texts as token IDs without adding the tokenizer's BOS and EOS tokens."""

    def __init__(self, definition: bytes):
        tokenizer = load_tokenizer(definition)
        self._encode_all = partial(
            tokenizer.encode_batch_fast, add_special_tokens=False
        )
        self._by_word = encodes_word_by_word(tokenizer)
        self._token_bytes = _bytes_per_token(tokenizer) if self._by_word else None
        self._memo = WordCache(
            self._apart if self._token_bytes is None else self._together
        )

    def _apart(self, words: list[str]) -> list[bytes]:
        return [
            array("I", encoding.ids).tobytes() for encoding in self._encode_all(words)
        ]

    def _together(self, words: list[str]) -> list[bytes]:
        """Encode words as phrases (twice as fast), then split the IDs per word by byte offset."""
        ids = array("I")
        for encoding in self._encode_all(list(_join_into_phrases(words))):
            ids.fromlist(encoding.ids)
        word_bounds = lengths_to_bounds([len(word.encode()) for word in words])
        offsets = (
            np.searchsorted(lengths_to_bounds(self._token_bytes[ids]), word_bounds)
            * ids.itemsize
        )
        packed = ids.tobytes()
        return [packed[start:end] for start, end in pairwise(offsets.tolist())]

    def encode(self, texts: pa.Array, end_id: int) -> RaggedArray:
        """Return the token IDs of each text, followed by ``end_id``."""
        words = split_into_words(RaggedArray.of_bytes(texts), self._by_word)
        ids_by_word = RaggedArray.of_buffers(self._memo.answers(words), np.uint32).take(
            words.by_text.values
        )
        bounds = ids_by_word.bounds[words.by_text.bounds]
        ids = np.insert(ids_by_word.values, bounds[1:], end_id).astype(
            ID_TYPE, copy=False
        )
        return RaggedArray(ids, bounds + np.arange(len(bounds)))


@lru_cache(maxsize=1)
def worker_encoder(definition: bytes) -> Encoder:
    """Return this worker process's encoder, reusing its word cache across tasks."""
    return Encoder(definition)
