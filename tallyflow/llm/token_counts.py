"""Exact token counting with a fast path for pre-tokens that encode to a single token.

Before the corpus is read, every vocabulary entry is run through the BPE merges to check whether it
encodes to one token. Vocabulary membership is not enough, because other merges may take priority.
A pre-token that matches a verified entry counts as one token, and only the rest are merged.
"""

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tallyflow.llm.arrays import RaggedArray
from tallyflow.llm.documents import select_texts
from tallyflow.llm.tasks import Columns, map_slices
from tallyflow.llm.tokenizing import (
    TEXT_BYTES_PER_SLICE,
    WordCache,
    encodes_word_by_word,
    load_tokenizer,
    broadcast_vocabulary,
)
from tallyflow.llm.words import split_into_words


def find_whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the vocabulary entries that encode to exactly one token when used as a pre-token."""
    model = tokenizer.model
    suffix = getattr(model, "end_of_word_suffix", None) or ""
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    candidates = (
        token.removesuffix(suffix) for token in vocabulary if token.endswith(suffix)
    )
    return frozenset(
        candidate for candidate in candidates if len(model.tokenize(candidate)) == 1
    )


class _TokenCounter:
    def __init__(self, definition: bytes, whole_tokens: frozenset[str]):
        self._tokenizer = tokenizer = load_tokenizer(definition)
        self._whole_tokens = whole_tokens
        self._by_word = encodes_word_by_word(tokenizer)
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._merge = tokenizer.model.tokenize
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        added_variants = {*added_tokens, *map(self._normalize, added_tokens)}
        self._find_added = re.compile(
            "|".join(map(re.escape, added_variants)) or "(?!)"
        ).search
        self._memo = WordCache(lambda words: list(map(self._count_word, words)))

    def _count_word(self, word: str) -> int:
        normalized = self._normalize(word)
        if (
            self._pre_tokenizer is None
            or self._find_added(word)
            or self._find_added(normalized)
        ):
            return len(self._tokenizer.encode(word, add_special_tokens=False))
        count = 0
        for pre_token, _ in self._pre_tokenizer.pre_tokenize_str(normalized):
            count += (
                1 if pre_token in self._whole_tokens else len(self._merge(pre_token))
            )
        return count

    def count(self, batch: RaggedArray) -> np.ndarray:
        words = split_into_words(batch, self._by_word)
        counts = np.array(self._memo.answers(words), np.int64)
        return RaggedArray(counts[words.by_text.values], words.by_text.bounds).sums()


@lru_cache(maxsize=1)
def _get_worker_counter(
    definition: bytes, whole_tokens: frozenset[str]
) -> _TokenCounter:
    return _TokenCounter(definition, whole_tokens)


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for every row, without a shuffle.

    ``tokenizer_path`` points to a ``tokenizers`` JSON file. Counts match the library's encoding of
    the full text without BOS/EOS tokens, truncation or padding. A special token that appears
    literally in the text counts as one. Null and empty texts have zero bytes and zero tokens.
    """
    definition = broadcast_vocabulary(docs.sparkSession, tokenizer_path)
    whole_tokens = find_whole_tokens(load_tokenizer(definition.value))
    whole_tokens_broadcast = docs.sparkSession.sparkContext.broadcast(whole_tokens)

    def count_batch(batch: pa.RecordBatch) -> Columns:
        text_bytes = RaggedArray.of_bytes(batch["text"])
        counter = _get_worker_counter(definition.value, whole_tokens_broadcast.value)
        return {"n_bytes": text_bytes.lengths, "n_tokens": counter.count(text_bytes)}

    schema = "doc_id long, n_bytes long, n_tokens long"
    return map_slices(select_texts(docs), count_batch, schema, TEXT_BYTES_PER_SLICE)
