"""Split texts into passages and encode each passage as a fixed-length feature vector."""

import numpy as np

from tallyflow.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    lengths_to_bounds,
    mix64,
    run_bounds,
)
from tallyflow.llm.words import hash_words

PASSAGE_WORDS = 64
_WORD_BUCKETS = 64
_BYTE_CLASSES = (
    bytes.islower,
    bytes.isupper,
    bytes.isdigit,
    bytes.isspace,
    bytes.isascii,
)
_IN_CLASS = np.array(
    [[predicate(bytes([value])) for predicate in _BYTE_CLASSES] for value in range(256)]
)
_N_SHAPE_FEATURES = 5
N_FEATURES = 256 + len(_BYTE_CLASSES) + _WORD_BUCKETS + _N_SHAPE_FEATURES


def _normalized_histograms(rows: RaggedArray, n_bins: int) -> np.ndarray:
    """Return the relative frequencies of the values 0 to ``n_bins - 1`` in each row."""
    flat_idx = rows.spread(np.arange(len(rows)) * n_bins) + rows.values
    counts = np.bincount(flat_idx, minlength=len(rows) * n_bins).reshape(
        len(rows), n_bins
    )
    return counts / np.maximum(rows.lengths, 1)[:, None]


def _count_occurrences(rows: RaggedArray) -> np.ndarray:
    """Return the number of times each hash occurs in its row."""
    keys = rows.values + rows.spread(mix64(np.arange(len(rows))))
    order = np.argsort(keys)
    run_lengths = np.diff(run_bounds(keys[order]))
    counts = np.empty(len(keys), np.int64)
    counts[order] = np.repeat(run_lengths, run_lengths)
    return counts


def _hash_trigrams(words: RaggedArray) -> RaggedArray:
    """Hash each word together with the two preceding words in the same text."""
    hashes = words.values
    positions = words.positions()
    for lag in (1, 2):
        hashes = hashes * GOLDEN_GAMMA + np.roll(words.values, lag) * (positions >= lag)
    return RaggedArray(hashes, words.bounds)


def encode_passages(texts: RaggedArray) -> RaggedArray:
    """Return one vector of ``N_FEATURES`` features per passage, grouped by text.

    Each text is split evenly into passages of at most ``PASSAGE_WORDS`` words that together cover
    every byte. A text without words produces one passage. The features capture a passage's byte and
    word distributions, and its repetition both within the passage and across the whole text.
    """
    words, word_starts = hash_words(texts)
    n_passages = np.maximum(-(-words.lengths // PASSAGE_WORDS), 1)
    bags = RaggedArray(np.empty(n_passages.sum()), lengths_to_bounds(n_passages))
    passage_idx = bags.positions()
    word_offsets = passage_idx * bags.spread(words.lengths) // bags.spread(n_passages)
    word_bounds = np.append(bags.spread(words.starts) + word_offsets, len(words.values))
    starts = bags.spread(texts.starts)
    starts[passage_idx > 0] = word_starts[word_bounds[:-1][passage_idx > 0]]

    passage_bytes = RaggedArray(texts.values, np.append(starts, len(texts.values)))
    passage_words = RaggedArray(words.values, word_bounds)
    n_words = np.maximum(passage_words.lengths, 1)
    word_to_passage = passage_words.owners()

    def average_by_passage(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(word_to_passage, word_values, len(passage_bytes)) / n_words

    byte_freqs = _normalized_histograms(passage_bytes, 256)
    buckets = RaggedArray((words.values % _WORD_BUCKETS).astype(np.int64), word_bounds)
    features = [
        np.sqrt(byte_freqs),
        np.sqrt(byte_freqs @ _IN_CLASS),
        _normalized_histograms(buckets, _WORD_BUCKETS),
        passage_words.lengths / PASSAGE_WORDS,
        np.log1p(passage_bytes.lengths / n_words) / 2,
        average_by_passage(1 / _count_occurrences(passage_words)),
        average_by_passage(
            1 / (trigram_counts := _count_occurrences(_hash_trigrams(words)))
        ),
        average_by_passage(trigram_counts > 1),
    ]
    return RaggedArray(np.column_stack(features).astype(np.float32), bags.bounds)
