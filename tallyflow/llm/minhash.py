"""Shingling, MinHash signatures and Jaccard similarity checks for a batch of texts.

A shingle is represented by a 64-bit hash. For two texts of a million shingles each, the
probability of any hash collision is about one in ten million.
"""

import sys
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyflow.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    lengths_to_bounds,
    mix64,
    chunk_row_ranges,
)
from tallyflow.llm.words import hash_words

_CACHED_BYTES = 2**18
_BITS_PER_SHINGLE = 8
_SWEEPS = 24
_VALUE_BITS = 26
_UNFILLED = 2**32 - 1


def _leading(prefix_lengths: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a flat mask selecting the first ``prefix_lengths[i]`` of ``lengths[i]`` values per row."""
    run_lengths = np.column_stack([prefix_lengths, lengths - prefix_lengths]).ravel()
    return np.repeat(np.tile([True, False], len(prefix_lengths)), run_lengths)


def _hash_shingles(tokens: RaggedArray, size: int) -> RaggedArray:
    """Hash each sliding window of ``size`` tokens. Shorter rows yield one hash, or none if empty."""
    dtype = tokens.values.dtype
    padded_lengths = tokens.lengths + size - 1
    padded = np.zeros(padded_lengths.sum() + size, dtype)
    padded[:-size][_leading(tokens.lengths, padded_lengths)] = tokens.values
    hashes = padded[:-size].copy()
    for offset in range(1, size):
        hashes *= GOLDEN_GAMMA.astype(dtype)
        hashes += padded[offset : offset - size]
    n_windows = np.maximum(tokens.lengths - size + 1, tokens.lengths > 0)
    return RaggedArray(
        hashes[_leading(n_windows, padded_lengths)], lengths_to_bounds(n_windows)
    )


def word_shingles(texts: pa.Array, size: int) -> RaggedArray:
    """Return each text's shingles of ``size`` ASCII-lowercased words, including duplicates."""
    return _hash_shingles(hash_words(RaggedArray.of_bytes(texts))[0], size)


@cache
def _character_hashes(kind: type) -> np.ndarray:
    return mix64(np.arange(sys.maxunicode + 1)).astype(kind)


def character_shingles(
    texts: pa.Array, size: int, kind: type = np.uint64
) -> RaggedArray:
    """Return each text's shingles of ``size`` code points, including duplicates."""
    joined = RaggedArray.of_bytes(texts).values.tobytes().decode()
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    bounds = lengths_to_bounds(pc.utf8_length(texts).to_numpy())
    return _hash_shingles(
        RaggedArray(_character_hashes(kind).take(code_points), bounds), size
    )


def _odd_factors(count: int, kind: np.dtype, skip: int = 0) -> np.ndarray:
    return (mix64(np.arange(skip, skip + count)) | 1).astype(kind)


def compute_signatures(shingles: RaggedArray, n_hashes: int) -> np.ndarray:
    """Return a MinHash signature of length ``n_hashes`` per row, in the dtype of the shingles.

    Shingles are already hashed, so multiplying by an odd constant is a sufficient permutation.
    Empty rows get all-zero signatures.
    """
    dtype = shingles.values.dtype
    factors = _odd_factors(n_hashes, dtype)
    has_shingles = shingles.lengths > 0
    non_empty = RaggedArray(
        shingles.values, lengths_to_bounds(shingles.lengths[has_shingles])
    )
    minima = np.empty((n_hashes, len(non_empty)), dtype)
    for start, stop in chunk_row_ranges(
        non_empty.bounds, _CACHED_BYTES // dtype.itemsize
    ):
        block = non_empty.span(start, stop)
        values = block.values
        offsets = block.starts
        permuted = np.empty_like(block.values)
        for factor, target in zip(factors, minima[:, start:stop]):
            np.minimum.reduceat(
                np.multiply(values, factor, out=permuted), offsets, out=target
            )
    signatures = np.zeros((len(shingles), n_hashes), dtype)
    signatures[has_shingles] = minima.T
    return signatures


def _compute_bin_minima(
    shingles: RaggedArray, n_bins: int, hash_budget: float
) -> np.ndarray:
    """Compute per-bin minimum hashes, stopping each row once it reaches ``hash_budget`` hashes.

    Rows must be sorted by ascending length.
    """
    bins = np.full(len(shingles) * n_bins, _UNFILLED, np.uint32)
    row_offsets = shingles.spread(np.arange(0, len(bins), n_bins, dtype=np.uint32))
    bin_shift = 33 - n_bins.bit_length()
    for sweep, factor in enumerate(_odd_factors(_SWEEPS, np.uint32, skip=n_bins)):
        end = shingles.bounds[(shingles.lengths * sweep).searchsorted(hash_budget)]
        hashes = shingles.values[:end] * factor
        bin_indices = (hashes >> bin_shift) | row_offsets[:end]
        hashes &= 2**_VALUE_BITS - 1
        hashes |= sweep << _VALUE_BITS
        np.minimum.at(bins, bin_indices.astype(np.intp), hashes)
    return bins.reshape(len(shingles), n_bins)


def compute_fast_signatures(shingles: RaggedArray, n_hashes: int) -> np.ndarray:
    """Return MinHash signatures of 32-bit shingles without one pass per signature position.

    Each sweep hashes every shingle into a bin, and each bin keeps the minimum from the first sweep
    that fills it. Two rows match at a position with probability equal to their Jaccard similarity,
    and the variance is no higher than with independent permutations (Dahlgaard, Knudsen and Thorup,
    FOCS 2017). Bins still empty after all sweeps each fall back to a separate permutation.
    """
    n_bins = 1 << (n_hashes - 1).bit_length()
    initial_budget = round(n_bins * (np.log(n_bins) + 2))
    signatures = np.empty((len(shingles), n_hashes), np.uint32)
    pending_rows = np.argsort(shingles.lengths, kind="stable")
    # Later sweeps cannot change a row whose bins are all filled, so stopping early only risks a retry.
    for hash_budget in (initial_budget, 2 * initial_budget, np.inf):
        bins = _compute_bin_minima(shingles.take(pending_rows), n_bins, hash_budget)[
            :, :n_hashes
        ]
        signatures[pending_rows] = bins
        stopped_early = shingles.lengths[pending_rows] * (_SWEEPS - 1) >= hash_budget
        pending_rows = pending_rows[stopped_early & (bins.max(axis=1) == _UNFILLED)]
    unfilled_rows = np.flatnonzero(signatures.max(axis=1) == _UNFILLED)
    fallback_signatures = (
        compute_signatures(shingles.take(unfilled_rows), n_hashes) >> 1
    ) | 2**31
    signatures[unfilled_rows] = np.minimum(
        signatures[unfilled_rows], fallback_signatures
    )
    return signatures


def _isin_sorted(members: np.ndarray, values: np.ndarray) -> np.ndarray:
    return members.take(members.searchsorted(values), mode="clip") == values


def is_similar(query: np.ndarray, candidate: np.ndarray, min_percent: int) -> bool:
    """Check if two sorted, non-empty sets meet the Jaccard threshold, using exact integer math."""
    n_shared = np.count_nonzero(_isin_sorted(query, candidate))
    return 100 * n_shared >= min_percent * (len(query) + len(candidate) - n_shared)


def are_similar(
    query: np.ndarray, candidates: Sequence[np.ndarray], min_percent: int
) -> np.ndarray:
    """Vectorized version of :func:`is_similar` for multiple candidate sets."""
    sizes = np.array([len(candidate) for candidate in candidates])
    is_shared = _isin_sorted(query, np.concatenate(candidates))
    n_shared = np.add.reduceat(is_shared, sizes.cumsum() - sizes, dtype=np.int64)
    return 100 * n_shared >= min_percent * (len(query) + sizes - n_shared)


class BitmapFilter:
    """Prunes most sets in a block that are dissimilar to a query set, with no false negatives.

    Each shingle flips one bit of its set's bitmap, so the Hamming distance between two bitmaps is
    at most the size of the sets' symmetric difference. This gives an upper bound on similarity at
    the cost of a few machine words per pair.
    """

    def __init__(self, sets: Sequence[np.ndarray], min_percent: int):
        self._min_percent = min_percent
        self._sizes = np.array([len(shingles) for shingles in sets])
        self._n_bits = 64 * (int(self._sizes.mean()) * _BITS_PER_SHINGLE // 64 + 1)
        self._bitmaps = np.column_stack([self._bitmap(shingles) for shingles in sets])

    def _bitmap(self, shingles: np.ndarray) -> np.ndarray:
        bit_indices = ((shingles >> 32) * self._n_bits >> 32).astype(np.intp)
        flip_counts = np.bincount(bit_indices, minlength=self._n_bits).astype(np.uint8)
        return np.packbits(flip_counts & 1).view(np.uint64)

    def near(self, query: np.ndarray, start: int = 0) -> np.ndarray:
        """Return the indices of candidate matches for ``query`` from ``start`` on, best first."""
        sizes = self._sizes[start:]
        # Largest symmetric difference at which sets of these sizes still meet the threshold.
        max_distance = (
            (100 - self._min_percent)
            * (sizes + len(query))
            // (100 + self._min_percent)
        )
        size_mask = np.abs(sizes - len(query)) <= max_distance
        if not size_mask.any():
            return np.flatnonzero(size_mask)
        differing_bits = np.bitwise_count(
            self._bitmaps[:, start:] ^ self._bitmap(query)[:, None]
        )
        excess_distance = differing_bits.sum(axis=0, dtype=np.uint32) - max_distance
        candidates = np.flatnonzero(size_mask & (excess_distance <= 0))
        return (
            start + candidates[np.argsort(excess_distance[candidates], kind="stable")]
        )
