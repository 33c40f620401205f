"""NumPy utilities for vectorized processing of text batches."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

# The constants of the SplitMix64 generator (Steele, Lea and Flood, OOPSLA 2014).
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_STEPS = ((30, np.uint64(0xBF58476D1CE4E5B9)), (27, np.uint64(0x94D049BB133111EB)))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uint64 with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_GAMMA
    for shift, factor in _MIX_STEPS:
        mixed ^= mixed >> shift
        mixed *= factor
    mixed ^= mixed >> 31
    return mixed


def lengths_to_bounds(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=bounds[1:])
    return bounds


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for every start and length."""
    bounds = lengths_to_bounds(lengths)
    indices = np.repeat(starts - bounds[:-1], lengths)
    indices += np.arange(bounds[-1])
    return indices


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the offsets delimiting runs of consecutive equal values."""
    return np.append(np.flatnonzero(is_run_start(values)), len(values))


def sorted_set(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[is_run_start(sorted_values)]


def chunk_row_ranges(bounds: np.ndarray, max_values: int) -> Iterator[tuple[int, int]]:
    """Yield row ranges of at most ``max_values`` values. An oversized row gets its own range."""
    start = 0
    while start < len(bounds) - 1:
        stop = max(
            int(np.searchsorted(bounds, bounds[start] + max_values, "right")) - 1,
            start + 1,
        )
        yield start, stop
        start = stop


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows, where row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> RaggedArray:
        """View a string or binary Arrow array without nulls as rows of bytes."""
        if len(texts) == 0:
            return cls(np.zeros(0, np.uint8), lengths_to_bounds([]))
        binary = texts.cast(pa.large_binary())
        _, offsets, data = binary.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            binary.offset : binary.offset + len(binary) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)
        return cls(values[bounds[0] : bounds[-1]], bounds - bounds[0])

    @classmethod
    def of_lists(cls, lists: pa.Array) -> RaggedArray:
        bounds = lists.offsets.to_numpy().astype(np.int64)
        return cls(lists.flatten().to_numpy(), bounds - bounds[0])

    @classmethod
    def of_buffers(cls, buffers: Sequence[bytes], dtype: np.dtype) -> RaggedArray:
        lengths = (
            np.fromiter(map(len, buffers), np.int64, len(buffers))
            // np.dtype(dtype).itemsize
        )
        return cls(np.frombuffer(b"".join(buffers), dtype), lengths_to_bounds(lengths))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self[index] for index in range(len(self)))

    @property
    def starts(self) -> np.ndarray:
        return self.bounds[:-1]

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def spread(self, per_row: np.ndarray) -> np.ndarray:
        """Repeat each entry of ``per_row`` once for every value in the corresponding row."""
        return np.repeat(per_row, self.lengths, axis=0)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return self.spread(np.arange(len(self)))

    def positions(self) -> np.ndarray:
        """Return the index of each value within its row."""
        return np.arange(len(self.values)) - self.spread(self.starts)

    def sums(self, dtype: type = np.int64) -> np.ndarray:
        prefix_sums = np.zeros(len(self.values) + 1, dtype)
        np.cumsum(self.values, dtype=dtype, out=prefix_sums[1:])
        return np.diff(prefix_sums[self.bounds])

    def take(self, indices: np.ndarray) -> RaggedArray:
        lengths = self.lengths[indices]
        return RaggedArray(
            self.values[concat_ranges(self.bounds[indices], lengths)],
            lengths_to_bounds(lengths),
        )

    def span(self, start: int, stop: int) -> RaggedArray:
        bounds = self.bounds[start : stop + 1]
        return RaggedArray(self.values[bounds[0] : bounds[-1]], bounds - bounds[0])

    def as_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    def as_binary(self) -> pa.Array:
        """Return the raw bytes of each row."""
        offsets = pa.py_buffer(self.bounds * self.values.itemsize)
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, offsets, data]
        )
