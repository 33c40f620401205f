"""Invertible Bloom lookup tables of 64-bit digests (Goodrich and Mitzenmacher, Allerton 2011).

A digest is inserted into one cell in each of three rows. Subtracting two tables cancels their
common digests, and peeling pure (single-digest) cells recovers the symmetric difference (Eppstein
et al., SIGCOMM 2011). The required capacity depends only on the size of that difference, so a
comparison starts with a small width and doubles it whenever decoding fails.
"""

from __future__ import annotations

import base64
from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property
from itertools import count

from xxhash import xxh3_128_intdigest

ROWS, SMALLEST_WIDTH = 3, 4
_FORMAT = "iblt1"
_LOW_32 = 2**32 - 1
_SUM_BYTES, _COUNT_MODULUS = 12, 256
_PLUS_ONE, _MINUS_ONE = 1, _COUNT_MODULUS - 1


def _get_entry_and_cells(digest: int, width: int) -> tuple[int, tuple[int, int, int]]:
    """Return the digest with its checksum appended, and its cell indices."""
    bits = xxh3_128_intdigest(digest.to_bytes(8))
    mask = width - 1
    cells = (
        bits >> 32 & mask,
        width + (bits >> 64 & mask),
        2 * width + (bits >> 96 & mask),
    )
    return digest << 32 | bits & _LOW_32, cells


@dataclass
class InvertibleBloomTable:
    """A table whose cells hold a digest count (modulo 256) and the XOR of digests and checksums."""

    counts: list[int]
    sums: list[int]

    @classmethod
    def of(cls, digests: Collection[int], width: int) -> InvertibleBloomTable:
        """Build a table with ``width`` cells per row. ``width`` must be a power of two."""
        counts = [0] * (ROWS * width)
        sums = [0] * (ROWS * width)
        for digest in digests:
            entry, cells = _get_entry_and_cells(digest, width)
            for cell in cells:
                counts[cell] += 1
                sums[cell] ^= entry
        return cls(counts, sums)

    @property
    def width(self) -> int:
        return len(self.counts) // ROWS

    def folded(self, width: int) -> InvertibleBloomTable:
        """Return the equivalent table at a smaller width by merging cells."""
        source_width = self.width
        table = InvertibleBloomTable.of((), width)
        for cell, xor_sum in enumerate(self.sums):
            target = cell // source_width * width + cell % width
            table.counts[target] += self.counts[cell]
            table.sums[target] ^= xor_sum
        return table

    def __sub__(self, other: InvertibleBloomTable) -> InvertibleBloomTable:
        return InvertibleBloomTable(
            [
                left - right
                for left, right in zip(self.counts, other.counts, strict=True)
            ],
            [left ^ right for left, right in zip(self.sums, other.sums, strict=True)],
        )

    def peel(self) -> tuple[list[int], list[int]] | None:
        """Return the inserted and subtracted digests, or None if decoding fails."""
        counts = self.counts.copy()
        sums = self.sums.copy()
        width = self.width
        decoded = {_PLUS_ONE: [], _MINUS_ONE: []}
        pending = [cell for cell, xor_sum in enumerate(sums) if xor_sum]
        while pending:
            cell = pending.pop()
            sign = counts[cell] % _COUNT_MODULUS
            if sign not in decoded:
                continue
            entry, cells = _get_entry_and_cells(sums[cell] >> 32, width)
            if entry == sums[cell] and cell in cells:
                decoded[sign].append(entry >> 32)
                for entry_cell in cells:
                    counts[entry_cell] -= sign
                    sums[entry_cell] ^= entry
                pending += cells
        return (
            None
            if any(sums)
            else (sorted(decoded[_PLUS_ONE]), sorted(decoded[_MINUS_ONE]))
        )


@dataclass(frozen=True)
class SketchDiff:
    removed: list[int]
    added: list[int]
    likeness: float
    """The Jaccard similarity of the two sets, which is 1 if both are empty."""
    attempts: int


@dataclass(frozen=True)
class Sketch:
    """A set of digests encoded in a table wide enough to be fully decoded.

    The table can be rebuilt at any width, so comparing two sketches never needs the source texts.
    """

    size: int
    table: InvertibleBloomTable

    @classmethod
    def of(cls, digests: set[int]) -> Sketch:
        width = max(SMALLEST_WIDTH, 1 << (len(digests) // 2).bit_length())
        while (table := InvertibleBloomTable.of(digests, width)).peel() is None:
            width *= 2
        return cls(len(digests), table)

    @classmethod
    def parse(cls, serialized: str) -> Sketch:
        """Deserialize the output of ``str(sketch)``. Raise ``ValueError`` for any other input."""
        format_tag, size, payload = serialized.split(":")
        raw = base64.b64decode(payload, validate=True)
        n_cells = len(raw) // (_SUM_BYTES + 1)
        starts = range(n_cells, len(raw), _SUM_BYTES)
        sums = [int.from_bytes(raw[start : start + _SUM_BYTES]) for start in starts]
        table = InvertibleBloomTable(list(raw[:n_cells]), sums)
        is_valid_shape = (
            table.width.bit_count() == 1 and len(sums) == n_cells == ROWS * table.width
        )
        decoded = table.peel() if format_tag == _FORMAT and is_valid_shape else None
        if decoded is None or str(sketch := cls.of(set(decoded[0]))) != serialized:
            raise ValueError(f"not a sketch of {size} digests")
        return sketch

    def __str__(self) -> str:
        counts = bytes(cell_count % _COUNT_MODULUS for cell_count in self.table.counts)
        sums = b"".join([xor_sum.to_bytes(_SUM_BYTES) for xor_sum in self.table.sums])
        return f"{_FORMAT}:{self.size}:{base64.b64encode(counts + sums).decode()}"

    @cached_property
    def _digests(self) -> list[int]:
        return self.table.peel()[0]

    def at_width(self, width: int) -> InvertibleBloomTable:
        if width == self.table.width:
            return self.table
        if width < self.table.width:
            return self.table.folded(width)
        return InvertibleBloomTable.of(self._digests, width)

    def difference(self, newer: Sketch) -> SketchDiff:
        """Subtract the tables and decode the difference, doubling the width on each retry."""
        width = max(
            SMALLEST_WIDTH, 1 << (abs(self.size - newer.size) // ROWS).bit_length()
        )
        for attempts in count(1):
            if (
                decoded := (self.at_width(width) - newer.at_width(width)).peel()
            ) is not None:
                removed, added = decoded
                n_shared = self.size - len(removed)
                n_union = self.size + len(added)
                return SketchDiff(
                    removed, added, n_shared / n_union if n_union else 1.0, attempts
                )
            width *= 2
