"""Words, lines and hashes of whole texts, computed for a block of documents at once.

An Arrow text column is one long byte buffer with an offset per row. Working
on that buffer with numpy finds every word and hashes it without making a
Python object per word, so a task reads whole texts at tens of megabytes a
second. Blocks hold about ``BLOCK_BYTES`` of text, which bounds memory; a
single longer text forms a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 4 << 20
SMALL_BLOCK = 2 << 20  # for work that holds many numbers per word

# White space that separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
# Bytes that start a UTF-8 character.
IS_CHAR = (np.arange(256) & 0xC0) != 0x80
# A-Z to a-z; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODE = np.random.default_rng(20240131).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**n modulo 2**64, kept between calls."""
    have = _powers.get(base)
    if have is None or len(have) <= n:
        steps = np.full(n + n // 8 + 1, base, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@dataclass
class Block:
    """Rows ``first`` .. ``first + n - 1`` of a batch; text i is data[offsets[i]:offsets[i + 1]]."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def n(self) -> int:
        return len(self.offsets) - 1

    def hasher(self, lower: bool = False) -> SpanHash:
        return SpanHash(LOWER[self.data] if lower else self.data)

    def words(self) -> Words:
        solid = ~IS_SPACE[self.data]
        first, last = solid.copy(), solid.copy()
        first[1:] &= ~solid[:-1]
        last[:-1] &= ~solid[1:]
        edges = self.offsets[:-1][self.offsets[:-1] < self.offsets[1:]]  # texts touch in the buffer
        first[edges] = solid[edges]
        last[edges[1:] - 1] = solid[edges[1:] - 1]
        starts = np.flatnonzero(first)
        return Words(starts, np.flatnonzero(last) + 1, self.rows_of(starts))

    def rows_of(self, positions: np.ndarray) -> np.ndarray:
        """The row that holds each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def count(self, table: np.ndarray) -> np.ndarray:
        """Per row, how many of its bytes the 256-entry truth table holds."""
        total = np.concatenate([[0], np.cumsum(table[self.data])])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def text(self, start: int, end: int) -> bytes:
        return self.data[start:end].tobytes()


@dataclass
class Words:
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray

    def windows(self, k: int) -> np.ndarray:
        """Indices of the words at which k words of one text start."""
        n = len(self.rows) - k + 1
        return np.flatnonzero(self.rows[:n] == self.rows[k - 1:]) if n > 0 else np.zeros(0, np.int64)


class SpanHash:
    """64-bit hashes of any byte span, from one running sum."""

    def __init__(self, data: np.ndarray):
        self._sum = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODE[data] * _power_table(_BASE, len(data))[: len(data)], out=self._sum[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        shift = _power_table(_INVERSE, len(self._sum))
        return mix((self._sum[ends] - self._sum[starts]) * shift[starts])


def window_hash(hashes: np.ndarray, at: np.ndarray, places: tuple[int, ...]) -> np.ndarray:
    """Hash of the words at ``at + place``, in order, for each place given."""
    out = np.zeros(len(at), np.uint64)
    for place in places:
        out = out * np.uint64(_BASE) + hashes[at + place]
    return mix(out)


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of about ``limit`` bytes; a null is an empty text."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    n = len(column)
    if not n:
        return
    _, where, raw = column.buffers()
    offsets = np.frombuffer(where, np.int64, n + 1, column.offset * 8)
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    lo = 0
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + limit, "right")) - 1)
        yield Block(lo, data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo])
        lo = hi
