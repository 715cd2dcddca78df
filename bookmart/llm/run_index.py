"""A run-length compressed index of repetitive text, in numpy.

The Burrows-Wheeler transform of repetitive text consists of few long runs of
one byte. Only at a run's first row must a suffix be compared with the one
sorted before it; inside a run the match is that of the next text position plus
one byte. So the suffix samples at run ends are enough to stream the matching
statistics of every position.
"""

from __future__ import annotations

import numpy as np


class RunIndex:
    """Suffix order and run samples of a text that is not empty."""

    def __init__(self, text: np.ndarray):
        n = len(text)
        padded = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
        self.words = np.zeros(n, np.uint64)  # eight bytes from each position
        for k in range(8):
            self.words = (self.words << np.uint64(8)) | padded[k:n + k]
        _, rank = np.unique(self.words, return_inverse=True)
        rank, size = rank.astype(np.int64), 8
        while rank.max() + 1 < n:
            later = np.zeros(n, np.int64)
            later[:max(n - size, 0)] = rank[size:] + 1
            _, rank = np.unique(rank * (n + 1) + later, return_inverse=True)
            rank, size = rank.astype(np.int64), size * 2
        self.order = np.argsort(rank, kind="stable")
        before = text[self.order - 1]  # the transform
        self.run_start = np.flatnonzero(np.append(True, (before[1:] != before[:-1]) | (self.order[1:] == 0) | (self.order[:-1] == 0))[:n])

    def _match(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Bytes that the suffixes at a and b have in common."""
        n, length, active = len(self.words), np.zeros(len(a), np.int64), np.arange(len(a))
        done = 0
        while len(active):
            x, y = a[active] + done, b[active] + done
            inside = (x < n) & (y < n)
            active, x, y = active[inside], x[inside], y[inside]
            differ = self.words[x] ^ self.words[y]
            same = differ == 0
            length[active] = done + sum((differ < np.uint64(1 << 8 * k)).astype(np.int64) for k in range(8))  # leading zero bytes
            active = active[same]
            done += 8
        return length

    def matches(self) -> np.ndarray:
        """For each row, the match of its suffix with that of the row before."""
        n = len(self.order)
        # A run's first row decides the text position before it; the last position and row 0 have no later one to follow.
        rows = self.run_start
        direct = np.unique(np.concatenate([(self.order[rows] - 1) % n, [n - 1]]))
        row_of = np.empty(n, np.int64)
        row_of[self.order] = np.arange(n)
        above = row_of[direct] - 1
        known = np.where(above >= 0, self._match(direct, self.order[np.maximum(above, 0)]), 0)
        follow = np.searchsorted(direct, np.arange(n))
        by_position = known[follow] + direct[follow] - np.arange(n)
        by_position[self.order[0]] = 0
        return by_position[self.order]
