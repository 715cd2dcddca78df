"""Gradient-boosted trees for binary labels on dense features, with isotonic calibration, in numpy."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Depth-limited regression trees on the logistic loss, split on feature quantiles."""

    def __init__(self, trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 32, penalty: float = 1.0):
        self.trees, self.depth, self.rate, self.bins, self.penalty = trees, depth, rate, bins, penalty

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        n, width = x.shape
        self.cuts = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, self.bins + 1)[1:-1])) if n else np.zeros(0)
                     for j in range(width)]
        codes = self._codes(x)
        share = np.clip(y.mean() if n else 0.5, 1e-3, 1 - 1e-3)
        self.start = float(np.log(share / (1 - share)))
        margin = np.full(n, self.start)
        self.model = []
        for _ in range(self.trees if n else 0):
            p = 1 / (1 + np.exp(-margin))
            tree, leaf = self._grow(codes, p - y, np.maximum(p * (1 - p), 1e-6))
            self.model.append(tree)
            margin += tree[2][leaf]
        return self

    def _codes(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(c, x[:, j], "right") for j, c in enumerate(self.cuts)], 1)

    def _grow(self, codes: np.ndarray, slope: np.ndarray, curve: np.ndarray) -> tuple:
        """A complete tree: (feature, cut) of each inner node, and the value of each leaf."""
        inner = (1 << self.depth) - 1
        feature, cut = np.zeros(inner, int), np.full(inner, self.bins + 1)
        node = np.zeros(len(codes), int)
        for level in range(self.depth):
            first, count = (1 << level) - 1, 1 << level
            best = np.full(count, 1e-6)
            for j in range(codes.shape[1]):
                at = (node - first) * (self.bins + 1) + codes[:, j]
                g, h = (np.cumsum(np.bincount(at, v, count * (self.bins + 1)).reshape(count, -1), 1) for v in (slope, curve))
                total_g, total_h = g[:, -1:], h[:, -1:]
                gain = (g**2 / (h + self.penalty) + (total_g - g)**2 / (total_h - h + self.penalty)
                        - total_g**2 / (total_h + self.penalty))
                gain[:, -1] = 0
                where = gain.argmax(1)
                better = gain[np.arange(count), where] > best
                best = np.where(better, gain[np.arange(count), where], best)
                feature[first:first + count][better] = j
                cut[first:first + count][better] = where[better]
            node = 2 * node + 1 + (codes[np.arange(len(codes)), feature[node]] > cut[node])
        leaf = node - inner
        g, h = (np.bincount(leaf, v, 1 << self.depth) for v in (slope, curve))
        return (feature, cut, -self.rate * g / (h + self.penalty)), leaf

    def margin(self, x: np.ndarray) -> np.ndarray:
        codes, out = self._codes(x), np.full(len(x), self.start)
        for feature, cut, value in self.model:
            node = np.zeros(len(x), int)
            for _ in range(self.depth):
                node = 2 * node + 1 + (codes[np.arange(len(x)), feature[node]] > cut[node])
            out += value[node - len(feature)]
        return out


class Isotonic:
    """The non-decreasing map from margins to probabilities with the least squared error."""

    def __init__(self, margin: np.ndarray, y: np.ndarray):
        blocks: list[list[float]] = []  # mean, weight, lowest and highest margin
        values, which = np.unique(margin, return_inverse=True)
        sums, sizes = np.bincount(which, y), np.bincount(which)
        for value, total, size in zip(values, sums, sizes, strict=True):
            blocks.append([total / size, size, value, value])
            while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
                mean, weight, _, high = blocks.pop()
                before = blocks[-1]
                before[0] = (before[0] * before[1] + mean * weight) / (before[1] + weight)
                before[1] += weight
                before[3] = high
        self.at = np.array([v for b in blocks for v in b[2:]] or [0.0])
        self.value = np.array([b[0] for b in blocks for _ in range(2)] or [0.5])

    def __call__(self, margin: np.ndarray) -> np.ndarray:
        return np.interp(margin, self.at, self.value)
