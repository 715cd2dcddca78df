"""One-dimensional cutting stock by column generation, in numpy.

Given how many pieces there are of each length, it finds patterns - sets of
lengths that share one sequence - and how often to use each. Its size depends
on the number of different lengths, never on the number of pieces.
"""

from __future__ import annotations

import numpy as np


def _knapsack(lengths: np.ndarray, values: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of lengths within the capacity, by dynamic programming."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fits = np.searchsorted(lengths, np.arange(capacity + 1), "right")
    for c in range(1, capacity + 1):
        best[c] = best[c - 1]
        if k := fits[c]:
            options = best[c - lengths[:k]] + values[:k]
            j = options.argmax()
            if options[j] > best[c]:
                best[c], last[c] = options[j], j
    pattern, c = np.zeros(len(lengths)), capacity
    while c > 0:
        if last[c] < 0:
            c -= 1
        else:
            pattern[last[c]] += 1
            c -= lengths[last[c]]
    return best[capacity], pattern


def _relaxed(lengths: np.ndarray, demand: np.ndarray, capacity: int, gap: float) -> tuple[np.ndarray, np.ndarray]:
    """(patterns, uses) of the linear program, within ``gap`` of its optimum; revised simplex with priced columns."""
    m = len(lengths)
    patterns = np.diag((capacity // lengths).astype(float))
    inverse, uses = np.diag(1 / patterns.diagonal()), demand / patterns.diagonal()
    while True:
        value, column = _knapsack(lengths, np.maximum(inverse.sum(0), 0), capacity)
        # The optimum is at least the present number of sequences divided by this value.
        if value <= 1 + gap:
            return patterns, uses
        step = inverse @ column
        usable = step > 1e-9
        ratio = np.full(m, np.inf)
        ratio[usable] = np.maximum(uses[usable], 0) / step[usable]
        out = int(ratio.argmin())
        uses = uses - ratio[out] * step
        uses[out] = ratio[out]
        row = inverse[out] / step[out]
        inverse = inverse - np.outer(step, row)
        inverse[out] = row
        patterns[:, out] = column


def _fill(counts: dict[int, int], capacity: int) -> dict[tuple[int, ...], int]:
    """Best-fit packing of the few pieces that whole patterns leave over, longest first."""
    open_at: dict[int, list[list[int]]] = {}
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            room = next((r for r in range(length, capacity + 1) if open_at.get(r)), None)
            sequence = open_at[room].pop() if room else []
            sequence.append(length)
            open_at.setdefault((room or capacity) - length, []).append(sequence)
    found: dict[tuple[int, ...], int] = {}
    for sequences in open_at.values():
        for s in sequences:
            found[tuple(s)] = found.get(tuple(s), 0) + 1
    return found


def solve(demand: dict[int, int], capacity: int, gap: float = 0.002) -> dict[tuple[int, ...], int]:
    """{pattern: uses}; the patterns hold exactly ``demand`` pieces of each length."""
    left = {length: n for length, n in demand.items() if n > 0}
    if not left:
        return {}
    lengths = np.array(sorted(left))
    counts = np.array([left[x] for x in lengths], float)
    # Uneven traces of extra demand keep the simplex steps from standing still; whole uses drop them again.
    counts += np.random.default_rng(1).random(len(counts)) * 1e-3
    patterns, uses = _relaxed(lengths, counts, capacity, gap)
    plan: dict[tuple[int, ...], int] = {}
    for j in np.argsort(-uses, kind="stable"):
        taken = patterns[:, j].astype(int)
        held = np.flatnonzero(taken)
        times = min(int(uses[j] + 1e-6), *(left[int(lengths[i])] // int(taken[i]) for i in held))
        if times > 0:
            key = tuple(int(x) for i in held[::-1] for x in [lengths[i]] * taken[i])
            plan[key] = plan.get(key, 0) + times
            for i in held:
                left[int(lengths[i])] -= times * int(taken[i])
    for key, times in _fill(left, capacity).items():
        plan[key] = plan.get(key, 0) + times
    return plan
