"""Stretches of text that repeat with a fixed period, such as a phrase said over and over, and their removal.

A run of period q is a stretch in which words q apart are identical. Its first word and the word q later start
suffixes with a long common prefix, and no position between them shares that much. So suffix classes are united
by falling length of their common prefix, as Kruskal's algorithm unites trees by edge weight, and each class is
kept as an ordered set of positions: two positions that become neighbours at a distance well within their common
prefix are the seed of a run.

Only positions whose next ``COMMON`` words occur twice in their text can seed a run that is long enough, so ordinary
text costs one pass over hashes. Every text is handled inside one task; nothing shuffles.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bookmart.llm.batches import add_text_columns
from bookmart.llm.textblocks import BLOCK_BYTES, Block, SpanHash, Words, mix, window_hash

MIN_WORDS, MIN_PERIODS = 24, 3
# A run of that length holds a pair of suffixes, one period apart, with at least this many words in common.
COMMON = MIN_WORDS - MIN_WORDS // MIN_PERIODS


def _word_hashes(block: Block, words: Words) -> np.ndarray:
    """A hash of each word, worked out for a few megabytes of text at a time."""
    out = np.zeros(len(words.starts), np.uint64)
    lo = 0
    while lo < len(out):
        first = words.starts[lo]
        hi = max(lo + 1, int(np.searchsorted(words.ends, first + BLOCK_BYTES, "right")))
        starts, ends = words.starts[lo:hi] - first, words.ends[lo:hi] - first
        out[lo:hi] = SpanHash(block.data[first:first + ends[-1]])(starts, ends)
        lo = hi
    return out


def _repeated_words(codes: np.ndarray, words: Words) -> np.ndarray:
    """The words inside a window of ``COMMON`` words that its text holds twice or more."""
    at = words.windows(COMMON)
    if not len(at):
        return at
    hashes = window_hash(codes, at, tuple(range(COMMON))) + mix(words.rows[at].astype(np.uint64) + np.uint64(1))
    order = np.argsort(hashes, kind="stable")
    twin = hashes[order][1:] == hashes[order][:-1]
    repeated = at[order[np.append(twin, False) | np.append(False, twin)]]
    change = np.zeros(len(codes) + 1, np.int64)
    np.add.at(change, repeated, 1)
    np.add.at(change, repeated + COMMON, -1)
    return np.flatnonzero(np.cumsum(change[:-1]) > 0)


def _sorted_suffixes(symbols: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order of words, and how many words each suffix shares with the one sorted before it.

    The suffix at i ends after ``left[i]`` words.
    """
    n = len(symbols)
    ranks, size = [np.unique(symbols, return_inverse=True)[1].astype(np.int32)], 1
    while ranks[-1].max() + 1 < n and size < left.max():
        rank = ranks[-1].astype(np.int64)
        later = np.zeros(n, np.int64)
        more = np.flatnonzero(left > size)
        later[more] = rank[more + size] + 1
        ranks.append(np.unique(rank * (n + 1) + later, return_inverse=True)[1].astype(np.int32))
        size *= 2
    order = np.argsort(ranks[-1], kind="stable")
    a, b = order[:-1], order[1:]
    common, bound = np.zeros(n - 1, np.int64), np.minimum(left[a], left[b])
    for k in range(len(ranks) - 1, -1, -1):
        fits = np.flatnonzero(common + (1 << k) <= bound)
        x, y = a[fits] + common[fits], b[fits] + common[fits]
        common[fits[ranks[k][x] == ranks[k][y]]] += 1 << k
    return order, np.append(0, common)


def runs_in(codes: np.ndarray, words: Words) -> np.ndarray:
    """(row, first word in the block, length, period) of every run, by row, start and period."""
    place = _repeated_words(codes, words)
    if not len(place):
        return np.zeros((0, 4), np.int64)
    rows = words.rows[place]
    last = np.append((place[1:] != place[:-1] + 1) | (rows[1:] != rows[:-1]), True)
    ends = np.flatnonzero(last)
    left = ends[np.searchsorted(ends, np.arange(len(place)))] + 1 - np.arange(len(place))
    order, common = _sorted_suffixes(codes[place] ^ mix(rows.astype(np.uint64) + np.uint64(1)), left)
    pairs = np.flatnonzero(common >= COMMON)
    pairs = pairs[np.argsort(-common[pairs], kind="stable")]

    position = place[order].tolist()
    classes: dict[int, list[int]] = {}
    seeds = []

    def neighbours(i: int, j: int, shared: int) -> None:
        if shared >= (MIN_PERIODS - 1) * (j - i) and shared + j - i >= MIN_WORDS:
            seeds.append((i, shared + j - i, j - i))

    for row, shared in zip(pairs.tolist(), common[pairs].tolist(), strict=True):
        large, small = (classes.setdefault(x, [x]) for x in position[row - 1:row + 1])
        if len(large) < len(small):
            large, small = small, large
        slots = [bisect_left(large, x) for x in small]
        for k, (x, slot) in enumerate(zip(small, slots, strict=True)):
            if slot and (k == 0 or slots[k - 1] < slot):
                neighbours(large[slot - 1], x, shared)
            if slot < len(large) and (k + 1 == len(small) or slots[k + 1] > slot):
                neighbours(x, large[slot], shared)
        for x, slot in zip(reversed(small), reversed(slots), strict=True):
            large.insert(slot, x)
            classes[x] = large
    start, length, period = np.array(seeds, np.int64).reshape(-1, 3).T
    # Of the seeds along one run, the first starts where the word before breaks the period.
    first = (start == 0) | (words.rows[start - 1] != words.rows[start]) | (codes[start - 1] != codes[start + period - 1])
    runs = np.column_stack([words.rows[start], start, length, period])[first]
    return runs[np.lexsort([runs[:, 3], runs[:, 1]])]


def _collapsed(block: Block, words: Words, keep: np.ndarray) -> pa.Array:
    """Each text's kept words, joined by one blank."""
    kept = np.flatnonzero(keep)
    more = np.append(words.rows[kept][1:] == words.rows[kept][:-1], False)  # a blank follows, where the text has some space
    change = np.zeros(len(block.data) + 2, np.int8)
    change[words.starts[kept]] += 1
    change[words.ends[kept] + more] -= 1
    stays = np.cumsum(change[:len(block.data)], dtype=np.int8) > 0
    data = block.data.copy()
    data[words.ends[kept][more]] = 32
    offsets = np.concatenate([[0], np.cumsum(stays)])[block.offsets]
    return pa.Array.from_buffers(pa.large_string(), block.n, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[stays].tobytes())]).cast(pa.string())


def _measure() -> Callable[[Block], dict[str, pa.Array]]:
    def measure(block: Block) -> dict[str, pa.Array]:
        words = block.words()
        runs = runs_in(_word_hashes(block, words), words)
        rows, start, length, period = runs.T
        change = np.zeros(len(words.starts) + 1, np.int64)
        np.add.at(change, start + period, 1)
        np.add.at(change, start + length, -1)
        first_word = np.searchsorted(words.rows, np.arange(block.n + 1))
        fields = [pa.array(x) for x in (start - first_word[rows], length, period)]
        return {
            "runs": pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(block.n + 1)), pa.int32()),
                                             pa.StructArray.from_arrays(fields, ["start", "length", "period"])),
            "collapsed": _collapsed(block, words, np.cumsum(change[:-1]) == 0),
        }
    return measure


def periodic_runs(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (default: all but the text) of every row, its ``runs`` and its ``collapsed`` text.

    A run is a longest stretch of at least 24 words, and of at least three periods, in which words one period apart
    are identical; ``runs`` lists (start, length, period) in words, by start and period. ``collapsed`` holds the words
    of the text without those that a run repeats after its first period, joined by one blank.

    Words are separated by ASCII white space. Null texts and texts without a word have no runs and collapse to the
    empty string. Each row is judged alone, so repeated rows get equal results; an empty table gives an empty one. New
    columns replace kept ones of the same name.
    """
    keep = [c for c in docs.columns if c != text] if keep is None else keep
    return add_text_columns(docs, text, keep, "runs array<struct<start:long,length:long,period:long>>, collapsed string", _measure)
