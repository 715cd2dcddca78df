"""Benchmark decontamination with spaced seeds.

A seed is a hash of some of the words in a window; the mask says which. Words
outside the mask may differ, so a passage is found although words in it were
replaced. Seeds of the benchmark and of the documents are joined, and around
each hit both texts are compared word by word on the hit's diagonal, where
replaced words cost but do not end the overlap. An overlap counts if it is a good
part of the benchmark text or a long quote from it. Benchmark texts too short for
a window are looked up as a whole.

Documents pass a fixed-size filter of benchmark seeds first, so only windows
that may match leave the scan, each with the words around it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookmart.llm.id_filter import SLOT_BITS, SlotFilter
from bookmart.llm.textblocks import SMALL_BLOCK, Block, blocks, mix, window_hash
from bookmart.session import checkpoint_root

# Word places of each window that count; every mask skips others.
MASKS = ((0, 1, 2, 4, 5, 7), (0, 1, 3, 4, 6, 7), (0, 2, 3, 5, 6, 7), (0, 1, 2, 3, 4, 5))
MARGIN = 96  # words kept on both sides of a hit
MIN_MATCHES, MIN_SHARE = 8, 0.35  # equal words of an overlap; their share of the benchmark text
MIN_QUOTE, MISS_COST = 13, 4  # equal words of a quote that counts whatever its share; how many of them one replaced word costs
WINDOW = 1 + max(mask[-1] for mask in MASKS)
_PUNCTUATION = np.isin(np.arange(256), list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"))


def _word_hashes(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """(rows, hashes) of lower-cased words without punctuation at their ends; words of punctuation only are left out."""
    words = block.words()
    starts, ends = words.starts.copy(), words.ends.copy()
    while (cut := (ends > starts) & _PUNCTUATION[block.data[np.maximum(ends, 1) - 1]]).any():
        ends[cut] -= 1
    while (cut := (ends > starts) & _PUNCTUATION[block.data[np.minimum(starts, len(block.data) - 1)]]).any():
        starts[cut] += 1
    real = ends > starts
    return words.rows[real], block.hasher(lower=True)(starts[real], ends[real])


def _seeds(rows: np.ndarray, hashes: np.ndarray, whole: Iterable[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word index, seed, length) for every window and mask within one text, then for all words of each length in ``whole``.

    The length is 0 for a mask.
    """
    at, seeds, lengths = [], [], []
    for k, mask, length in [*((k, m, 0) for k, m in enumerate(MASKS)), *((len(MASKS) + n, tuple(range(n)), n) for n in whole)]:
        n = len(rows) - mask[-1]
        here = np.flatnonzero(rows[:max(n, 0)] == rows[mask[-1]:]) if n > 0 else np.zeros(0, np.int64)
        at.append(here)
        seeds.append(mix(window_hash(hashes, here, mask) + np.uint64(k)))
        lengths.append(np.full(len(here), length))
    return np.concatenate(at), np.concatenate(seeds), np.concatenate(lengths)


def _item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(1)):
            rows, hashes = _word_hashes(block)
            first = np.searchsorted(rows, np.arange(block.n + 1))
            at, seeds, lengths = _seeds(rows, hashes, range(1, WINDOW))
            fits = (lengths == 0) | (lengths == np.diff(first)[rows[at]])
            at, seeds = at[fits], seeds[fits]
            words = [hashes[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
            order = np.argsort(rows[at], kind="stable")
            cuts = np.searchsorted(rows[at][order], np.arange(1, block.n))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(block.first, block.n), pa.array(words, pa.binary()),
                 pa.array([s.tolist() for s in np.split(seeds.view(np.int64)[order], cuts)], pa.list_(pa.int64())),
                 pa.array([p.tolist() for p in np.split((at - first[rows[at]])[order], cuts)], pa.list_(pa.int64()))],
                names=["item_id", "item", "seeds", "places"])


def _document_hits(known: SlotFilter, whole: list[int]) -> Callable:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1), SMALL_BLOCK):
                rows, hashes = _word_hashes(block)
                at, seeds, _ = _seeds(rows, hashes, whole)
                hit = np.flatnonzero(known((seeds >> np.uint64(64 - SLOT_BITS)).astype(np.int64)))
                if not len(hit):
                    continue
                hit = hit[np.argsort(at[hit], kind="stable")]
                at, seeds = at[hit], seeds[hit]
                first = np.searchsorted(rows, np.arange(block.n + 1))
                # Hits near each other share one stretch of words.
                new = np.flatnonzero(np.append(True, (np.diff(at) > MARGIN) | (np.diff(rows[at]) > 0)))
                out = []
                for a, b in zip(new, np.append(new[1:], len(at)), strict=True):
                    row = rows[at[a]]
                    lo, hi = max(first[row], at[a] - MARGIN), min(first[row + 1], at[b - 1] + MARGIN)
                    out.append((batch.column(0)[block.first + int(row)].as_py(), int(lo - first[row]), hashes[lo:hi].tobytes(),
                                seeds[a:b].view(np.int64).tolist(), (at[a:b] - lo).tolist()))
                ids, starts, words, found, places = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(words, pa.binary()),
                     pa.array(found, pa.list_(pa.int64())), pa.array(places, pa.list_(pa.int64()))],
                    names=["doc_id", "from_word", "words", "seeds", "places"])
    return find


def overlap(words: np.ndarray, item: np.ndarray, shift: int, cost: int = 1) -> tuple[int, int, int]:
    """(start, end, equal words) of the best overlap where words[i] meets item[i - shift]; a replaced word costs ``cost`` matches."""
    lo, hi = max(0, shift), min(len(words), len(item) + shift)
    equal = words[lo:hi] == item[lo - shift:hi - shift]
    total = np.concatenate([[0], np.cumsum(np.where(equal, 1, -cost))])
    end = int((total - np.minimum.accumulate(total)).argmax())
    start = int(total[:end + 1].argmin())
    return lo + start, lo + end, int(equal[start:end].sum())


def _verify(min_matches: int, min_share: float, min_quote: int) -> Callable:
    def counts(words: np.ndarray, item: np.ndarray, shift: int) -> Iterator[tuple[int, int, int]]:
        found = overlap(words, item, shift)
        if found[2] == len(item) or (found[2] >= min_matches and found[2] >= min_share * len(item)):
            yield found
        elif (quote := overlap(words, item, shift, MISS_COST))[2] >= min_quote:
            yield quote

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, start, words, item_id, item, shifts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words, item = np.frombuffer(words, np.uint64), np.frombuffer(item, np.uint64)
                best = max((o for s in shifts for o in counts(words, item, s)), key=lambda o: (o[2], -o[0]), default=None)
                if best:
                    out.append((doc, item_id, start + best[0], start + best[1], best[2], best[2] / len(item)))
            if out:
                arrays = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), [pa.int64()] * 5 + [pa.float64()], strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "item_id", "start_word", "end_word", "n_equal", "share"])
    return run


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, text: str = "text", min_matches: int = MIN_MATCHES,
                       min_share: float = MIN_SHARE, min_quote: int = MIN_QUOTE) -> DataFrame:
    """One row per document and benchmark text that overlap: the words of the document (first, end), how many are
    equal and their share of the benchmark text. Documents without an overlap have no row.

    An overlap has ``min_matches`` equal words and ``min_share`` of the benchmark text, or ``min_quote`` nearly
    unbroken equal words, or the whole benchmark text, however short. Null and empty texts and rows without an id
    overlap with nothing. Repeated rows give one result. An empty table on either side gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    items = benchmark.where("item_id is not null").select("item_id", "text").mapInArrow(
        _item_seeds, "item_id long, item binary, seeds array<long>, places array<long>").checkpoint()
    seeds = items.select("item_id", F.explode(F.arrays_zip("seeds", "places")).alias("s")).select(
        "item_id", F.col("s.seeds").alias("seed"), F.col("s.places").alias("item_place"))
    size = F.length("item") / 8  # a word's hash has eight bytes
    whole = [int(r[0]) for r in items.where(size.between(1, WINDOW - 1)).select(size).distinct().collect()]
    known = SlotFilter(seeds.select(F.shiftrightunsigned("seed", 64 - SLOT_BITS)))
    stretches = docs.where("doc_id is not null").select("doc_id", docs[text].alias("text")).mapInArrow(
        _document_hits(known, whole), "doc_id long, from_word long, words binary, seeds array<long>, places array<long>").checkpoint()
    hits = stretches.select("doc_id", "from_word", F.explode(F.arrays_zip("seeds", "places")).alias("s")).select(
        "doc_id", "from_word", F.col("s.seeds").alias("seed"), F.col("s.places").alias("place"))
    diagonals = hits.join(seeds, "seed").groupBy("doc_id", "from_word", "item_id").agg(
        F.collect_set(F.col("place") - F.col("item_place")).alias("shifts"))
    found = (diagonals.join(stretches.select("doc_id", "from_word", "words").dropDuplicates(["doc_id", "from_word"]), ["doc_id", "from_word"])
             .join(items.select("item_id", "item").dropDuplicates(["item_id"]), "item_id")
             .select("doc_id", "from_word", "words", "item_id", "item", "shifts")
             .mapInArrow(_verify(min_matches, min_share, min_quote), "doc_id long, item_id long, start_word long, end_word long, n_equal long, share double"))
    best = F.max_by(F.struct("start_word", "end_word", "n_equal", "share"), F.struct("n_equal", -F.col("start_word")))
    return found.groupBy("doc_id", "item_id").agg(
        best.alias("b")).select("doc_id", "item_id", "b.*")
