"""Removal of passages that repeat earlier text, byte for byte, across a corpus.

Every 100-byte string is assigned to an anchor: the 32-byte piece in it with the
smallest hash. Equal strings have equal anchors wherever they stand, so strings
of different anchors never need to meet. Neighbouring strings of one anchor form
a stretch of text. Anchors that occur once are dropped after a shuffle of their
hashes alone; equal stretches are reduced to their first place, again by hashes.
Where an anchor still has several different stretches, their texts are searched
with a run-length compressed index per group of anchors for strings that also
start earlier. An anchor with more text than one group may hold, such as one at the
edge of a passage that many documents quote, is split: its strings are compared
one by one, by their hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookmart.llm.id_filter import SLOTS, SlotFilter
from bookmart.llm.run_index import RunIndex
from bookmart.llm.textblocks import Block, blocks
from bookmart.session import checkpoint_root, new_workspace

LENGTH, ANCHOR = 100, 32
GROUP_BYTES = 4 << 20
WHOLE, SPLIT = -1, -2  # marks in place of a group: nothing to search, and strings compared by their hashes


def stretches(block: Block) -> tuple[np.ndarray, ...]:
    """(row, start in the block, number of strings, anchor hash, content hash) of every stretch."""
    data, span = block.data, LENGTH - ANCHOR + 1
    n = len(data) - LENGTH + 1
    if n <= 0:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    hasher = block.hasher()
    at = np.arange(len(data) - ANCHOR + 1)
    hashes = hasher(at, at + ANCHOR)
    low = np.uint64(max(24, len(data).bit_length()))
    value = ((hashes >> low) << low) | at.astype(np.uint64)  # of equal hashes the first counts
    padded = np.full(-(-len(value) // span) * span, np.iinfo(np.uint64).max)
    padded[:len(value)] = value
    tiles = padded.reshape(-1, span)
    left = np.minimum.accumulate(tiles, 1).ravel()
    right = np.minimum.accumulate(tiles[:, ::-1], 1)[:, ::-1].ravel()
    anchor = (np.minimum(right[:n], left[span - 1:span - 1 + n]) & ((np.uint64(1) << low) - np.uint64(1))).astype(np.int64)
    rows = np.repeat(np.arange(block.n), np.diff(block.offsets))[:n]
    inside = np.flatnonzero(np.arange(n) + LENGTH <= block.offsets[rows + 1])
    if not len(inside):
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    anchor, rows = anchor[inside], rows[inside]
    first = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (rows[1:] != rows[:-1])))
    count = np.diff(np.append(first, len(inside)))
    start = inside[first]
    return rows[first], start, count, hashes[anchor[first]], hasher(start, start + count + LENGTH - 1)


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(0)):
            anchors, counts = np.unique(stretches(block)[3], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), pa.array(counts)], names=["anchor", "n"])


def _known_stretches(block: Block, known: SlotFilter) -> tuple[np.ndarray, ...]:
    """The stretches of a block whose anchor may be repeated; starts are counted from their text's first byte."""
    rows, start, count, anchor, content = stretches(block)
    # Anchors are the smallest hashes around, so only their low bits are spread evenly.
    keep = np.flatnonzero(known((anchor & np.uint64(SLOTS - 1)).astype(np.int64)))
    return rows[keep], (start - block.offsets[rows])[keep], count[keep], anchor[keep], content[keep]


def _repeated_stretches(shared) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                rows, start, count, anchor, content = _known_stretches(block, shared.value)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)),
                     batch.column(0).slice(block.first, block.n).take(pa.array(rows)), pa.array(start), pa.array(count)],
                    names=["anchor", "content", "doc_id", "start", "n"])
    return run


def _lists(column: pa.ListArray) -> tuple[np.ndarray, ...]:
    """(row, *fields) of every struct in a column of lists; a null is an empty list."""
    size = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(column)), size), *(f.to_numpy(zero_copy_only=False) for f in column.flatten().flatten())


def _varied_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each stretch that has a group to be searched in."""
    for batch in batches:
        rows, start, count, group = _lists(batch.column(2))
        chosen = np.flatnonzero(group >= 0)
        rows, start, count, group = rows[chosen], start[chosen], count[chosen], group[chosen]
        for block in blocks(batch.column(1)):
            here = slice(*np.searchsorted(rows, [block.first, block.first + block.n]))
            row = rows[here] - block.first
            first = block.offsets[row] + start[here]
            last = np.minimum(first + count[here] + LENGTH - 1, block.offsets[row + 1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(group[here]), batch.column(0).take(pa.array(rows[here])), pa.array(start[here]),
                 pa.array([block.text(a, b) for a, b in zip(first, last, strict=True)], pa.binary())],
                names=["group", "doc_id", "start", "stretch"])


def _split_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, doc_id, start) of every string in the stretches of split anchors."""
    for batch in batches:
        rows, start, count, group = _lists(batch.column(2))
        chosen = np.flatnonzero(group == SPLIT)
        rows, start, count = rows[chosen], start[chosen], count[chosen]
        for block in blocks(batch.column(1)):
            here = slice(*np.searchsorted(rows, [block.first, block.first + block.n]))
            n = count[here]
            row = np.repeat(rows[here], n) - block.first
            place = np.repeat(start[here] - np.cumsum(n) + n, n) + np.arange(n.sum())
            inside = np.flatnonzero(block.offsets[row] + place + LENGTH <= block.offsets[row + 1])
            row, place = row[inside], place[inside]
            at = block.offsets[row] + place
            yield pa.RecordBatch.from_arrays(
                [pa.array(block.hasher()(at, at + LENGTH).view(np.int64)), batch.column(0).take(pa.array(row + block.first)), pa.array(place)],
                names=["key", "doc_id", "start"])


def earlier_strings(texts: list[bytes], documents: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """Per stretch, the places of its strings that also start at an earlier (document, place) of the group."""
    size = np.array([len(t) + 1 for t in texts])
    text = np.frombuffer(b"\x00".join(texts) + b"\x00", np.uint8)
    first = np.cumsum(size) - size
    which = np.repeat(np.arange(len(texts)), size)
    inner = np.arange(len(text)) - first[which]
    whole = inner + LENGTH < size[which]  # the string ends inside its stretch
    _, document = np.unique(documents, return_inverse=True)
    place = np.where(whole, (document[which] << 40) + starts[which] + inner, np.iinfo(np.int64).max)
    index = RunIndex(text)
    classes = np.flatnonzero(np.append(True, index.matches()[1:] < LENGTH))
    least = np.minimum.reduceat(place[index.order], classes)
    earliest = np.empty(len(text), np.int64)
    earliest[index.order] = np.repeat(least, np.diff(np.append(classes, len(text))))
    late = np.flatnonzero(whole & (place > earliest))
    return np.split(inner[late], np.searchsorted(which[late], np.arange(1, len(texts))))


def _spans(places: np.ndarray) -> list[tuple[int, int]]:
    """(start, end) of the bytes that strings at these sorted places cover."""
    if not len(places):
        return []
    cut = np.flatnonzero(np.diff(places) > LENGTH)
    return list(zip(places[np.append(0, cut + 1)].tolist(), (places[np.append(cut, len(places) - 1)] + LENGTH).tolist(), strict=True))


def _search_group(table: pa.Table) -> pa.Table:
    texts, (documents, starts) = table.column("stretch").to_pylist(), (table.column(c).to_numpy() for c in ("doc_id", "start"))
    found = [(d, s + a, s + b) for d, s, places in zip(documents, starts, earlier_strings(texts, documents, starts), strict=True)
             for a, b in _spans(places)]
    return pa.table({c: pa.array([f[i] for f in found], pa.int64()) for i, c in enumerate(("doc_id", "from", "to"))})


def _cut(shared) -> Callable:
    """Removes every repeated stretch that is not the first of its kind, and the spans found by search."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            named = batch.column(0).is_valid().to_numpy(zero_copy_only=False)
            head_rows, head_starts, *_ = _lists(batch.column(2))
            heads = (head_rows << 40) + head_starts
            span_rows, span_from, span_to = _lists(batch.column(3))
            for block in blocks(batch.column(1)):
                rows, start, count, *_ = _known_stretches(block, shared.value)
                again = np.flatnonzero(named[block.first + rows] & ~np.isin((rows + block.first << 40) + start, heads))
                here = slice(*np.searchsorted(span_rows, [block.first, block.first + block.n]))
                rows = np.concatenate([rows[again], span_rows[here] - block.first])
                low, high = block.offsets[rows], block.offsets[rows + 1]
                change = np.zeros(len(block.data) + 1, np.int64)
                np.add.at(change, np.minimum(low + np.concatenate([start[again], span_from[here]]), high), 1)
                np.add.at(change, np.minimum(low + np.concatenate([start[again] + count[again] + LENGTH - 1, span_to[here]]), high), -1)
                gone = np.cumsum(change[:-1]) > 0
                begins = gone.copy()
                begins[1:] &= ~gone[:-1]
                edges = block.offsets[:-1][block.offsets[:-1] < block.offsets[1:]]  # texts touch in the buffer
                begins[edges] = gone[edges]
                removed, runs = (np.concatenate([[0], np.cumsum(x)])[block.offsets] for x in (gone, begins))
                kept = pa.Array.from_buffers(pa.binary(), block.n, [
                    None, pa.py_buffer((block.offsets - removed).astype(np.int32)), pa.py_buffer(block.data[~gone].tobytes())])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, block.n), *[pa.array(np.diff(x)) for x in (block.offsets, removed, runs)], kept],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
    return run


def remove_repeats(docs: DataFrame, text: str = "text", group_bytes: int = GROUP_BYTES) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and ``kept`` (binary).

    A byte goes if a 100-byte string over it also starts earlier: in a document of smaller id, or further up.
    Null, empty and shorter texts stay as they are. Rows without an id stay whole. Equal rows are cut alike; where
    rows of one id differ in text, what is found in one may be cut from the others too. An empty table gives an
    empty result; columns other than the id and the text are not read. ``group_bytes`` bounds the text that is
    searched at once and does not change the result.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs = docs.select("doc_id", docs[text].alias("text"))
    rows = docs.where("doc_id is not null")
    repeated = rows.select("text").mapInArrow(_anchors, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1")
    known = spark.sparkContext.broadcast(SlotFilter(repeated.select(F.pmod("anchor", F.lit(SLOTS)))))  # a fixed size
    # Texts stay where they are: stretches are told apart by hashes, and only the first place of each is kept.
    folder = new_workspace(spark, "stretches")
    rows.mapInArrow(_repeated_stretches(known), "anchor long, content long, doc_id long, start long, n long").groupBy(
        "anchor", "content").agg(F.min(F.struct("doc_id", "start", "n")).alias("first")).select("anchor", "first.*").write.parquet(folder)
    first = spark.read.parquet(folder)
    size = first.agg(F.coalesce(F.sum(F.col("n") + LENGTH), F.lit(0))).first()[0]
    # Only anchors with several different stretches can hide equal strings in them.
    varied = first.groupBy("anchor").agg(F.count("*").alias("contents"), F.sum(F.col("n") + LENGTH).alias("bytes")).where("contents > 1").select(
        "anchor", F.when(F.col("bytes") > group_bytes, SPLIT).otherwise(F.pmod(F.xxhash64("anchor"), F.lit(1 + size // group_bytes))).alias("group"))
    heads = first.join(varied, "anchor", "left").groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "n", F.coalesce("group", F.lit(WHOLE)).alias("group"))).alias("heads"))
    # Both uses of this join share one shuffle of the texts.
    known_heads = docs.join(heads, "doc_id", "left").select("doc_id", "text", "heads")
    spans = known_heads.mapInArrow(_varied_texts, "group long, doc_id long, start long, stretch binary").groupBy("group").applyInArrow(
        _search_group, "doc_id long, from long, to long")
    if not varied.where(F.col("group") == SPLIT).isEmpty():
        strings = known_heads.mapInArrow(_split_strings, "key long, doc_id long, start long")
        place = F.struct("doc_id", "start")
        earliest = strings.groupBy("key").agg(F.min(place).alias("earliest"), F.max(place).alias("latest")).where("earliest < latest")
        spans = spans.union(strings.join(earliest, "key").where(place > F.col("earliest")).select(
            "doc_id", F.col("start").alias("from"), (F.col("start") + LENGTH).alias("to")))
    spans = spans.groupBy("doc_id").agg(F.collect_list(F.struct("from", "to")).alias("spans"))
    return known_heads.join(spans, "doc_id", "left").select("doc_id", "text", "heads", "spans").mapInArrow(
        _cut(known), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
