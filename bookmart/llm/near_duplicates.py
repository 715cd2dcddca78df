"""Near-duplicate documents by a Hamming join of MinHash signatures.

A document is the set of its five-word shingles. Its signature holds 16 bits
of each of 40 MinHash values, cut into 10 chunks of 4 values. By the pigeonhole
principle two signatures that differ in at most 19 values have a chunk with at
most one difference, so each chunk is entered under its four three-value
subsets and equal entries give all such pairs. At a similarity of 0.75 a pair
has no such chunk with a probability of about one in a million.

Documents with equal sets are one node from the start. Within an entry, nodes
are first compared with one node of the entry, which merges most of them.
Nodes that share an entry but lie in different components are then compared
where they share one of their least common shingles, as similar sets must; a
passage that many documents quote makes no pairs. So a large group of copies
costs comparisons in proportion to its size, and no link between components is
lost. Links are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookmart.llm.components import components
from bookmart.llm.id_filter import SlotFilter, slot
from bookmart.llm.textblocks import Block, blocks, mix, window_hash
from bookmart.session import checkpoint_root

SHINGLE, SIMILARITY = 5, 0.75
CHUNKS, VALUES = 10, 4
STAR_TURNS = 1  # each further turn shuffles all sets again to save few comparisons
PAIRED, BLOCK_NODES = 32, 2048
COMMON_SLOTS, SLOT_SHIFT = 100_000, np.uint64(40)
_FACTORS = np.random.default_rng(99).integers(1, 1 << 63, CHUNKS * VALUES, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of each distinct shingle, in order. A text of fewer words is one shingle, one of none has none."""
    words = block.words()
    hashes = block.hasher(lower=True)(words.starts, words.ends)
    at = words.windows(SHINGLE)
    rows, keys = [words.rows[at]], [window_hash(hashes, at, tuple(range(SHINGLE)))]
    count = np.bincount(words.rows, minlength=block.n)
    first = np.cumsum(count) - count
    for size in range(1, SHINGLE):
        short = np.flatnonzero(count == size)
        rows.append(short)
        keys.append(window_hash(hashes, first[short], tuple(range(size))) + np.uint64(size))
    rows, keys = np.concatenate(rows), np.concatenate(keys)
    order = np.lexsort((keys, rows))
    rows, keys = rows[order], keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1])
    return rows[new], keys[new]


def _entries(block: Block) -> dict[str, np.ndarray | list]:
    """Per text: set size, two order-free checksums of the set, and its join entries."""
    rows, keys = shingle_sets(block)
    size = np.bincount(rows, minlength=block.n)
    filled = np.flatnonzero(size)
    first = (np.cumsum(size) - size)[filled]
    sums = np.zeros((2, block.n), np.uint64)
    values = np.zeros((len(filled), CHUNKS * VALUES), np.uint64)
    if len(filled):
        sums[0, filled], sums[1, filled] = np.add.reduceat(keys, first), np.add.reduceat(mix(keys + np.uint64(1)), first)
        for k, factor in enumerate(_FACTORS):
            values[:, k] = np.minimum.reduceat((keys ^ (keys >> np.uint64(31))) * factor, first)
    values = mix(values) & np.uint64(0xFFFF)
    entries = np.zeros((len(filled), CHUNKS * VALUES), np.uint64)
    for k in range(CHUNKS * VALUES):  # value k is the one that may differ
        chunk = k // VALUES * VALUES
        for j in range(chunk, chunk + VALUES):
            if j != k:
                entries[:, k] = (entries[:, k] << np.uint64(16)) | values[:, j]
        entries[:, k] = mix(entries[:, k] * np.uint64(64) + np.uint64(k))
    packed: list[bytes | None] = [None] * block.n
    for row, entry in zip(filled, entries, strict=True):
        packed[row] = entry.tobytes()
    return {"n_shingles": size, "sum_1": sums[0].view(np.int64), "sum_2": sums[1].view(np.int64), "entries": packed}


def _explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.int64)
        nodes, sizes = (np.repeat(batch.column(i).to_numpy(), CHUNKS * VALUES) for i in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(entries), pa.array(nodes), pa.array(sizes)], names=["entry", "node", "size"])


def _sizes_allow(a: str, b: str) -> Column:
    """A similarity can't exceed the ratio of the set sizes."""
    return F.least(a, b) >= SIMILARITY * F.greatest(a, b)


def _read_sets(wanted: SlotFilter) -> Callable:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(wanted(batch.column(1).to_numpy())))
            for block in blocks(batch.column(2)):
                rows, keys = shingle_sets(block)
                sets = np.split(keys, np.searchsorted(rows, np.arange(1, block.n)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, block.n),
                                                  pa.array([s.tobytes() for s in sets], pa.binary())], names=["node", "set"])
    return read


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked = []
        for a, b in zip(batch.column(2), batch.column(3), strict=True):
            a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
            both = np.concatenate([a, b])
            both.sort()
            common = int((both[1:] == both[:-1]).sum())
            linked.append(common >= SIMILARITY * (len(a) + len(b) - common))
        yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))


def _sets_of(nodes: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """(node, set) with the full shingle set of each node, read from its text."""
    rows = docs.where("doc_id is not null").select(docs["doc_id"].alias("node"), slot("doc_id").alias("_slot"), docs[text].alias("_text"))
    found = rows.mapInArrow(_read_sets(SlotFilter(nodes.select(slot("node")))), "node long, set binary")
    return found.join(nodes, "node", "left_semi").dropDuplicates(["node"])


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    return (pairs.join(sets.select(F.col("node").alias("a"), F.col("set").alias("set_a")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("set").alias("set_b")), "b")
            .select("a", "b", "set_a", "set_b").mapInArrow(_compare, "a long, b long"))


def _common_shingles(sets: DataFrame) -> np.ndarray:
    """Slots of the most common shingles, rarest first: at most COMMON_SLOTS of them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint64) >> SLOT_SHIFT
            slots, counts = np.unique(keys, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(slots.view(np.int64)), pa.array(counts)], names=["slot", "n"])

    top = (sets.select("set").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
           .where("n > 2").orderBy(F.desc("n"), "slot").limit(COMMON_SLOTS).collect())
    return np.array([r.slot for r in reversed(top)], np.uint64)


def _prefixes(common: np.ndarray) -> Callable:
    """The first shingles of each set, uncommon ones first: two similar sets have one of these in common."""
    order = np.argsort(common)
    slots = common[order]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in batch.column(2)]
            kept = []
            for keys in sets:
                rank = np.zeros(len(keys), np.int64)
                if len(slots):
                    at = np.minimum(np.searchsorted(slots, keys >> SLOT_SHIFT), len(slots) - 1)
                    rank = np.where(slots[at] == keys >> SLOT_SHIFT, order[at] + 1, 0)
                size = len(keys) - int(np.ceil(SIMILARITY * len(keys))) + 1
                kept.append(keys[np.lexsort((keys, rank))[:size]])
            times = [len(k) for k in kept]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(kept).view(np.int64)), *[pa.array(np.repeat(batch.column(i).to_numpy(), times)) for i in (0, 1)],
                 pa.array(np.repeat([len(s) for s in sets], times))], names=["shingle", "node", "label", "size"])
    return cut


def _stars(shared: DataFrame, turn: int) -> DataFrame:
    """Pairs (a, b) of one node of each entry, another each turn, with the nodes of other components there."""
    hubs = shared.groupBy("entry").agg(F.min(F.struct(F.xxhash64("node", F.lit(turn)), "node", "size", "label")).alias("hub"))
    return shared.join(hubs, "entry").where(F.col("hub.label") != F.col("label")).where(_sizes_allow("size", "hub.size")).select(
        F.col("hub.node").alias("a"), F.col("node").alias("b")).distinct()


def _unsettled(shared: DataFrame, found: DataFrame) -> DataFrame:
    """The entries, with new labels, whose nodes are not all in one component."""
    labelled = shared.drop("label").join(found, F.col("node") == F.col("u"), "left").select(
        "entry", "node", "size", F.coalesce("v", "node").alias("label"))
    mixed = labelled.groupBy("entry").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high")
    return labelled.join(mixed.select("entry"), "entry")


def _between_components(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between nodes (node, label) of different labels."""
    tokens = nodes.join(sets, "node").select("node", "label", "set").mapInArrow(
        _prefixes(_common_shingles(sets.join(nodes, "node", "left_semi"))), "shingle long, node long, label long, size long")
    mixed = tokens.groupBy("shingle").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.count("*").alias("n"))
    tokens = tokens.join(mixed.where("low != high").select("shingle", "n"), "shingle").checkpoint()
    few = tokens.where(F.col("n") <= PAIRED)
    a, b = few.alias("a"), few.alias("b")
    pairs = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.label") < F.col("b.label"))
                   & _sizes_allow("a.size", "b.size")).select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()
    # A common shingle's nodes are compared in memory, in every pair of blocks, and only links come out.
    split = F.ceil(F.col("n") / BLOCK_NODES).cast("int")
    own = F.pmod(F.hash("node"), split)
    many = tokens.where(F.col("n") > PAIRED).select(
        "shingle", "node", "label", own.alias("own"), F.explode(F.sequence(F.lit(0), split - 1)).alias("other"))
    many = many.join(sets, "node").withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
    found = many.groupBy("shingle", "low", "high").applyInArrow(_compare_group, "a long, b long")
    return _links(pairs, sets).unionByName(found)


def _compare_group(table: pa.Table) -> pa.Table:
    """Links between the labels of one group: for each node outside the largest label, one to each label."""
    nodes, labels = (table.column(c).to_numpy() for c in ("node", "label"))
    sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in table.column("set")]
    size = np.array([len(s) for s in sets])
    shingles, which = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(which, kind="stable")
    holders = np.repeat(np.arange(len(sets)), size)[order]
    ends = np.cumsum(np.bincount(which, minlength=len(shingles)))
    starts = np.concatenate([[0], ends[:-1]])
    first = np.cumsum(size) - size
    names, group, count = np.unique(labels, return_inverse=True, return_counts=True)
    found = []
    for i in np.flatnonzero(group != count.argmax()):
        mine = which[first[i]:first[i] + size[i]]
        common = np.bincount(np.concatenate([holders[starts[k]:ends[k]] for k in mine]), minlength=len(sets))
        linked = np.flatnonzero((common >= SIMILARITY * (size + size[i] - common)) & (group != group[i]))
        _, one = np.unique(group[linked], return_index=True)
        found += [(nodes[i], nodes[j]) for j in linked[one]]
    return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})


def near_duplicates(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (the smallest id reachable over links) and kept.

    A null or empty text has no shingles and is linked with nothing. Equal rows stay separate rows of one
    component; where one id has several texts, one of them stands for it. A row without an id has no component
    and is kept. An empty table gives an empty result; columns other than the id and the text are not read.
    """
    checkpoint_root(docs.sparkSession)
    from bookmart.llm.batches import add_text_columns

    sets = add_text_columns(docs.select("doc_id", docs[text].alias("text")), "text", ["doc_id"],
                            "n_shingles long, sum_1 long, sum_2 long, entries binary", lambda: _entries).checkpoint()
    some = sets.where("n_shingles > 0 and doc_id is not null")
    same = ["n_shingles", "sum_1", "sum_2"]
    classes = some.groupBy(*same).agg(F.min("doc_id").alias("node"), F.min_by("entries", "doc_id").alias("entries"))
    entries = classes.select("node", "n_shingles", "entries").mapInArrow(_explode, "entry long, node long, size long")
    ends = entries.groupBy("entry").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low != high")
    shared = entries.join(ends.select("entry"), "entry").withColumn("label", F.col("node")).checkpoint()
    full_sets = _sets_of(shared.select("node").distinct(), docs, text).checkpoint()
    links, found = None, None
    for turn in range(STAR_TURNS):
        new = _links(_stars(shared, turn), full_sets)
        links = (links.unionByName(new) if links else new).checkpoint()
        found = components(links)
        shared = _unsettled(shared, found).checkpoint()
    more = _between_components(shared.select("node", "label").distinct(), full_sets).checkpoint()
    if not more.isEmpty():
        found = components(links.unionByName(more))
    # Back from classes to documents.
    nodes = classes.select(*same, "node").join(found, F.col("node") == F.col("u"), "left").select(
        *same, F.coalesce("v", "node").alias("component_id"))
    return sets.select("doc_id", *same).join(nodes, same, "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
