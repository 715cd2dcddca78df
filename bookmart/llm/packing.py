"""Packing of tokenized documents into fixed-length training sequences.

Documents are cut into full sequences and a tail. Which tails share a sequence
is a cutting-stock problem over the histogram of tail lengths, whose size is
the sequence length whatever the corpus holds; the driver solves it. Each tail
then finds its place from its rank among the tails of its length.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookmart.llm.cutting_stock import solve
from bookmart.session import checkpoint_root

# How byte-level BPE vocabularies of this kind split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_ID = 0
LONG_SPACE = 10_000  # the faster encoder fails on much longer runs of white space; texts with one take the other
PIECES = "start long, length long, ids_crc32 long, doc_tokens long"
RANK_GROUP = 50_000  # pieces ranked together in one task, about


class Encoder:
    """A byte-level BPE vocabulary in the JSON format of the tokenizers library, run by its faster equal."""

    _loaded: dict[int, Encoder] = {}

    def __init__(self, definition: bytes):
        import tiktoken
        import tokenizers

        self.exact = tokenizers.Tokenizer.from_str(definition.decode())
        model = json.loads(definition)
        # Printable bytes stand for themselves in the file, the others for code points from 256 up.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in plain}
        byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        special = {t["content"]: t["id"] for t in model["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    @classmethod
    def of(cls, definition: bytes) -> Encoder:
        key = zlib.crc32(definition)
        if key not in cls._loaded:
            cls._loaded[key] = cls(definition)
        return cls._loaded[key]

    def __call__(self, text: str) -> np.ndarray:
        """The ids of a text, then the end id."""
        if len(text) > LONG_SPACE and re.search(rf"\s{{{LONG_SPACE}}}", text):
            return np.append(self.exact.encode(text, add_special_tokens=False).ids, END_ID).astype("<u4")
        return np.append(self.encoding.encode_to_numpy(text, allowed_special="all"), END_ID).astype("<u4")


def tokenized_pieces(docs: DataFrame, vocabulary: str, capacity: int, text: str, keep: list[str],
                     with_ids: bool = False) -> DataFrame:
    """The pieces of every document: full sequences from its start, then its tail."""
    with open(vocabulary, "rb") as f:
        definition = f.read()
    names = [c.split()[0] for c in PIECES.split(", ")] + ["ids"] * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Encoder.of(definition)
        for batch in batches:
            row, out = [], []
            for i, value in enumerate(batch.column(len(keep))):
                ids = encode(value.as_py() or "")
                for start in range(0, len(ids), capacity):
                    piece = ids[start:start + capacity]
                    row.append(i)
                    out.append((start, len(piece), zlib.crc32(piece.tobytes()), len(ids), piece)[:4 + with_ids])
            if row:
                arrays = [pa.array(list(c), pa.list_(pa.int32()) if n == "ids" else pa.int64())
                          for n, c in zip(names, zip(*out, strict=True), strict=True)]
                yield pa.RecordBatch.from_arrays([c.take(pa.array(row)) for c in batch.columns[:-1]] + arrays, names=keep + names)

    rows = docs.select(*[docs[c] for c in keep], docs[text].alias("_text"))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1]]
    return rows.mapInArrow(cut, ", ".join([*fields, PIECES] + ["ids array<int>"] * with_ids))


def _places(plan: dict[tuple[int, ...], int]) -> list[tuple[int, int, int, int, int, int]]:
    """(size class, first rank, rank after the last, first sequence, copies per sequence, order there) per pattern."""
    places, used, sequence = [], {}, 0
    for pattern, times in plan.items():
        for at, size in enumerate(pattern):
            if size not in pattern[:at]:
                copies, first = pattern.count(size), used.get(size, 0)
                used[size] = first + times * copies
                places.append((size, first, used[size], sequence, copies, at))
        sequence += times
    return places


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 1024, grain: int = 8, text: str = "text",
                   keep: list[str] | None = None, with_ids: bool = False) -> DataFrame:
    """One row per piece: the columns ``keep`` (default: all but the text), start, length, ids_crc32, doc_tokens,
    with ``with_ids`` its ids, then sequence_id and offset.

    Lengths are planned in classes of ``grain`` tokens, which costs under ``grain`` tokens of padding a piece.
    A null or empty text is its end id alone. Repeated rows are packed each on its own; pieces of one class take
    places in the order of a hash. An empty table gives an empty result. Kept columns that share a name with a
    new one are left out.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    new = {"start", "length", "ids_crc32", "doc_tokens", "ids", "sequence_id", "offset"}
    keep = [c for c in (keep if keep is not None else [c for c in docs.columns if c != text]) if c not in new]
    cut = tokenized_pieces(docs, vocabulary, capacity, text, keep, with_ids)
    result = [*cut.columns, "sequence_id", "offset"]
    pieces = cut.withColumn("_size", F.ceil(F.col("length") / grain).cast("long")).checkpoint()
    demand = {r["_size"]: r["count"] for r in pieces.groupBy("_size").count().collect()}  # one row per class
    places = spark.createDataFrame(_places(solve(demand, -(-capacity // grain))),
                                   "_size long, _first long, _until long, _sequence long, _copies long, _at long")
    # Ranks within a class are counted within hash groups, then over the groups: a common length is many tasks' work.
    pieces = pieces.withColumn("_order", F.xxhash64(*[c for c in pieces.columns if c != "ids"])).withColumn(
        "_group", F.pmod("_order", F.lit(1 + sum(demand.values()) // RANK_GROUP)))
    counts = pieces.groupBy("_size", "_group").count()
    before = counts.select("_size", "_group", (F.sum("count").over(Window.partitionBy("_size").orderBy("_group"))
                                               - F.col("count")).alias("_before"))
    ranked = pieces.withColumn("_rank", F.row_number().over(Window.partitionBy("_size", "_group").orderBy("_order")) - 1).join(
        before, ["_size", "_group"]).withColumn("_rank", F.col("_rank") + F.col("_before"))
    # The plan has a few places per class, whatever the number of pieces.
    placed = ranked.join(F.broadcast(places), "_size").where("_rank >= _first and _rank < _until").withColumn(
        "sequence_id", F.col("_sequence") + F.floor((F.col("_rank") - F.col("_first")) / F.col("_copies")))
    turn = F.col("_at") + F.pmod(F.col("_rank") - F.col("_first"), F.col("_copies"))
    in_sequence = Window.partitionBy("sequence_id").orderBy(turn).rowsBetween(Window.unboundedPreceding, 0)
    return placed.withColumn("offset", F.sum("length").over(in_sequence) - F.col("length")).select(*result)
