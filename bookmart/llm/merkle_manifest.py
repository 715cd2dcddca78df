"""A manifest of a dataset as a tree of hashes, and proofs that single records belong to it.

The records of each group form a tree in which up to ``WIDTH`` consecutive nodes are hashed into one; the groups'
own roots form one more such tree, whose root names the whole dataset. Builders work on aligned blocks of ``BLOCK``
nodes and append every node to the block's log when it is complete: children first, in postorder. Where a node stands
in such a log follows from the sizes of the subtrees before it, so a proof picks the siblings along a path by
arithmetic, with no links between nodes. Block roots are the leaves of the next round of blocks, so no task holds more
than one block, however large a group is.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookmart.session import checkpoint_root, new_workspace

WIDTH, LEVELS = 16, 2
BLOCK = WIDTH ** LEVELS

PROOF = "array<struct<before:string,after:string>>"


def record_hash(*columns: Column) -> Column:
    """Lower-case hex SHA-256 of the values of a record, each with its length in bytes, so that borders count."""
    values = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and the siblings along its path lead to."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def proof_hash(proof: Column) -> Column:
    """One hash over all siblings of a proof, level by level."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def height(leaves: int) -> int:
    """Levels above the leaves of a block; blocks of a larger tree all have ``LEVELS``."""
    return next(k for k in range(LEVELS + 1) if WIDTH ** k >= min(leaves, BLOCK))


def append_log(leaves: list[str], levels: int) -> list[str]:
    """All nodes over some leaves, in the order in which they are complete; the root is the last."""
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(levels + 1)]

    def append(node: str, level: int) -> None:
        log.append(node)
        waiting[level].append(node)
        if len(waiting[level]) == WIDTH:
            close(level)

    def close(level: int) -> None:
        node = sha256("".join(waiting[level]).encode()).hexdigest()
        waiting[level].clear()
        append(node, level + 1)

    for leaf in leaves:
        append(leaf, 0)
    for level in range(levels):
        if waiting[level]:
            close(level)
    return log


def log_position(level: int, index: int, leaves: int) -> int:
    """Where node ``index`` of a level stands in the log of a block with so many leaves."""
    last = min((index + 1) * WIDTH ** level, leaves) - 1  # the leaf that completes it
    return last + sum(last // WIDTH ** k for k in range(1, LEVELS + 1)) + level


def siblings(log: list[str], leaves: int, levels: int) -> Iterator[list[dict[str, str]]]:
    """For each leaf of a block, the joined hashes before and after its path on every level."""
    above: list[list[dict[str, str]]] = [[]]
    for level in reversed(range(levels)):
        size = -(-leaves // WIDTH ** level)
        below = []
        for parent, path in enumerate(above):
            run = [log[log_position(level, i, leaves)] for i in range(parent * WIDTH, min((parent + 1) * WIDTH, size))]
            below += [[{"before": "".join(run[:k]), "after": "".join(run[k + 1:])}, *path] for k in range(len(run))]
        above = below
    yield from above


def _numbered(rows: DataFrame, tree: Column, order: list[str]) -> DataFrame:
    """Rows with their ``tree``, their ``place`` in it by the given order, and the tree's ``total``.

    Rows are sorted in ranges, so a tree of any size spreads over many tasks; only its rows per range are summed up.
    """
    spark = rows.sparkSession
    keys = ["tree", *[F.col(c).asc_nulls_first() for c in order]]
    rows = rows.withColumn("tree", tree)
    ranges = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("line", F.monotonically_increasing_id())
    folder = new_workspace(spark, "manifest-order")
    ranges.withColumn("range", F.spark_partition_id()).write.parquet(folder)
    ranges = spark.read.parquet(folder)
    parts = ranges.groupBy("tree", "range").agg(F.min("line").alias("first"), F.count("*").alias("n"))
    by_tree = Window.partitionBy("tree")
    parts = parts.select("tree", "range", F.sum("n").over(by_tree).alias("total"),
                         (F.sum("n").over(by_tree.orderBy("range")) - F.col("n") - F.col("first")).alias("shift"))
    return ranges.join(parts, ["tree", "range"]).withColumn("place", F.col("line") + F.col("shift")).drop("range", "line", "shift")


def _block_of(place: str) -> Column:
    return F.floor(F.col(place) / BLOCK).cast("long")


def _build(table: pa.Table) -> pa.Table:
    table = table.sort_by("place")
    total = table["total"][0].as_py()
    log = append_log(table["leaf"].to_pylist(), height(total))
    return pa.table({"tree": table["tree"][:1], "block": table["block"][:1], "total": pa.array([total]),
                     "log": pa.array([log], pa.list_(pa.string())), "leaves": pa.array([len(table)])})


def _grow(leaves: DataFrame) -> list[DataFrame]:
    """The stored logs of all blocks, one table per round, from the leaves up."""
    spark, rounds = leaves.sparkSession, []
    while True:
        folder = new_workspace(spark, "manifest-log")
        leaves.select("tree", _block_of("place").alias("block"), "place", "total", "leaf").groupBy("tree", "block").applyInArrow(
            _build, "tree string, block long, total long, log array<string>, leaves long").write.parquet(folder)
        rounds.append(spark.read.parquet(folder))
        larger = rounds[-1].where(F.col("total") > BLOCK)
        if larger.isEmpty():
            return rounds
        leaves = larger.select("tree", F.col("block").alias("place"), F.ceil(F.col("total") / BLOCK).cast("long").alias("total"),
                               F.element_at("log", -1).alias("leaf"))


def _roots(rounds: list[DataFrame]) -> DataFrame:
    """(tree, root) of every tree: the last node of the one block on its highest round."""
    found = [logs.where(F.col("total") <= BLOCK).select("tree", F.element_at("log", -1).alias("root")) for logs in rounds]
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def _prove_block(rows: pa.Table, blocks: pa.Table) -> pa.Table:
    """Rows of one block with the siblings along their path: inside the block, then from the block up."""
    rows, block = rows.sort_by("place"), blocks.to_pylist()[0]
    proofs = [path + block["path"] for path in siblings(block["log"], block["leaves"], height(block["total"]))]
    return rows.drop_columns(["tree", "block", "place"]).append_column("subroot", pa.array([block["subroot"]] * len(rows), pa.string())).append_column(
        "proof", pa.array(proofs, pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))))


def _prove(leaves: DataFrame, rounds: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The columns of the leaves but tree and place, the root of their tree as ``subroot``, and their ``proof``.

    ``roots`` (tree, subroot, path) holds the way on from the root of each tree. Proofs are made from the top round
    down: the path of a block's root, as a leaf of the round above, continues those of the block's own leaves.
    """
    above = None
    for number in reversed(range(len(rounds))):
        logs = rounds[number]
        blocks = logs.where(F.col("total") <= BLOCK).join(roots, "tree")
        if above is not None:
            blocks = blocks.unionByName(logs.where(F.col("total") > BLOCK).join(above, ["tree", "block"]))
        if number:
            leaf = rounds[number - 1].where(F.col("total") > BLOCK)
            rows = leaf.select("tree", F.col("block").alias("place"), F.col("tree").alias("of"), F.col("block").alias("at"))
        else:
            rows = leaves
        schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields if f.name not in ("tree", "place")),
                            f"subroot string, proof {PROOF}"])
        proved = rows.withColumn("block", _block_of("place")).groupBy("tree", "block").cogroup(
            blocks.groupBy("tree", "block")).applyInArrow(_prove_block, schema)
        above = proved.select(F.col("of").alias("tree"), F.col("at").alias("block"), "subroot", F.col("proof").alias("path")) if number else proved
    return above


def prove_records(records: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """Every record with its ``subroot`` (the root of its group), the ``root`` of the dataset and its ``proof``.

    ``leaf`` names the column with a record's hash; a group's leaves ascend by ``order``, nulls first, then by that
    hash, so the roots do not depend on how rows are stored. A null group comes first; others follow in the order of
    their UTF-8 bytes. ``fold(leaf, proof)`` gives the root again if the record is unchanged.

    The result has the records' own columns too, so pass few and narrow ones, named neither like the new columns nor
    tree, block, place, total, range or line. Repeated rows are leaves of their own. An empty table gives an empty result.
    """
    spark = records.sparkSession
    checkpoint_root(spark)
    folder = new_workspace(spark, "manifest-records")
    records.write.parquet(folder)  # hashed once, though ranges are drawn from a sample first
    tree = F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit(""))
    leaves = _numbered(spark.read.parquet(folder), tree, [order, leaf])
    rounds = _grow(leaves.withColumnRenamed(leaf, "leaf"))
    groups = _numbered(_roots(rounds).select(F.col("tree").alias("name"), F.col("root").alias("leaf")), F.lit(""), ["name"])
    top = _grow(groups)
    root = _roots(top)
    named = _prove(groups.select("tree", "place", "name", F.col("leaf").alias("of_group")), top,
                   root.select("tree", F.col("root").alias("subroot"), F.array().cast(PROOF).alias("path")))
    roots = named.select(F.col("name").alias("tree"), F.col("of_group").alias("subroot"), F.col("proof").alias("path"))
    return _prove(leaves.drop("total"), rounds, roots).withColumn("root", root.select("root").scalar())
