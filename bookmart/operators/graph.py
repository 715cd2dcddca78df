"""Co-authorship networks: connected components of authors who share a book.

Edges are never all pairs of a book's authors: each author is linked to the
smallest name among the book's authors (a star per book), which keeps the
same components with one edge per bridge row. Components are then found by
minimum-label propagation with pointer jumping (each node also takes its
label's label), so the number of rounds grows with the logarithm of the
component diameter. Every round is checkpointed to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def star_edges(bridge: DataFrame, dim_author: DataFrame) -> DataFrame:
    """Undirected edges (src, dst) between names, one star per book, self-loops included."""
    named = bridge.join(dim_author.select("author_key", "author_name"), "author_key").select("book_key", "author_name")
    hub = named.groupBy("book_key").agg(F.min("author_name").alias("hub"))
    e = named.join(hub, "book_key").select(F.col("author_name").alias("src"), F.col("hub").alias("dst"))
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, label): label is the smallest node of the node's component."""
    edges = edges.checkpoint(eager=True)
    labels = edges.groupBy(F.col("src").alias("node")).agg(F.least(F.min("dst"), F.min("src")).alias("label"))
    labels = labels.checkpoint(eager=True)
    while True:
        spread = edges.join(labels.withColumnRenamed("node", "dst"), "dst").groupBy(F.col("src").alias("node")).agg(
            F.min("label").alias("label")
        )
        merged = labels.unionByName(spread).groupBy("node").agg(F.min("label").alias("label"))
        parent = merged.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        jumped = merged.join(parent, "label", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("grand"), F.col("label"))).alias("label")
        ).checkpoint(eager=True)
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "node").where(F.col("label") != F.col("old"))
        labels = jumped
        if changed.limit(1).count() == 0:
            return labels


def coauthor_components(bridge: DataFrame, dim_author: DataFrame) -> DataFrame:
    """One row per author in the bridge: author_name, component (smallest name) and component_size."""
    labels = components(star_edges(bridge, dim_author))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("long").alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("author_name"), F.col("label").alias("component"), "component_size"
    )
