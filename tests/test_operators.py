"""Keys, skewed joins, co-author components, sketches and the learned model."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from bookmart.operators import approx, gold, graph, silver
from bookmart.operators import sentiment_model as sm
from bookmart.operators.joins import skew_aware_join
from bookmart.operators.keys import with_surrogate_key


def test_keys_are_dense_and_start_after_existing(spark):
    df = spark.range(0, 1000, numPartitions=7).select(F.col("id").alias("v"))
    keyed = with_surrogate_key(df, "k")
    ks = sorted(r.k for r in keyed.collect())
    assert ks == list(range(1, 1001))
    existing = spark.createDataFrame([(5,), (41,)], "k long")
    more = with_surrogate_key(spark.range(3).select(F.col("id").alias("v")), "k", existing)
    assert sorted(r.k for r in more.collect()) == [42, 43, 44]


def test_skew_aware_join_equals_plain_join(spark):
    # Key 17 carries most rows of the large side; made up for this test.
    big = spark.createDataFrame([(17, i) for i in range(300)] + [(i, i) for i in range(50)], "book_id long, r long")
    small = spark.createDataFrame([(17, "a"), (17, "b"), (3, "c"), (99, "d")], "book_id long, t string")
    plain = sorted(map(tuple, big.join(small, "book_id").collect()))
    split = sorted(map(tuple, skew_aware_join(big, small, "book_id", 10).select("book_id", "r", "t").collect()))
    assert split == plain and len(plain) == 603


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


def test_components_match_union_find(spark, small_dir):
    books = spark.read.parquet(f"{small_dir}/book_records.parquet")
    db, da = silver.dim_book(books).cache(), silver.dim_author(books).cache()
    bridge = silver.bridge_book_author(books, db, da)
    pairs = bridge.join(da, "author_key").select("book_key", "author_name").collect()
    by_book = {}
    for r in pairs:
        by_book.setdefault(r.book_key, []).append(r.author_name)
    edges = [(n, names[0]) for names in by_book.values() for n in names]
    expected = _union_find(edges)
    got = {r.author_name: (r.component, r.component_size) for r in graph.coauthor_components(bridge, da).collect()}
    assert got == expected


def test_chain_graph_converges(spark):
    # A path a0 - a1 - ... - a40, made up for this test.
    edges = [(f"a{i:02d}", f"a{i + 1:02d}") for i in range(40)]
    df = spark.createDataFrame(edges + [(b, a) for a, b in edges] + [(a, a) for a, _ in edges], "src string, dst string")
    labels = {r.node: r.label for r in graph.components(df).collect()}
    assert set(labels.values()) == {"a00"} and len(labels) == 41


def test_sketch_counts_within_bounds(spark, small_dir):
    books = spark.read.parquet(f"{small_dir}/book_records.parquet")
    db, da = silver.dim_book(books), silver.dim_author(books)
    dl = silver.dim_language(books, spark.read.parquet(f"{small_dir}/language_labels.parquet"))
    dy = silver.dim_publication_year(books)
    bridge = silver.bridge_book_author(books, db, da)
    fact = silver.fact_book_ratings(books, db, dl, dy)
    exact = {r.author_name: r.total_books for r in gold.gold_author_performance(da, bridge, fact, dy).collect()}
    est = {r.author_name: r.approx_books for r in approx.approx_author_book_counts(bridge, fact, da).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[a] - n) <= max(2, 0.05 * n) for a, n in exact.items())


def test_model_accuracy(spark, data_root):
    rated = spark.read.parquet(os.path.join(data_root, "sf0.1", "rated_descriptions.parquet"))
    training, held = sm.holdout_split(rated)
    assert training.count() >= 1000
    pred = sm.predict(sm.fit(training), held)
    acc = pred.agg(F.avg((F.col("predicted_label") == F.col("label")).cast("double"))).collect()[0][0]
    assert acc >= 0.75
