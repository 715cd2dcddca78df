"""Connected components of links between ids, by alternating star contractions.

Every step joins or groups the links by one end, so nothing gathers a
component in one place; ids end up pointing at the smallest id they can reach.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """(u, v) for every linked id u but the smallest of its component v. ``links`` has two id columns."""
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct().checkpoint()
    state = _state(links)
    while state[0]:
        # Larger neighbours move to the smallest neighbour, then smaller ones do.
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = small.unionByName(least.withColumnRenamed("m", "v")).distinct().checkpoint()
        before, state = state, _state(links)
        if state == before:
            break
    return links
