"""Join helpers: size-checked broadcasts and hot-key splitting."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a dimension may have and still be broadcast.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast df only when a count proves it holds at most `limit` rows.

    The count stops early: it reads at most limit + 1 rows. Beyond the
    limit the frame is returned as is, and Spark plans a shuffle join
    (adaptive execution may still broadcast it if it turns out small).
    """
    if df.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    return df


def hot_keys(df: DataFrame, key: str, min_rows: int) -> DataFrame:
    """Keys of df carried by more than `min_rows` rows.

    The count is pre-aggregated map-side, and at most rows / min_rows keys
    can qualify, so the result is bounded.
    """
    return df.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") > min_rows).select(key)


def skew_aware_join(big: DataFrame, small: DataFrame, key: str, min_rows: int | None) -> DataFrame:
    """Inner equi-join of a large, possibly skewed side with a smaller side.

    Keys carrying more than `min_rows` rows of `big` are joined map-side
    against a broadcast of just their rows in `small` (size-checked), so no
    single shuffle task receives a hot key. The remaining keys take an
    ordinary shuffle join. The union is exactly the plain inner join.
    """
    if min_rows is None:
        return big.join(small, key)
    hot = hot_keys(big, key, min_rows).checkpoint(eager=True)
    if hot.limit(1).count() == 0:
        return big.join(small, key)
    hot_b = broadcast_if_small(hot)
    small_hot = small.join(hot_b, key, "left_semi")
    if small_hot.limit(BROADCAST_ROW_LIMIT + 1).count() > BROADCAST_ROW_LIMIT:
        return big.join(small, key)
    big_hot = big.join(hot_b, key, "left_semi")
    big_cold = big.join(hot_b, key, "left_anti")
    parts = [big_hot.join(F.broadcast(small_hot), key), big_cold.join(small.join(hot_b, key, "left_anti"), key)]
    return reduce(lambda a, b: a.unionByName(b), parts)
