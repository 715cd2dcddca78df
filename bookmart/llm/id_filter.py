"""A fixed-size filter of keys, to pick few of many documents or windows without shuffling their texts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOT_BITS = 23
SLOTS = 1 << SLOT_BITS  # one bit each: a megabyte, whatever the number of ids
_CHUNK = 32768  # bits of one bitmap of Spark's bitmap functions


def slot(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(SLOTS))


class SlotFilter:
    """Tells which slots are taken. Different keys may share a slot, so an exact join has to follow."""

    def __init__(self, slots: DataFrame):
        """``slots`` has one column of numbers from 0 to SLOTS - 1."""
        self.bits = np.zeros(SLOTS // 8, np.uint8)
        maps = slots.toDF("s").groupBy(F.floor(F.col("s") / _CHUNK).alias("chunk")).agg(
            F.bitmap_construct_agg(F.pmod("s", F.lit(_CHUNK))).alias("bits"))
        for row in maps.collect():
            self.bits[row.chunk * _CHUNK // 8:][: _CHUNK // 8] = np.frombuffer(row.bits, np.uint8)

    def __call__(self, slots: np.ndarray) -> np.ndarray:
        return (self.bits[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 > 0
