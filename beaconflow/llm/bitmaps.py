"""Filters of fixed size that tell which 64-bit keys are surely not in a table.

The low digits of a key name its bit.  A filter lets a few other keys pass,
and all of them once it is full, so a join must follow.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 25  # 4 MB, however many keys there are
PART_BITS = 1 << 15  # what one row of Spark's bitmap aggregation holds


def slot(key: Column) -> Column:
    return F.pmod(key, F.lit(FILTER_BITS)) + 1


def bitmap(values: DataFrame, key: str) -> DataFrame:
    """``(part, bits)`` with one bit set for the low digits of every ``key``; at most one row per part."""
    at = slot(F.col(key))
    return values.groupBy(F.bitmap_bucket_number(at).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits"))


def as_bytes(rows: DataFrame) -> np.ndarray:
    """The whole filter, for use in Python workers."""
    known = np.zeros((FILTER_BITS // PART_BITS, PART_BITS // 8), np.uint8)
    for part, bits in rows.collect():
        known[part - 1] = np.frombuffer(bits, np.uint8)
    return known.ravel()


def may_hold(known: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the signed 64-bit ``keys`` have their bit set."""
    at = keys & (FILTER_BITS - 1)
    return (known[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
