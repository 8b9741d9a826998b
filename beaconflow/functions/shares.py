"""Exact half-up shares."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_div(a: Column, b: Column) -> Column:
    """Integer division of non-negative longs, exact (no double rounding)."""
    return ((a - F.pmod(a, b)) / b).cast("bigint")


def half_up_share(n: Column, total: Column) -> Column:
    """n / total rounded half up to two decimals, exactly, as a double.

    Integer arithmetic ``((200*n + t) div (2*t)) / 100`` avoids the binary
    rounding of doubles, so 3 of 200 gives 0.02.  Zero when total is zero.
    """
    t = total.cast("bigint")
    q = F.lit(200).cast("bigint") * n.cast("bigint") + t
    return F.when(t > 0, int_div(q, 2 * t) / F.lit(100.0)).otherwise(F.lit(0.0)).cast("double")
