"""Attach country, province and city to events from IP range rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beaconflow.functions.netaddr import ipv4_number
from beaconflow.operators.joins import broadcast_if_small
from beaconflow.sources.ip_rules import rule_buckets
from beaconflow.sources.schemas import EVENT_COLUMNS

UNKNOWN = "unknown"
PLACE = ["country", "province", "city"]


def rule_index(rules: DataFrame, bits: int = 16) -> DataFrame:
    """The block index of the rules, broadcast when its size allows."""
    idx = rule_buckets(rules, bits).select(
        F.col("bucket").alias("_r_bucket"),
        F.col("start_ip").alias("_r_start"),
        F.col("end_ip").alias("_r_end"),
        F.col("country").alias("_r_country"),
        F.col("province").alias("_r_province"),
        F.col("city").alias("_r_city"),
    )
    return broadcast_if_small(idx)


def geolocate_events(
    events: DataFrame,
    rules: DataFrame | None = None,
    *,
    index: DataFrame | None = None,
    bits: int = 16,
    columns: list[str] | None = None,
) -> DataFrame:
    """Left range join of events on ``start_ip <= ip <= end_ip``.

    The join is an equality on the address block (``ip >> bits``) plus the
    range as a residual condition, so Spark plans a broadcast hash join:
    the events are never shuffled, and a hot address costs no more than
    any other.  Rules must be disjoint (``read_ip_rules`` checks), so each
    event keeps exactly one row; a miss gives ``unknown`` three times.
    Parameters named like the place never influence it.
    """
    if index is None:
        if rules is None:
            raise ValueError("give rules or a prepared index")
        index = rule_index(rules, bits)
    ev = events.drop(*[c for c in PLACE if c in events.columns])
    num = ipv4_number(F.col("ip"))
    ev = ev.withColumn("_ip_num", num).withColumn("_ip_bucket", F.shiftright(num, bits))
    joined = ev.join(
        index,
        (F.col("_ip_bucket") == F.col("_r_bucket"))
        & (F.col("_r_start") <= F.col("_ip_num"))
        & (F.col("_ip_num") <= F.col("_r_end")),
        "left",
    )
    placed = joined.select(
        *[c for c in ev.columns if not c.startswith("_ip_")],
        *[F.coalesce(F.col(f"_r_{c}"), F.lit(UNKNOWN)).alias(c) for c in PLACE],
    )
    wanted = columns or [c for c in EVENT_COLUMNS if c in placed.columns] + [
        c for c in placed.columns if c not in EVENT_COLUMNS
    ]
    return placed.select(*wanted)
