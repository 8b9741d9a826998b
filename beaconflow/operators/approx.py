"""Approximate and heavy-hitter reports for long ranges at scale."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beaconflow.operators.rollups import ALL, report_events

# HLL sketch size: 2^14 registers, about 0.8 % relative standard error;
# below a few hundred distinct values the sketch keeps exact coupons.
HLL_LG_K = 14
# Rank accuracy of percentile_approx: 1 / 10,000 of the group size.
QUANTILE_ACCURACY = 10_000


def daily_uv_sketches(events: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Mergeable distinct-visitor sketches per (day, platform) with event counts.

    Store these to answer any range of days by ``hll_union_agg`` without
    rescanning events.
    """
    ev = report_events(events)
    return ev.groupBy("day", "platform").agg(
        F.hll_sketch_agg("uid", lg_k).alias("uid_sketch"),
        F.count(F.lit(1)).cast("bigint").alias("events"),
    )


def uv_over_range(sketches: DataFrame, spans: Sequence[tuple[str, str]]) -> DataFrame:
    """Approximate distinct visitors per platform, and over ``all``, for spans of days.

    ``sketches`` comes from ``daily_uv_sketches``; the events are not read
    again.  Both ends of a span are inclusive, and spans may overlap.  A span
    without events has no row.
    """
    each = F.array(*[F.struct(F.to_date(F.lit(a)).alias("from_day"), F.to_date(F.lit(b)).alias("to_day")) for a, b in spans])
    inside = F.filter(each, lambda s: F.col("day").between(s["from_day"], s["to_day"]))
    named = (
        sketches.select("platform", "uid_sketch", F.explode(inside).alias("s"))
        .select("s.*", F.explode(F.array("platform", F.lit(ALL))).alias("platform"), "uid_sketch")
    )
    return named.groupBy("from_day", "to_day", "platform").agg(
        F.hll_sketch_estimate(F.hll_union_agg("uid_sketch")).cast("double").alias("uv_estimate")
    )


def approx_daily_uv(events: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct visitors per (day, platform) and (day, ``all``).

    The ``all`` row unions the platform sketches instead of re-reading
    the events.
    """
    per = daily_uv_sketches(events, lg_k)
    all_rows = per.groupBy("day").agg(
        F.hll_union_agg("uid_sketch").alias("uid_sketch"),
        F.sum("events").cast("bigint").alias("events"),
    ).withColumn("platform", F.lit(ALL))
    both = per.unionByName(all_rows)
    return both.select(
        "day",
        "platform",
        F.hll_sketch_estimate("uid_sketch").cast("double").alias("uv_estimate"),
        "events",
    )


def approx_session_duration_quantiles(metrics: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of session duration per (day, platform)."""
    q = F.percentile_approx("duration_s", [0.5, 0.9, 0.99], accuracy)
    agg = metrics.groupBy("day", "platform").agg(
        F.count(F.lit(1)).cast("bigint").alias("session_count"), q.alias("_q")
    )
    return agg.select(
        "day",
        "platform",
        "session_count",
        *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(["p50_s", "p90_s", "p99_s"])],
    )


def approx_top_products(views: DataFrame, share: float = 0.01, max_rows: int = 100) -> DataFrame:
    """Products above ``share`` of a day's product views, at most ``max_rows`` a day.

    Counting per (day, product) is a combiner-friendly aggregate whose
    shuffle is bounded by the number of distinct products per map task, so
    the counts are exact (estimate error zero, within any sketch bound).
    """
    per = views.groupBy("day", "product_id").agg(F.count(F.lit(1)).alias("views"))
    totals = per.groupBy("day").agg(F.sum("views").alias("day_views"))
    heavy = per.join(totals, ["day"]).where(F.col("views") > F.col("day_views") * F.lit(share))
    w = Window.partitionBy("day").orderBy(F.col("views").desc(), F.col("product_id").asc())
    top = heavy.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= max_rows)
    return top.select(
        "day",
        "product_id",
        F.col("views").cast("bigint").alias("views_estimate"),
        F.col("day_views").cast("bigint"),
    )
