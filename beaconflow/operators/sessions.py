"""Session duration and step reports (client session ids or rebuilt ones)."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beaconflow.functions.shares import half_up_share, int_div
from beaconflow.operators.rollups import ALL, report_events

# Inclusive duration buckets in seconds: (column, low, high or None).
DURATION_BUCKETS = [
    ("time_1s_3s", 0, 3),
    ("time_4s_6s", 4, 6),
    ("time_7s_9s", 7, 9),
    ("time_10s_30s", 10, 30),
    ("time_30s_60s", 31, 60),
    ("time_1m_3m", 61, 180),
    ("time_3m_10m", 181, 600),
    ("time_10m_30m", 601, 1800),
    ("time_30m", 1801, None),
]
# Inclusive view-count buckets; a session without views is in none.
STEP_BUCKETS = [
    ("step_1_3", 1, 3),
    ("step_4_6", 4, 6),
    ("step_7_9", 7, 9),
    ("step_10_30", 10, 30),
    ("step_30_60", 31, 60),
    ("step_60", 61, None),
]


def _in_bucket(c, lo, hi):
    return (c >= lo) if hi is None else c.between(lo, hi)


def session_metrics(events: DataFrame, session_keys: Sequence[str] = ("sid",)) -> DataFrame:
    """Per (day, platform) and (day, ``all``) and session: duration and steps.

    ``duration_s`` is (last - first event time) div 1000 over the
    session's events in the group, ``steps`` its e_pv and e_bp events.
    Sessions are first summarised per platform (partial aggregation makes
    a hot session one row per map task), and the ``all`` rows are the
    roll-up of those summaries.  Null session keys belong to no session.
    """
    keys = list(session_keys)
    ev = report_events(events, extra=[k for k in keys if k not in ("sid", "uid")])
    ev = ev.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    per_platform = ev.groupBy("day", "platform", *keys).agg(
        F.min("access_time").alias("_first"),
        F.max("access_time").alias("_last"),
        F.sum("_view").cast("bigint").alias("steps"),
    )
    all_platforms = per_platform.groupBy("day", *keys).agg(
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
        F.sum("steps").cast("bigint").alias("steps"),
    ).withColumn("platform", F.lit(ALL))
    both = per_platform.unionByName(all_platforms)
    return both.select(
        "day",
        "platform",
        *keys,
        int_div(F.col("_last") - F.col("_first"), F.lit(1000)).alias("duration_s"),
        "steps",
    )


def session_duration_histogram(metrics: DataFrame) -> DataFrame:
    d = F.col("duration_s")
    return metrics.groupBy("day", "platform").agg(
        F.count(F.lit(1)).cast("bigint").alias("session_count"),
        *[F.count_if(_in_bucket(d, lo, hi)).cast("bigint").alias(n) for n, lo, hi in DURATION_BUCKETS],
    )


def session_step_histogram(metrics: DataFrame) -> DataFrame:
    s = F.col("steps")
    return metrics.groupBy("day", "platform").agg(
        F.count(F.lit(1)).cast("bigint").alias("session_count"),
        *[F.count_if(_in_bucket(s, lo, hi)).cast("bigint").alias(n) for n, lo, hi in STEP_BUCKETS],
    )


def session_aggr_stat(metrics: DataFrame) -> DataFrame:
    """Session count and the 15 bucket shares, half up to two decimals.

    Both histograms come from one aggregation over the session rows, so
    they share a single shuffle; every share is over all sessions of the
    group, including sessions without views.
    """
    d, s = F.col("duration_s"), F.col("steps")
    counts = metrics.groupBy("day", "platform").agg(
        F.count(F.lit(1)).cast("bigint").alias("session_count"),
        *[F.count_if(_in_bucket(d, lo, hi)).alias(n) for n, lo, hi in DURATION_BUCKETS],
        *[F.count_if(_in_bucket(s, lo, hi)).alias(n) for n, lo, hi in STEP_BUCKETS],
    )
    t = F.col("session_count")
    names = [n for n, _, _ in DURATION_BUCKETS + STEP_BUCKETS]
    return counts.select("day", "platform", "session_count", *[half_up_share(F.col(n), t).alias(n) for n in names])
