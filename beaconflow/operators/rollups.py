"""Exact traffic counts over grouping sets, without skewed keys.

Users, sessions and bounces are not additive, so every grouping set is
counted on its own.  Events are first added up at the finest level; each of
those few rows is expanded once per grouping set and once per kind of key
(its visitor, its session), then counted per
``(group, kind, key)`` with map-side partial aggregation, and finally per
group.  No step groups by a whole place or platform before that partial
aggregation, so a visitor or session holding a third of the rows is
collapsed inside each map task instead of landing in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beaconflow.functions.calendar import utc_day
from beaconflow.operators.events import UNKNOWN_PLATFORM, is_launch, is_view

ALL = "all"

GroupingSet = dict[str, Column]


def report_events(events: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Columns the reports group on: UTC day, defaulted platform, flags."""
    return events.select(
        *extra,
        utc_day(F.col("access_time")).alias("day"),
        F.coalesce(F.col("platform"), F.lit(UNKNOWN_PLATFORM)).alias("platform"),
        "country",
        "province",
        "city",
        "uid",
        "sid",
        "access_time",
        "event_name",
        F.coalesce(is_launch(), F.lit(False)).cast("int").alias("_launch"),
        F.coalesce(is_view(), F.lit(False)).cast("int").alias("_view"),
    )


def expand_sets(df: DataFrame, fixed: Sequence[str], sets: Sequence[GroupingSet]) -> DataFrame:
    """One copy of each row per grouping set, with the set's group columns."""
    names = list(sets[0].keys())
    arr = F.array(*[F.struct(*[s[n].alias(n) for n in names]) for s in sets])
    others = [c for c in df.columns if c not in names]
    return df.select(*others, F.explode(arr).alias("_g")).select(
        *fixed, *[F.col(f"_g.{n}").alias(n) for n in names], *[c for c in others if c not in fixed]
    )


def platform_sets() -> list[GroupingSet]:
    return [{"platform": F.col("platform")}, {"platform": F.lit(ALL)}]


def place_sets() -> list[GroupingSet]:
    return [
        {"province": F.col("province"), "city": F.col("city")},
        {"province": F.col("province"), "city": F.lit(ALL)},
        {"province": F.lit(ALL), "city": F.lit(ALL)},
    ]


def cross_sets(a: list[GroupingSet], b: list[GroupingSet]) -> list[GroupingSet]:
    return [{**x, **y} for x in a for y in b]


def traffic_counts(
    ev: DataFrame,
    fixed: Sequence[str],
    sets: Sequence[GroupingSet],
    session_key: Column | None = None,
) -> DataFrame:
    """Per group: events, launches, views, users, sessions and bounces.

    ``ev`` comes from ``report_events``.  ``session_key`` identifies a
    session (default ``sid``; null means no session).  A bounce is a
    session with exactly one event inside the group.
    """
    sk = F.col("sid") if session_key is None else session_key
    group = list(fixed) + list(sets[0].keys())
    base = ev.withColumn("_session", sk).groupBy(*group, "uid", "_session").agg(
        F.count(F.lit(1)).alias("_events"), F.sum("_launch").alias("_launch"), F.sum("_view").alias("_view")
    )
    expanded = expand_sets(base, fixed, sets)
    keyed = expanded.select(
        *group,
        F.explode(
            F.array(
                F.struct(F.lit("u").alias("kind"), F.col("uid").cast("string").alias("key")),
                F.struct(F.lit("s").alias("kind"), F.col("_session").cast("string").alias("key")),
            )
        ).alias("_k"),
        "_events",
        "_launch",
        "_view",
    ).select(*group, "_k.kind", "_k.key", "_events", "_launch", "_view")
    keyed = keyed.where((F.col("kind") == "u") | F.col("key").isNotNull())
    per_key = keyed.groupBy(*group, "kind", "key").agg(
        F.sum("_events").alias("n"),
        F.sum("_launch").alias("nl"),
        F.sum("_view").alias("nv"),
    )
    u = F.col("kind") == "u"
    s = F.col("kind") == "s"
    return per_key.groupBy(*group).agg(
        F.sum(F.when(u, F.col("n"))).cast("bigint").alias("events"),
        F.sum(F.when(u, F.col("nl"))).cast("bigint").alias("launches"),
        F.sum(F.when(u, F.col("nv"))).cast("bigint").alias("views"),
        F.count_if(u & F.col("key").isNotNull()).cast("bigint").alias("users"),
        F.count_if(s).cast("bigint").alias("sessions"),
        F.count_if(s & (F.col("n") == 1)).cast("bigint").alias("bounces"),
    )
