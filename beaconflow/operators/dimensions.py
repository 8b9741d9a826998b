"""Star-schema dimensions: get or create rows, and swap natural keys for ids.

Existing ids never change.  New keys get ids above the current maximum,
numbered in sorted key order, so a rerun adds nothing and the ids do not
depend on partitioning.  New keys are few per run (days, platforms,
places), and only they pass through the numbering window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beaconflow.functions.calendar import sunday_week_of_year, utc_day
from beaconflow.operators.joins import broadcast_if_small
from beaconflow.operators.rollups import ALL
from beaconflow.operators.events import UNKNOWN_PLATFORM


def _max_id(existing: DataFrame) -> int:
    row = existing.agg(F.max("id")).first()
    return int(row[0]) if row and row[0] is not None else 0


def new_members(existing: DataFrame, candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Candidate keys without a row yet, numbered after the current maximum id.

    Returns ``id`` plus the key columns.  The maximum is one scalar read
    from the (small) dimension; the ranking window only sees new keys.
    """
    keys = list(keys)
    fresh = candidates.select(*keys).distinct().join(existing.select(*keys), keys, "left_anti")
    w = Window.orderBy(*[F.col(k).asc() for k in keys])
    base = _max_id(existing)
    return fresh.select((F.lit(base) + F.row_number().over(w)).cast("bigint").alias("id"), *keys)


def date_rows(new_days: DataFrame) -> DataFrame:
    """Date dimension attributes of ``calendar`` dates (with their ``id``)."""
    c = F.col("calendar")
    return new_days.select(
        "id",
        F.year(c).alias("year"),
        F.quarter(c).alias("season"),
        F.month(c).alias("month"),
        sunday_week_of_year(c).alias("week"),
        F.dayofmonth(c).alias("day"),
        c.alias("calendar"),
        F.lit("day").alias("type"),
    )


def event_days(events: DataFrame) -> DataFrame:
    return events.select(utc_day(F.col("access_time")).alias("calendar")).distinct()


def new_date_rows(existing: DataFrame, days: DataFrame) -> DataFrame:
    """Rows to append to ``dimension_date`` for the given ``calendar`` days."""
    return date_rows(new_members(existing, days.select("calendar"), ["calendar"]))


def platform_candidates(events: DataFrame) -> DataFrame:
    seen = events.select(F.coalesce(F.col("platform"), F.lit(UNKNOWN_PLATFORM)).alias("platform_name"))
    return seen.union(seen.sparkSession.range(1).select(F.lit(ALL).alias("platform_name"))).distinct()


def new_platform_rows(existing: DataFrame, names: DataFrame) -> DataFrame:
    return new_members(existing, names, ["platform_name"])


def location_candidates(events: DataFrame) -> DataFrame:
    """Every place seen plus its (country, province, all) and (country, all, all) members."""
    places = events.select("country", "province", "city").distinct()
    rolled = places.select(
        "country",
        F.explode(
            F.array(
                F.struct(F.col("province").alias("province"), F.col("city").alias("city")),
                F.struct(F.col("province").alias("province"), F.lit(ALL).alias("city")),
                F.struct(F.lit(ALL).alias("province"), F.lit(ALL).alias("city")),
            )
        ).alias("p"),
    )
    return rolled.select("country", "p.province", "p.city").distinct()


def new_location_rows(existing: DataFrame, places: DataFrame) -> DataFrame:
    return new_members(existing, places, ["country", "province", "city"])


def resolve_dimension_keys(
    facts: DataFrame,
    dates: DataFrame | None = None,
    platforms: DataFrame | None = None,
    locations: DataFrame | None = None,
    *,
    day_col: str = "day",
) -> DataFrame:
    """Replace natural keys with dimension ids; every fact row is kept once.

    Dimensions are joined by broadcast after a size check; keys are exact
    text matches.  ``created`` is set to the fact's day.  Inner joins: the
    dimensions must already hold every key (``get or create`` first).
    """
    out = facts.withColumn("created", F.col(day_col))
    if dates is not None:
        d = broadcast_if_small(dates.select(F.col("id").alias("date_id"), F.col("calendar").alias(day_col)))
        out = out.join(d, [day_col], "inner")
    if platforms is not None:
        p = broadcast_if_small(platforms.select(F.col("id").alias("platform_id"), F.col("platform_name").alias("platform")))
        out = out.join(p, ["platform"], "inner")
    if locations is not None:
        loc = broadcast_if_small(locations.select(F.col("id").alias("location_id"), "country", "province", "city"))
        out = out.join(loc, ["country", "province", "city"], "inner")
    return out
