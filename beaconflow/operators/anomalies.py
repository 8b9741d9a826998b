"""Hours whose traffic departs from the usual for their place, weekday and hour of day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
WEEK_HOURS = 168


def traffic_anomalies(events: DataFrame, k: float = 3.0) -> DataFrame:
    """``(country, province, hour, events, expected, spread, status)`` for every place and hour.

    Every hour counts from the first to the last day with events, with 0 where a
    place had none; repeated rows count each time.  ``expected`` is the median of the
    hours of the same place, weekday and hour of day.  ``spread`` is the median
    distance from it, and at least 1 and the square root of ``expected``, the chance
    variation of a count.  A ``peak`` or an ``outage`` is more than ``k`` spreads away.

    Events are counted before anything else, so a window holds one short row per week.
    """
    place = ["country", "province"]
    counts = events.groupBy(*place, F.floor(F.col("access_time") / HOUR_MS).alias("n")).agg(F.count("*").alias("events"))
    span = counts.agg(F.min(F.floor(F.col("n") / 24) * 24), F.max(F.floor(F.col("n") / 24) * 24 + 23)).first()
    hours = F.sequence(F.lit(span[0]), F.lit(span[1])) if span[0] is not None else F.array().cast("array<bigint>")
    every = counts.select(*place).distinct().withColumn("n", F.explode(hours))
    same = Window.partitionBy(*place, F.pmod("n", F.lit(WEEK_HOURS)))
    rows = every.join(counts, [*place, "n"], "left").select(*place, "n", F.coalesce("events", F.lit(0)).alias("events"))
    rows = rows.withColumn("expected", F.median("events").over(same))
    away = F.median(F.abs(F.col("events") - F.col("expected"))).over(same)
    rows = rows.withColumn("spread", F.greatest(F.lit(1.0), F.sqrt("expected"), away))
    off = F.col("events") - F.col("expected")
    status = F.when(off > k * F.col("spread"), "peak").when(-off > k * F.col("spread"), "outage").otherwise("usual")
    return rows.select(*place, F.timestamp_seconds(F.col("n") * 3600).alias("hour"), "events", "expected", "spread", status.alias("status"))
