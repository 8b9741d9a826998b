"""How many sessions are open at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beaconflow.functions.calendar import utc_day

MINUTE_MS = 60_000
MINUTES = 1_440


def concurrent_sessions(events: DataFrame) -> DataFrame:
    """``(minute, day, open_sessions, day_peak)`` for all minutes of every day with a session.

    A session is a ``sid`` within one UTC day, open from its first to its last
    event, both included.  ``open_sessions`` is the greatest number open at one
    and the same millisecond of the minute.

    Each session is a step up and a step down.  Steps are summed within their
    minute first, in order of time.  The level at which a minute starts is then
    the sum of the earlier minutes of its day, at most 1,440 short rows.
    """
    day = utc_day(F.col("access_time")).alias("day")
    sessions = events.where("sid is not null").groupBy(day, "sid").agg(F.min("access_time").alias("first"), F.max("access_time").alias("last"))
    ends = F.array(F.struct(F.col("first").alias("at"), F.lit(1).alias("step")), F.struct((F.col("last") + 1).alias("at"), F.lit(-1).alias("step")))
    steps = sessions.select("day", F.inline(ends)).groupBy("day", "at").agg(F.sum("step").alias("step"))
    steps = steps.withColumn("n", F.floor(F.col("at") / MINUTE_MS))
    level = F.sum("step").over(Window.partitionBy("day", "n").orderBy("at"))
    busy = steps.withColumn("level", level).groupBy("day", "n").agg(
        F.max("level").alias("top"), F.sum("step").alias("net"), F.min("at").alias("first")
    )
    midnight = F.unix_date("day").cast("long") * MINUTES
    every = busy.groupBy("day").count().select("day", F.explode(F.sequence(midnight, midnight + MINUTES - 1)).alias("n"))
    so_far = Window.partitionBy("day").orderBy("n").rowsBetween(Window.unboundedPreceding, -1)
    minutes = every.join(busy, ["day", "n"], "left").withColumn("start", F.coalesce(F.sum("net").over(so_far), F.lit(0)))
    # The level of the minute before lasts until the first step of this one.
    lasting = F.when(F.col("first").isNull() | (F.col("first") > F.col("n") * MINUTE_MS), F.col("start"))
    peaks = minutes.select("day", "n", F.greatest(lasting, F.col("start") + F.col("top")).alias("open_sessions"))
    return peaks.select(
        F.timestamp_seconds(F.col("n") * 60).alias("minute"), "day", "open_sessions",
        F.max("open_sessions").over(Window.partitionBy("day")).alias("day_peak"),
    )
