"""Where a visitor was, and on which platform, just before an event."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beaconflow.operators.events import UNKNOWN_PLATFORM

HOUR_MS = 3_600_000
STATE = ["country", "province", "city", "platform"]


def visitor_state_as_of(live: DataFrame, stored: DataFrame) -> DataFrame:
    """Each row of ``live`` with the last state of its visitor strictly before it.

    The history is ``stored`` and ``live`` together, so an event that arrived early
    or late counts at its own time.  Among several events at that time the one with the greatest
    line hash counts, then the smallest place and platform.  Without an earlier event
    the last state is null.

    Histories are cut into hours, each of which finds the state before each of its
    moments.  The first moment of an hour takes the last one of an earlier hour,
    from one row per visitor and active hour.  A busy visitor is thus
    spread over many tasks.
    """
    columns = ["uid", "access_time", "line_hash", *STATE]
    asked = live.select("uid").distinct()
    known = stored.select(*columns).join(asked, "uid", "left_semi").unionByName(live.select(*columns))
    state = F.struct(*[F.coalesce(c, F.lit(UNKNOWN_PLATFORM)).alias(c) if c == "platform" else F.col(c) for c in STATE])
    rows = known.groupBy("uid", "access_time", "line_hash").agg(F.min(state).alias("state"))
    moments = rows.groupBy("uid", "access_time").agg(F.max_by("state", "line_hash").alias("state"))
    moments = moments.select("uid", "access_time", F.floor(F.col("access_time") / HOUR_MS).alias("hour"), F.struct("access_time", "state").alias("now"))

    in_hour = Window.partitionBy("uid", "hour").orderBy("access_time")
    last_of_hour = moments.groupBy("uid", "hour").agg(F.max_by("now", "access_time").alias("end"))
    carried = last_of_hour.select("uid", "hour", F.lag("end").over(Window.partitionBy("uid").orderBy("hour")).alias("carried"))
    before = moments.withColumn("before", F.lag("now").over(in_hour)).join(carried, ["uid", "hour"])
    before = before.select("uid", "access_time", F.coalesce("before", "carried").alias("last"))
    return live.select("seq", "uid", "access_time").join(before, ["uid", "access_time"]).select(
        "seq", "uid", "access_time", F.col("last.access_time").alias("last_time"), *[F.col(f"last.state.{c}").alias(f"last_{c}") for c in STATE]
    )
