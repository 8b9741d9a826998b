"""The sequences of steps that many sessions take."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beaconflow.functions.calendar import utc_day
from beaconflow.sources.tables import TableStore

HOUR_MS = 3_600_000


def numbered_steps(events: DataFrame) -> DataFrame:
    """``(day, sid, at, name)``: the events of each session, numbered from 1 by time and line hash.

    A session is a ``sid`` within one UTC day; rows equal in time and line hash are one
    event.  Events are numbered within each hour, and the counts of the hours before are
    added, so a robot's session of a day is spread over tasks.
    """
    hour = F.floor(F.col("access_time") / HOUR_MS).alias("hour")
    once = events.where("sid is not null").groupBy(utc_day(F.col("access_time")).alias("day"), "sid", hour, "access_time", "line_hash").agg(F.min("event_name").alias("name"))
    in_hour = once.withColumn("at", F.row_number().over(Window.partitionBy("day", "sid", "hour").orderBy("access_time", "line_hash")))
    earlier = Window.partitionBy("day", "sid").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = once.groupBy("day", "sid", "hour").agg(F.count("*").alias("n")).withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    return in_hour.join(hours, ["day", "sid", "hour"]).select("day", "sid", (F.col("at") + F.col("before")).alias("at"), "name")


def frequent_event_paths(store: TableStore, events: DataFrame, one_in: int = 100) -> DataFrame:
    """``(path, steps, sessions, share)`` of paths found in one session in ``one_in``, and in two at least.

    A path is two or more events that directly follow each other; each session counts once.
    A path can only be frequent if the one without its last step is.  So each round
    extends the places of frequent paths by one step, until no path is frequent.  There
    are at most ``one_in`` times as many frequent paths of one length as a session has
    events on average, so their list stays small however many sessions there are.
    """
    steps = store.stage(numbered_steps(events), "steps")
    total = steps.select("day", "sid").distinct().count()
    least = max(2, -(-total // one_in))
    following = steps.select("day", "sid", (F.col("at") - 1).alias("at"), F.col("name").alias("next"))
    places = steps.select("day", "sid", "at", F.array("name").alias("names"))  # where each path ends
    levels = []
    while not levels or not levels[-1].isEmpty():
        longer = places.join(following, ["day", "sid", "at"])
        longer = store.stage(longer.select("day", "sid", (F.col("at") + 1).alias("at"), F.array_append("names", F.col("next")).alias("names")), "places")
        sessions = longer.select("names", "day", "sid").distinct().groupBy("names").agg(F.count("*").alias("sessions"))
        levels.append(store.stage(sessions.where(F.col("sessions") >= least), "paths"))
        places = longer.join(levels[-1], "names", "left_semi")
    found = levels[0]
    for level in levels[1:]:
        found = found.unionByName(level)
    return found.select(F.array_join("names", ">").alias("path"), F.size("names").alias("steps"), "sessions", (F.col("sessions") / F.lit(total)).alias("share"))
