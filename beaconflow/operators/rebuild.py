"""Sessions and first visits rebuilt from events, without client ids.

A new session starts at a visitor's first event and whenever the gap to
the visitor's previous event exceeds the timeout (a gap equal to it stays).

A plain ``Window.partitionBy(uid)`` would sort one visitor's whole history
in one task, and a monitoring visitor may hold a large share of all rows.
Instead the timeline is cut into fixed time chunks per visitor:

1. inside each ``(uid, chunk)`` a window finds the session starts that do
   not depend on earlier chunks;
2. a one-row-per-chunk summary, ordered per visitor (a short series: one
   row per active chunk), decides whether each chunk's first event
   continues the previous chunk's last session, and carries the running
   session number and start across chunks;
3. the summary is joined back on ``(uid, chunk)``.

Every step is partitioned by a key that a single visitor spreads over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beaconflow.functions.calendar import utc_day
from beaconflow.functions.shares import int_div
from beaconflow.operators.events import LAUNCH
from beaconflow.operators.rollups import (
    ALL,
    platform_sets,
    report_events,
    traffic_counts,
)
from beaconflow.operators.sessions import session_aggr_stat, session_metrics

DEFAULT_TIMEOUT_MS = 120_000
DEFAULT_CHUNK_MS = 3_600_000


def assign_gap_sessions(
    events: DataFrame,
    timeout_ms: int = DEFAULT_TIMEOUT_MS,
    chunk_ms: int = DEFAULT_CHUNK_MS,
) -> DataFrame:
    """Add ``session_start`` and ``session_no`` to every event row."""
    t = F.lit(timeout_ms)
    ev = events.withColumn("_chunk", F.floor(F.col("access_time") / F.lit(chunk_ms)).cast("bigint"))
    w = Window.partitionBy("uid", "_chunk").orderBy("access_time")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = F.lag("access_time").over(w)
    ev = ev.withColumn("_inner_start", (prev.isNotNull() & ((F.col("access_time") - prev) > t)).cast("int"))
    ev = ev.withColumn("_inner_cum", F.sum("_inner_start").over(upto)).withColumn(
        "_inner_last", F.max(F.when(F.col("_inner_start") == 1, F.col("access_time"))).over(upto)
    )
    chunks = ev.groupBy("uid", "_chunk").agg(
        F.min("access_time").alias("_first"),
        F.max("access_time").alias("_last"),
        F.sum("_inner_start").alias("_inner_n"),
        F.max(F.when(F.col("_inner_start") == 1, F.col("access_time"))).alias("_inner_max"),
    )
    wv = Window.partitionBy("uid").orderBy("_chunk")
    before = wv.rowsBetween(Window.unboundedPreceding, -1)
    prev_last = F.lag("_last").over(wv)
    chunks = chunks.withColumn(
        "_opens", (prev_last.isNull() | ((F.col("_first") - prev_last) > t)).cast("int")
    )
    chunks = chunks.withColumn(
        "_own_last_start",
        F.coalesce(F.col("_inner_max"), F.when(F.col("_opens") == 1, F.col("_first"))),
    )
    chunks = chunks.select(
        "uid",
        "_chunk",
        "_first",
        "_opens",
        F.coalesce(F.sum(F.col("_inner_n") + F.col("_opens")).over(before), F.lit(0)).alias("_before"),
        F.last("_own_last_start", ignorenulls=True).over(before).alias("_carry"),
    )
    joined = ev.join(chunks, ["uid", "_chunk"], "inner")
    start = (
        F.when(F.col("_inner_cum") > 0, F.col("_inner_last"))
        .when(F.col("_opens") == 1, F.col("_first"))
        .otherwise(F.col("_carry"))
    )
    number = F.col("_before") + F.col("_opens") + F.col("_inner_cum")
    return joined.select(
        *events.columns,
        start.cast("bigint").alias("session_start"),
        number.cast("bigint").alias("session_no"),
    )


def sessionize_events(
    events: DataFrame,
    timeout_ms: int = DEFAULT_TIMEOUT_MS,
    chunk_ms: int = DEFAULT_CHUNK_MS,
) -> DataFrame:
    """One row per event: uid, access_time, event_name, session_start, session_no."""
    s = assign_gap_sessions(events.select("uid", "access_time", "event_name"), timeout_ms, chunk_ms)
    return s.select("uid", "access_time", "event_name", "session_start", "session_no")


def mark_first_visits(events: DataFrame) -> DataFrame:
    """Per visitor: first event time and day, event count, whether a launch was sent.

    One aggregation with map-side combine, so a busy visitor is one
    partial row per map task.
    """
    first = events.groupBy("uid").agg(
        F.min("access_time").alias("first_access_time"),
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.coalesce(F.bool_or(F.col("event_name") == LAUNCH), F.lit(False)).alias("had_launch"),
    )
    return first.select(
        "uid",
        "first_access_time",
        utc_day(F.col("first_access_time")).alias("first_day"),
        "events",
        "had_launch",
    )


def sessionized_session_report(
    events: DataFrame,
    timeout_ms: int = DEFAULT_TIMEOUT_MS,
    chunk_ms: int = DEFAULT_CHUNK_MS,
) -> DataFrame:
    """``session_aggr_stat`` with sessions identified by (uid, session_start)."""
    sessions = assign_gap_sessions(events, timeout_ms, chunk_ms)
    metrics = session_metrics(sessions, session_keys=["uid", "session_start"])
    return session_aggr_stat(metrics)


def sessionized_user_stats(
    events: DataFrame,
    timeout_ms: int = DEFAULT_TIMEOUT_MS,
    chunk_ms: int = DEFAULT_CHUNK_MS,
) -> DataFrame:
    """Daily users, first-time users, rebuilt sessions and views per session.

    New users come from each visitor's first event(s): the first time per
    (visitor, day, platform) is taken with map-side combine, and only those
    few rows are compared per visitor.  A tie between platforms at the first
    time counts for each.
    """
    sessions = assign_gap_sessions(events, timeout_ms, chunk_ms)
    ev = report_events(sessions, extra=["session_start"])
    key = F.when(F.col("session_start").isNotNull(), F.concat_ws("#", "uid", F.col("session_start").cast("string")))
    counts = traffic_counts(ev, ["day"], platform_sets(), session_key=key)
    seen = report_events(events).where("uid is not null").groupBy("uid", "day", "platform").agg(F.min("access_time").alias("seen"))
    first_events = (
        seen.withColumn("first", F.min("seen").over(Window.partitionBy("uid")))
        .where("seen = first")
        .select("day", "platform", "uid")
    )
    per_platform = first_events.groupBy("day", "platform").agg(F.count(F.lit(1)).alias("new_users"))
    per_day = (
        first_events.select("day", "uid").distinct().groupBy("day").agg(F.count(F.lit(1)).alias("new_users"))
        .withColumn("platform", F.lit(ALL))
    )
    new_users = per_platform.unionByName(per_day)
    out = counts.join(new_users, ["day", "platform"], "left")
    return out.select(
        "day",
        "platform",
        F.col("users").alias("active_users"),
        F.coalesce(F.col("new_users"), F.lit(0)).cast("bigint").alias("new_users"),
        F.col("sessions").alias("session_count"),
        F.when(F.col("sessions") > 0, int_div(F.col("views"), F.col("sessions")))
        .otherwise(F.lit(0))
        .cast("bigint")
        .alias("session_length"),
    )
