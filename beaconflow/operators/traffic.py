"""Daily user, device-location, location-flow and event reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beaconflow.functions.shares import int_div
from beaconflow.operators.rollups import (
    ALL,
    cross_sets,
    expand_sets,
    place_sets,
    platform_sets,
    report_events,
    traffic_counts,
)


def user_stats(events: DataFrame) -> DataFrame:
    """Per day and platform (and ``all``): users, launch events, sessions, views per session.

    ``new_install_users`` counts launch events, not visitors;
    ``session_length`` is views div sessions (0 without sessions).
    """
    c = traffic_counts(report_events(events), ["day"], platform_sets())
    return c.select(
        "day",
        "platform",
        F.col("users").alias("active_users"),
        F.col("launches").alias("new_install_users"),
        F.col("sessions").alias("session_count"),
        F.when(F.col("sessions") > 0, int_div(F.col("views"), F.col("sessions")))
        .otherwise(F.lit(0))
        .cast("bigint")
        .alias("session_length"),
    )


def device_location_stats(events: DataFrame) -> DataFrame:
    """Per day, platform and place at three levels: users, sessions, bounces.

    Six grouping sets per (day, country): platform or ``all`` times
    (province, city), (province, ``all``) and (``all``, ``all``).
    """
    sets = cross_sets(platform_sets(), place_sets())
    c = traffic_counts(report_events(events), ["day", "country"], sets)
    return c.select(
        "day",
        "platform",
        "country",
        "province",
        "city",
        F.col("users").alias("active_users"),
        F.col("sessions").alias("session_count"),
        F.col("bounces").alias("bounce_sessions"),
    )


def location_flow_batch(events: DataFrame) -> DataFrame:
    """Per day and place at three levels: launches, visitors, views, sessions, bounces."""
    c = traffic_counts(report_events(events), ["day", "country"], place_sets())
    return c.select(
        "day",
        "country",
        "province",
        "city",
        F.col("launches").alias("nu"),
        F.col("users").alias("uv"),
        F.col("views").alias("pv"),
        F.col("sessions").alias("sn"),
        F.col("bounces").alias("bounce_sessions"),
    )


def event_stats(events: DataFrame) -> DataFrame:
    """Event count per day over CUBE(platform, event_name), labelled ``all``."""
    ev = report_events(events)
    sets = [
        {"platform": F.col("platform"), "event_name": F.col("event_name")},
        {"platform": F.col("platform"), "event_name": F.lit(ALL)},
        {"platform": F.lit(ALL), "event_name": F.col("event_name")},
        {"platform": F.lit(ALL), "event_name": F.lit(ALL)},
    ]
    counted = ev.groupBy("day", "platform", "event_name").agg(F.count(F.lit(1)).alias("n"))
    return expand_sets(counted, ["day"], sets).groupBy("day", "platform", "event_name").agg(
        F.sum("n").cast("bigint").alias("event_count")
    )
