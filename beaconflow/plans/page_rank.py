"""Rank pages by where a visitor ends up who keeps following the usual transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beaconflow.functions.calendar import utc_day
from beaconflow.operators.pages import page_views
from beaconflow.sources.tables import TableStore

HOUR_MS = 3_600_000


def page_transitions(views: DataFrame) -> DataFrame:
    """``(source, url, n)``: how often a session's next view went from one page to another.

    Sessions are cut into hours, and one row per hour connects them, so a robot's
    session of a day is spread over tasks.  Views equal in time and line hash are one.
    """
    hour = F.floor(F.col("access_time") / HOUR_MS).alias("hour")
    order = F.struct("access_time", "line_hash")
    once = views.where("sid is not null").groupBy(utc_day(F.col("access_time")).alias("day"), "sid", hour, "access_time", "line_hash").agg(F.min("url").alias("url"))
    in_hour = Window.partitionBy("day", "sid", "hour").orderBy("access_time", "line_hash")
    inside = once.select(F.col("url").alias("source"), F.lead("url").over(in_hour).alias("url"))
    ends = once.groupBy("day", "sid", "hour").agg(F.min_by("url", order).alias("first"), F.max_by("url", order).alias("source"))
    across = ends.select("source", F.lead("first").over(Window.partitionBy("day", "sid").orderBy("hour")).alias("url"))
    return inside.unionByName(across).where("url is not null").groupBy("source", "url").agg(F.count("*").alias("n"))


def page_importance(store: TableStore, events: DataFrame, damping: float = 0.85, tolerance: float = 1e-9) -> DataFrame:
    """``(url, transitions_in, score)``; the scores sum to 1.

    From each page the visitor follows a transition with probability ``damping``, by how
    usual it is, and else goes to any page; also from a page that has none.
    Rounds are repeated until all scores together change by less than ``tolerance``.
    Each round is written, so a lost executor costs one round at most.
    """
    views = store.stage(page_views(events).select("url", "sid", "access_time", "line_hash"), "views")
    moves = store.stage(page_transitions(views), "transitions")
    arriving = moves.groupBy("url").agg(F.sum("n").alias("transitions_in"))
    leaving = moves.groupBy("source").agg(F.sum("n").alias("out"))
    shares = store.stage(moves.join(leaving, "source").select("source", "url", (F.col("n") / F.col("out")).alias("share")), "shares")
    pages = views.select("url").distinct().join(arriving, "url", "left").fillna(0, ["transitions_in"])
    pages = store.stage(pages, "pages")
    total = pages.count()
    scores, rest = pages.withColumn("came", F.lit(0.0)), 1.0 / max(total, 1)
    while total:
        now = scores.select("url", "transitions_in", F.col("came").alias("before"), (damping * F.col("came") + rest).alias("score"))
        came = shares.join(now.select(F.col("url").alias("source"), "score"), "source").groupBy("url").agg(F.sum(F.col("share") * F.col("score")).alias("came"))
        scores = store.stage(now.drop("score").join(came, "url", "left").fillna(0.0, ["came"]), "scores")
        arrived, change = scores.agg(F.sum("came"), F.sum(F.abs(F.col("came") - F.col("before")))).first()
        rest = (1 - damping * arrived) / total  # what does not arrive by a transition is spread over all pages
        if 2 * damping * change < tolerance:
            break
    return scores.select("url", "transitions_in", (damping * F.col("came") + rest).alias("score"))
