"""Find visitor ids that belong to one person because they share sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beaconflow.functions.calendar import utc_day
from beaconflow.functions.text import is_blank
from beaconflow.sources.tables import TableStore


def session_links(events: DataFrame) -> DataFrame:
    """``(a, b)``: each visitor id of a session, linked to the smallest id of that session.

    A session is a non-blank ``sid`` within one UTC day.  A session of many ids gives one
    link for each id, not one for each pair.
    """
    known = events.where(~is_blank(F.col("sid")) & F.col("uid").isNotNull())
    members = known.select(utc_day(F.col("access_time")).alias("day"), "sid", F.col("uid").alias("a")).distinct()
    smallest = members.groupBy("day", "sid").agg(F.min("a").alias("b"), F.count("*").alias("ids")).where("ids > 1")
    return members.join(smallest, ["day", "sid"]).where("a <> b").select("a", "b").distinct()


def linked_groups(store: TableStore, links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; linked nodes have the same root.

    In each round every node joins the first of its neighbours and itself, in an order drawn
    anew by a hash.  A share of the nodes disappears in each round, so a chain of links takes
    a number of rounds that grows with the logarithm of its length.  Then the rounds are
    followed back.  Each round is written, so a lost executor costs one round at most.
    """
    edges = store.stage(links.where("a <> b").select("a", "b"), "links")
    rounds = []
    while not edges.isEmpty():

        def ranked(node: str, number: int = len(rounds)) -> Column:
            return F.struct(F.xxhash64(F.lit(number), F.col(node)).alias("rank"), F.col(node).alias("node"))

        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.min(ranked("b")).alias("first"))
        joins = store.stage(first.select(F.col("a").alias("node"), F.least("first", ranked("a"))["node"].alias("into")), "joins")
        rounds.append(joins)
        moved = edges.join(joins.select(F.col("node").alias("a"), F.col("into").alias("x")), "a")
        moved = moved.join(joins.select(F.col("node").alias("b"), F.col("into").alias("y")), "b")
        edges = store.stage(moved.where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root")).limit(0)
    roots = rounds.pop().withColumnRenamed("into", "root")
    while rounds:
        later = roots.select(F.col("node").alias("into"), "root")
        roots = store.stage(rounds.pop().join(later, "into", "left").select("node", F.coalesce("root", "into").alias("root")), "roots")
    return roots


def visitor_identities(store: TableStore, events: DataFrame) -> DataFrame:
    """``(uid, person_id, visitor_ids)`` for every visitor id of the events.

    Two ids belong to one person when they occur in the same session, directly or through
    other ids.  ``person_id`` is the person's smallest id, ``visitor_ids`` the number of ids.
    Ids and sessions are compared exactly; a null or blank ``sid`` links nobody, and events
    without a ``uid`` are left out.
    """
    groups = store.stage(linked_groups(store, session_links(events)), "groups")
    persons = groups.groupBy("root").agg(F.min("node").alias("person_id"), F.count("*").alias("visitor_ids"))
    linked = groups.join(persons, "root").select(F.col("node").alias("uid"), "person_id", "visitor_ids")
    every = events.where("uid is not null").select("uid").distinct().join(linked, "uid", "left")
    return every.select("uid", F.coalesce("person_id", "uid").alias("person_id"), F.coalesce("visitor_ids", F.lit(1)).cast("bigint").alias("visitor_ids"))
