"""Products that are often viewed in the same session."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beaconflow.operators.events import product_views


def product_affinity(events: DataFrame, one_in: int = 1_000) -> DataFrame:
    """``(product_a, product_b, sessions, sessions_a, sessions_b, lift)`` for pairs of one session in ``one_in``.

    A session is a ``sid`` within one UTC day.  A pair also needs two sessions, and
    ``product_a`` is the smaller id.  ``lift`` above 1 means more often than chance.

    Only products that are frequent themselves can form such pairs.  The sessions with
    the most products are set apart, fewer than a pair needs.  So no pair is
    frequent through them alone: they only add to pairs that other sessions have,
    and a robot that views everything does not give all pairs.
    """
    viewed = product_views(events).where("sid is not null").select("day", "sid", F.col("product_id").alias("p")).distinct()
    total = viewed.select("day", "sid").distinct().count()
    least = max(2, -(-total // one_in))
    counts = viewed.groupBy("p").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    baskets = viewed.join(counts, "p", "left_semi").groupBy("day", "sid").agg(F.array_sort(F.collect_list("p")).alias("ps")).withColumn("size", F.size("ps"))

    largest, apart = 0, 0  # the most products that an ordinary session has, and how many sessions have more
    for size, n in sorted(baskets.groupBy("size").count().collect(), reverse=True):  # at most one row per frequent product
        if apart + n >= least:
            largest = size
            break
        apart += n
    small = baskets.where(F.col("size") <= largest).select("ps", F.posexplode("ps").alias("i", "a"))
    pairs = small.select("a", F.explode(F.slice("ps", F.col("i") + 2, F.size("ps"))).alias("b"))
    pairs = pairs.groupBy("a", "b").agg(F.count("*").alias("n")).where(F.col("n") + apart >= least)
    big = baskets.where(F.col("size") > largest).select("day", "sid", F.explode("ps").alias("p"))
    left, right = big.withColumnRenamed("p", "a"), big.withColumnRenamed("p", "b")
    added = pairs.select("a", "b").join(left, "a").join(right, ["day", "sid", "b"]).groupBy("a", "b").agg(F.count("*").alias("more"))
    both = pairs.join(added, ["a", "b"], "left").select("a", "b", (F.col("n") + F.coalesce("more", F.lit(0))).alias("sessions"))
    both = both.where(F.col("sessions") >= least)
    both = both.join(counts.select(F.col("p").alias("a"), F.col("n").alias("sessions_a")), "a").join(counts.select(F.col("p").alias("b"), F.col("n").alias("sessions_b")), "b")
    lift = F.col("sessions").cast("double") * total / (F.col("sessions_a").cast("double") * F.col("sessions_b"))
    return both.select(F.col("a").alias("product_a"), F.col("b").alias("product_b"), "sessions", "sessions_a", "sessions_b", lift.alias("lift"))
