"""Approximate nearest neighbours by several shifted Hilbert orderings.

Vectors are projected to a few dimensions in several random ways, and each
projection orders them along a shifted Hilbert curve.  Every ordering is cut
into ranges of equally many vectors.  A query is compared, in full precision, with
its own range and the two beside it; the best of all orderings are merged.

How many vectors a range needs depends on the data, so it is measured: some
queries are answered by plain comparison first, and the range is made long enough
to reach the wanted share of their true neighbours on at least one curve.  Vectors
that form groups have near keys and need short ranges.  Vectors without any
structure have none, and then no ordering saves much over plain comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beaconflow.llm.staging import read_table, skew_join, staged

AXES, BITS = 8, 7  # projected dimensions and bits per dimension: keys of 56 bits
MIN_WINDOW, MAX_WINDOW = 1_000, 250_000  # vectors that a range has at least, and that one task compares at most
MEASURED = 128  # queries that are answered by plain comparison
QUERY_BLOCK = 16_384  # queries that one task compares at a time


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Position of each row of non-negative integers along a Hilbert curve."""
    x = points.astype(np.int64).T.copy()
    n = len(x)
    for b in range(bits - 1, 0, -1):  # undo the rotations of each level
        q, low = 1 << b, (1 << b) - 1
        for i in range(n):
            on = (x[i] & q) != 0
            swap = np.where(on, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(on, low, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        flip ^= np.where(x[n - 1] & (1 << b), (1 << b) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (x[i] >> b & 1)
    return key


def curve_keys(vectors: np.ndarray, curves: int, seed: int = 7) -> np.ndarray:
    """One key per vector and curve, from its direction alone."""
    rng = np.random.default_rng(seed)
    size = vectors.shape[1]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True) * np.sqrt(size)
    keys = []
    for _ in range(curves):
        frame = np.linalg.qr(rng.standard_normal((max(size, AXES), AXES)))[0][:size]
        cells = (unit @ frame + rng.uniform(-0.5, 0.5, AXES) + 4) / 8 * (1 << BITS)
        keys.append(hilbert_keys(np.clip(cells, 0, (1 << BITS) - 1), BITS))
    return np.stack(keys, axis=1)


def _usable(v: Column) -> Column:
    finite = F.forall(v, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: Column, k: int = 20, curves: int = 4, recall: float = 0.96, window: int | None = None) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each query row.

    ``vectors`` is ``(vec_id, embedding)`` and ``queries`` a condition that selects
    the rows to search for; a row is never its own neighbour.  ``window`` is the number
    of vectors that a query sees to either side of its place on each curve; by default
    it is measured so that the given ``recall`` is expected.  A window as large as the
    table makes the search exact.

    Returns ``query_id, rank, vec_id, score``, nearest first and ties to the
    smaller vec_id.  Vectors that are null, zero, or hold null or non-finite
    values take no part, nor do those of another length than the most common.
    Equal vectors are compared once, and each query gets as many as it needs.
    Repeated rows of one vec_id are each other's query and neighbour only once.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v"), queries.alias("asks")).where(_usable(F.col("v")) & F.col("vec_id").isNotNull())
    length = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("v") == (length["n"] if length else 0)).withColumn("code", F.xxhash64("v")).dropDuplicates(["vec_id", "code"])

    first = Window.partitionBy("code").orderBy("vec_id")
    few = rows.withColumn("r", F.row_number().over(first)).where(F.col("r") <= k + 1)
    copies = few.groupBy("code").agg(F.min_by("v", "vec_id").alias("v"), F.array_sort(F.collect_list("vec_id")).alias("ids"))

    @F.pandas_udf("array<long>")
    def keyed(v: pd.Series) -> pd.Series:
        return pd.Series(list(curve_keys(np.stack(v.to_numpy()), curves)), dtype=object) if len(v) else pd.Series([], dtype=object)

    keys = staged(copies.select("code", "v", "ids", keyed("v").alias("keys")), "vectors")
    at = _places(keys, curves)
    points = staged(keys.join(at, "code").select("code", "v", "ids", F.col("ids")[0].alias("first"), "at"), "placed")
    asking = rows.where("asks").select(F.col("vec_id").alias("query_id"), "code")
    wanted = staged(points.join(asking.select("code").distinct(), "code", "left_semi"), "queries")
    if window is None:
        window = _measured_window(points, wanted, k, recall)
    size = max(window, MIN_WINDOW)

    blocks, slices = wanted.count() // QUERY_BLOCK + 1, size // MAX_WINDOW + 1
    numbered = F.posexplode("at").alias("curve", "place")
    part = F.floor(F.col("place") / size).cast("int")

    def numbers(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    data = points.select("code", "v", "first", numbered).select("code", "v", "first", "curve", part.alias("part"), F.pmod("code", F.lit(slices)).cast("int").alias("slice")).withColumn("block", numbers(blocks))
    asks = wanted.select("code", "v", numbered).select("code", "v", "curve", F.explode(F.sequence(part - 1, part + 1)).alias("part"), F.pmod("code", F.lit(blocks)).cast("int").alias("block")).withColumn("slice", numbers(slices))
    by = ("curve", "part", "slice", "block")
    found = data.groupBy(*by).cogroup(asks.groupBy(*by)).applyInPandas(_best_pairs(k + 1), "asked long, code long, score double")

    found = staged(found.distinct(), "found")
    best = Window.partitionBy("asked").orderBy(F.desc("score"), "first")
    merged = skew_join(found, points.select("code", "ids", "first"), "code", "asked").withColumn("r", F.row_number().over(best)).where(F.col("r") <= k + 1)
    lists = merged.groupBy("asked").agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("away"), "ids"))).alias("near"))
    each = F.flatten(F.transform("near", lambda m: F.transform(m["ids"], lambda i: F.struct(m["away"].alias("away"), i.alias("vec_id")))))
    lists = lists.select(F.col("asked").alias("code"), F.slice(F.array_sort(each), 1, k + 1).alias("near"))
    answers = skew_join(asking, lists, "code", "query_id")
    own = F.filter("near", lambda m: m["vec_id"] != F.col("query_id"))
    ranked = answers.select("query_id", F.posexplode(F.slice(own, 1, k)).alias("rank", "m"))
    return ranked.select("query_id", (F.col("rank") + 1).alias("rank"), "m.vec_id", (-F.col("m.away")).alias("score"))


def _places(keys: DataFrame, curves: int) -> DataFrame:
    """``(code, at)``: the exact position of every vector along each curve, counted from 0.

    Each curve is sorted by range partitioning; a position is that within the
    partition plus the sizes of the partitions before it, one number for each.
    """
    orders = []
    for c in range(curves):
        sorted_keys = keys.select("code", F.get("keys", F.lit(c)).alias("key")).repartitionByRange("key", "code").sortWithinPartitions("key", "code")
        order = staged(sorted_keys.select("code", F.monotonically_increasing_id().alias("id")), "order")
        sizes = dict(order.groupBy(F.shiftright("id", 33)).count().collect())
        before, total = [], 0
        for n in range(max(sizes, default=-1) + 1):
            before.append(total)
            total += sizes.get(n, 0)
        start = F.get(F.array(*map(F.lit, before)).cast("array<bigint>"), F.shiftright("id", 33).cast("int"))
        orders.append(order.select("code", F.lit(c).alias("curve"), (start + F.col("id").bitwiseAND((1 << 33) - 1)).alias("place")))
    every = orders[0]
    for order in orders[1:]:
        every = every.unionByName(order)
    return every.groupBy("code").agg(F.transform(F.array_sort(F.collect_list(F.struct("curve", "place"))), lambda x: x["place"]).alias("at"))


def _measured_window(points: DataFrame, wanted: DataFrame, k: int, recall: float) -> int:
    """How far along the curves a share ``recall`` of the true neighbours of ``MEASURED`` queries lie."""
    sample = wanted.orderBy(F.xxhash64("code"), "code").limit(MEASURED).select("code", "v", "at").collect()
    if not sample:
        return 0
    codes, v, at = (np.array([r[c] for r in sample]) for c in ("code", "v", "at"))

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The best vectors of a task for each query, with their distance along the nearest curve."""
        held = None
        for b in batches:
            if b.empty:
                continue
            score = v @ np.stack(b["v"].to_numpy()).T
            score[codes[:, None] == b["code"].to_numpy()] = -np.inf
            top = np.argpartition(-score, min(k, len(b)) - 1, axis=1)[:, :k]
            away = np.abs(np.stack(b["at"].to_numpy())[top] - at[:, None]).min(axis=2)
            rows = pd.DataFrame({"asked": np.repeat(np.arange(len(v)), top.shape[1]), "score": np.take_along_axis(score, top, axis=1).ravel(), "away": away.ravel()})
            held = pd.concat([held, rows[rows["score"] > -np.inf]]).sort_values("score", ascending=False).groupby("asked").head(k)
        if held is not None:
            yield held

    near = points.select("code", "v", "at").mapInPandas(compared, "asked int, score double, away long")
    rank = F.row_number().over(Window.partitionBy("asked").orderBy(F.desc("score")))
    reach = near.withColumn("r", rank).where(F.col("r") <= k).agg(F.percentile("away", F.lit(recall))).first()[0]
    return int(reach or 0) + 1


def _best_pairs(k: int):
    """The ``k`` best vectors of one range for each query that looks there; ties go to the smaller vec_id."""

    def run(data: pd.DataFrame, asks: pd.DataFrame) -> pd.DataFrame:
        if data.empty or asks.empty:
            return pd.DataFrame({"asked": [], "code": [], "score": []})
        x, codes, ids = np.stack(data["v"].to_numpy()), data["code"].to_numpy(), data["first"].to_numpy()
        asked, found, scored = [], [], []
        for part in np.array_split(np.arange(len(asks)), len(asks) * len(x) // 16_000_000 + 1):
            if not len(part):
                continue
            q = np.stack(asks["v"].iloc[part].to_numpy())
            fast = q @ x.T
            cut = np.partition(fast, max(len(x) - k, 0), axis=1)[:, max(len(x) - k, 0)]
            cut -= 1e-12 * np.abs(q) @ np.abs(x).max(axis=0) + 1e-300  # the fast product may round ties apart
            for code, vector, scores, least in zip(asks["code"].to_numpy()[part], q, fast, cut, strict=True):
                near = np.flatnonzero(scores >= least)
                score = (x[near] * vector).sum(axis=1)
                best = np.lexsort((ids[near], -score))[:k]
                asked.append(np.full(len(best), code))
                found.append(codes[near[best]])
                scored.append(score[best])
        return pd.DataFrame({"asked": np.concatenate(asked), "code": np.concatenate(found), "score": np.concatenate(scored)})

    return run


def vector_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0)
