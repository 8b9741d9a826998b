"""Centroid clustering in exact integers, with vectors stored as bit planes.

A vector of 64 whole numbers is kept as one 64-bit word per binary digit: word b
holds digit b of all 64 components.  The inner product of a vector and a centroid
then is a weighted sum of the bits that two words have in common, and squared
distances follow from three such products.  All sums are whole numbers, so the
result does not depend on how rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconflow.llm.staging import read_table, staged

SIZE = 64  # components of a vector: one bit each in a word
LARGEST = 1 << 27  # beyond it, a squared distance could pass 64 bits
SLICE = 1 << 16  # vectors compared at a time


def to_planes(vectors: np.ndarray, digits: int) -> np.ndarray:
    """``(n, digits)`` words for ``(n, 64)`` whole numbers in two's complement."""
    bits = (vectors[:, None, :] >> np.arange(digits)[None, :, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").view(np.uint64)[:, :, 0]


def place_values(digits: int) -> np.ndarray:
    """What each binary digit is worth; the highest one is negative."""
    worth = np.left_shift(np.int64(1), np.arange(digits, dtype=np.int64))
    worth[-1] = -worth[-1]
    return worth


def dot(planes: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The exact inner product of every vector with ``other``: one vector, or one for each."""
    worth = place_values(planes.shape[1])
    total = np.zeros(len(planes), np.int64)
    for i, x in enumerate(worth):
        for j, y in enumerate(worth):
            total += x * y * np.bitwise_count(planes[:, i] & other[..., j]).astype(np.int64)
    return total


def nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the nearest centroid and the squared distance to it; ties go to the smaller number."""
    own = dot(planes, planes)
    away = np.stack([own - 2 * dot(planes, c) + dot(c[None], c)[0] for c in centroids], axis=1)
    best = away.argmin(axis=1)
    return best, away[np.arange(len(best)), best]


def plane_sums(planes: np.ndarray) -> np.ndarray:
    """The sum of each component over all vectors, from the number of bits set at each place."""
    bits = np.unpackbits(planes.view(np.uint8).reshape(len(planes), -1, 8), axis=2, bitorder="little")
    return place_values(planes.shape[1]) @ bits.sum(axis=0, dtype=np.int64)


def _slices(planes: pd.Series, digits: int) -> Iterator[np.ndarray]:
    for start in range(0, len(planes), SLICE):
        yield np.frombuffer(b"".join(planes.iloc[start : start + SLICE]), np.uint64).reshape(-1, digits)


def cluster(vectors: DataFrame, k: int = 8, rounds: int = 10, scale: int = 1024, seed: int = 3) -> DataFrame:
    """Assign every vector of ``vectors(vec_id, embedding)`` to one of ``k`` centroids.

    Components become whole numbers ``floor(scale * x)``.  The first centroids are
    the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, a null vec_id
    last.  Each round assigns all vectors and moves every centroid that has any to
    their componentwise mean, rounded down.

    Left out are vectors that are null, do not have 64 components, or hold null or
    non-finite values or whole numbers beyond ``LARGEST``.  Repeated rows count each time.  With
    fewer vectors than ``k`` there are fewer centroids; an empty table gives an
    empty result.

    Returns ``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256``
    and the centroid itself as ``centroid``; distances are squared.
    """
    v = F.transform(F.col("embedding").cast("array<double>"), lambda x: x * scale)
    fits = F.forall(v, lambda x: F.coalesce(~F.isnan(x) & (x >= -LARGEST) & (x < LARGEST), F.lit(False)))
    usable = vectors.where((F.size("embedding") == SIZE) & fits)
    whole = usable.select("vec_id", F.transform(v, lambda x: F.floor(x)).alias("v"))
    span = whole.agg(F.min(F.array_min("v")), F.max(F.array_max("v"))).first()
    digits = max(int(x if x >= 0 else ~x).bit_length() for x in (span[0] or 0, span[1] or 0)) + 1

    @F.pandas_udf("binary")
    def planes(v: pd.Series) -> pd.Series:
        return pd.Series([p.tobytes() for p in to_planes(np.stack(v.to_numpy()), digits)] if len(v) else [], dtype=object)

    points = staged(whole.select("vec_id", planes("v").alias("planes")), "planes")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    start = points.orderBy(order.asc_nulls_last(), "planes").limit(k).collect()
    centroids = np.array([np.frombuffer(r["planes"], np.uint64) for r in start]).reshape(-1, digits)
    values = np.array([plane_sums(c[None]) for c in centroids], np.int64).reshape(-1, SIZE)

    for _ in range(rounds if len(start) else 0):
        sums = points.select("planes").mapInPandas(_summed(centroids), "cluster int, at int, n long, total long")
        totals = sums.groupBy("cluster", "at").agg(F.sum(F.col("total").cast("decimal(38,0)")), F.sum("n"))
        for c, at, total, n in totals.collect():  # SIZE rows per centroid
            values[c, at] = int(total) // n
        centroids = to_planes(values, digits)

    @F.pandas_udf("cluster int, distance long")
    def assigned(planes: pd.Series) -> pd.DataFrame:
        found = [nearest(part, centroids) for part in _slices(planes, digits)]
        best, away = (np.concatenate([f[i] for f in found] or [np.empty(0, np.int64)]) for i in (0, 1))
        return pd.DataFrame({"cluster": best, "distance": away})

    placed = staged(points.select("vec_id", assigned("planes").alias("found")).select("vec_id", "found.*"), "clusters")
    inertia = {r[0]: r[1] for r in placed.groupBy("cluster").agg(F.sum("distance")).collect()}
    about = [
        (c, inertia[c], sum(inertia.values()), hashlib.sha256(",".join(map(str, values[c])).encode()).hexdigest(), values[c].tolist())
        for c in sorted(inertia)
    ]
    schema = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string, centroid array<long>"
    few = F.broadcast(vectors.sparkSession.createDataFrame(about, schema))  # one row per centroid
    return placed.join(few, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256", "centroid")


def _summed(centroids: np.ndarray):
    """Per task and centroid: how many vectors are nearest to it, and their sum."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = np.zeros(len(centroids), np.int64)
        sums = np.zeros((len(centroids), SIZE), np.int64)
        for b in batches:
            for planes in _slices(b["planes"], centroids.shape[1]):
                best = nearest(planes, centroids)[0]
                for c in np.unique(best):
                    members = planes[best == c]
                    count[c] += len(members)
                    sums[c] += plane_sums(members)
        used = np.flatnonzero(count)
        yield pd.DataFrame({
            "cluster": np.repeat(used, SIZE), "at": np.tile(np.arange(SIZE), len(used)),
            "n": np.repeat(count[used], SIZE), "total": sums[used].ravel(),
        })

    return run


def vector_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cluster of every embedding, among eight."""
    return cluster(read_table(spark, sf_dir, "embeddings")).drop("centroid")
