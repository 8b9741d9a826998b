"""Clustering by bit planes against plain arithmetic on the same whole numbers."""

import hashlib
import math

import numpy as np

from beaconflow.llm.centroids import cluster, dot, plane_sums, to_planes

SCHEMA = "vec_id long, embedding array<float>, cluster int"


def test_planes_give_exact_products_and_sums():
    rng = np.random.default_rng(1)
    v = rng.integers(-500, 500, (50, 64))
    planes = to_planes(v, 10)
    assert (dot(planes, planes[7]) == v @ v[7]).all() and (dot(planes, planes) == (v * v).sum(axis=1)).all()
    assert (plane_sums(planes) == v.sum(axis=0)).all()
    edge = np.full((1, 64), -(1 << 27))
    assert dot(to_planes(edge, 28), to_planes(edge, 28))[0] == 64 << 54


def _expected(rows, rounds=10):
    rows = sorted(rows, key=lambda r: (r[0] is None, hashlib.sha256(f"3:{r[0]}".encode()).hexdigest()))
    v = [[math.floor(1024 * float(np.float32(x))) for x in r[1]] for r in rows]
    centres = [list(x) for x in v[:8]]

    def assign():
        away = [[sum((a - b) ** 2 for a, b in zip(x, c, strict=True)) for c in centres] for x in v]
        return [(min(a), a.index(min(a))) for a in away]

    for _ in range(rounds):
        found = assign()
        for c in range(len(centres)):
            mine = [x for x, (_, at) in zip(v, found, strict=True) if at == c]
            if mine:
                centres[c] = [sum(col) // len(mine) for col in zip(*mine, strict=True)]
    found = assign()
    total = sum(d for d, _ in found)
    sha = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return sorted(((r[0], c, d, sum(x for x, at in found if at == c), total, sha[c]) for r, (d, c) in zip(rows, found, strict=True)), key=str)


def test_clusters_equal_plain_arithmetic(spark):
    rng = np.random.default_rng(2)
    good = [(i, (rng.normal(i % 5, 0.2, 64)).tolist(), 9) for i in range(90)]
    good += [(500 + i, [0.25] * 64, None) for i in range(40)] + [(7777, [0.0] * 64, 1), (3, good[3][1], 9)]
    odd = [(900, None, 1), (901, [1.0] * 63, 1), (902, [1.0] * 63 + [None], 1), (903, [float("nan")] * 64, 1), (904, [float("inf")] * 64, 1), (905, [1e30] * 64, 1), (906, [], 1)]
    got = cluster(spark.createDataFrame(good + odd, SCHEMA)).drop("centroid").collect()
    assert sorted(map(tuple, got), key=str) == _expected(good)


def test_few_vectors_and_none(spark):
    few = [(1, [0.5] * 64, 0), (None, [-0.5] * 64, 0)]
    got = cluster(spark.createDataFrame(few, SCHEMA)).collect()
    assert {(r.vec_id, r.distance, r.inertia) for r in got} == {(1, 0, 0), (None, 0, 0)} and len({r.cluster for r in got}) == 2
    assert cluster(spark.createDataFrame([], SCHEMA)).collect() == []
