"""The near-duplicate join against all pairs compared one by one."""

import random

import pytest

from beaconflow.llm.jaccard import jaccard_groups

SCHEMA = "doc_id long, text string, node string, component_id long"


def brute_force(rows, width, percent):
    sets = []
    for _, text, *_ in rows:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i : i + width]) for i in range(len(w) - width + 1)} or ({tuple(w)} if w else set()))
    root = list(range(len(rows)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and root[i] != root[j] and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    first = {}
    for i, r in enumerate(rows):
        first[root[i]] = min(first.get(root[i], r[0]), r[0])
    return sorted((r[0], len(s), first[root[i]]) for i, (r, s) in enumerate(zip(rows, sets, strict=True)))


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80)])
def test_equals_brute_force(spark, width, percent):
    rng = random.Random(width)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \t\n", "one", "ONE", "one two three", "Straße é STRASSE x y", "x" * 5_000]
    for _ in range(8):  # groups of near copies, with chains between them
        base = rng.choices(words, k=rng.choice([12, 60, 150]))
        for _ in range(12):
            for _ in range(rng.randrange(3)):
                base[rng.randrange(len(base))] = rng.choice(words)
            texts += [" ".join(base)] * rng.choice([1, 1, 3])
    rows = [(i, t, "clash", -1) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    got = jaccard_groups(spark.createDataFrame(rows, SCHEMA).repartition(5), width, percent)
    assert got.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(map(tuple, got.collect())) == brute_force(rows, width, percent)


def test_empty_table(spark):
    assert jaccard_groups(spark.createDataFrame([], SCHEMA)).collect() == []
