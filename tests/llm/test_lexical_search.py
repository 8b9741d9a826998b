"""Ranked search against scores computed for every document (all texts are made up)."""

import math
import random
import re
from collections import Counter

import numpy as np

from beaconflow.llm import lexical_search
from beaconflow.llm.lexical_search import ImpactList, best_positions, search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _terms(text):
    return TERM.findall((text or "").translate(LOWER))


def _expected(docs, items, k=10):
    docs = [(i, Counter(_terms(t))) for i, t, _ in docs if i is not None]
    sizes = [sum(c.values()) for _, c in docs]
    n, total = sum(s > 0 for s in sizes), sum(sizes)
    df = Counter(t for _, c in docs for t in c)
    out = []
    for item, text in sorted({(i, t) for i, t, _ in items if i is not None}, key=str):
        scores = []
        for (doc_id, c), size in zip(docs, sizes, strict=True):
            slow = 25 + 75 * size * n // max(total, 1)
            found = [t for t in _terms(text) if t in c]
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * slow)) for t in found)
            scores.append((-score, doc_id))
        out += [(item, r + 1, d, -s) for r, (s, d) in enumerate(sorted(x for x in scores if x[0] < 0)[:k])]
    return sorted(out)


def test_search_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "SHARD_POSTINGS", 300)
    rng = random.Random(4)
    words = ["the", "The", "of", "naïve", "ÀB", "x_y", "e-mail", "\U0001f600", "42"] + [f"w{i}" for i in range(60)]
    weights = [40, 20, 30] + [3] * (len(words) - 3)
    docs = [(i, " ".join(rng.choices(words, weights, k=rng.randint(0, 60))), 1) for i in range(250)]
    docs += [(1000 + i, "w1 w2 the", 1) for i in range(30)] + [(1, docs[1][1], 1), (None, "w1 w1", 1), (2000, None, 1), (2001, "", 1), (2002, "w3 " * 5000, 1)]
    items = [(i, " ".join(rng.choices(words, k=12)), 1) for i in range(8)]
    items += [(20, "w1 w2 the w1", 1), (20, "w1 w2 the w1", 1), (21, None, 1), (22, "!?", 1), (23, "unseen", 1), (None, "w1", 1)]
    got = search(spark.createDataFrame(docs, "doc_id long, text string, score int").repartition(3), spark.createDataFrame(items, "item_id long, text string, term int"))
    assert sorted(map(tuple, got.collect())) == _expected(docs, items)


def test_the_search_stops_before_the_end_of_the_lists():
    rng = np.random.default_rng(3)
    impact = np.sort(rng.integers(1, 10**6, 50_000)).astype(np.int64)
    impact[-20:] += 10**7
    score = best_positions([ImpactList(np.arange(50_000), impact), ImpactList(np.arange(50_000), impact)], [2, 3], 50_000, 10)
    assert (np.sort(score)[-10:] == 5 * impact[-10:]).all() and (score > 0).sum() < 1000


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search(docs, items).collect() == []
    assert search(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).collect() == []
