"""Product pairs, page ranks and event paths against plain calculations on invented events."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from beaconflow.operators.affinity import product_affinity
from beaconflow.plans.event_paths import frequent_event_paths
from beaconflow.plans.page_rank import page_importance
from beaconflow.sources.tables import TableStore
from beaconflow.sources.workdir import new_run_dir
from tests.fixture_events import fixture_events

HOUR = 3_600_000


def test_pairs_are_counted_exactly_with_robots(spark):
    rng = random.Random(1)
    rows = [(rng.randrange(HOUR), "u", f"s{s}", "e_bp", "pc", "X", "P", "A", str(p)) for s in range(120) for p in rng.choices(range(1, 15), k=rng.randint(1, 5))]
    rows += [(5, "robot", f"r{r}", "e_bp", "pc", "X", "P", "A", f"0{p}") for r in range(3) for p in range(1, 400)]
    baskets = defaultdict(set)
    for r in rows:
        baskets[r[2]].add(int(r[8]))
    single = Counter(p for b in baskets.values() for p in b)
    pairs = Counter(x for b in baskets.values() for x in combinations(sorted(b), 2))
    for one_in, least in ((20, 7), (1000, 2)):
        got = product_affinity(fixture_events(spark, rows + rows[:50]), one_in).collect()
        assert {(r.product_a, r.product_b): (r.sessions, r.sessions_a, r.sessions_b) for r in got} == {
            (a, b): (n, single[a], single[b]) for (a, b), n in pairs.items() if n >= least
        }
        assert all(abs(r.lift - r.sessions * 123 / (r.sessions_a * r.sessions_b)) < 1e-9 for r in got)


def test_page_scores_solve_the_equations(spark):
    rng = random.Random(2)
    rows = [(rng.randrange(9 * HOUR), "u", rng.choice(["a", "b", "c", None]), "e_pv", "pc", "X", "P", rng.choice("ABCDEFG"), None) for _ in range(150)]
    rows.append((10 * HOUR, "u", "d", "e_pv", "pc", "X", "P", "end", None))
    events = fixture_events(spark, rows).withColumn("params", F.create_map(F.lit("url"), "city"))
    got = {r.url: r for r in page_importance(TableStore(spark, new_run_dir(spark, "test-rank")), events.unionByName(events.limit(20))).collect()}
    urls = sorted({r[7] for r in rows})
    moves = np.zeros((len(urls), len(urls)))
    for sid in "abcd":
        seen = [r[7] for r in sorted(((r[0], f"h{i}", r) for i, r in enumerate(rows) if r[2] == sid), key=lambda x: x[:2]) for r in [r[2]]]
        for a, b in zip(seen, seen[1:]):
            moves[urls.index(a), urls.index(b)] += 1
    out = moves.sum(axis=1, keepdims=True)
    share = np.where(out > 0, moves / np.maximum(out, 1), 1 / len(urls))
    want = np.linalg.solve(np.eye(len(urls)) - 0.85 * share.T, np.full(len(urls), 0.15 / len(urls)))
    assert np.allclose([got[u].score for u in urls], want, atol=1e-8) and abs(sum(r.score for r in got.values()) - 1) < 1e-9
    assert [got[u].transitions_in for u in urls] == moves.sum(axis=0).tolist()
    assert page_importance(TableStore(spark, new_run_dir(spark, "test-rank")), fixture_events(spark, [])).collect() == []


def test_paths_equal_a_plain_search(spark):
    rng = random.Random(4)
    rows = [(rng.randrange(9 * HOUR), "u", f"s{rng.randrange(40)}", rng.choices(["e_pv", "e_bp", "e_s"], [6, 3, 1])[0], "pc", "X", "P", "A", None) for _ in range(300)]
    rows += [(k * HOUR // 20, "robot", f"r{r}", "e_pv", "pc", "X", "P", "A", None) for r in range(2) for k in range(200)]
    rows.append((5, "u", None, "e_l", "pc", "X", "P", "A", None))
    names = defaultdict(list)
    for _, _, r in sorted((r[0], f"h{i}", r) for i, r in enumerate(rows) if r[2]):
        names[r[2]].append(r[3])
    parts = {s: {tuple(n[i:j]) for i in range(len(n)) for j in range(i + 2, len(n) + 1)} for s, n in names.items()}
    counts = Counter(p for found in parts.values() for p in found)
    events = fixture_events(spark, rows)
    got = frequent_event_paths(TableStore(spark, new_run_dir(spark, "test-paths")), events.unionByName(events.limit(50)), one_in=12).collect()
    assert {tuple(r.path.split(">")): (r.steps, r.sessions) for r in got} == {p: (len(p), n) for p, n in counts.items() if n * 12 >= len(names)}
    assert all(r.share == r.sessions / len(names) for r in got) and max(r.steps for r in got) > 3
    assert frequent_event_paths(TableStore(spark, new_run_dir(spark, "test-paths")), fixture_events(spark, [])).collect() == []
