import random

import pandas as pd

from beaconflow.operators.rebuild import assign_gap_sessions, mark_first_visits, sessionize_events
from tests.fixture_events import fixture_events


def brute_force(rows, timeout):
    out = {}
    by_uid = {}
    for off, uid, *_ in rows:
        by_uid.setdefault(uid, []).append(off)
    for uid, times in by_uid.items():
        times.sort()
        n, start, prev = 0, None, None
        for t in times:
            if prev is None or t - prev > timeout:
                n += 1
                start = t
            out.setdefault((uid, t), set()).add((start, n))
            prev = t
    return out


def _random_rows(seed, n=400):
    rnd = random.Random(seed)
    rows = []
    t = {f"u{i}": 0 for i in range(6)}
    for _ in range(n):
        uid = rnd.choice(list(t)) if rnd.random() > 0.4 else "u0"  # u0 is the hot visitor
        t[uid] += rnd.choice([0, 1, 500, 120_000, 120_001, 250_000, 3_700_000])
        rows.append((t[uid], uid, "s", "e_pv", "pc", "X", "P", "C", None))
    return rows


def test_matches_brute_force_across_chunks(spark):
    rows = _random_rows(7)
    base = 1556150400000
    expected = brute_force([(base + r[0],) + r[1:] for r in rows], 120_000)
    for chunk in [60_000, 3_600_000, 10**12]:
        got = sessionize_events(fixture_events(spark, rows), timeout_ms=120_000, chunk_ms=chunk).collect()
        assert len(got) == len(rows)
        for r in got:
            assert (r.session_start, r.session_no) in expected[(r.uid, r.access_time)], chunk


def test_gap_equal_to_timeout_stays(spark):
    rows = [(0, "u", "s", "e_pv", "pc", "X", "P", "C", None), (120_000, "u", "s", "e_pv", "pc", "X", "P", "C", None), (240_001, "u", "s", "e_pv", "pc", "X", "P", "C", None)]
    got = sorted((r.access_time, r.session_no) for r in sessionize_events(fixture_events(spark, rows)).collect())
    assert [n for _, n in got] == [1, 1, 2]


def test_first_visits(spark):
    rows = mark_first_visits(fixture_events(spark)).collect()
    got = {r.uid: (r.events, r.had_launch) for r in rows}
    assert got == {"u1": (4, True), "u2": (2, False), "u3": (2, True), "u4": (1, False), "u5": (1, False)}


def test_sessions_keep_input_columns(spark):
    out = assign_gap_sessions(fixture_events(spark))
    assert {"platform", "session_start", "session_no"} <= set(out.columns)
    assert out.count() == 10
    assert isinstance(out.toPandas(), pd.DataFrame)
