"""A small hand-made event table with known report results (all invented)."""

from beaconflow.sources.schemas import EVENT

BASE_MS = 1556150400000  # 2019-04-25 00:00:00 UTC

# (offset ms, uid, sid, event, platform, country, province, city, product)
ROWS = [
    (0, "u1", "s1", "e_l", "pc", "X", "P1", "A", None),
    (1000, "u1", "s1", "e_pv", "pc", "X", "P1", "A", None),
    (3999, "u1", "s1", "e_bp", "pc", "X", "P1", "A", "10"),
    (10000, "u2", "s2", "e_bp", "ios", "X", "P1", "B", "10"),
    (41000, "u2", "s2", "e_bp", "pc", "X", "P1", "A", "20"),
    (50000, "u3", "s3", "e_l", "ios", "X", "P2", "C", None),
    (60000, "u3", "s3", "e_l", "ios", "X", "P2", "C", None),
    (70000, "u1", "s4", "e_bp", "pc", "X", "P1", "B", "30"),
    (80000, "u4", "s5", "e_bp", "android", "X", "P1", "B", "9"),
    (90000, "u5", "s6", "e_bp", "pc", "unknown", "unknown", "unknown", None),
]


def fixture_events(spark, rows=ROWS, base=BASE_MS):
    import datetime as dt

    data = []
    for i, (off, uid, sid, en, pl, co, pr, ci, pid) in enumerate(rows):
        t = base + off
        day = dt.datetime.fromtimestamp(t / 1000, dt.timezone.utc).date()
        data.append((uid, sid, t, en, co, pr, ci, pl, "b", pid, "o", "10.0.0.1", day, {"en": en}, f"h{i}"))
    return spark.createDataFrame(data, EVENT)
