import datetime as dt
from beaconflow.operators.geolocate import rule_index
from beaconflow.operators.parse import parse_log_lines
from beaconflow.operators.traffic import location_flow_batch
from beaconflow.sources.ip_rules import read_ip_rules
from beaconflow.sources.tables import TableStore
from beaconflow.sources.workdir import new_run_dir
from beaconflow.streaming import flow, sessions

RULES = ["10.0.0.0|10.0.0.255|167772160|167772415|-|X|P1|A", "10.0.1.0|10.2.0.0|167772416|167903232|-|X|P1|B"]
T0 = 1556150400000
ONCE = {"availableNow": True}


def line(ip, off, en, uid, sid):
    return f"{ip}|{T0 + off}|h|/log.gif?en={en}&pl=pc&uid={uid}" + (f"&sid={sid}" if sid else "")


# Four micro-batches of made-up beacon lines; the last one holds a late
# event of the previous day and a message delivered twice.
BATCHES = [
    [line("10.0.0.1", 0, "e_l", "u1", "s1"), line("10.0.0.1", 1000, "e_pv", "u1", "s1")],
    [line("10.0.0.2", 3999, "e_bp", "u1", "s1"), line("10.0.1.1", 10000, "e_bp", "u2", "s2"), "garbage"],
    [line("10.0.0.3", 41000, "e_bp", "u2", "s2"), line("10.0.1.9", 80000, "e_bp", "u4", None)],
    [line("10.0.0.1", -3_600_000, "e_pv", "u9", "s9"), line("10.0.0.1", -3_600_000, "e_pv", "u9", "s9")],
]


def _land(spark, path, batches, start_seq=0):
    seq = start_seq
    for i, b in enumerate(batches):
        rows = []
        for v in b:
            rows.append((seq, dt.datetime(2019, 4, 25), v))
            seq += 1
        spark.createDataFrame(rows, "seq long, kafka_time timestamp, value string").coalesce(1).write.parquet(f"{path}/b={i + start_seq:04d}")
    return seq


def _index(spark):
    return rule_index(read_ip_rules(spark.createDataFrame([(r,) for r in RULES], "value string")))


def _batch_totals(spark):
    all_lines = [v for b in BATCHES for v in b]
    ev = parse_log_lines(spark.createDataFrame([(v,) for v in all_lines], "value string"))
    from beaconflow.operators.geolocate import geolocate_events

    return location_flow_batch(geolocate_events(ev, index=_index(spark)))


def _land_rest(spark, landing):
    rows = []
    seq = 100
    for b in BATCHES[2:]:
        for v in b:
            rows.append((seq, v))
            seq += 1
    for i, b in enumerate(BATCHES[2:]):
        part = [(100 + 10 * i + j, dt.datetime(2019, 4, 25), v) for j, v in enumerate(b)]
        spark.createDataFrame(part, "seq long, kafka_time timestamp, value string").coalesce(1).write.parquet(f"{landing}/late-{i}")


def test_replayed_batch_is_not_counted_twice(spark):
    store = TableStore(spark, new_run_dir(spark, "test-replay"))
    changes = spark.createDataFrame(
        [(dt.date(2019, 4, 25), "X", "P1", "A", 1, 1, 1, 1, 1)],
        "day date, country string, province string, city string, nu long, uv long, pv long, sn long, bounce_sessions long",
    )
    flow.apply_changes(store, changes, 0)
    again = flow.apply_changes(store, changes, 0).first()
    assert (again.nu, again.uv, again.bounce_sessions) == (1, 1, 1)
    flow.apply_changes(store, changes, 1)
    r = flow.read_totals(store).first()
    assert (r.nu, r.uv, r.bounce_sessions) == (2, 2, 2)


def test_merge_sessions_bridges_on_late_event():
    import numpy as np

    s = sessions.merge_sessions([(0, 0, 1, 0), (200_000, 200_000, 1, 1)], np.array([100_000]), np.array([1]), 120_000)
    assert s == [(0, 200_000, 3, 2)]
    s = sessions.merge_sessions([(0, 0, 1, 0)], np.array([120_000, 240_001]), np.array([0, 0]), 120_000)
    assert s == [(0, 120_000, 2, 0), (240_001, 240_001, 1, 0)]
