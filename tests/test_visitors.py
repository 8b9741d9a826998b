"""Last known states, open sessions and visitor histories on small invented rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from beaconflow.operators.anomalies import traffic_anomalies
from beaconflow.operators.concurrency import concurrent_sessions
from beaconflow.operators.last_state import visitor_state_as_of
from beaconflow.plans import history
from beaconflow.sources.workdir import new_run_dir
from tests.fixture_events import BASE_MS, fixture_events

HOUR = 3_600_000


def test_last_state_equals_a_search_of_the_whole_history(spark):
    rng = random.Random(8)

    def some(n, hours):
        return [
            (rng.choice([rng.randrange(hours * HOUR), rng.randrange(9) * HOUR]), rng.choice(["robot", "robot", "u1", "u2"]), "s", "e_pv",
             rng.choice(["pc", "ios", None]), "X", rng.choice("PQ"), rng.choice("AB"), None)
            for _ in range(n)
        ]

    stored = fixture_events(spark, some(300, 60)).withColumn("line_hash", F.concat(F.lit("h"), F.crc32("line_hash") % 3))
    stored = stored.unionByName(stored.limit(40))
    live = fixture_events(spark, some(80, 70) + [(5, "new", "s", "e_pv", "pc", "X", "P", "A", None)]).withColumn("seq", F.col("line_hash").substr(2, 9).cast("long"))
    known = [(r.uid, r.access_time, r.line_hash, (r.country, r.province, r.city, r.platform or "unknown")) for r in stored.collect() + live.collect()]
    expected = {}
    for e in live.collect():
        before = [k for k in known if k[0] == e.uid and k[1] < e.access_time]
        at = max((k[1] for k in before), default=None)
        top = max((k[2] for k in before if k[1] == at), default=None)
        expected[e.seq] = (at, *min((k[3] for k in before if k[1] == at and k[2] == top), default=(None,) * 4))
    got = visitor_state_as_of(live, stored).collect()
    assert {r.seq: tuple(r)[3:] for r in got} == expected and len(got) == len(expected)


def test_sessions_that_only_touch_a_minute_do_not_add_up(spark):
    rows = [(0, "a"), (59_999, "a"), (60_000, "b"), (60_000, "c"), (125_000, "b"), (90_000, "d"), (24 * HOUR - 1, "e"), (24 * HOUR, "e"), (5, None)]
    events = fixture_events(spark, [(t, "u", sid, "e_pv", "pc", "X", "P", "A", None) for t, sid in rows + rows])
    got = {(r.minute.replace(tzinfo=dt.timezone.utc).timestamp() * 1000 - BASE_MS) / 60_000: (r.open_sessions, r.day_peak) for r in concurrent_sessions(events).collect()}
    assert len(got) == 2880 and {k: v for k, v in got.items() if v[0]} == {0: (1, 2), 1: (2, 2), 2: (1, 2), 1439: (1, 2), 1440: (1, 1)}


def test_a_request_reads_little_of_the_history(spark):
    path = new_run_dir(spark, "test-history")
    events = fixture_events(spark, [(i, f"u{i % 400:03}", "s", "e_pv", "pc", "X", "P", "A", None) for i in range(8_000)])
    busy = fixture_events(spark, [(i, "robot", "s", "e_pv", "pc", "X", "P", "A", None) for i in range(4_000)])
    history.add_to_history(events.unionByName(busy), path, files=20)
    history.add_to_history(events.where("uid = 'u007'").limit(3), path, files=1)
    found = history.visitor_history(spark, path, ["u007", "u390", "U007", "u007", "nobody"])
    rows = found.collect()
    assert len(rows) == 43 and {r.uid for r in rows} == {"u007", "u390"} and rows[0].params == {"en": "e_pv"}
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 12_003 / 5
    assert history.visitor_history(spark, path, []).count() == 0


def test_planted_peak_and_outage_are_found(spark):
    days = range(28)
    rows = [(d * 24 * HOUR + 10 * HOUR + i, "u", "s", "e_pv", "pc", "X", "P", "A", None) for d in days for i in range(40 if d == 9 else 0 if d == 17 else 20)]
    rows.append((27 * 24 * HOUR, "u", "s", "e_pv", "pc", "X", "Q", "A", None))
    got = traffic_anomalies(fixture_events(spark, rows)).where("status <> 'usual'").collect()
    assert {((r.hour - dt.datetime(2019, 4, 25)).days, r.hour.hour, r.status, r.events) for r in got} == {(9, 10, "peak", 40), (17, 10, "outage", 0)}
    assert traffic_anomalies(fixture_events(spark, [])).collect() == []
