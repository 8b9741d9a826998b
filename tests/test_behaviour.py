"""Retention, cart conversion and stored visitor sketches, with hand-counted and exact results."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from beaconflow.operators import rebuild, traffic
from beaconflow.plans import on_tables
from beaconflow.streaming import flow
from beaconflow.streaming.flow import combined, flow_keys
from tests.fixture_events import fixture_events

DAY = 86_400_000


def _event(offset, uid, sid, name, product=None):
    return (offset, uid, sid, name, "pc", "X", "P1", "A", product)


def test_range_visitors_stay_close_to_the_exact_count(spark, sf001):
    events = on_tables.store_events(spark, sf001)
    got = {(str(r.from_day), str(r.to_day), r.platform): r.uv_estimate for r in on_tables.uv_over_range(spark, sf001).collect()}
    assert {k[:2] for k in got} == set(on_tables.UV_SPANS)
    for start, end in on_tables.UV_SPANS:
        inside = events.where(F.col("day").between(start, end)).withColumn("platform", F.coalesce("platform", F.lit("unknown")))
        exact = {r[0]: r[1] for r in inside.groupBy("platform").agg(F.countDistinct("uid")).collect()}
        exact["all"] = inside.select("uid").distinct().count()
        assert {k[2] for k in got if k[:2] == (start, end)} == set(exact)
        for platform, n in exact.items():
            assert got[start, end, platform] == pytest.approx(n, rel=0.05 if n >= 100 else 1e-9)


def test_new_users_are_counted_where_they_first_appear(spark):
    rows = [(0, "u1", "s", "e_pv", "pc", "X", "P", "A", None), (0, "u1", "s", "e_pv", "ios", "X", "P", "A", None), (DAY, "u1", "s", "e_pv", "android", "X", "P", "A", None)]
    got = {(r.day.day, r.platform): r.new_users for r in rebuild.sessionized_user_stats(fixture_events(spark, rows)).collect()}
    assert got == {(25, "pc"): 1, (25, "ios"): 1, (25, "all"): 1, (26, "android"): 0, (26, "all"): 0}


@pytest.mark.parametrize("batch_rows", [10, 1_000, 10_000])
def test_a_busy_visitor_reaches_the_live_state_as_few_rows(spark, batch_rows):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, batch_rows)
    busy = fixture_events(spark, [_event(k, "robot", "s", "e_pv") for k in range(3000)]).coalesce(1)
    rows = flow_keys(busy).collect()
    spark.conf.set(name, before)
    assert len(rows) <= 4 and sum(r.events for r in rows if r.kind == "u") == 3000
    assert traffic.location_flow_batch(busy).where("city = 'A'").first().pv == 3000
    assert list(combined(iter([]))) == []


def test_many_keys_are_handed_on_in_parts(monkeypatch):
    monkeypatch.setattr(flow, "HELD_KEYS", 3)
    rows = pd.DataFrame({"kind": "u", "day": None, "country": "X", "id": list("aabcdab"), "province": "P", "city": "C", "events": 1, "_launch": 0, "_view": 1})
    parts = list(combined(rows.iloc[[i]] for i in range(len(rows))))
    assert [len(p) for p in parts] == [3, 3] and sum(p["events"].sum() for p in parts) == 7
