"""Page, search and lateness reports on small invented rows, and the correction of live totals."""

import datetime as dt

from pyspark.sql import functions as F
from beaconflow.operators.parse import late_line_report
from beaconflow.plans import nightly, on_tables
from tests.fixture_events import fixture_events

HOUR = 3_600_000


def _events(spark, rows):
    """``(offset, uid, sid, event, parameter, value)`` as stored events."""
    events = fixture_events(spark, [(t, uid, sid, name, "pc", "X", "P1", value, key) for t, uid, sid, name, key, value in rows])
    return events.withColumn("params", F.when(F.col("product_id").isNotNull(), F.create_map("product_id", "city")))


def test_late_lines_and_messages(spark):
    noon = dt.datetime(2026, 3, 10, 12, tzinfo=dt.timezone.utc)
    line = f"10.0.0.1|{int(noon.timestamp() * 1000)}|h|/log.gif?en=e_pv&uid=u1"
    days = [dt.date(2026, 3, d) for d in (9, 10, 11, 13)]
    lines = spark.createDataFrame([(d, line) for d in days] + [(days[0], "broken")], "log_day date, value string")
    topic = spark.createDataFrame([(noon + dt.timedelta(seconds=s), line) for s in (-5, 3600, 3600.5, 7200)], "kafka_time timestamp, value string")
    assert [tuple(r) for r in late_line_report(lines, topic).collect()] == [(dt.date(2026, 3, 10), 4, 2, 2.0, 3, 4, 2, 5400.25, 7200.0)]
    assert [tuple(r)[1:] for r in late_line_report(lines, topic.limit(0)).collect()] == [(4, 2, 2.0, 3, 0, 0, None, None)]


def test_live_totals_are_replaced_on_days_with_events_only(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    store = on_tables.new_store(spark, tables, ["event_store", "dimension_date", "dimension_location", "stats_location_flow"])
    before = store.read("stats_location_flow").collect()
    calendar = {r["id"]: r["calendar"] for r in store.read("dimension_date").collect()}
    # The given live totals may lie after the stored events, so one of their days gets invented events.
    day = max(calendar[r["date_id"]] for r in before)
    start = int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp() * 1000)
    store.append("event_store", fixture_events(spark, [(5, "u1", "s1", "e_l", "pc", "Nowhere", "P", "C", None)], start))
    stored = {r[0] for r in store.read("event_store").select("day").distinct().collect()}
    after = nightly.reconcile_live_flow(store).collect()
    untouched = [r for r in before if calendar[r["date_id"]] not in stored]
    assert sorted(untouched) == sorted(r for r in after if calendar[r["date_id"]] not in stored)
    new = [r for r in after if calendar[r["date_id"]] == day]
    assert [(r["nu"], r["uv"], r["pv"], r["sn"], r["bounce_sessions"]) for r in new if r["created"] == day] == [(1, 1, 0, 1, 1)] * len(new)
    assert {r["location_id"] for r in new} == {
        r["id"] for r in store.read("dimension_location").where("country = 'Nowhere'").collect()
    } and len(new) == 3
    assert sorted(nightly.reconcile_live_flow(store).collect()) == sorted(after)
