"""Failures, odd input and long output."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from beaconflow.operators.events import product_number
from beaconflow.operators.parse import classify_lines
from beaconflow.plans.reports import run_reports
from beaconflow.sources import ip_rules
from beaconflow.sources.tables import TableStore
from beaconflow.sources.workdir import new_run_dir
from beaconflow.streaming.flow import apply_changes, read_totals, start_location_flow

DAY = dt.date(2026, 3, 29)
NOON = 1_774_785_600_000  # 2026-03-29 12:00 UTC


def changes(spark, n):
    row = (DAY, "c", "p", "x", n, n, n, n, 0)
    return spark.createDataFrame([row], "day date, country string, province string, city string, nu long, uv long, pv long, sn long, bounce_sessions long")


def test_replayed_batch_is_published_again_but_not_added(spark):
    store = TableStore(spark, new_run_dir(spark, "t"))
    apply_changes(store, changes(spark, 3), 0)
    first = apply_changes(store, changes(spark, 3), 1).collect()
    again = apply_changes(store, changes(spark, 3), 1).collect()  # the publication of batch 1 failed
    assert first == again and first[0]["uv"] == 6
    assert read_totals(store).collect()[0]["uv"] == 6


def test_new_checkpoint_over_old_totals_is_refused(spark, tmp_path):
    store = TableStore(spark, new_run_dir(spark, "t"))
    apply_changes(store, changes(spark, 1), 0)
    stream = spark.readStream.schema("uid string, sid string, day date, country string, province string, city string, event_name string").parquet(str(tmp_path))
    with pytest.raises(ValueError, match="new checkpoint"):
        start_location_flow(stream, store, str(tmp_path / "checkpoint"))


def test_times_beyond_the_calendar_are_rejected(spark):
    times = {"253402300799999": None, "253402300800000": "bad_time", "1774785600000000": "bad_time", "9" * 19: "bad_time", "9" * 30: "bad_time", "12\n": "bad_time"}
    lines = spark.createDataFrame([(f"1.2.3.4|{t}|h|/log.gif?en=e_pv&uid=u&t={i}",) for i, t in enumerate(times)], "value string")
    got = {r["_time"]: r["reason"] for r in classify_lines(lines).select("_time", "reason").collect()}
    assert got == times


def test_product_id_with_a_line_end_is_no_number(spark):
    rows = spark.createDataFrame([("12",), ("0012",), ("12\n",)], "p string").select(product_number(F.col("p")).alias("n")).collect()
    assert [r["n"] for r in rows] == [12, 12, None]


def test_different_lines_with_one_range_overlap(spark):
    a, b = ("a|b|1|9|-|c|p|x|isp1|0", "a|b|1|9|-|c|p|x|isp2|0")

    def lines(*v):
        return spark.createDataFrame([(x,) for x in v], "value string")

    assert ip_rules.read_ip_rules(lines(a, a)).count() == 1
    with pytest.raises(ip_rules.OverlappingRulesError):
        ip_rules.read_ip_rules(lines(a, b))
    assert ip_rules.validate_ip_rules(lines(a, a, b)).count() == 3


def event(i, uid, name="e_pv"):
    return {"uid": uid, "sid": "s", "access_time": NOON + i, "event_name": name, "country": "c", "province": "p", "city": "x", "platform": "pc", "day": DAY, "line_hash": str(i), "ip": "1.2.3.4"}


def test_empty_report_has_a_row_and_only_the_day_is_read(spark):
    store = TableStore(spark, new_run_dir(spark, "t"))
    store.create("event_store")
    rows = spark.createDataFrame([event(i, "u") for i in range(5)], store.schema("event_store"))
    store.append("event_store", rows)
    counts = {r["table_name"]: r["rows"] for r in run_reports(store, store.read("event_store"), [DAY]).collect()}
    assert len(counts) == 5 and counts["area_top3_product"] == 0 and counts["stats_user"] > 0
    plan = store.read("event_store").where(F.col("day").isin([DAY]))._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(day" in plan or "PartitionFilters: [day" in plan


def test_busy_visitor_is_spread_over_writers(spark):
    store = TableStore(spark, new_run_dir(spark, "t"))
    rows = spark.range(40_000).select(
        F.when(F.col("id") % 10 > 0, "busy").otherwise(F.col("id").cast("string")).alias("uid"),
        (F.lit(NOON) + F.col("id")).alias("access_time"), F.lit(DAY).alias("day"),
    )
    names = store.schema("event_store")
    full = rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in names])
    store.create("event_store")
    store.append("event_store", full)
    files = store.read("event_store").groupBy(F.input_file_name()).count().collect()
    assert len(files) >= 6 and max(r["count"] for r in files) < 10_000
