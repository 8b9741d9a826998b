import datetime as dt

from pyspark.sql import functions as F
from beaconflow.plans import reports
from beaconflow.sources.ip_rules import read_ip_rules
from beaconflow.sources.tables import TableStore
from beaconflow.sources.workdir import new_run_dir
from tests.fixture_events import fixture_events

LINE = "10.0.0.1|{t}|h|/log.gif?en={en}&pl=pc&uid={uid}&sid=s1&pid=7"
RULE = "10.0.0.0|10.0.0.255|167772160|167772415|-|X|P1|A"


def _lines(spark, items):
    return spark.createDataFrame(
        [(dt.date.fromisoformat(d), LINE.format(t=t, en=en, uid=uid)) for d, t, en, uid in items],
        "log_day date, value string",
    )


def test_replace_partitions_clears_empty_days(spark):
    store = TableStore(spark, new_run_dir(spark, "test-store"))
    rows = [(1, 1, 5, 1, 1, 1, dt.date(2026, 1, 1)), (2, 1, 6, 1, 1, 1, dt.date(2026, 1, 2))]
    store.import_table("stats_user", spark.createDataFrame(rows, store.schema("stats_user")))
    new = spark.createDataFrame([(1, 2, 9, 9, 9, 9, dt.date(2026, 1, 1))], store.schema("stats_user"))
    store.replace_partitions("stats_user", new, [1, 2])
    assert [(r.date_id, r.platform_id) for r in store.read("stats_user").collect()] == [(1, 2)]


def test_upsert_is_idempotent(spark):
    store = TableStore(spark, new_run_dir(spark, "test-upsert"))
    sch = store.schema("stats_location_flow")
    old = [(1, 1, 1, 1, 1, 1, 1, dt.date(2026, 1, 1)), (1, 2, 2, 2, 2, 2, 2, dt.date(2026, 1, 1))]
    store.import_table("stats_location_flow", spark.createDataFrame(old, sch))
    new = spark.createDataFrame([(1, 2, 0, 0, 0, 0, 0, dt.date(2026, 1, 1)), (3, 1, 5, 5, 5, 5, 5, dt.date(2026, 1, 3))], sch)
    store.upsert("stats_location_flow", new, ["date_id", "location_id"])
    once = sorted(map(tuple, store.read("stats_location_flow").collect()))
    store.upsert("stats_location_flow", new, ["date_id", "location_id"])
    assert sorted(map(tuple, store.read("stats_location_flow").collect())) == once
    assert [r[:3] for r in once] == [(1, 1, 1), (1, 2, 0), (3, 1, 5)]


def test_daily_reports_share_dimension_rows_and_rerun(spark):
    store = TableStore(spark, new_run_dir(spark, "test-reports"))
    ev = fixture_events(spark)
    out1 = {(r.table_name, r.rows) for r in reports.daily_reports(store, ev, "2019-04-25", print_event_stats=False).collect()}
    dims1 = {n: sorted(map(tuple, store.read(n).collect())) for n in ["dimension_date", "dimension_platform", "dimension_location"]}
    facts1 = {n: sorted(map(tuple, store.read(n).collect())) for n in reports.FACT_TABLES}
    out2 = {(r.table_name, r.rows) for r in reports.daily_reports(store, ev, "2019-04-25", print_event_stats=False).collect()}
    assert out1 == out2
    assert ("stats_device_location", 24) in out1 and ("event_stats", 13) in out1
    assert {n: sorted(map(tuple, store.read(n).collect())) for n in dims1} == dims1
    assert {n: sorted(map(tuple, store.read(n).collect())) for n in reports.FACT_TABLES} == facts1
    plat = {r.platform_name: r.id for r in store.read("dimension_platform").collect()}
    assert sorted(plat, key=plat.get) == ["all", "android", "ios", "pc"]


def test_rows_that_lie_by_day_need_no_shuffle(spark):
    store = TableStore(spark, new_run_dir(spark, "test-lies"))
    days = spark.range(0, 400, numPartitions=4).select(F.date_add(F.lit("2026-01-01"), (F.col("id") / 10).cast("int")).alias("day"))
    assert store.lies_well("event_store", days)
    assert store.lies_well("event_store", days.limit(0))
    assert not store.lies_well("event_store", days.coalesce(1))
