"""Every job run over a folder of input tables, ``<folder>/<name>.parquet``.

Each function takes ``(spark, tables_dir)`` and returns the job's result
as a DataFrame.  Jobs that write tables import the stored state they
update (dimensions, fact tables, the event store) into a fresh store
under the session's shared work folder, so the input folder is only
read.  Day parameters default to the latest day the data holds: the
newest log directory for loads, the newest stored event day for reports.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconflow.functions.console import print_rows
from beaconflow.operators import affinity, anomalies, approx, behaviour, concurrency, dimensions, events, pages, parse, products, rebuild, sessions, traffic
from beaconflow.operators.dedup import dedup_events
from beaconflow.operators.geolocate import geolocate_events, rule_index
from beaconflow.operators.last_state import visitor_state_as_of as last_states
from beaconflow.plans import erasure, etl, event_paths, history, identities, nightly, page_rank, reports
from beaconflow.sources import ip_rules, logs
from beaconflow.sources.tables import TableStore
from beaconflow.sources.workdir import new_run_dir
from beaconflow.streaming.events import stream_events


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def new_store(spark: SparkSession, tables_dir: str, imports: list[str]) -> TableStore:
    """A fresh writable store holding copies of the named stored tables."""
    store = TableStore(spark, new_run_dir(spark, "store"))
    for name in imports:
        rows = table(spark, tables_dir, name)
        store.import_table(name, rows, ordered=store.lies_well(name, rows))
    return store


def rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ip_rules.read_ip_rules(table(spark, tables_dir, "ip_rules"))


def latest_log_day(spark: SparkSession, tables_dir: str) -> _dt.date:
    return nightly.latest_day(table(spark, tables_dir, "beacon_lines"), "log_day")


def latest_event_day(spark: SparkSession, tables_dir: str) -> _dt.date:
    return nightly.latest_day(table(spark, tables_dir, "event_store"), "day")


# ---------------------------------------------------------------- ingest
def read_raw_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = table(spark, tables_dir, "beacon_lines")
    return logs.read_raw_logs(lines, latest_log_day(spark, tables_dir))


def read_ip_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules(spark, tables_dir)


def validate_ip_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ip_rules.validate_ip_rules(table(spark, tables_dir, "ip_rules"))


def parse_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse.parse_log_lines(table(spark, tables_dir, "beacon_lines"))


def extract_request_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse.extract_request_params(table(spark, tables_dir, "beacon_lines"))


def split_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines, written to a quarantine table and read back."""
    store = TableStore(spark, new_run_dir(spark, "quarantine"))
    lines = table(spark, tables_dir, "beacon_lines")
    store.import_table("rejected_lines", parse.split_rejects(lines))
    return store.read("rejected_lines")


def etl_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse.etl_counts(parse.classify_lines(table(spark, tables_dir, "beacon_lines")))


def straggler_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse.straggler_counts(parse.classify_lines(table(spark, tables_dir, "beacon_lines")))


def geolocate(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = parse.parse_log_lines(table(spark, tables_dir, "beacon_lines"))
    return geolocate_events(parsed, rules(spark, tables_dir))


def dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup_events(table(spark, tables_dir, "event_store"))


def write_event_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All lines' events written twice into an empty store, read back."""
    store = TableStore(spark, new_run_dir(spark, "event-log"))
    parsed = parse.parse_log_lines(table(spark, tables_dir, "beacon_lines"))
    located = store.stage(geolocate_events(parsed, rules(spark, tables_dir)), "located")
    etl.merge_events(store, located)
    etl.merge_events(store, located)
    return store.read("event_store")


def daily_etl(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = new_store(spark, tables_dir, ["event_store"])
    load = etl.daily_etl(store, table(spark, tables_dir, "beacon_lines"), rules(spark, tables_dir), latest_log_day(spark, tables_dir))
    print_rows(load.counts)
    return etl.touched_rows(store, load.touched_days)


def backfill_etl(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = new_store(spark, tables_dir, ["event_store"])
    load = etl.backfill_etl(store, table(spark, tables_dir, "beacon_lines"), rules(spark, tables_dir))
    print_rows(load.counts)
    return store.read("event_store")


# -------------------------------------------------------------- reports
def store_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "event_store")


def read_event_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.read_event_day(store_events(spark, tables_dir), latest_event_day(spark, tables_dir))


def project_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.project_events(store_events(spark, tables_dir))


def product_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.product_views(store_events(spark, tables_dir))


def city_product_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.city_product_views(events.product_views(store_events(spark, tables_dir)))


def province_product_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.province_product_views(city_product_views(spark, tables_dir))


def area_top3_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.area_top3_product(province_product_views(spark, tables_dir))


def session_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.session_metrics(store_events(spark, tables_dir))


def session_duration_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.session_duration_histogram(session_metrics(spark, tables_dir))


def session_step_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.session_step_histogram(session_metrics(spark, tables_dir))


def session_aggr_stat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.session_aggr_stat(session_metrics(spark, tables_dir))


def user_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.user_stats(store_events(spark, tables_dir))


def device_location_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.device_location_stats(store_events(spark, tables_dir))


def event_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.event_stats(store_events(spark, tables_dir))


def location_flow_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.location_flow_batch(store_events(spark, tables_dir))


def sessionize_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rebuild.sessionize_events(store_events(spark, tables_dir))


def mark_first_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rebuild.mark_first_visits(store_events(spark, tables_dir))


def sessionized_session_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rebuild.sessionized_session_report(store_events(spark, tables_dir))


def sessionized_user_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rebuild.sessionized_user_stats(store_events(spark, tables_dir))


def approx_daily_uv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_daily_uv(store_events(spark, tables_dir))


UV_SPANS = [("2026-03-02", "2026-03-08"), ("2026-03-06", "2026-03-19"), ("2026-03-02", "2026-03-29")]


def uv_over_range(spark: SparkSession, tables_dir: str, spans: list[tuple[str, str]] = UV_SPANS) -> DataFrame:
    """Visitors over spans of days, from stored daily sketches; storing a day again replaces its sketches."""
    store = TableStore(spark, new_run_dir(spark, "uv-sketches"))
    sketches = store.stage(approx.daily_uv_sketches(store_events(spark, tables_dir)), "new-sketches")
    store.register("daily_uv_sketches", sketches.schema, "day")
    store.create("daily_uv_sketches")
    store.replace_partitions("daily_uv_sketches", sketches, [r[0] for r in sketches.select("day").distinct().collect()])
    return approx.uv_over_range(store.read("daily_uv_sketches"), spans)


def retention_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.retention_report(store_events(spark, tables_dir))


def cart_conversion_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.cart_conversion_report(store_events(spark, tables_dir))


def page_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.page_report(store_events(spark, tables_dir))


def search_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.search_report(store_events(spark, tables_dir))


def concurrent_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return concurrency.concurrent_sessions(store_events(spark, tables_dir))


def visitor_state_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last known state of the visitor of each topic event; the topic is parsed once."""
    store = TableStore(spark, new_run_dir(spark, "topic-events"))
    live = store.stage(stream_events(table(spark, tables_dir, "beacon_topic"), rule_index(rules(spark, tables_dir))), "live")
    return last_states(live, store_events(spark, tables_dir))


def traffic_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomalies.traffic_anomalies(store_events(spark, tables_dir))


def product_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return affinity.product_affinity(store_events(spark, tables_dir))


def page_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_rank.page_importance(TableStore(spark, new_run_dir(spark, "page-rank")), store_events(spark, tables_dir))


def frequent_event_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return event_paths.frequent_event_paths(TableStore(spark, new_run_dir(spark, "event-paths")), store_events(spark, tables_dir))


def visitor_history(spark: SparkSession, tables_dir: str, uids: list[str] | None = None) -> DataFrame:
    """The stored events of some visitors, by default of the 20 with the smallest ids."""
    stored = store_events(spark, tables_dir)
    path = new_run_dir(spark, "visitor-history")
    history.add_to_history(stored, path)
    if uids is None:
        uids = [r[0] for r in stored.select("uid").distinct().orderBy("uid").limit(20).collect()]
    return history.visitor_history(spark, path, uids)


def visitor_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return identities.visitor_identities(TableStore(spark, new_run_dir(spark, "identities")), store_events(spark, tables_dir))


def late_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse.late_line_report(table(spark, tables_dir, "beacon_lines"), table(spark, tables_dir, "beacon_topic"))


def approx_session_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_session_duration_quantiles(session_metrics(spark, tables_dir))


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top_products(events.product_views(store_events(spark, tables_dir)))


# ----------------------------------------------------------- star schema
_DIMS = ["dimension_date", "dimension_platform", "dimension_location"]


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = new_store(spark, tables_dir, ["dimension_date"])
    return reports.ensure_dimensions(store, store_events(spark, tables_dir), platforms=False, locations=False).dates


def dim_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = new_store(spark, tables_dir, ["dimension_platform"])
    return reports.ensure_dimensions(store, store_events(spark, tables_dir), dates=False, locations=False).platforms


def dim_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = new_store(spark, tables_dir, ["dimension_location"])
    return reports.ensure_dimensions(store, store_events(spark, tables_dir), dates=False, platforms=False).locations


def resolve_dimension_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = new_store(spark, tables_dir, _DIMS)
    ev = store_events(spark, tables_dir)
    d = reports.ensure_dimensions(store, ev)
    keyed = dimensions.resolve_dimension_keys(traffic.device_location_stats(ev), d.dates, d.platforms, d.locations)
    return keyed.select(*store.schema("stats_device_location").fieldNames())


def _one_report(spark: SparkSession, tables_dir: str, name: str, imports: list[str]) -> DataFrame:
    store = new_store(spark, tables_dir, imports)
    day = latest_event_day(spark, tables_dir)
    out = reports.daily_report(store, store_events(spark, tables_dir), day, name)
    if name == "stats_user":
        return out
    day_id = store.read("dimension_date").where(F.col("calendar") == F.lit(day)).select(F.col("id").alias("date_id"))
    return out.join(day_id, ["date_id"], "left_semi")


def daily_top3_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one_report(spark, tables_dir, "area_top3_product", ["dimension_date", "dimension_location"])


def daily_session_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one_report(spark, tables_dir, "session_aggr_stat", ["dimension_date", "dimension_platform"])


def daily_user_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one_report(spark, tables_dir, "stats_user", ["dimension_date", "dimension_platform", "stats_user"])


def daily_device_location_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one_report(spark, tables_dir, "stats_device_location", _DIMS)


def daily_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    day = latest_event_day(spark, tables_dir)
    out = traffic.event_stats(events.read_event_day(store_events(spark, tables_dir), day))
    print_rows(out.orderBy("platform", "event_name"))
    return out


def daily_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = new_store(spark, tables_dir, _DIMS + ["stats_user"])
    return reports.daily_reports(store, store_events(spark, tables_dir), latest_event_day(spark, tables_dir))


def backfill_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = new_store(spark, tables_dir, _DIMS + ["stats_user"])
    return reports.backfill_reports(store, store_events(spark, tables_dir))


def replace_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the stored user report from its first stored day to the day after its last."""
    store = new_store(spark, tables_dir, ["dimension_date", "dimension_platform", "stats_user"])
    span = store.read("stats_user").agg(F.min("created"), F.max("created")).first()
    first, last = span[0], span[1] + _dt.timedelta(days=1)
    days = [first + _dt.timedelta(days=i) for i in range((last - first).days + 1)]
    return reports.replace_days(store, store_events(spark, tables_dir), "stats_user", days)


def nightly_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = new_store(spark, tables_dir, ["event_store", "stats_user"] + _DIMS)
    return nightly.nightly_batch(store, table(spark, tables_dir, "beacon_lines"), rules(spark, tables_dir), latest_log_day(spark, tables_dir))


def upsert_location_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = new_store(spark, tables_dir, ["dimension_date", "dimension_location", "stats_location_flow"])
    return nightly.upsert_location_flow(store, table(spark, tables_dir, "beacon_topic"), rules(spark, tables_dir))


def reconcile_live_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all logs, then correct the live totals of the days they cover."""
    store = new_store(spark, tables_dir, ["event_store", "dimension_date", "dimension_location", "stats_location_flow"])
    etl.backfill_etl(store, table(spark, tables_dir, "beacon_lines"), rules(spark, tables_dir))
    return nightly.reconcile_live_flow(store)


def erase_visitors(spark: SparkSession, tables_dir: str, uids: list[str] | None = None) -> DataFrame:
    """Erase some visitors, by default the one with the most stored events."""
    store = new_store(spark, tables_dir, ["event_store", "beacon_lines", "stats_user", *_DIMS])
    if uids is None:
        busiest = store_events(spark, tables_dir).groupBy("uid").count().orderBy(F.desc("count"), "uid")
        uids = [r.uid for r in busiest.limit(1).collect()]
    return erasure.erase_visitors(store, uids)
