"""Daily report jobs: five reports, one set of dimension rows, four fact tables.

For each requested day the reports are computed from the event store
(partition-pruned to those days), the dimension rows they need are got
or created once, natural keys are swapped for ids, and each fact table's
day partitions are replaced in one commit (a day without rows is
cleared).  Event counts are printed rather than stored.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beaconflow.functions.calendar import parse_day_argument
from beaconflow.functions.console import print_rows
from beaconflow.operators import dimensions as dims
from beaconflow.operators.events import product_views
from beaconflow.operators.products import area_top3_product, city_product_views, province_product_views
from beaconflow.operators.rollups import ALL
from beaconflow.operators.sessions import session_aggr_stat, session_metrics
from beaconflow.operators.traffic import device_location_stats, event_stats, user_stats
from beaconflow.sources.tables import TableStore

FACT_TABLES = ["session_aggr_stat", "stats_user", "stats_device_location", "area_top3_product"]
PRINTED_REPORT = "event_stats"
ALL_REPORTS = FACT_TABLES + [PRINTED_REPORT]
# What the reports read of an event.
REPORT_COLUMNS = [
    "day", "access_time", "uid", "sid", "event_name", "platform", "country", "province", "city", "product_id",
]


@dataclass
class Dimensions:
    dates: DataFrame
    platforms: DataFrame
    locations: DataFrame


def _get_or_create(store: TableStore, name: str, rows_for) -> DataFrame:
    store.create(name)
    existing = store.read(name)
    new = store.stage(rows_for(existing), f"{name}-new")
    if new.limit(1).count():
        store.append(name, new)
    return store.read(name)


def get_or_create_dimensions(
    store: TableStore,
    days: DataFrame | None = None,
    platform_names: DataFrame | None = None,
    places: DataFrame | None = None,
) -> Dimensions:
    """Get or create dimension rows for explicit keys.

    ``days`` has ``calendar``, ``platform_names`` has ``platform_name``,
    ``places`` has ``country, province, city`` (roll-up members included
    as wanted).  Omitted dimensions are returned as ``None``.
    """
    d = p = loc = None
    if days is not None:
        d = _get_or_create(store, "dimension_date", lambda ex: dims.new_date_rows(ex, days))
    if platform_names is not None:
        p = _get_or_create(store, "dimension_platform", lambda ex: dims.new_platform_rows(ex, platform_names))
    if places is not None:
        loc = _get_or_create(store, "dimension_location", lambda ex: dims.new_location_rows(ex, places))
    return Dimensions(d, p, loc)


def ensure_dimensions(
    store: TableStore,
    events: DataFrame,
    *,
    dates: bool = True,
    platforms: bool = True,
    locations: bool = True,
) -> Dimensions:
    """Get or create every dimension row the events' reports need, once."""
    return get_or_create_dimensions(
        store,
        days=dims.event_days(events) if dates else None,
        platform_names=dims.platform_candidates(events) if platforms else None,
        places=dims.location_candidates(events) if locations else None,
    )


def report_frames(events: DataFrame) -> dict[str, DataFrame]:
    """The five daily reports with natural keys (day, platform, place)."""
    top = area_top3_product(province_product_views(city_product_views(product_views(events))))
    return {
        "session_aggr_stat": session_aggr_stat(session_metrics(events)),
        "stats_user": user_stats(events),
        "stats_device_location": device_location_stats(events),
        "area_top3_product": top,
        PRINTED_REPORT: event_stats(events),
    }


def to_fact_rows(name: str, report: DataFrame, d: Dimensions, store: TableStore) -> DataFrame:
    """A report's rows in its fact table's schema, natural keys swapped for ids."""
    cols = store.schema(name).fieldNames()
    if name == "area_top3_product":
        keyed = report.withColumn("city", F.lit(ALL)).withColumnRenamed("views", "browser_product_count")
        return dims.resolve_dimension_keys(keyed, d.dates, None, d.locations).select(*cols)
    if name == "stats_device_location":
        return dims.resolve_dimension_keys(report, d.dates, d.platforms, d.locations).select(*cols)
    return dims.resolve_dimension_keys(report, d.dates, d.platforms, None).select(*cols)


def _date_ids(d: Dimensions, days: list[_dt.date]) -> dict[_dt.date, int]:
    rows = d.dates.where(F.col("calendar").isin(days)).select("calendar", "id").collect()
    return {r[0]: int(r[1]) for r in rows}


def run_reports(
    store: TableStore,
    events: DataFrame,
    days: list[_dt.date],
    *,
    tables: list[str] | None = None,
    print_event_stats: bool = False,
) -> DataFrame:
    """Replace ``days`` in the fact tables from the events of those days.

    The events of those days are read once, by their ``day`` column, and
    staged with the columns that reports use.  Returns ``table_name, day,
    rows`` for every report and day, with 0 rows where a report is empty.
    """
    wanted = tables or ALL_REPORTS
    ev = store.stage(events.where(F.col("day").isin(days)).select(*REPORT_COLUMNS), "report-events")
    need_loc = any(t in wanted for t in ("stats_device_location", "area_top3_product"))
    need_plat = any(t in wanted for t in ("session_aggr_stat", "stats_user", "stats_device_location"))
    d = ensure_dimensions(store, ev, platforms=need_plat, locations=need_loc)
    ids = _date_ids(d, days)
    frames = report_frames(ev)
    counts = []
    for name in wanted:
        if name == PRINTED_REPORT:
            staged = store.stage(frames[name], name)
            if print_event_stats:
                print_rows(staged.orderBy("day", "platform", "event_name"))
            counts.append(staged.groupBy("day").agg(F.count(F.lit(1)).alias("rows")).withColumn("table_name", F.lit(name)))
            continue
        store.create(name)
        facts = store.stage(to_fact_rows(name, frames[name], d, store), name)
        store.replace_partitions(name, facts, ids.values())
        per_day = facts.groupBy("date_id").agg(F.count(F.lit(1)).alias("rows"))
        per_day = per_day.join(d.dates.select(F.col("id").alias("date_id"), F.col("calendar").alias("day")), ["date_id"])
        counts.append(per_day.select("day", "rows").withColumn("table_name", F.lit(name)))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    every = store.spark.createDataFrame([(t, d) for t in wanted for d in days], "table_name string, day date")
    return every.join(out, ["table_name", "day"], "left").select("table_name", "day", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def daily_reports(store: TableStore, events: DataFrame, day: str | _dt.date, *, print_event_stats: bool = True) -> DataFrame:
    """All five reports for one day from the event store."""
    d = parse_day_argument(day)
    return run_reports(store, events, [d], print_event_stats=print_event_stats)


def daily_report(store: TableStore, events: DataFrame, day: str | _dt.date, table: str) -> DataFrame:
    """One report for one day; returns the fact table's rows for that day."""
    d = parse_day_argument(day)
    run_reports(store, events, [d], tables=[table], print_event_stats=table == PRINTED_REPORT)
    return store.read(table)


def backfill_reports(store: TableStore, events: DataFrame) -> DataFrame:
    """Reports for every day present in the events, in one pass per report."""
    days = sorted(r[0] for r in events.select("day").distinct().collect())
    return run_reports(store, events, days, print_event_stats=True)


def replace_days(store: TableStore, events: DataFrame, table: str, days: list[_dt.date]) -> DataFrame:
    """Replace the requested days of one fact table; days without events are cleared."""
    days = [parse_day_argument(x) for x in days]
    ev = store.stage(events.where(F.col("day").isin(days)).select(*REPORT_COLUMNS), "report-events")
    need_loc = table in ("stats_device_location", "area_top3_product")
    d = ensure_dimensions(store, ev, platforms=table != "area_top3_product", locations=need_loc)
    store.create(table)
    facts = store.stage(to_fact_rows(table, report_frames(ev)[table], d, store), table)
    store.replace_partitions(table, facts, _date_ids(d, days).values())
    return store.read(table)
