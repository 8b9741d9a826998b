"""The nightly run and the batch upsert of location totals."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beaconflow.operators.dimensions import resolve_dimension_keys
from beaconflow.operators.geolocate import geolocate_events, rule_index
from beaconflow.operators.parse import parse_log_lines
from beaconflow.operators.traffic import location_flow_batch
from beaconflow.plans.etl import daily_etl
from beaconflow.plans.reports import ensure_dimensions, run_reports
from beaconflow.sources.tables import TableStore

FLOW_KEY = ["date_id", "location_id"]


def nightly_batch(store: TableStore, lines: DataFrame, rules: DataFrame, day: str | _dt.date) -> DataFrame:
    """Load directory ``day``, then rebuild every report for each day it touched."""
    load = daily_etl(store, lines, rules, day)
    return run_reports(store, store.read("event_store"), load.touched_days, print_event_stats=True)


def flow_rows(store: TableStore, events: DataFrame) -> DataFrame:
    """Location totals of the events with date and location ids (dimensions got or created)."""
    d = ensure_dimensions(store, events, platforms=False)
    totals = location_flow_batch(events)
    keyed = resolve_dimension_keys(totals, d.dates, None, d.locations)
    return keyed.select(*store.schema("stats_location_flow").fieldNames())


def upsert_location_flow(store: TableStore, topic: DataFrame, rules: DataFrame) -> DataFrame:
    """Recompute totals from every topic message and upsert them by (date, location)."""
    events = geolocate_events(parse_log_lines(topic.select("value")), index=rule_index(rules))
    store.create("stats_location_flow")
    store.upsert("stats_location_flow", flow_rows(store, events), FLOW_KEY)
    return store.read("stats_location_flow")


def reconcile_live_flow(store: TableStore) -> DataFrame:
    """Replace the live totals of every day that the event store holds by exact ones.

    The live flow counts redelivered messages twice and misses undelivered ones;
    the logs settle both.  Days without live totals or without events stay as
    they are, and a rerun gives the same table.
    """
    live = store.read("stats_location_flow").select(F.col("date_id").alias("id")).distinct()
    live = store.read("dimension_date").join(live, "id", "left_semi")
    events = store.read("event_store")
    known = live.select("id", F.col("calendar").alias("day")).join(events.select("day").distinct(), "day").collect()
    if known:
        exact = store.stage(flow_rows(store, events.where(F.col("day").isin([r["day"] for r in known]))), "exact-flow")
        store.replace_partitions("stats_location_flow", exact, [r["id"] for r in known])
    return store.read("stats_location_flow")


def latest_day(df: DataFrame, col: str) -> _dt.date:
    """The greatest value of a date column (one scalar)."""
    v = df.agg(F.max(col)).first()[0]
    if v is None:
        raise ValueError(f"no rows to take a {col} from")
    return v
