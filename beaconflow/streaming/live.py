"""The live flow job: topic -> events -> running totals -> ``stats_location_flow``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beaconflow.operators.dimensions import resolve_dimension_keys
from beaconflow.plans.reports import get_or_create_dimensions
from beaconflow.sources.tables import TableStore
from beaconflow.streaming.events import stream_events
from beaconflow.streaming.flow import start_location_flow

FLOW_KEY = ["date_id", "location_id"]


def upsert_flow_rows(store: TableStore, updated: DataFrame) -> None:
    """Give updated place totals their dimension ids and upsert them."""
    d = get_or_create_dimensions(
        store,
        days=updated.select(F.col("day").alias("calendar")).distinct(),
        places=updated.select("country", "province", "city").distinct(),
    )
    rows = resolve_dimension_keys(updated, d.dates, None, d.locations)
    store.create("stats_location_flow")
    store.upsert("stats_location_flow", rows.select(*store.schema("stats_location_flow").fieldNames()), FLOW_KEY)


def start_live_flow(
    lines: DataFrame,
    index: DataFrame,
    totals_store: TableStore,
    star_store: TableStore,
    checkpoint: str,
    trigger: dict | None = None,
):
    """Start the live flow: every batch updates the totals and upserts the touched rows.

    Offsets and state share ``checkpoint``; the totals skip a replayed
    batch, and the upsert writes absolute values, so a restart or a
    replay never counts a message twice or skips one.
    """
    events = stream_events(lines, index)
    return start_location_flow(
        events,
        totals_store,
        checkpoint,
        on_update=lambda updated, _bid: upsert_flow_rows(star_store, updated),
        trigger=trigger,
    )
