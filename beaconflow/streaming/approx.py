"""Live approximate distinct visitors per day and place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beaconflow.operators.approx import HLL_LG_K
from beaconflow.operators.rollups import expand_sets, place_sets, report_events
from beaconflow.sources.schemas import struct_of
from beaconflow.sources.tables import TableStore

GROUP = ["day", "country", "province", "city"]
TABLE = "live_uv"
SCHEMA = struct_of(
    ("day", T.DateType()), ("country", T.StringType()), ("province", T.StringType()),
    ("city", T.StringType()), ("events", T.LongType()), ("uv_estimate", T.DoubleType()),
)


def live_uv_sketches(events: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Streaming per-group event count and visitor sketch (state is one sketch per group)."""
    ev = expand_sets(report_events(events).select("day", "country", "province", "city", "uid"), ["day", "country"], place_sets())
    return ev.groupBy(*GROUP).agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.hll_sketch_agg("uid", lg_k).alias("uid_sketch"),
    )


def start_live_uv(events: DataFrame, store: TableStore, checkpoint: str, trigger: dict | None = None):
    """Upsert each batch's updated groups with their current estimate."""
    store.register(TABLE, SCHEMA, "day")
    store.create(TABLE)

    def each_batch(df: DataFrame, _batch_id: int) -> None:
        rows = df.select(*GROUP, "events", F.hll_sketch_estimate("uid_sketch").cast("double").alias("uv_estimate"))
        store.upsert(TABLE, rows, GROUP)

    return (
        live_uv_sketches(events)
        .writeStream.outputMode("update")
        .foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "2 seconds"}))
        .start()
    )


def read_live_uv(store: TableStore) -> DataFrame:
    store.register(TABLE, SCHEMA, "day")
    store.create(TABLE)
    return store.read(TABLE)
