"""Rebuild visitor sessions on the live event stream by inactivity gap.

State is kept per visitor as its list of sessions (start, end, events,
views), not its events: a session holding a day of a monitoring visitor's
traffic is still four numbers.  Each micro-batch merges the visitor's new
events into that list: events and sessions closer than the timeout join,
which may grow a session or bridge two (a late event).  Changed sessions
are upserted and sessions swallowed by a merge are deleted from the
sessions table, keyed by (uid, session_start); both are idempotent, so a
replayed batch leaves the table as it was.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from beaconflow.functions.calendar import utc_day
from beaconflow.operators.events import is_view
from beaconflow.operators.rebuild import DEFAULT_TIMEOUT_MS
from beaconflow.sources.schemas import struct_of
from beaconflow.sources.tables import TableStore

TABLE = "stream_sessions"
SCHEMA = struct_of(
    ("uid", T.StringType()), ("session_start", T.LongType()), ("session_end", T.LongType()),
    ("events", T.LongType()), ("views", T.LongType()), ("day", T.DateType()),
)
CHANGE_SCHEMA = "uid string, session_start long, session_end long, events long, views long, op string"
STATE_SCHEMA = "starts array<long>, ends array<long>, events array<long>, views array<long>"


def merge_sessions(sessions: list[tuple[int, int, int, int]], times: np.ndarray, views: np.ndarray, timeout: int):
    """Merge events into a sorted session list; gaps up to ``timeout`` join."""
    order = np.argsort(times, kind="stable")
    t = times[order]
    v = views[order]
    items: list[tuple[int, int, int, int]] = list(sessions)
    if len(t):
        breaks = np.flatnonzero(np.diff(t) > timeout) + 1
        for chunk_t, chunk_v in zip(np.split(t, breaks), np.split(v, breaks)):
            items.append((int(chunk_t[0]), int(chunk_t[-1]), int(len(chunk_t)), int(chunk_v.sum())))
    items.sort()
    merged: list[list[int]] = []
    for s, e, n, w in items:
        if merged and s - merged[-1][1] <= timeout:
            m = merged[-1]
            m[1] = max(m[1], e)
            m[2] += n
            m[3] += w
        else:
            merged.append([s, e, n, w])
    return [tuple(m) for m in merged]


def _changes(timeout: int):
    def fn(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        uid = key[0]
        old: list[tuple[int, int, int, int]] = []
        if state.exists:
            s, e, n, w = state.get
            old = [(int(a), int(b), int(c), int(d)) for a, b, c, d in zip(s, e, n, w)]
        times, views = [], []
        for pdf in pdfs:
            times.append(pdf["access_time"].to_numpy(dtype="int64"))
            views.append(pdf["_view"].to_numpy(dtype="int64"))
        t = np.concatenate(times) if times else np.array([], dtype="int64")
        v = np.concatenate(views) if views else np.array([], dtype="int64")
        new = merge_sessions(old, t, v, timeout)
        state.update(([x[0] for x in new], [x[1] for x in new], [x[2] for x in new], [x[3] for x in new]))
        before = set(old)
        starts = {x[0] for x in new}
        rows = [(uid, *x, "put") for x in new if x not in before]
        rows += [(uid, x[0], x[1], x[2], x[3], "delete") for x in old if x[0] not in starts]
        yield pd.DataFrame(rows, columns=["uid", "session_start", "session_end", "events", "views", "op"])

    return fn


def session_changes(events: DataFrame, timeout_ms: int = DEFAULT_TIMEOUT_MS) -> DataFrame:
    """Streaming puts and deletes of rebuilt sessions, keyed by visitor."""
    ev = events.select("uid", "access_time", F.coalesce(is_view(), F.lit(False)).cast("long").alias("_view"))
    return ev.groupBy("uid").applyInPandasWithState(
        _changes(timeout_ms), CHANGE_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )


def apply_session_changes(store: TableStore, changes: DataFrame) -> None:
    """Delete changed or swallowed sessions, then write the current ones."""
    store.register(TABLE, SCHEMA, "day")
    store.create(TABLE)
    staged = store.stage(changes.withColumn("day", utc_day(F.col("session_start"))), "session-changes")
    touched = [r[0] for r in staged.select("day").distinct().collect()]
    if not touched:
        return
    old = store.read(TABLE).where(F.col("day").isin(touched))
    kept = old.join(staged.select("uid", "session_start"), ["uid", "session_start"], "left_anti")
    puts = staged.where(F.col("op") == "put").select(*SCHEMA.fieldNames())
    merged = store.stage(kept.unionByName(puts), "sessions-merged")
    store.replace_partitions(TABLE, merged, touched)


def start_sessionize_stream(
    events: DataFrame,
    store: TableStore,
    checkpoint: str,
    timeout_ms: int = DEFAULT_TIMEOUT_MS,
    trigger: dict | None = None,
):
    def each_batch(df: DataFrame, _batch_id: int) -> None:
        apply_session_changes(store, df)

    return (
        session_changes(events, timeout_ms)
        .writeStream.outputMode("update")
        .foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "2 seconds"}))
        .start()
    )


def read_sessions(store: TableStore) -> DataFrame:
    store.register(TABLE, SCHEMA, "day")
    store.create(TABLE)
    return store.read(TABLE).select("uid", "session_start", "session_end", "events", "views")
