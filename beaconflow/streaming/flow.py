"""Live traffic totals per day and place: launches, visitors, views, sessions, bounces.

Distinct visitors, distinct sessions and bounces are not additive, and
Spark's streaming aggregation has no exact distinct count.  Keeping a set
of visitors per place would put a whole country into one state row.  So
the state is kept per visitor and per session instead:

* rows are keyed by ``(kind, day, country, province, city, id)`` where ``kind``
  is ``u`` (id = uid) or ``s`` (id = sid), once for every place level;
* events of one key and place are first added up inside each task, so a
  busy visitor reaches the state as a few rows;
* each key's state is a plain aggregation: its events, and when the
  micro-batches that held them began.  It tells whether a key is new, and
  whether it had exactly one event before;
* from that the key emits exact *changes*: a first event in a group adds a
  visitor or a session, a session reaching one event adds a bounce,
  reaching two withdraws it.  Launches and views are additive and have one
  key per group (kind ``e``);
* each micro-batch sums the changes per group and adds them to a small
  per-day totals table, rewriting only the touched days.

State and read positions share the query's checkpoint.  A batch that is
run again after a failure produces the same changes from the same state
version; the totals of a day record the last batch applied to them, so a
replayed batch is skipped day by day instead of being counted twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beaconflow.operators.rollups import expand_sets, place_sets, report_events
from beaconflow.sources.schemas import struct_of
from beaconflow.sources.tables import TableStore

GROUP = ["day", "country", "province", "city"]
MEASURES = ["nu", "uv", "pv", "sn", "bounce_sessions"]
TOTALS_TABLE = "flow_totals"
TOTALS_SCHEMA = struct_of(
    ("day", T.DateType()), ("country", T.StringType()), ("province", T.StringType()),
    ("city", T.StringType()), *[(m, T.LongType()) for m in MEASURES], ("last_batch", T.LongType()),
)
KEYED = ["kind", "day", "country", "id", "province", "city"]
COUNTS = ["events", "_launch", "_view"]
HELD_KEYS = 50_000


def combined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per key and place of a task, with its events, launches and views added up.

    Rows are handed on, and adding up starts anew, when ``HELD_KEYS`` keys have come together.
    """
    held = None
    for rows in batches:
        both = rows if held is None else pd.concat([held, rows])
        held = both.groupby(KEYED, as_index=False, sort=False, dropna=False)[COUNTS].sum()
        if len(held) >= HELD_KEYS:
            yield held
            held = None
    if held is not None:
        yield held


def flow_keys(events: DataFrame) -> DataFrame:
    """Each event under its visitor and under its session (if any), added up per key and place."""
    ev = report_events(events)
    keyed = ev.select(
        "day",
        "country",
        "province",
        "city",
        "_launch",
        "_view",
        F.explode(
            F.array(
                F.struct(F.lit("u").alias("kind"), F.col("uid").alias("id")),
                F.struct(F.lit("s").alias("kind"), F.col("sid").alias("id")),
            )
        ).alias("_k"),
    ).select("_k.kind", "day", "country", "_k.id", "province", "city", F.lit(1).alias("events"), "_launch", "_view")
    schema = "kind string, day date, country string, id string, province string, city string, events long, _launch long, _view long"
    return keyed.where(F.col("id").isNotNull()).mapInPandas(combined, schema)


def flow_changes(events: DataFrame) -> DataFrame:
    """Streaming changes of the place totals (one stateful operator).

    Visitors, sessions and bounces are changes; ``nu`` and ``pv`` are the group's totals so far.
    """
    began = F.unix_millis(F.current_timestamp())  # the same for all rows of a micro-batch, also when it runs again
    keyed = expand_sets(flow_keys(events), ["day", "country"], place_sets())
    whole = F.struct(F.lit("e").alias("kind"), F.lit("").alias("id"), "_launch", "_view")
    own = F.struct("kind", "id", F.lit(0).cast("long").alias("_launch"), F.lit(0).cast("long").alias("_view"))
    keyed = keyed.select(*GROUP, "events", began.alias("began"), F.explode(F.when(F.col("kind") == "u", F.array(own, whole)).otherwise(F.array(own))).alias("_k"))
    exact = F.col("events").cast("decimal(18,0)") * F.col("began").cast("decimal(15,0)")
    state = keyed.groupBy("_k.kind", *GROUP, "_k.id").agg(
        F.sum("events").alias("n"), F.sum("_k._launch").alias("nu"), F.sum("_k._view").alias("pv"),
        F.min("began").alias("first"), F.max("began").alias("last"), F.sum(exact).alias("times"),
    ).withColumn("now", began)
    is_new = (F.col("first") == F.col("now")) & (F.col("last") == F.col("now"))
    # One event came at another time than now: then all times together differ from n times now by that one's distance.
    other = F.when(F.col("first") != F.col("now"), F.col("first")).otherwise(F.col("last"))
    had_one = ~is_new & (F.col("times") == (F.col("n") - 1).cast("decimal(18,0)") * F.col("now").cast("decimal(15,0)") + other)
    had_one &= (F.col("first") == F.col("now")) | (F.col("last") == F.col("now"))
    visitor, session, group = (F.col("kind") == k for k in "use")
    return state.select(
        *GROUP,
        F.when(group, F.col("nu")).alias("nu"),
        (visitor & is_new).cast("long").alias("uv"),
        F.when(group, F.col("pv")).alias("pv"),
        (session & is_new).cast("long").alias("sn"),
        F.when(session, (F.col("n") == 1).cast("long") - had_one.cast("long")).otherwise(0).alias("bounce_sessions"),
    )


def since_last_batch(store: TableStore, changes: DataFrame) -> DataFrame:
    """``flow_changes`` per group, with launches and views as changes of the stored totals too."""
    summed = changes.groupBy(*GROUP).agg(*[(F.max if m in ("nu", "pv") else F.sum)(m).alias(m) for m in MEASURES])
    stored = read_totals(store).select(*GROUP, F.col("nu").alias("_nu"), F.col("pv").alias("_pv"))
    return summed.join(stored, GROUP, "left").select(
        *GROUP, *[F.col(m) - F.coalesce(f"_{m}", F.lit(0)) if m in ("nu", "pv") else F.col(m) for m in MEASURES]
    ).toDF(*GROUP, *MEASURES)


def apply_changes(store: TableStore, changes: DataFrame, batch_id: int) -> DataFrame | None:
    """Add one batch's changes to the totals; returns the updated groups.

    A batch that runs again after a failure finds days that already hold it.
    Their totals stay as they are but are returned too, because whatever is
    published from them may not have been written the first time.  Returns
    ``None`` for a batch without changes.
    """
    store.register(TOTALS_TABLE, TOTALS_SCHEMA, "day")
    store.create(TOTALS_TABLE)
    summed = store.stage(
        changes.groupBy(*GROUP).agg(*[F.sum(m).cast("bigint").alias(m) for m in MEASURES]), "flow-changes"
    )
    touched = [r[0] for r in summed.select("day").distinct().collect()]
    if not touched:
        return None
    current = store.read(TOTALS_TABLE).where(F.col("day").isin(touched))
    done = {r[0] for r in current.groupBy("day").agg(F.max("last_batch").alias("b")).where(F.col("b") >= batch_id).collect()}
    todo = [d for d in touched if d not in done]
    groups = summed.select(*GROUP)
    again = store.stage(current.where(F.col("day").isin(list(done))).join(groups, GROUP, "left_semi").select(*GROUP, *MEASURES), "flow-again")
    if not todo:
        return again
    cur = current.where(F.col("day").isin(todo))
    add = summed.where(F.col("day").isin(todo))
    joined = cur.alias("c").join(add.alias("a"), GROUP, "full")
    totals = joined.select(
        *GROUP,
        *[(F.coalesce(F.col(f"c.{m}"), F.lit(0)) + F.coalesce(F.col(f"a.{m}"), F.lit(0))).cast("bigint").alias(m) for m in MEASURES],
        F.lit(batch_id).cast("bigint").alias("last_batch"),
    )
    staged = store.stage(totals, "flow-totals")
    store.replace_partitions(TOTALS_TABLE, staged, todo)
    return staged.join(groups, GROUP, "left_semi").select(*GROUP, *MEASURES).unionByName(again)


def read_totals(store: TableStore) -> DataFrame:
    store.register(TOTALS_TABLE, TOTALS_SCHEMA, "day")
    store.create(TOTALS_TABLE)
    return store.read(TOTALS_TABLE).select(*GROUP, *MEASURES)


def has_started(spark: SparkSession, checkpoint: str) -> bool:
    """Whether a stream has used this checkpoint before."""
    try:
        spark.read.text(f"{checkpoint.rstrip('/')}/metadata")
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def start_location_flow(
    events: DataFrame,
    store: TableStore,
    checkpoint: str,
    on_update: Callable[[DataFrame, int], None] | None = None,
    trigger: dict | None = None,
):
    """Start the streaming totals; ``on_update(changed_groups, batch_id)`` runs per batch.

    Totals and checkpoint belong together: batch numbers start again with a
    new checkpoint, so existing totals would take new batches for old ones.
    That combination raises ``ValueError``.
    """
    if not has_started(store.spark, checkpoint) and not read_totals(store).isEmpty():
        raise ValueError(f"{store.root} already holds totals, but {checkpoint} is a new checkpoint")
    changes = flow_changes(events)

    def each_batch(df: DataFrame, batch_id: int) -> None:
        updated = apply_changes(store, since_last_batch(store, df), batch_id)
        if updated is not None and on_update is not None:
            on_update(updated, batch_id)

    return (
        changes.writeStream.outputMode("update")
        .foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "2 seconds"}))
        .start()
    )
