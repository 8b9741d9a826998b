"""Erase visitors from the stored events, the raw logs and the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beaconflow.plans.reports import FACT_TABLES, run_reports
from beaconflow.sources.tables import TableStore


def mentions(line: Column, uids: list[str]) -> Column:
    """Whether a raw line holds one of the ids, as written or percent-decoded.

    Broken escapes stay as they are, so they hide nothing.  A ``+`` counts both as itself
    and as the space that the parser reads.
    """
    sound = F.regexp_replace(line, "%(?![0-9A-Fa-f]{2})", "%25")
    decoded = [F.url_decode(F.replace(sound, F.lit("+"), F.lit("%2B"))), F.url_decode(sound)]
    found = F.lit(False)
    for uid in uids:
        for text in (line, *decoded):
            found = found | F.contains(text, F.lit(uid))
    return F.coalesce(found, F.lit(False))


def _counted(store: TableStore, name: str, day: str, gone: Column) -> DataFrame:
    """Erased and remaining rows of each day that loses rows."""
    counts = store.read(name).groupBy(F.col(day).alias("day")).agg(F.count_if(gone).alias("rows_erased"), F.count_if(~gone).alias("rows_left"))
    return store.stage(counts.where("rows_erased > 0").select(F.lit(name).alias("table_name"), "*"), f"{name}-erased")


def erase_visitors(store: TableStore, uids: list[str]) -> DataFrame:
    """Erase some visitors; gives ``(table_name, day, rows_erased, rows_left)``.

    Stored events go when their ``uid`` is one of ``uids``.  Raw lines go when they hold one
    anywhere, rejected lines too, so a later load brings nothing back.  Only days that lose
    rows are written.  The reports of these event days are replaced first and the events
    last, so a run that was interrupted can be repeated; after a whole run, another finds nothing.
    Quarantined copies of rejected lines are not touched: the next load of their log day replaces them.
    """
    if not uids or not all(uids):
        raise ValueError("name at least one visitor, and no empty id")
    is_gone, in_line = F.coalesce(F.col("uid").isin(uids), F.lit(False)), mentions(F.col("value"), uids)
    of_events, of_lines = _counted(store, "event_store", "day", is_gone), _counted(store, "beacon_lines", "log_day", in_line)
    event_days, log_days = ([r.day for r in counts.select("day").collect()] for counts in (of_events, of_lines))
    if log_days:
        lines = store.read("beacon_lines").where(F.col("log_day").isin(log_days) & ~in_line)
        store.replace_partitions("beacon_lines", store.stage(lines, "lines-left"), log_days, ordered=True)
    if event_days:
        events = store.stage(store.read("event_store").where(F.col("day").isin(event_days) & ~is_gone), "events-left")
        run_reports(store, events, event_days, tables=FACT_TABLES)
        store.replace_partitions("event_store", events, event_days, ordered=True)
    return of_events.unionByName(of_lines)
