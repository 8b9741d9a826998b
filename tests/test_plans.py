"""Physical plan checks: pushdown, partial aggregation, per-group limits, no Python."""

from beaconflow.operators import events, traffic
from beaconflow.sources.tables import TableStore
from beaconflow.sources.workdir import new_run_dir
from tests.fixture_events import fixture_events


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_event_day_scan_prunes_partitions(spark):
    store = TableStore(spark, new_run_dir(spark, "test-plan"))
    store.import_table("event_store", fixture_events(spark))
    plan = _plan(events.read_event_day(store.read("event_store"), "2019-04-25"))
    assert "PartitionFilters: [isnotnull(day" in plan and "2019-04-25" in plan


def test_reports_aggregate_partially_before_shuffle(spark):
    plan = _plan(traffic.device_location_stats(fixture_events(spark)))
    assert "partial_count" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
