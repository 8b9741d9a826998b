"""Queries compared with their reference SQL (DuckDB) on the sf0.01 tables."""

import pytest

from beaconflow.operators import reference_sql
from beaconflow.plans import on_tables
from tests.compare import assert_same_rows

CASES = {
    "area_top3_product": on_tables.area_top3_product,
    "province_product_views": on_tables.province_product_views,
    "session_aggr_stat": on_tables.session_aggr_stat,
    "session_metrics": on_tables.session_metrics,
    "user_stats": on_tables.user_stats,
    "device_location_stats": on_tables.device_location_stats,
    "location_flow_batch": on_tables.location_flow_batch,
    "event_stats": on_tables.event_stats,
    "mark_first_visits": on_tables.mark_first_visits,
    "sessionize_events": on_tables.sessionize_events,
    "dedup_events": on_tables.dedup,
    "retention_report": on_tables.retention_report,
    "cart_conversion_report": on_tables.cart_conversion_report,
    "page_report": on_tables.page_report,
    "search_report": on_tables.search_report,
    "concurrent_sessions": on_tables.concurrent_sessions,
    "traffic_anomalies": on_tables.traffic_anomalies,
    "product_affinity": on_tables.product_affinity,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    assert_same_rows(CASES[name](spark, sf001), sf001, reference_sql.REFERENCE_SQL[name])
