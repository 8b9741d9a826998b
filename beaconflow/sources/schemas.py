"""Schemas of the stored tables and of parsed events."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.BooleanType()
PARAMS = T.MapType(T.StringType(), T.StringType())


def struct_of(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# One stored event: the parsed request, its place and the hash of its raw line.
EVENT = struct_of(
    ("uid", S), ("sid", S), ("access_time", L), ("event_name", S),
    ("country", S), ("province", S), ("city", S), ("platform", S),
    ("browser", S), ("product_id", S), ("os", S), ("ip", S), ("day", D),
    ("params", PARAMS), ("line_hash", S),
)
EVENT_COLUMNS = [f.name for f in EVENT.fields]

# The eleven fields the daily reports read.
ANALYSIS_COLUMNS = [
    "uid", "sid", "access_time", "event_name", "country", "province", "city",
    "platform", "browser", "product_id", "os",
]

# A parsed event before geolocation.
PARSED_COLUMNS = [
    "uid", "sid", "access_time", "event_name", "platform", "browser",
    "product_id", "os", "ip", "day", "params", "line_hash",
]

DIMENSION_DATE = struct_of(
    ("id", L), ("year", I), ("season", I), ("month", I), ("week", I),
    ("day", I), ("calendar", D), ("type", S),
)
DIMENSION_PLATFORM = struct_of(("id", L), ("platform_name", S))
DIMENSION_LOCATION = struct_of(("id", L), ("country", S), ("province", S), ("city", S))

_SHARES = [
    "time_1s_3s", "time_4s_6s", "time_7s_9s", "time_10s_30s", "time_30s_60s",
    "time_1m_3m", "time_3m_10m", "time_10m_30m", "time_30m",
    "step_1_3", "step_4_6", "step_7_9", "step_10_30", "step_30_60", "step_60",
]
SESSION_AGGR_STAT = struct_of(
    ("date_id", L), ("platform_id", L), ("session_count", L),
    *[(c, T.DoubleType()) for c in _SHARES],
)
STATS_USER = struct_of(
    ("date_id", L), ("platform_id", L), ("active_users", L),
    ("new_install_users", L), ("session_count", L), ("session_length", L),
    ("created", D),
)
STATS_DEVICE_LOCATION = struct_of(
    ("date_id", L), ("platform_id", L), ("location_id", L), ("active_users", L),
    ("session_count", L), ("bounce_sessions", L), ("created", D),
)
AREA_TOP3_PRODUCT = struct_of(
    ("date_id", L), ("location_id", L), ("product_id", L),
    ("browser_product_count", L), ("city_infos", S),
)
STATS_LOCATION_FLOW = struct_of(
    ("date_id", L), ("location_id", L), ("nu", L), ("uv", L), ("pv", L),
    ("sn", L), ("bounce_sessions", L), ("created", D),
)
BEACON_LINE = struct_of(("log_day", D), ("value", S))
REJECTED_LINE = struct_of(("log_day", D), ("value", S), ("reason", S))

# Stored tables: schema and the column each is partitioned by (None: not partitioned).
TABLES: dict[str, tuple[T.StructType, str | None]] = {
    "event_store": (EVENT, "day"),
    "dimension_date": (DIMENSION_DATE, None),
    "dimension_platform": (DIMENSION_PLATFORM, None),
    "dimension_location": (DIMENSION_LOCATION, None),
    "session_aggr_stat": (SESSION_AGGR_STAT, "date_id"),
    "stats_user": (STATS_USER, "date_id"),
    "stats_device_location": (STATS_DEVICE_LOCATION, "date_id"),
    "area_top3_product": (AREA_TOP3_PRODUCT, "date_id"),
    "stats_location_flow": (STATS_LOCATION_FLOW, "date_id"),
    "beacon_lines": (BEACON_LINE, "log_day"),
    "rejected_lines": (REJECTED_LINE, "log_day"),
}
