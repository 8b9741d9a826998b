"""Reference SQL (DuckDB dialect) stating what the report operators return.

Each constant reads the stored tables as views under their own names
(``event_store``, ``beacon_lines``, ...) and returns the same rows as the
operator of the same name, so the two can be compared on any data set.
The UTC day of ``access_time`` (epoch ms) is integer arithmetic here as in
the operators.
"""

_EV = """
ev AS (
  SELECT DATE '1970-01-01' + CAST(access_time // 86400000 AS INTEGER) AS day,
         COALESCE(platform, 'unknown') AS platform,
         country, province, city, uid, sid, access_time, event_name,
         event_name IN ('e_pv', 'e_bp') AS is_view,
         event_name = 'e_l' AS is_launch
  FROM event_store
)"""

PRODUCT_VIEWS_SQL = """
SELECT DATE '1970-01-01' + CAST(access_time // 86400000 AS INTEGER) AS day,
       uid, sid, country, province, city, CAST(product_id AS BIGINT) AS product_id
FROM event_store
WHERE event_name = 'e_bp'
  AND regexp_full_match(product_id, '[0-9]+')
  AND TRY_CAST(product_id AS BIGINT) IS NOT NULL
"""

CITY_PRODUCT_VIEWS_SQL = f"""
WITH pv AS ({PRODUCT_VIEWS_SQL})
SELECT day, country, province, city, product_id, COUNT(*) AS views
FROM pv GROUP BY ALL
"""

PROVINCE_PRODUCT_VIEWS_SQL = f"""
WITH cv AS ({CITY_PRODUCT_VIEWS_SQL})
SELECT day, country, province, product_id, SUM(views)::BIGINT AS views,
       string_agg(city, ',' ORDER BY city COLLATE "C") AS city_infos
FROM cv GROUP BY ALL
"""

AREA_TOP3_PRODUCT_SQL = f"""
WITH pp AS ({PROVINCE_PRODUCT_VIEWS_SQL}),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY day, country, province
                               ORDER BY views DESC, product_id ASC) AS rank
  FROM pp)
SELECT day, country, province, CAST(rank AS INTEGER) AS rank, product_id, views, city_infos
FROM ranked WHERE rank <= 3
"""

SESSION_METRICS_SQL = f"""
WITH {_EV}
SELECT day, CASE WHEN GROUPING(platform) = 1 THEN 'all' ELSE platform END AS platform, sid,
       (MAX(access_time) - MIN(access_time)) // 1000 AS duration_s,
       COUNT(*) FILTER (WHERE is_view) AS steps
FROM ev WHERE sid IS NOT NULL
GROUP BY GROUPING SETS ((day, platform, sid), (day, sid))
"""

_DURATION = [
    ("time_1s_3s", 0, 3), ("time_4s_6s", 4, 6), ("time_7s_9s", 7, 9),
    ("time_10s_30s", 10, 30), ("time_30s_60s", 31, 60), ("time_1m_3m", 61, 180),
    ("time_3m_10m", 181, 600), ("time_10m_30m", 601, 1800), ("time_30m", 1801, None),
]
_STEPS = [
    ("step_1_3", 1, 3), ("step_4_6", 4, 6), ("step_7_9", 7, 9),
    ("step_10_30", 10, 30), ("step_30_60", 31, 60), ("step_60", 61, None),
]


def _bucket_counts(col: str, buckets) -> str:
    out = []
    for name, lo, hi in buckets:
        cond = f"{col} >= {lo}" if hi is None else f"{col} BETWEEN {lo} AND {hi}"
        out.append(f"COUNT(*) FILTER (WHERE {cond}) AS {name}")
    return ",\n       ".join(out)


SESSION_DURATION_HISTOGRAM_SQL = f"""
WITH m AS ({SESSION_METRICS_SQL})
SELECT day, platform, COUNT(*) AS session_count,
       {_bucket_counts("duration_s", _DURATION)}
FROM m GROUP BY day, platform
"""

SESSION_STEP_HISTOGRAM_SQL = f"""
WITH m AS ({SESSION_METRICS_SQL})
SELECT day, platform, COUNT(*) AS session_count,
       {_bucket_counts("steps", _STEPS)}
FROM m GROUP BY day, platform
"""


def _shares(names) -> str:
    return ",\n       ".join(
        f"CAST((200 * {n} + session_count) // (2 * session_count) AS DOUBLE) / 100 AS {n}" for n in names
    )


SESSION_AGGR_STAT_SQL = f"""
WITH d AS ({SESSION_DURATION_HISTOGRAM_SQL}),
     s AS ({SESSION_STEP_HISTOGRAM_SQL}),
     j AS (SELECT d.*, {", ".join("s." + n for n, _, _ in _STEPS)}
           FROM d JOIN s USING (day, platform))
SELECT day, platform, session_count,
       {_shares([n for n, _, _ in _DURATION + _STEPS])}
FROM j
"""

USER_STATS_SQL = f"""
WITH {_EV}
SELECT day, CASE WHEN GROUPING(platform) = 1 THEN 'all' ELSE platform END AS platform,
       COUNT(DISTINCT uid) AS active_users,
       COUNT(*) FILTER (WHERE is_launch) AS new_install_users,
       COUNT(DISTINCT sid) AS session_count,
       CASE WHEN COUNT(DISTINCT sid) > 0
            THEN COUNT(*) FILTER (WHERE is_view) // COUNT(DISTINCT sid) ELSE 0 END AS session_length
FROM ev GROUP BY GROUPING SETS ((day, platform), (day))
"""

_PLACE_SETS = [
    ("province", "city"),
    ("province", "'all'"),
    ("'all'", "'all'"),
]


def _expanded(platform_choices) -> str:
    parts = []
    for p in platform_choices:
        for prov, city in _PLACE_SETS:
            parts.append(
                f"SELECT day, {p} AS platform, country, {prov} AS province, {city} AS city, uid, sid, "
                f"is_view, is_launch FROM ev"
            )
    return "\nUNION ALL\n".join(parts)


def _traffic_sql(platform_choices, measures: str, keys: str) -> str:
    return f"""
WITH {_EV},
x AS ({_expanded(platform_choices)}),
per_session AS (SELECT {keys}, sid, COUNT(*) AS n FROM x WHERE sid IS NOT NULL GROUP BY ALL),
bounces AS (SELECT {keys}, COUNT(*) FILTER (WHERE n = 1) AS bounce_sessions FROM per_session GROUP BY ALL),
totals AS (SELECT {keys}, {measures} FROM x GROUP BY ALL)
SELECT totals.*, COALESCE(bounces.bounce_sessions, 0) AS bounce_sessions
FROM totals LEFT JOIN bounces USING ({keys})
"""


DEVICE_LOCATION_STATS_SQL = _traffic_sql(
    ["platform", "'all'"],
    "COUNT(DISTINCT uid) AS active_users, COUNT(DISTINCT sid) AS session_count",
    "day, platform, country, province, city",
)

LOCATION_FLOW_BATCH_SQL = _traffic_sql(
    ["'any'"],
    "COUNT(*) FILTER (WHERE is_launch) AS nu, COUNT(DISTINCT uid) AS uv, "
    "COUNT(*) FILTER (WHERE is_view) AS pv, COUNT(DISTINCT sid) AS sn",
    "day, country, province, city",
)

EVENT_STATS_SQL = f"""
WITH {_EV}
SELECT day,
       CASE WHEN GROUPING(platform) = 1 THEN 'all' ELSE platform END AS platform,
       CASE WHEN GROUPING(event_name) = 1 THEN 'all' ELSE event_name END AS event_name,
       COUNT(*) AS event_count
FROM ev GROUP BY GROUPING SETS ((day, platform, event_name), (day, platform), (day, event_name), (day))
"""

PROJECT_EVENTS_SQL = """
SELECT DATE '1970-01-01' + CAST(access_time // 86400000 AS INTEGER) AS day,
       uid, sid, access_time, event_name, COALESCE(platform, 'unknown') AS platform,
       country, province, city, product_id,
       COALESCE(event_name IN ('e_pv', 'e_bp'), FALSE) AS is_view,
       COALESCE(event_name = 'e_l', FALSE) AS is_launch
FROM event_store
"""

READ_EVENT_DAY_SQL = """
SELECT uid, sid, access_time, event_name, country, province, city, platform, browser, product_id, os
FROM event_store WHERE day = (SELECT MAX(day) FROM event_store)
"""

DEDUP_EVENTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY access_time, uid, event_name ORDER BY line_hash DESC) AS rn
  FROM event_store) WHERE rn = 1
"""

MARK_FIRST_VISITS_SQL = """
SELECT uid, MIN(access_time) AS first_access_time,
       DATE '1970-01-01' + CAST(MIN(access_time) // 86400000 AS INTEGER) AS first_day,
       COUNT(*) AS events, BOOL_OR(event_name = 'e_l') AS had_launch
FROM event_store GROUP BY uid
"""

SESSIONIZE_EVENTS_SQL = """
WITH o AS (
  SELECT uid, access_time, event_name,
         CASE WHEN access_time - LAG(access_time) OVER w > 120000
                OR LAG(access_time) OVER w IS NULL THEN 1 ELSE 0 END AS opens
  FROM event_store WINDOW w AS (PARTITION BY uid ORDER BY access_time)),
n AS (
  SELECT *, SUM(opens) OVER (PARTITION BY uid ORDER BY access_time
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM o)
SELECT uid, access_time, event_name,
       MIN(access_time) OVER (PARTITION BY uid, session_no) AS session_start, session_no
FROM n
"""

RETENTION_REPORT_SQL = """
WITH seen AS (
  SELECT DISTINCT uid, CAST(make_timestamp(access_time * 1000) AS DATE) AS day FROM event_store WHERE uid IS NOT NULL),
cohorts AS (SELECT uid, MIN(day) AS cohort_day FROM seen GROUP BY uid),
sizes AS (SELECT cohort_day, COUNT(*) AS cohort_users FROM cohorts GROUP BY cohort_day)
SELECT cohort_day, CAST(day - cohort_day AS INT) AS days_after, cohort_users, COUNT(*) AS active_users,
       COUNT(*) / cohort_users AS retention
FROM seen JOIN cohorts USING (uid) JOIN sizes USING (cohort_day)
GROUP BY cohort_day, day, cohort_users
"""

CART_CONVERSION_REPORT_SQL = """
WITH used AS (
  SELECT CAST(make_timestamp(access_time * 1000) AS DATE) AS day, CAST(product_id AS BIGINT) AS product_id,
         sid, event_name, access_time
  FROM event_store
  WHERE event_name IN ('e_bp', 'e_ad') AND sid IS NOT NULL AND regexp_full_match(product_id, '[0-9]+')),
views AS (SELECT day, product_id, sid, MIN(access_time) AS t FROM used WHERE event_name = 'e_bp' GROUP BY ALL),
carts AS (SELECT day, product_id, sid, MAX(access_time) AS t FROM used WHERE event_name = 'e_ad' GROUP BY ALL)
SELECT day, product_id, COUNT(v.t) AS view_sessions, COUNT(c.t) AS cart_sessions,
       COUNT(*) FILTER (WHERE c.t >= v.t) AS converted_sessions,
       CASE WHEN COUNT(v.t) > 0 THEN COUNT(*) FILTER (WHERE c.t >= v.t) / COUNT(v.t) END AS conversion
FROM views v FULL JOIN carts c USING (day, product_id, sid)
GROUP BY day, product_id
"""

PAGE_REPORT_SQL = """
WITH views AS (
  SELECT CAST(make_timestamp(access_time * 1000) AS DATE) AS day, params['url'] AS url, uid, sid, access_time, line_hash
  FROM event_store WHERE event_name IN ('e_pv', 'e_bp') AND TRIM(params['url']) <> ''),
placed AS (
  SELECT *, ROW_NUMBER() OVER w AS place, LEAD(access_time) OVER w AS next
  FROM views WINDOW w AS (PARTITION BY day, sid ORDER BY access_time, line_hash, url))
SELECT day, url, COUNT(*) AS views, COUNT(DISTINCT uid) AS visitors,
       COUNT(*) FILTER (WHERE sid IS NOT NULL AND place = 1) AS entries,
       COUNT(*) FILTER (WHERE sid IS NOT NULL AND next IS NULL) AS exits,
       AVG(next - access_time) FILTER (WHERE sid IS NOT NULL) / 1000 AS avg_seconds
FROM placed GROUP BY day, url
"""

SEARCH_REPORT_SQL = """
WITH used AS (
  SELECT CAST(make_timestamp(access_time * 1000) AS DATE) AS day, uid, sid, access_time AS t, event_name,
         LOWER(TRIM(params['kw'])) AS keyword
  FROM event_store),
searches AS (SELECT day, uid, sid, t, keyword FROM used WHERE event_name = 'e_s' AND keyword <> ''),
moments AS (SELECT DISTINCT day, sid, t FROM searches WHERE sid IS NOT NULL),
led AS (
  SELECT m.day, m.sid, m.t, COUNT(*) FILTER (WHERE event_name = 'e_bp') > 0 AS view, COUNT(*) FILTER (WHERE event_name = 'e_ad') > 0 AS cart
  FROM (SELECT * FROM used WHERE event_name IN ('e_bp', 'e_ad')) e
  ASOF JOIN moments m ON e.day = m.day AND e.sid = m.sid AND e.t >= m.t
  GROUP BY m.day, m.sid, m.t)
SELECT s.day, keyword, COUNT(*) AS searches, COUNT(DISTINCT uid) AS visitors,
       COUNT(*) FILTER (WHERE view) AS view_searches, COUNT(*) FILTER (WHERE cart) AS cart_searches
FROM searches s LEFT JOIN led USING (day, sid, t)
GROUP BY s.day, keyword
"""

# For each minute, sessions are counted at its start and wherever one begins.
CONCURRENT_SESSIONS_SQL = """
WITH sessions AS (
  SELECT access_time // 86400000 AS d, sid, MIN(access_time) AS a, MAX(access_time) AS b
  FROM event_store WHERE sid IS NOT NULL GROUP BY d, sid),
minutes AS (SELECT d, d * 1440 + i AS n FROM (SELECT DISTINCT d FROM sessions), range(1440) r(i)),
moments AS (SELECT d, n, n * 60000 AS t FROM minutes UNION SELECT d, a // 60000, a FROM sessions),
counted AS (
  SELECT m.d, n, t, COUNT(sid) AS c
  FROM moments m LEFT JOIN sessions s ON s.d = m.d AND a <= t AND t <= b
  GROUP BY m.d, n, t)
SELECT make_timestamp(n * 60000000) AS minute, CAST(make_timestamp(n * 60000000) AS DATE) AS day,
       MAX(c) AS open_sessions, MAX(MAX(c)) OVER (PARTITION BY d) AS day_peak
FROM counted GROUP BY d, n
"""

TRAFFIC_ANOMALIES_SQL = """
WITH counts AS (
  SELECT country, province, access_time // 3600000 AS n, COUNT(*) AS events
  FROM event_store GROUP BY ALL),
hours AS (SELECT UNNEST(range(MIN(n // 24) * 24, MAX(n // 24) * 24 + 24)) AS n FROM counts),
filled AS (
  SELECT country, province, n, COALESCE(events, 0) AS events
  FROM (SELECT DISTINCT country, province FROM counts) CROSS JOIN hours LEFT JOIN counts USING (country, province, n)),
usual AS (SELECT *, MEDIAN(events) OVER (PARTITION BY country, province, n % 168) AS expected FROM filled),
spreads AS (
  SELECT *, GREATEST(1, SQRT(expected), MEDIAN(ABS(events - expected)) OVER (PARTITION BY country, province, n % 168)) AS spread
  FROM usual)
SELECT country, province, make_timestamp(n * 3600000000) AS hour, events, expected, spread,
       CASE WHEN events - expected > 3 * spread THEN 'peak' WHEN expected - events > 3 * spread THEN 'outage' ELSE 'usual' END AS status
FROM spreads
"""

PRODUCT_AFFINITY_SQL = """
WITH viewed AS (
  SELECT DISTINCT access_time // 86400000 AS d, sid, TRY_CAST(product_id AS BIGINT) AS p
  FROM event_store
  WHERE event_name = 'e_bp' AND sid IS NOT NULL AND regexp_full_match(product_id, '[0-9]+') AND TRY_CAST(product_id AS BIGINT) IS NOT NULL),
sessions AS (SELECT COUNT(*) AS n FROM (SELECT DISTINCT d, sid FROM viewed)),
counts AS (SELECT p, COUNT(*) AS c FROM viewed GROUP BY p),
pairs AS (SELECT a.p AS a, b.p AS b, COUNT(*) AS c FROM viewed a JOIN viewed b ON a.d = b.d AND a.sid = b.sid AND a.p < b.p GROUP BY a.p, b.p)
SELECT a AS product_a, b AS product_b, pairs.c AS sessions, x.c AS sessions_a, y.c AS sessions_b,
       CAST(pairs.c AS DOUBLE) * n / (CAST(x.c AS DOUBLE) * y.c) AS lift
FROM pairs JOIN counts x ON x.p = a JOIN counts y ON y.p = b CROSS JOIN sessions
WHERE pairs.c >= 2 AND pairs.c * 1000 >= n
"""

# Query name -> reference SQL.
REFERENCE_SQL = {
    "product_views": PRODUCT_VIEWS_SQL,
    "city_product_views": CITY_PRODUCT_VIEWS_SQL,
    "province_product_views": PROVINCE_PRODUCT_VIEWS_SQL,
    "area_top3_product": AREA_TOP3_PRODUCT_SQL,
    "session_metrics": SESSION_METRICS_SQL,
    "session_duration_histogram": SESSION_DURATION_HISTOGRAM_SQL,
    "session_step_histogram": SESSION_STEP_HISTOGRAM_SQL,
    "session_aggr_stat": SESSION_AGGR_STAT_SQL,
    "user_stats": USER_STATS_SQL,
    "device_location_stats": DEVICE_LOCATION_STATS_SQL,
    "location_flow_batch": LOCATION_FLOW_BATCH_SQL,
    "event_stats": EVENT_STATS_SQL,
    "project_events": PROJECT_EVENTS_SQL,
    "read_event_day": READ_EVENT_DAY_SQL,
    "dedup_events": DEDUP_EVENTS_SQL,
    "mark_first_visits": MARK_FIRST_VISITS_SQL,
    "sessionize_events": SESSIONIZE_EVENTS_SQL,
    "retention_report": RETENTION_REPORT_SQL,
    "cart_conversion_report": CART_CONVERSION_REPORT_SQL,
    "page_report": PAGE_REPORT_SQL,
    "search_report": SEARCH_REPORT_SQL,
    "concurrent_sessions": CONCURRENT_SESSIONS_SQL,
    "traffic_anomalies": TRAFFIC_ANOMALIES_SQL,
    "product_affinity": PRODUCT_AFFINITY_SQL,
}
