import datetime as dt

from beaconflow.operators import sessions, traffic
from beaconflow.operators.events import product_views
from beaconflow.operators.sessions import session_aggr_stat, session_metrics
from tests.fixture_events import BASE_MS, fixture_events


def test_session_metrics(spark):
    m = {(r.platform, r.sid): (r.duration_s, r.steps) for r in session_metrics(fixture_events(spark)).collect()}
    assert len(m) == 13
    assert m[("all", "s1")] == (3, 2)
    assert m[("all", "s2")] == (31, 2)
    assert m[("all", "s3")] == (10, 0)
    assert m[("all", "s4")] == m[("all", "s5")] == m[("all", "s6")] == (0, 1)
    assert m[("pc", "s2")] == (0, 1) and m[("ios", "s2")] == (0, 1)


def test_session_aggr_stat(spark):
    r = {x.platform: x for x in session_aggr_stat(session_metrics(fixture_events(spark))).collect()}["all"]
    assert r.session_count == 6
    assert (r.time_1s_3s, r.time_10s_30s, r.time_30s_60s, r.step_1_3) == (0.67, 0.17, 0.17, 0.83)
    assert r.time_4s_6s == r.time_30m == r.step_4_6 == r.step_60 == 0.0


def test_user_stats(spark):
    got = {r.platform: (r.active_users, r.new_install_users, r.session_count, r.session_length) for r in traffic.user_stats(fixture_events(spark)).collect()}
    assert got == {"all": (5, 3, 6, 1), "pc": (3, 1, 4, 1), "ios": (2, 2, 2, 0), "android": (1, 0, 1, 1)}


def test_device_location_stats(spark):
    rows = traffic.device_location_stats(fixture_events(spark)).collect()
    assert len(rows) == 24
    flow = {(r.country, r.province, r.city): (r.uv, r.sn, r.bounce_sessions) for r in traffic.location_flow_batch(fixture_events(spark)).collect()}
    for r in rows:
        if r.platform == "all":
            assert (r.active_users, r.session_count, r.bounce_sessions) == flow[(r.country, r.province, r.city)]


def test_event_stats(spark):
    got = {(r.platform, r.event_name): r.event_count for r in traffic.event_stats(fixture_events(spark)).collect()}
    assert len(got) == 13
    assert got[("all", "all")] == 10 and got[("all", "e_bp")] == 6 and got[("pc", "all")] == 6 and got[("ios", "e_l")] == 2


def test_location_flow_batch(spark):
    got = {(r.country, r.province, r.city): (r.nu, r.uv, r.pv, r.sn, r.bounce_sessions) for r in traffic.location_flow_batch(fixture_events(spark)).collect()}
    assert got[("X", "all", "all")] == (3, 4, 6, 5, 2)
    assert got[("X", "P1", "all")] == (1, 3, 6, 4, 2)
    assert got[("X", "P1", "A")] == (1, 2, 3, 2, 1)
    assert got[("X", "P1", "B")] == (0, 3, 3, 3, 3)
    assert got[("X", "P2", "all")] == got[("X", "P2", "C")] == (2, 1, 0, 1, 0)
    for lv in [("unknown", "unknown", "unknown"), ("unknown", "unknown", "all"), ("unknown", "all", "all")]:
        assert got[lv] == (0, 1, 1, 1, 1)


def test_bucket_bounds(spark):
    durations = [0, 3, 4, 6, 7, 9, 10, 30, 31, 60, 61, 180, 181, 600, 601, 1800, 1801]
    rows = []
    for i, d in enumerate(durations):
        rows += [(0, f"u{i}", f"t{i}", "e_s", "pc", "X", "P", "C", None), (d * 1000, f"u{i}", f"t{i}", "e_s", "pc", "X", "P", "C", None)]
    h = sessions.session_duration_histogram(session_metrics(fixture_events(spark, rows))).where("platform = 'pc'").first()
    assert [h.time_1s_3s, h.time_4s_6s, h.time_7s_9s, h.time_10s_30s, h.time_30s_60s, h.time_1m_3m, h.time_3m_10m, h.time_10m_30m, h.time_30m] == [2, 2, 2, 2, 2, 2, 2, 2, 1]
    steps = [0, 1, 3, 4, 6, 7, 9, 10, 30, 31, 60, 61]
    rows = []
    for i, n in enumerate(steps):
        rows.append((0, f"u{i}", f"t{i}", "e_s", "pc", "X", "P", "C", None))
        rows += [(j + 1, f"u{i}", f"t{i}", "e_pv", "pc", "X", "P", "C", None) for j in range(n)]
    s = sessions.session_step_histogram(session_metrics(fixture_events(spark, rows))).where("platform = 'pc'").first()
    assert s.session_count == 12
    assert [s.step_1_3, s.step_4_6, s.step_7_9, s.step_10_30, s.step_30_60, s.step_60] == [2, 2, 2, 2, 2, 1]


def test_half_up_share_is_exact(spark):
    rows = [(0, f"u{i}", f"t{i}", "e_s", "pc", "X", "P", "C", None) for i in range(197)]
    for i in range(3):
        rows += [(0, f"v{i}", f"w{i}", "e_s", "pc", "X", "P", "C", None), (5000, f"v{i}", f"w{i}", "e_s", "pc", "X", "P", "C", None)]
    r = session_aggr_stat(session_metrics(fixture_events(spark, rows))).where("platform = 'pc'").first()
    assert r.session_count == 200 and r.time_4s_6s == 0.02


def test_cross_midnight_session_counts_on_both_days(spark):
    rows = [(-1000, "u1", "s1", "e_pv", "pc", "X", "P", "C", None), (1000, "u1", "s1", "e_pv", "pc", "X", "P", "C", None)]
    days = sorted({r.day for r in session_metrics(fixture_events(spark, rows)).collect()})
    assert days == [dt.date(2019, 4, 24), dt.date(2019, 4, 25)]


def test_shared_sid_counts_each_user(spark):
    rows = [(0, "u1", "s1", "e_pv", "pc", "X", "P", "C", None), (10, "u2", "s1", "e_pv", "pc", "X", "P", "C", None)]
    r = {x.platform: x for x in traffic.user_stats(fixture_events(spark, rows)).collect()}["all"]
    assert (r.active_users, r.session_count, r.session_length) == (2, 1, 2)
    assert BASE_MS > 0
