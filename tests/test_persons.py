"""Visitor ids of one person, and the removal of visitors; all rows are made up."""

import datetime as dt
import random

import pytest

from beaconflow.plans import erasure, on_tables, reports
from beaconflow.plans.identities import visitor_identities
from beaconflow.sources.tables import TableStore
from beaconflow.sources.workdir import new_run_dir
from tests.fixture_events import BASE_MS, fixture_events

DAY_MS = 86_400_000


def _by_hand(rows):
    """Each id's smallest linked id and the number of ids, by merging sets."""
    group = {r[0]: {r[0]} for r in rows}
    first = {}
    for uid, sid, ms in rows:
        if sid and sid.strip():
            other = first.setdefault((sid, ms // DAY_MS), uid)
            if group[uid] is not group[other]:
                group[uid] |= group[other]
                for member in group[uid]:
                    group[member] = group[uid]
    return {uid: (min(members), len(members)) for uid, members in group.items()}


def _identities(spark, events):
    rows = visitor_identities(TableStore(spark, new_run_dir(spark, "test-identities")), events).collect()
    found = {r.uid: (r.person_id, r.visitor_ids) for r in rows}
    assert len(found) == len(rows)
    return found


def _events(spark, rows):
    return fixture_events(spark, [(ms, uid, sid, "e_pv", "pc", "X", "P1", "A", None) for uid, sid, ms in rows])


def test_long_chains_and_odd_sessions(spark):
    chain = [(f"c{i:03}", f"s{i + k}", 5) for i in range(150) for k in (0, 1)]
    odd = [("x", None, 5), ("y", None, 5), ("z", " ", 5), ("w", " ", 5), ("p", "S", 5), ("q", "s", 5), ("q", "S", DAY_MS + 5), ("q", "S", DAY_MS + 5)]
    found = _identities(spark, _events(spark, chain + odd))
    assert found == _by_hand(chain + odd)
    assert found["c149"] == ("c000", 150) and found["q"] == ("q", 1)


def test_random_links_and_a_session_of_many_ids(spark):
    draw = random.Random(7)
    rows = [(f"u{draw.randrange(400)}", f"s{draw.randrange(500)}", draw.randrange(2) * DAY_MS) for _ in range(500)]
    rows += [(f"shared{i}", "kiosk", 0) for i in range(300)]
    assert _identities(spark, _events(spark, rows)) == _by_hand(rows)
    assert _identities(spark, _events(spark, rows).limit(0)) == {}


def test_identities_of_the_stored_events(spark, sf001):
    stored = on_tables.store_events(spark, sf001).select("uid", "sid", "access_time").collect()
    found = {r.uid: (r.person_id, r.visitor_ids) for r in on_tables.visitor_identities(spark, sf001).collect()}
    assert found == _by_hand([tuple(r) for r in stored])


def test_lines_are_found_as_written_and_decoded(spark):
    lines = ["uid=a b", "uid=a%20b", "uid=a+b", "%zz uid=a%20b%", "x%2", "uid=A b", "", None]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    found = [r[0] for r in df.select(erasure.mentions(df["value"], ["a b"])).collect()]
    assert found == [True, True, True, True, False, False, False, False]


def test_erased_visitors_leave_events_lines_and_reports(spark):
    store = TableStore(spark, new_run_dir(spark, "test-erasure"))
    rows = [(0, "u1", "s1", "e_l", "pc", "X", "P1", "A", None), (1, "u2", "s2", "e_l", "pc", "X", "P1", "A", None), (DAY_MS, "u1", "s3", "e_pv", "pc", "X", "P1", "A", None), (2 * DAY_MS, "u2", "s4", "e_pv", "pc", "X", "P1", "A", None)]
    events = fixture_events(spark, rows)
    first = dt.datetime.fromtimestamp(BASE_MS / 1000, dt.timezone.utc).date()
    days = [first + dt.timedelta(days=k) for k in range(3)]
    store.import_table("event_store", events)
    store.import_table("beacon_lines", spark.createDataFrame([(days[0], "uid=u1"), (days[0], "uid=u2"), (days[1], "broken %75%31")], "log_day date, value string"))
    reports.run_reports(store, events, days, tables=reports.FACT_TABLES)
    untouched = store.read("stats_user").where(f"created = '{days[2]}'").collect()

    found = sorted(map(tuple, erasure.erase_visitors(store, ["u1"]).collect()))
    assert found == [("beacon_lines", days[0], 1, 1), ("beacon_lines", days[1], 1, 0), ("event_store", days[0], 1, 1), ("event_store", days[1], 1, 0)]
    assert sorted((r.uid, r.day) for r in store.read("event_store").collect()) == [("u2", days[0]), ("u2", days[2])]
    assert [r.value for r in store.read("beacon_lines").collect()] == ["uid=u2"]
    users = store.read("stats_user")
    assert {r.created for r in users.collect()} == {days[0], days[2]}
    assert users.where(f"created = '{days[2]}'").collect() == untouched
    assert erasure.erase_visitors(store, ["u1"]).count() == 0
    with pytest.raises(ValueError):
        erasure.erase_visitors(store, [""])
