import pytest

from beaconflow.operators.geolocate import geolocate_events
from beaconflow.sources import ip_rules

RULES = [
    "10.0.0.0|10.0.0.255|167772160|167772415|-|X|P1|A",
    "10.0.1.0|10.2.0.0|167772416|167903232|-|X|P1|B",
    "10.3.0.7|10.3.0.7|167968775|167968775|-|X|P2|C",
    "",
    "# comment",
    "1.2.3.4|1.2.3.9|16909060|16909065|-|X",
    "5.5.5.0|5.5.5.255|n/a|84215295|-|X|Y|Z",
]


def _lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_parse_rules_drops_malformed(spark):
    rules = ip_rules.read_ip_rules(_lines(spark, RULES)).collect()
    assert sorted((r.start_ip, r.end_ip, r.city) for r in rules) == [
        (167772160, 167772415, "A"),
        (167772416, 167903232, "B"),
        (167968775, 167968775, "C"),
    ]


def test_geolocation_bounds(spark):
    addresses = {
        "10.0.0.0": "A", "10.0.0.255": "A",
        "10.0.1.0": "B", "10.1.5.5": "B", "10.2.0.0": "B",
        "10.3.0.7": "C",
        "9.255.255.255": "unknown", "10.2.0.1": "unknown", "255.255.255.255": "unknown",
    }
    ev = spark.createDataFrame([(ip, "Z") for ip in addresses], "ip string, city string")
    rules = ip_rules.read_ip_rules(_lines(spark, RULES))
    got = {r.ip: (r.country, r.province, r.city) for r in geolocate_events(ev, rules, columns=["ip", "country", "province", "city"]).collect()}
    assert len(got) == len(addresses)
    for ip, city in addresses.items():
        assert got[ip][2] == city
        if city == "unknown":
            assert got[ip] == ("unknown", "unknown", "unknown")


def test_geolocation_plan_is_a_hash_join(spark):
    ev = spark.createDataFrame([("10.0.0.1",)], "ip string")
    plan = geolocate_events(ev, ip_rules.read_ip_rules(_lines(spark, RULES)))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "NestedLoop" not in plan


def test_overlap_raises_and_is_listed(spark):
    lines = RULES + ["10.0.0.128|10.0.1.5|167772288|167772421|-|X|P9|D"]
    with pytest.raises(ip_rules.OverlappingRulesError):
        ip_rules.read_ip_rules(_lines(spark, lines))
    problems = ip_rules.validate_ip_rules(_lines(spark, lines)).collect()
    overlaps = sorted((p.start_a, p.end_a, p.start_b, p.end_b) for p in problems if p.problem == "overlap")
    assert overlaps == [(167772160, 167772415, 167772288, 167772421), (167772288, 167772421, 167772416, 167903232)]
    malformed = [p.line for p in problems if p.problem == "malformed"]
    assert len(malformed) == 4


def test_repeated_rule_line_is_one_rule(spark):
    rules = ip_rules.read_ip_rules(_lines(spark, RULES + [RULES[0]]))
    assert rules.count() == 3
