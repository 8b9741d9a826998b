from pyspark.sql import functions as F

from beaconflow.functions.netaddr import ipv4_number
from beaconflow.functions.text import is_blank, split_keep_inner
from beaconflow.operators import parse

BASE = "10.0.0.1|1556150400000|logs.example.com:81|/log.gif?en=e_pv&pl=pc&uid=u1&sid=s1&b_n=chrome&os_n=linux"


def _classify(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value string")
    rows = parse.classify_lines(df.withColumn("log_day", F.lit(None).cast("date"))).orderBy("i").collect()
    return [(r.reason, r.params) for r in rows]


def test_base_line_is_accepted(spark):
    df = spark.createDataFrame([(BASE,)], "value string")
    ev = parse.parse_log_lines(df).collect()
    assert len(ev) == 1
    e = ev[0]
    assert (e.uid, e.sid, e.event_name, e.platform, e.browser, e.os, e.ip) == ("u1", "s1", "e_pv", "pc", "chrome", "linux", "10.0.0.1")
    assert str(e.day) == "2019-04-25"
    assert e.access_time == 1556150400000
    import hashlib

    assert e.line_hash == hashlib.md5(BASE.encode()).hexdigest()


def test_rejection_reasons_in_order(spark):
    cases = {
        "": "blank",
        " \t ": "blank",
        "10.0.0.1|1|host": "field_count",
        BASE + "|x": "field_count",
        "10.0.0.1|1556150400000|h|": "field_count",
        BASE.replace("10.0.0.1", "::1"): "bad_ip",
        BASE.replace("10.0.0.1", "10.0.0.256"): "bad_ip",
        BASE.replace("1556150400000", "abc"): "bad_time",
        BASE + "&tt=%zz": "bad_escape",
        BASE.replace("?", ""): "missing_field",
        BASE + "?x=1": "missing_field",
        BASE.replace("uid=u1&", ""): "missing_field",
        BASE.replace("en=e_pv&", ""): "missing_field",
        BASE + "&pl=all": "reserved_value",
        BASE.replace("en=e_pv", "en=all"): "reserved_value",
        BASE + "||": None,
    }
    got = _classify(spark, list(cases))
    assert [g[0] for g in got] == list(cases.values())


def test_parameter_rules(spark):
    # decoding, '+' as space, dropped malformed items, trailing '=' ignored, last key wins
    line = BASE + "&tt=%E9%A6%96+x&a=&b&c=1=2&d=4=&pl=ios&city=Z"
    (reason, params), = _classify(spark, [line])
    assert reason is None
    assert params["tt"] == "首 x"
    assert params["d"] == "4"
    assert "a" not in params and "b" not in params and "c" not in params
    assert params["pl"] == "ios"
    assert params["city"] == "Z"


def test_missing_sid_and_platform(spark):
    line = BASE.replace("&sid=s1", "").replace("pl=pc&", "")
    df = spark.createDataFrame([(line,)], "value string")
    e = parse.parse_log_lines(df).collect()[0]
    assert e.sid is None and e.platform == "unknown"


def test_repeats_kept_and_counts_balance(spark):
    lines = [BASE, BASE, "", BASE + "&pl=all", "bad"]
    df = spark.createDataFrame([("2019-04-25", v) for v in lines], "log_day string, value string").withColumn(
        "log_day", F.to_date("log_day")
    )
    c = parse.classify_lines(df)
    counts = {r.reason: r.lines for r in parse.etl_counts(c).collect()}
    assert counts["read"] == 5 and counts["accepted"] == 2 and counts["rejected"] == 3
    assert counts["read"] == counts["accepted"] + counts["rejected"]
    assert counts["rejected"] == sum(v for k, v in counts.items() if k in parse.REJECT_REASONS)
    assert parse.split_rejects(df).count() + parse.parse_log_lines(df).count() == 5


def test_extract_request_params(spark):
    lines = [BASE, BASE.replace("?", ""), BASE + "&tt=%zz", "a|b|c"]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    rows = {r.line: r for r in parse.extract_request_params(df).collect()}
    assert set(rows) == set(lines[:3])
    assert rows[BASE].uid == "u1" and rows[BASE].pl == "pc"
    assert rows[lines[1]].params == {}
    assert rows[lines[2]].params is None


def test_straggler_counts(spark):
    late = BASE.replace("1556150400000", "1556150399000")
    df = spark.createDataFrame([("2019-04-25", BASE), ("2019-04-25", late)], "log_day string, value string").withColumn(
        "log_day", F.to_date("log_day")
    )
    rows = {(str(r.event_day), r.offset_days): r.lines for r in parse.straggler_counts(parse.classify_lines(df)).collect()}
    assert rows == {("2019-04-25", 0): 1, ("2019-04-24", -1): 1}


def test_a_line_is_split_once(spark, capsys):
    lines = spark.createDataFrame([(BASE,)], "value string")
    parse.classify_lines(lines).explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count(r"\|, -1)") == 1
    assert plan.count(r"\?, -1)") == 1


def test_blank_parts_and_trailing_separators(spark):
    values = [None, "", " \t\n", "　 ", " ", " x ", "a|b||", "||", "|a"]
    df = spark.createDataFrame(list(enumerate(values)), "i int, v string").orderBy("i")
    rows = df.select(is_blank(F.col("v")), split_keep_inner(F.col("v"), "|")).collect()
    assert [r[0] for r in rows] == [True, True, True, True, False, False, False, False, False]
    assert [r[1] for r in rows[6:]] == [["a", "b"], [""], ["", "a"]]
    assert rows[0][1] is None and rows[1][1] == [""]


def test_an_address_is_split_once(spark, capsys):
    values = ["0.0.0.1", "255.255.255.255", "1.2.3.4", "01.2.3.4", "256.1.1.1", "1.1.1.999", "1.2.3", "1.2.3.4.5", "a.b.c.d", "", None]
    df = spark.createDataFrame(list(enumerate(values)), "i int, v string")
    numbers = df.select("i", ipv4_number(F.col("v")).alias("n"))
    assert [r.n for r in numbers.orderBy("i").collect()] == [1, 2**32 - 1, 16909060, 16909060] + [None] * 7
    numbers.explain()
    assert capsys.readouterr().out.count("split(") == 1
