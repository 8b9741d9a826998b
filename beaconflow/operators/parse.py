"""Beacon line parsing: ``ip|epoch_ms|host|/log.gif?k=v&...``.

All rules are column expressions (split, higher-order array functions,
``try_url_decode``), so parsing runs in the JVM next to the scan with no
Python worker and no shuffle.

Acceptance, in the order the rejection reason reports:

1. ``blank``          the line is empty or white space only;
2. ``field_count``    after dropping trailing ``|``, not exactly 4 fields;
3. ``bad_ip``         field 0 is not four decimal octets 0-255;
4. ``bad_time``       field 1 is not decimal digits fitting a long;
5. ``bad_escape``     a kept parameter item has an invalid %-escape;
6. ``missing_field``  no ``uid`` or no ``en`` parameter;
7. ``reserved_value`` ``pl`` or ``en`` is ``all`` (the roll-up member).

Parameters come from the part of the uri after ``?`` when the uri splits
on ``?`` into exactly two parts.  Items split on ``&``; an item is kept
when it splits on ``=`` into exactly two non-blank parts (trailing empty
parts ignored, so ``d=4=`` is ``d -> 4``).  Keys and values are decoded
as UTF-8 with ``+`` as space, and the last of a repeated key wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beaconflow.functions.calendar import LAST_MS, utc_day
from beaconflow.functions.netaddr import ipv4_number
from beaconflow.functions.text import is_blank, split_keep_inner
from beaconflow.operators.joins import spread_for_cpu
from beaconflow.sources.schemas import PARSED_COLUMNS

REJECT_REASONS = [
    "blank",
    "field_count",
    "bad_ip",
    "bad_time",
    "bad_escape",
    "missing_field",
    "reserved_value",
]

# Request parameters promoted to their own columns.
PROMOTED_KEYS = ["uid", "sid", "en", "pl", "pid", "b_n", "os_n"]

ROLLUP_MEMBER = "all"


def _query_items(parts: Column) -> Column:
    """Decoded ``struct(key, value)`` items of an uri split on ``?``, last key wins.

    Null items (a bad escape) are kept as null keys or values so the caller
    can reject the line.  An uri without a usable query gives an empty array.
    """
    query = F.when(F.size(parts) == 2, F.get(parts, 1))
    items = F.coalesce(F.split(query, "&"), F.array().cast("array<string>"))
    pairs = F.transform(items, lambda it: split_keep_inner(it, "="))
    kept = F.filter(
        pairs,
        lambda p: (F.size(p) == 2) & ~is_blank(F.get(p, 0)) & ~is_blank(F.get(p, 1)),
    )
    return F.transform(
        kept,
        lambda p: F.struct(
            F.try_url_decode(F.get(p, 0)).alias("key"),
            F.try_url_decode(F.get(p, 1)).alias("value"),
        ),
    )


def _reversed_keys(decoded: Column) -> Column:
    return F.reverse(F.transform(decoded, lambda e: e["key"]))


def _last_key_wins(decoded: Column, reversed_keys: Column) -> Column:
    """Items whose key does not occur again later (``reversed_keys`` precomputed)."""
    n = F.size(decoded)
    return F.filter(
        decoded,
        lambda e, i: (i + 1) == (n - F.array_position(reversed_keys, e["key"]) + 1),
    )


def _params_from_items(decoded: Column, reversed_keys: Column) -> tuple[Column, Column]:
    bad = F.exists(decoded, lambda e: e["key"].isNull() | e["value"].isNull())
    params = F.when(bad, F.lit(None)).otherwise(
        F.map_from_entries(_last_key_wins(decoded, reversed_keys))
    )
    return params.cast("map<string,string>"), bad


def request_params(uri: Column) -> tuple[Column, Column]:
    """(params map or null on a bad escape, has_bad_escape) for an uri.

    For use on few rows; ``classify_lines`` evaluates the same steps once
    per line with generator barriers.
    """
    items = _query_items(split_keep_inner(uri, "?"))
    return _params_from_items(items, _reversed_keys(items))


def _param(key: str) -> Column:
    return F.try_element_at(F.col("params"), F.lit(key))


def _evaluate_once(df: DataFrame, **cols: Column) -> DataFrame:
    """Add columns computed exactly once per row.

    A one-element ``inline`` is a generator, and the optimizer never pushes
    a predicate on generated columns below it.  Without it, the filter on
    ``reason`` would be rewritten in terms of the decoding expressions and
    decode every line several times.
    """
    row = F.struct(*[c.alias(n) for n, c in cols.items()])
    return df.select("*", F.inline(F.array(row)))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every input row with its parsed parts and ``reason`` (null = accepted).

    Keeps the input columns and adds ``_ip, _time, _access_time, params``.
    """
    v = F.col("value")
    staged = _evaluate_once(spread_for_cpu(lines), _fields=split_keep_inner(v, "|"))
    fields = F.col("_fields")
    staged = _evaluate_once(
        staged,
        _nf=F.size(fields),
        _ip=F.get(fields, 0),
        _time=F.get(fields, 1),
        _uri=split_keep_inner(F.get(fields, 3), "?"),
    ).drop("_fields")
    staged = _evaluate_once(staged, _items=_query_items(F.col("_uri"))).drop("_uri")
    staged = _evaluate_once(staged, _rkeys=_reversed_keys(F.col("_items")))
    params, bad = _params_from_items(F.col("_items"), F.col("_rkeys"))
    access_time = F.when(F.col("_time").rlike(r"^[0-9]+\z"), F.col("_time").try_cast("bigint"))
    access_time = F.when(access_time <= LAST_MS, access_time)
    staged = _evaluate_once(
        staged,
        params=params,
        _bad_escape=bad,
        _ip_ok=ipv4_number(F.col("_ip")).isNotNull(),
        _access_time=access_time,
    ).drop("_items", "_rkeys")
    get = _param
    reason = (
        F.when(is_blank(v), "blank")
        .when(F.col("_nf") != 4, "field_count")
        .when(~F.col("_ip_ok"), "bad_ip")
        .when(F.col("_access_time").isNull(), "bad_time")
        .when(F.col("_bad_escape"), "bad_escape")
        .when(get("uid").isNull() | get("en").isNull(), "missing_field")
        .when((get("pl") == ROLLUP_MEMBER) | (get("en") == ROLLUP_MEMBER), "reserved_value")
    )
    return staged.select("*", reason.alias("reason"))


def events_from_classified(classified: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed events of the accepted rows of ``classify_lines``.

    ``keep`` names input columns (such as a topic position) carried along
    in front of the event columns.
    """
    p = F.col("params")
    get = _param
    acc = classified.where(F.col("reason").isNull())
    return acc.select(
        *keep,
        get("uid").alias("uid"),
        get("sid").alias("sid"),
        F.col("_access_time").alias("access_time"),
        get("en").alias("event_name"),
        F.coalesce(get("pl"), F.lit("unknown")).alias("platform"),
        get("b_n").alias("browser"),
        get("pid").alias("product_id"),
        get("os_n").alias("os"),
        F.col("_ip").alias("ip"),
        utc_day(F.col("_access_time")).alias("day"),
        p.alias("params"),
        F.md5(F.col("value")).alias("line_hash"),
    ).select(*keep, *PARSED_COLUMNS)


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Accepted beacon lines as typed events, one row per line, repeats kept."""
    return events_from_classified(classify_lines(lines))


def rejects_from_classified(classified: DataFrame, keep: list[str]) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(*keep, "value", "reason")


def split_rejects(lines: DataFrame) -> DataFrame:
    """Lines the parser rejects, with the first rule each one breaks."""
    return rejects_from_classified(classify_lines(lines), ["log_day"])


def extract_request_params(lines: DataFrame) -> DataFrame:
    """Decoded parameter map and promoted keys of every four-field line.

    ``params`` is an empty map when the uri has no usable query and null
    when a kept item has a bad escape.
    """
    fields = split_keep_inner(F.col("value"), "|")
    four = spread_for_cpu(lines).where(F.size(fields) == 4).select(
        F.col("value").alias("line"), split_keep_inner(F.get(fields, 3), "?").alias("_uri")
    )
    staged = _evaluate_once(four, _items=_query_items(F.col("_uri")))
    staged = _evaluate_once(staged, _rkeys=_reversed_keys(F.col("_items")))
    params, _ = _params_from_items(F.col("_items"), F.col("_rkeys"))
    with_map = _evaluate_once(staged.select("line", "_items", "_rkeys"), params=params).select("line", "params")
    return with_map.select(
        "line",
        "params",
        *[F.try_element_at("params", F.lit(k)).alias(k) for k in PROMOTED_KEYS],
    )


def etl_counts(classified: DataFrame) -> DataFrame:
    """Lines read, accepted and rejected per log day, rejections by reason.

    One aggregation pass with partial aggregation; the roll-up rows are
    derived from the (tiny) per-reason counts.
    """
    per = classified.groupBy(
        "log_day", F.coalesce(F.col("reason"), F.lit("accepted")).alias("reason")
    ).agg(F.count(F.lit(1)).alias("lines"))
    totals = per.groupBy("log_day").agg(
        F.sum("lines").alias("read"),
        F.sum(F.when(F.col("reason") != "accepted", F.col("lines"))).alias("rejected"),
    )
    derived = totals.select(
        "log_day",
        F.explode(
            F.array(
                F.struct(F.lit("read").alias("reason"), F.col("read").alias("lines")),
                F.struct(F.lit("rejected").alias("reason"), F.col("rejected").alias("lines")),
            )
        ).alias("r"),
    ).select("log_day", "r.reason", "r.lines")
    return (
        per.unionByName(derived)
        .where(F.col("lines").isNotNull() & (F.col("lines") > 0))
        .select("log_day", "reason", F.col("lines").cast("bigint"))
    )


def straggler_counts(classified: DataFrame) -> DataFrame:
    """Accepted lines per (log directory day, event day) with the offset."""
    acc = classified.where(F.col("reason").isNull()).select(
        "log_day", utc_day(F.col("_access_time")).alias("event_day")
    )
    return (
        acc.groupBy("log_day", "event_day")
        .agg(F.count(F.lit(1)).alias("lines"))
        .select(
            "log_day",
            "event_day",
            F.datediff("event_day", "log_day").cast("int").alias("offset_days"),
            F.col("lines").cast("bigint"),
        )
    )


def late_line_report(lines: DataFrame, topic: DataFrame, allowed_s: float = 3600) -> DataFrame:
    """Per event day: accepted lines and messages, how many came late, and how late.

    A line is late when its log directory is of a later day than its own time,
    and a message when it reached the topic more than ``allowed_s`` seconds
    after it.  Early ones are not late.
    """
    day, accepted = utc_day(F.col("_access_time")).alias("day"), F.col("reason").isNull()
    days_late = F.datediff("log_day", day)
    logs = classify_lines(lines).where(accepted).select(day, F.when(days_late > 0, days_late).alias("late"))
    logs = logs.groupBy("day").agg(
        F.count("*").alias("log_lines"), F.count("late").alias("late_log_lines"),
        F.avg("late").alias("avg_days_late"), F.max("late").alias("max_days_late"),
    )
    micros = F.unix_micros("kafka_time") - F.col("_access_time") * 1000
    messages = classify_lines(topic).where(accepted).select(day, F.when(micros > allowed_s * 1_000_000, micros / 1_000_000).alias("late"))
    messages = messages.groupBy("day").agg(
        F.count("*").alias("topic_lines"), F.count("late").alias("late_topic_lines"),
        F.avg("late").alias("avg_delay_s"), F.max("late").alias("max_delay_s"),
    )
    return logs.join(messages, "day", "full").fillna(0, ["log_lines", "late_log_lines", "topic_lines", "late_topic_lines"])
