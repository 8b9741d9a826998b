"""The IP range database export: one ``|``-separated rule per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beaconflow.functions.text import split_keep_inner

_INTEGER = r"^[0-9]+\z"


class OverlappingRulesError(ValueError):
    """Two rules of the export share an address."""


def _fields(lines: DataFrame) -> DataFrame:
    f = split_keep_inner(F.col("value"), "|")
    return lines.select(
        "value",
        F.size(f).alias("_n"),
        F.get(f, 2).alias("_start"),
        F.get(f, 3).alias("_end"),
        F.get(f, 5).alias("country"),
        F.get(f, 6).alias("province"),
        F.get(f, 7).alias("city"),
    )


def _well_formed() -> Column:
    return (F.col("_n") >= 8) & F.col("_start").rlike(_INTEGER) & F.col("_end").rlike(_INTEGER)


def parse_ip_rules(lines: DataFrame) -> DataFrame:
    """Rules with numeric inclusive bounds, malformed lines dropped.

    ``start_ip bigint, end_ip bigint, country, province, city``.  A line
    is a rule when it has at least eight fields and fields 2 and 3 are
    decimal integers; a line repeated verbatim is the same rule once.
    """
    return _numbered_rules(lines).where("copy = 1").drop("rid", "copy")


def _numbered_rules(lines: DataFrame) -> DataFrame:
    """Every rule line with an id of its own; ``copy`` counts lines with the same text."""
    same = Window.partitionBy("value").orderBy("value")
    f = _fields(lines).where(_well_formed()).withColumn("copy", F.row_number().over(same))
    return (
        f.select(
            F.col("_start").try_cast("bigint").alias("start_ip"),
            F.col("_end").try_cast("bigint").alias("end_ip"),
            "country",
            "province",
            "city",
            F.xxhash64("value", "copy").alias("rid"),
            "copy",
        )
        .where(F.col("start_ip").isNotNull() & F.col("end_ip").isNotNull())
    )


def malformed_rule_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not a usable rule, including ranges with start > end."""
    f = _fields(lines)
    s = F.col("_start").try_cast("bigint")
    e = F.col("_end").try_cast("bigint")
    bad = ~_well_formed() | s.isNull() | e.isNull() | (s > e)
    return f.where(bad).select(F.col("value").alias("line"))


def rule_buckets(rules: DataFrame, bits: int = 16) -> DataFrame:
    """Each rule once per ``2^bits``-address block it touches.

    Turning the range condition into an equality on the block number lets
    Spark plan a hash join instead of a nested loop; a set of disjoint
    rules grows by at most one row per block (65,536 at 16 bits).
    """
    valid = rules.where(F.col("start_ip") <= F.col("end_ip"))
    return valid.select(
        F.explode(
            F.sequence(F.shiftright("start_ip", bits), F.shiftright("end_ip", bits))
        ).alias("bucket"),
        "*",
    )


def overlapping_rule_pairs(rules: DataFrame, bits: int = 16) -> DataFrame:
    """Every unordered pair of rules whose inclusive ranges share an address.

    A pair overlaps exactly when one rule's start lies inside the other,
    so each rule's start is looked up in the block index of all rules
    (an equi-join on the block plus a range check), as for events.
    Output ``start_a, end_a, start_b, end_b`` with ``a`` the rule with the
    smaller start (ties: smaller end).  ``rid`` tells the rules apart, also
    those with equal ranges.
    """
    keyed = rules.where(F.col("start_ip") <= F.col("end_ip")).select(
        "start_ip", "end_ip", "rid"
    )
    points = keyed.select(
        F.shiftright("start_ip", bits).alias("bucket"),
        F.col("start_ip").alias("p_start"),
        F.col("end_ip").alias("p_end"),
        F.col("rid").alias("p_rid"),
    )
    index = rule_buckets(keyed, bits).select(
        F.col("bucket").alias("i_bucket"),
        F.col("start_ip").alias("i_start"),
        F.col("end_ip").alias("i_end"),
        F.col("rid").alias("i_rid"),
    )
    hits = points.join(
        index,
        (F.col("bucket") == F.col("i_bucket"))
        & (F.col("i_start") <= F.col("p_start"))
        & (F.col("p_start") <= F.col("i_end"))
        & (F.col("p_rid") != F.col("i_rid")),
    )
    a_first = F.struct("i_start", "i_end", "i_rid") < F.struct("p_start", "p_end", "p_rid")

    def pick(first: str, second: str) -> Column:
        return F.when(a_first, F.col(first)).otherwise(F.col(second))

    pairs = hits.select(
        pick("i_start", "p_start").alias("start_a"),
        pick("i_end", "p_end").alias("end_a"),
        pick("i_rid", "p_rid").alias("rid_a"),
        pick("p_start", "i_start").alias("start_b"),
        pick("p_end", "i_end").alias("end_b"),
        pick("p_rid", "i_rid").alias("rid_b"),
    )
    return pairs.dropDuplicates(["rid_a", "rid_b"]).select("start_a", "end_a", "start_b", "end_b")


def read_ip_rules(lines: DataFrame) -> DataFrame:
    """Parse the export and fail if two different rule lines overlap."""
    rules = parse_ip_rules(lines)
    clash = overlapping_rule_pairs(_numbered_rules(lines).where("copy = 1")).limit(1).collect()
    if clash:
        r = clash[0]
        raise OverlappingRulesError(
            f"IP rules overlap: [{r.start_a}, {r.end_a}] and [{r.start_b}, {r.end_b}]"
        )
    return rules


def validate_ip_rules(lines: DataFrame) -> DataFrame:
    """One row per problem: malformed lines and overlapping rule pairs."""
    malformed = malformed_rule_lines(lines).select(
        F.lit("malformed").alias("problem"),
        "line",
        *[F.lit(None).cast("bigint").alias(c) for c in ("start_a", "end_a", "start_b", "end_b")],
    )
    overlaps = overlapping_rule_pairs(_numbered_rules(lines)).select(
        F.lit("overlap").alias("problem"),
        F.lit(None).cast("string").alias("line"),
        "start_a",
        "end_a",
        "start_b",
        "end_b",
    )
    return malformed.unionByName(overlaps)
