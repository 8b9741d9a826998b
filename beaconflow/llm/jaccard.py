"""Near-duplicate documents: an exact set-similarity join on word shingles.

Two texts link when the Jaccard similarity of their shingle sets reaches the
threshold.  The join is exact (up to collisions of 64-bit hashes):

1. Shingles are ordered rare first.  A link needs a common shingle among the
   first ``n - ceil(t * n) + 1`` of each set, so only that prefix is indexed.
2. Equal sets are one node, so exact copies are never paired.
3. Documents that share a prefix shingle are candidates if their sizes, the
   positions of the shared shingle and the spread of their hashes allow the
   threshold at all (length, positional and suffix filter).
   What passes is compared again by the sizes of 256 parts of the hash range:
   sets that differ in too many parts cannot agree in enough shingles.
4. Each remaining pair is verified once, on the whole sets.

Groups of thousands of near copies would give a quadratic number of pairs.
Only reachability matters, so each candidate is first compared with the few
most central texts that share a shingle with it.  The links found merge most of
the group, and then exactly the pairs that still lie in different components
are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beaconflow.llm.components import connected_components
from beaconflow.llm.shingles import shingle_sets
from beaconflow.llm.staging import read_table, skew_join, small_batches, staged

RARITY_BITS = 18  # shingle counts are kept in 2**18 hash buckets
PARTS = 256  # parts of the hash range whose sizes the second suffix filter compares
MEMBER_BITS = 24  # documents to reread are marked in a bitmap of 2**24 bits
PIVOTS = 8
POSTING = "shingle long, node long, n int, pos int, spread long"


def jaccard_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest doc_id reachable over links of at least
    ``percent`` percent similarity.  Texts shorter than ``width`` words count
    as one shingle.  Null, empty and blank texts have no shingles and are
    alone in their component.  Repeated rows give repeated results; rows with
    a null doc_id take part and keep the null.  An empty table gives an empty
    result, and other columns are ignored.
    """
    docs = small_batches(docs).select("doc_id", "text")
    seen = staged(docs.mapInPandas(_profiler(width), "doc_id long, n int, node long, parts binary, bucket int, hits long"), "profile")
    profile = seen.where("bucket is null").select("doc_id", "n", "node", "parts")
    order = _rarity(seen)
    postings = staged(_shared(docs.mapInPandas(_indexer(width, percent, order), POSTING)), "postings")

    near = staged(_verified(_pivot_pairs(postings, percent), docs, profile, width, percent), "similar")
    groups = connected_components(near)
    rest = _verified(_open_pairs(postings, groups, percent), docs, profile, width, percent)
    groups = connected_components(near.unionByName(rest))
    return _labelled(profile, groups)


def _labelled(profile: DataFrame, groups: DataFrame) -> DataFrame:
    """Every document with the smallest doc_id of its component."""
    nodes = profile.where("n > 0").groupBy("node").agg(F.min("doc_id").alias("first"))
    rooted = nodes.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = staged(skew_join(rooted.select("node", "root"), smallest, "root", "node").select("node", "component_id"), "named")
    many = profile.withColumn("node", F.when(F.col("n") > 0, F.col("node")))
    return skew_join(many, named, "node", "doc_id", "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _signature(s: np.ndarray) -> int:
    """One signed 64-bit number for a whole set."""
    with np.errstate(over="ignore"):
        mixed = (s ^ (s >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        total = np.bitwise_xor.reduce(mixed) + np.sum(mixed * (mixed | np.uint64(1)), dtype=np.uint64) + np.uint64(len(s))
    return int(total.astype(np.int64))


def _profiler(width: int):
    """Set size and signature per document, then how often each hash bucket occurs."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hits = np.zeros(1 << RARITY_BITS, np.int64)
        for b in batches:
            size, node, parts = [], [], []
            for s in shingle_sets(b["text"], width):
                size.append(len(s))
                node.append(_signature(s))
                parts.append(_part_sizes(s))
                np.add.at(hits, (s >> np.uint64(64 - RARITY_BITS)).astype(np.int64), 1)
            yield pd.DataFrame({"doc_id": b["doc_id"].astype("Int64"), "n": size, "node": node, "parts": parts, "bucket": None, "hits": None})
        used = np.flatnonzero(hits)
        for part in np.array_split(used, len(used) // 50_000 + 1):
            yield pd.DataFrame({"doc_id": None, "n": None, "node": None, "parts": None, "bucket": part, "hits": hits[part]})

    return run


def _rarity(seen: DataFrame) -> np.ndarray:
    """Occurrences per hash bucket over all documents; at most ``2**RARITY_BITS`` rows."""
    order = np.zeros(1 << RARITY_BITS, np.int64)
    rows = seen.where("bucket is not null").groupBy("bucket").agg(F.sum("hits").alias("hits")).toPandas()
    order[rows["bucket"].to_numpy(np.int64)] = rows["hits"].to_numpy(np.int64)
    return order


def _indexer(width: int, percent: int, order: np.ndarray):
    """The rare-first prefix of each distinct set of a partition."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        done = set()
        for b in batches:
            cols = [[], [], [], [], []]
            for s in shingle_sets(b["text"], width):
                n = len(s)
                node = _signature(s)
                if not n or node in done:
                    continue
                done.add(node)
                take = n - -(-percent * n // 100) + 1
                rare = np.argsort(order[(s >> np.uint64(64 - RARITY_BITS)).astype(np.int64)], kind="stable")[:take]
                cols[0].append(s[rare].view(np.int64))
                cols[1].append(np.full(take, node, np.int64))
                cols[2].append(np.full(take, n, np.int32))
                cols[3].append(np.arange(take, dtype=np.int32))
                cols[4].append(np.full(take, _spread(s), np.int64))
            if cols[0]:
                yield pd.DataFrame(dict(zip(("shingle", "node", "n", "pos", "spread"), map(np.concatenate, cols), strict=True)))

    return run


def _spread(s: np.ndarray) -> int:
    """How many hashes fall into each quarter of the hash range, 15 bits each."""
    cuts = np.searchsorted(s, np.array([1 << 62, 2 << 62, 3 << 62], np.uint64))
    sizes = np.minimum(np.diff(np.concatenate(([0], cuts, [len(s)]))), 0x7FFF)
    return int(sizes[0]) | int(sizes[1]) << 15 | int(sizes[2]) << 30 | int(sizes[3]) << 45


def _part_sizes(s: np.ndarray) -> bytes:
    """How many hashes fall into each of ``PARTS`` equal parts of the hash range, up to 255."""
    return np.minimum(np.bincount((s >> np.uint64(56)).astype(np.int64), minlength=PARTS), 255).astype(np.uint8).tobytes()


def _shared(postings: DataFrame) -> DataFrame:
    """Prefix shingles that at least two different sets have."""
    once = postings.repartition("shingle").groupBy("shingle", "node").agg(*[F.min(c).alias(c) for c in ("n", "pos", "spread")])
    return once.withColumn("df", F.count("*").over(Window.partitionBy("shingle"))).where("df > 1").drop("df")


def _may_reach(a: str, b: str, percent: int) -> Column:
    """Whether two postings of one shingle can belong to a similar pair."""
    need = f"ceil({percent}L * ({a}.n + {b}.n) / {100 + percent})"
    rest = f"1 + least({a}.n - {a}.pos, {b}.n - {b}.pos) - 1"
    apart = " + ".join(
        f"abs((shiftright({a}.spread, {k}) & 32767) - (shiftright({b}.spread, {k}) & 32767))" for k in (0, 15, 30, 45)
    )
    return F.expr(
        f"100L * least({a}.n, {b}.n) >= {percent}L * greatest({a}.n, {b}.n)"
        f" and {rest} >= {need} and {apart} <= {a}.n + {b}.n - 2 * {need}"
    )


def _pivot_pairs(postings: DataFrame, percent: int) -> DataFrame:
    """Each posting with the few most central ones of its shingle.

    A text with few edits has few rarer shingles before a shared one, so the
    smallest positions belong to the texts that most of a group links to.
    """
    me = F.struct("node", "n", "pos", "spread")
    w = Window.partitionBy("shingle").orderBy("pos", "node")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    pivots = F.array(*[F.nth_value(me, k + 1).over(whole) for k in range(PIVOTS)])
    both = postings.select("*", pivots.alias("pivots")).select(me.alias("x"), F.explode("pivots").alias("y"))
    return both.where("x.node <> y.node").where(_may_reach("x", "y", percent)).select(
        F.col("x.node").alias("a"), F.col("y.node").alias("b")
    ).distinct()


def _open_pairs(postings: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Every pair that shares a shingle, passes the filters and crosses components."""
    rooted = postings.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    w = Window.partitionBy("shingle")
    rooted = rooted.withColumn("open", F.min("root").over(w) < F.max("root").over(w)).where("open")
    rooted = staged(rooted.select("shingle", F.struct("node", "n", "pos", "spread", "root").alias("x")), "open")
    both = rooted.join(rooted.select("shingle", F.col("x").alias("y")), "shingle")
    return both.where("x.root <> y.root and x.node < y.node").where(_may_reach("x", "y", percent)).select(
        F.col("x.node").alias("a"), F.col("y.node").alias("b")
    ).distinct()


def _verified(pairs: DataFrame, docs: DataFrame, profile: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose whole sets reach the threshold."""
    pairs = pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    parts = profile.groupBy("node").agg(F.first("n").alias("n"), F.first("parts").alias("parts"))
    for end in ("a", "b"):
        pairs = staged(pairs, "pairs")
        side = parts.select(F.col("node").alias(end), F.col("n").alias(f"n{end}"), F.col("parts").alias(f"p{end}"))
        pairs = skew_join(pairs, side, end, "b" if end == "a" else "a")
    pairs = staged(pairs.mapInPandas(_part_filter(percent), "a long, b long"), "pairs")
    nodes = pairs.select(F.col("a").alias("node")).union(pairs.select(F.col("b").alias("node"))).distinct()
    wanted = nodes.join(profile.groupBy("node").agg(F.min(F.xxhash64("doc_id")).alias("key")), "node")
    marked = _bitmap(wanted)
    if not marked.any():
        return pairs
    sets = docs.select(F.xxhash64("doc_id").alias("key"), "text").mapInPandas(_set_reader(width, marked), "node long, s binary")
    # Equal texts can share a marked bit, so the first copy of each set is kept.
    sets = staged(sets.join(nodes, "node", "left_semi").dropDuplicates(["node"]), "sets")
    left = skew_join(pairs, sets.select(F.col("node").alias("a"), F.col("s").alias("sa")), "a", "b")
    both = skew_join(left, sets.select(F.col("node").alias("b"), F.col("s").alias("sb")), "b", "a")
    return both.mapInPandas(_checker(percent), "a long, b long")


def _bitmap(wanted: DataFrame) -> np.ndarray:
    """A membership bitmap of fixed size; a bit set by chance only costs a reread."""
    bit = F.pmod("key", F.lit(1 << MEMBER_BITS))
    words = wanted.select(F.floor(bit / 32).alias("w"), F.expr(f"shiftleft(1L, cast(pmod(key, {1 << MEMBER_BITS}) % 32 as int))").alias("m"))
    rows = words.groupBy("w").agg(F.bit_or("m").alias("m")).toPandas()
    marked = np.zeros(1 << (MEMBER_BITS - 5), np.uint32)
    marked[rows["w"].to_numpy(np.int64)] = rows["m"].to_numpy(np.int64).astype(np.uint32)
    return marked


def _part_filter(percent: int):
    """Drops pairs whose part sizes already show more differing shingles than the threshold allows."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                x, y = (np.frombuffer(b"".join(b[c]), np.uint8).reshape(-1, PARTS).astype(np.int16) for c in ("pa", "pb"))
                total = (b["na"] + b["nb"]).to_numpy(np.int64)
                allowed = total - 2 * -(-percent * total // (100 + percent))
                yield b.loc[np.abs(x - y).sum(axis=1, dtype=np.int64) <= allowed, ["a", "b"]]

    return run


def _set_reader(width: int, marked: np.ndarray):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        done = set()
        for b in batches:
            bit = b["key"].to_numpy(np.int64) % (1 << MEMBER_BITS)
            texts = b["text"][(marked[bit >> 5] >> (bit & 31).astype(np.uint32) & 1).astype(bool)]
            rows = [(node, s.tobytes()) for s in shingle_sets(texts, width) if (node := _signature(s)) not in done and not done.add(node)]
            yield pd.DataFrame(rows, columns=["node", "s"])

    return run


def _checker(percent: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            good = []
            for sa, sb in zip(b["sa"], b["sb"], strict=True):
                x, y = np.frombuffer(sa, np.uint64), np.frombuffer(sb, np.uint64)
                common = len(np.intersect1d(x, y, assume_unique=True))
                good.append(100 * common >= percent * (len(x) + len(y) - common))
            yield b.loc[good, ["a", "b"]]

    return run


def jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Components of documents whose 4-word shingles agree to 85 percent."""
    return jaccard_groups(read_table(spark, sf_dir, "documents"), width=4, percent=85)
