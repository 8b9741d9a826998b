"""Find benchmark passages in training documents, also where words were replaced.

Spaced seeds are fixed masks over a few consecutive words: only the words at
the marked positions are hashed, so a replaced word at any other position does
not hide a match.  Seed hashes of documents and benchmark items are joined, and
each pair gives an alignment of the two.  Every alignment is verified once, word by
word: its longest stretch that agrees in at least four of five words must be long enough.

A filter of fixed size, with one bit per benchmark hash, keeps nearly all other
hashes of the documents from being joined at all.  Texts are known by their SHA-256
until they are verified, so only texts that share a seed are moved, if any are.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pandas.util import hash_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconflow.llm.bitmaps import as_bytes, bitmap, may_hold, slot
from beaconflow.llm.slices import by_size
from beaconflow.llm.staging import read_table, skew_join, small_batches, staged

# Each mask selects five words.  Together they hit every stretch of eight words
# or more that agrees in four of five, wherever the replaced words stand.
MASKS = ("11111", "111011", "11010011")
SHORTEST = 8  # words of the shortest item that is looked for
MISMATCH = 4  # a replaced word weighs as much as four equal ones: at least 80 percent agree
_WORD = re.compile(r"\w+")
_BASE = np.uint64(0x9E3779B97F4A7C15)
LEAK = ("item_id", "doc_word", "item_word", "n_words", "n_equal")


def _words(text: str | None) -> list[str]:
    return _WORD.findall(text.lower()) if text else []


def seeds(texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The number of the text, first word and hash of every seed in some lists of words."""
    sizes = np.array([len(t) for t in texts], np.int64)
    words = np.array([w for t in texts for w in t], dtype=object)
    hashes = hash_array(words, categorize=False) if len(words) else np.zeros(0, np.uint64)
    text = np.repeat(np.arange(len(texts)), sizes)
    place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    found = []
    for number, mask in enumerate(MASKS):
        n = max(len(words) - len(mask) + 1, 0)
        keys = np.full(n, number, np.uint64)
        for k in (k for k, bit in enumerate(mask) if bit == "1"):
            keys = (keys ^ hashes[k : k + n]) * _BASE
            keys ^= keys >> np.uint64(29)
        at = np.flatnonzero(text[:n] == text[len(words) - n :])  # windows within one text
        found.append((text[at], place[at], keys[at].view(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _plain_items(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        words = [_words(t) for t in b["text"]]
        long_enough = [len(w) >= SHORTEST for w in words]
        yield pd.DataFrame({"item_id": b["item_id"], "words": [" ".join(w) for w in words]})[long_enough]


def _item_seeds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        item, place, key = seeds([w.split(" ") for w in b["words"]])
        yield pd.DataFrame({"item": b["item"].to_numpy()[item], "item_at": place, "seed": key})


def _marked(rows: DataFrame, key: Column, known: DataFrame) -> DataFrame:
    """``rows`` with ``near``, which is false only where the bit of ``key`` is not set."""
    at = F.bitmap_bit_position(slot(key))
    byte = F.conv(F.hex(F.substring("bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    joined = rows.join(F.broadcast(known), F.bitmap_bucket_number(slot(key)) == F.col("part"), "left")
    return joined.select(*rows.columns, F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False)).alias("near"))


def _shared_seeds(known: np.ndarray):
    """The seeds of each text whose bit is set."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for texts in by_size(b["text"]):
                text, place, key = seeds([_words(t) for t in texts])
                hit = np.flatnonzero(may_hold(known, key))
                digest = b["digest"].loc[texts.index].to_numpy()
                yield pd.DataFrame({"digest": digest[text[hit]], "doc_at": place[hit], "seed": key[hit]})

    return find


def _longest_stretch(equal: np.ndarray, need: int) -> tuple[int, int]:
    """Bounds of the longest stretch in which at least four of five words are equal.

    Replaced words at its ends are left out as long as ``need`` words remain.
    """
    total = np.concatenate(([0], np.cumsum(np.where(equal, 1, -MISMATCH))))
    starts = np.searchsorted(-np.minimum.accumulate(total), -total)  # the first place with no larger sum
    end = int(np.argmax(np.arange(len(total)) - starts))
    start = int(starts[end])
    if end - start > need:
        same = start + np.flatnonzero(equal[start:end])
        end = max(int(same[-1]) + 1, start + need)
        start = min(int(same[0]), end - need)
    return start, end


def passages(words: list[str], items: Iterable, min_words: int) -> list[tuple[int, int, int, int, int]]:
    """The best verified passage of each of ``items(item_id, words, shifts)``, as named in ``LEAK``."""
    text, found = np.array(words, dtype=object), []
    for item_id, item_words, shifts in items:
        item = np.array(item_words.split(" "), dtype=object)
        need, hits = min(min_words, len(item)), []
        for shift in shifts:
            first = max(0, -shift)
            equal = text[shift + first : shift + len(item)] == item[first : len(text) - shift]
            start, end = _longest_stretch(equal, need)
            if end - start >= need:
                hits.append((item_id, shift + first + start, first + start, end - start, int(equal[start:end].sum())))
        if hits:
            found.append(max(hits, key=lambda h: (h[4], -h[1])))
    return sorted(found)


def _verified(text: Column, items: Column, min_words: int) -> Column:
    @F.pandas_udf("array<struct<item_id:long,doc_word:int,item_word:int,n_words:int,n_equal:int>>")
    def verify(texts: pd.Series, items: pd.Series) -> pd.Series:
        rows = []
        for t, found in zip(texts, items, strict=True):
            of_item = [] if found is None else [(i["item_id"], i["words"], i["shifts"]) for i in found]
            rows.append([dict(zip(LEAK, p, strict=True)) for p in passages(_words(t), of_item, min_words)] if of_item else [])
        return pd.Series(rows, dtype=object)

    return verify(F.when(items.isNotNull(), text), items)


def _alignments(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``digest, items``: the items that share a seed with a text, and how far they are shifted."""
    plain = benchmark.where("item_id is not null").select("item_id", "text").mapInPandas(_plain_items, "item_id long, words string")
    items = staged(plain.groupBy("words").agg(F.min("item_id").alias("item_id")).withColumn("item", F.monotonically_increasing_id()), "items")
    of_items = staged(items.select("item", "words").mapInPandas(_item_seeds, "item long, item_at int, seed long"), "item-seeds")

    texts = docs.where("text is not null").select("text", _digest(F.col("text")).alias("digest"))
    known = as_bytes(bitmap(of_items, "seed"))
    of_docs = staged(texts.mapInPandas(_shared_seeds(known), "digest binary, doc_at int, seed long"), "document-seeds")
    aligned = skew_join(of_docs, of_items, "seed", "digest").select("digest", "item", (F.col("doc_at") - F.col("item_at")).alias("shift")).distinct()
    by_item = aligned.groupBy("digest", "item").agg(F.collect_list("shift").alias("shifts")).join(items, "item")
    return staged(by_item.groupBy("digest").agg(F.collect_list(F.struct("item_id", "words", "shifts")).alias("items")), "alignments")


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _with_leaks(docs: DataFrame, benchmark: DataFrame, min_words: int) -> tuple[DataFrame, DataFrame]:
    """Every row of ``docs`` as a struct ``doc``: those with verified ``leaks``, maybe none, and those without a shared seed.

    The second part is told apart by a bitmap of the aligned texts, so it is not shuffled.
    """
    docs = small_batches(docs)
    aligned = _alignments(docs, benchmark)
    known = staged(bitmap(aligned.select(F.xxhash64("digest").alias("key")), "key"), "aligned-texts")
    rows = docs.select(F.struct("*").alias("doc"), _digest(F.col("text")).alias("digest"))
    rows = _marked(rows, F.xxhash64("digest"), known)
    found = skew_join(rows.where("near"), aligned, "digest", "doc.doc_id", "left")
    return found.select("doc", _verified(F.col("doc.text"), F.col("items"), min_words).alias("leaks")), rows.where("not near").select("doc")


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_words: int = 12) -> DataFrame:
    """One row per document and benchmark item found in it.

    A passage counts from ``min_words`` words on, or when it is the whole item.
    Items under eight words are too short to tell and find nothing, like null
    or empty texts.  Items with equal words are reported once, under the
    smallest id.  Documents without a passage give no row; repeated documents
    repeat theirs.  Empty tables give an empty result.
    """
    found, _ = _with_leaks(docs.select("doc_id", "text"), benchmark, min_words)
    return found.select("doc.doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def without_leaks(docs: DataFrame, benchmark: DataFrame, min_words: int = 12) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    found, others = _with_leaks(docs, benchmark, min_words)
    return found.where(F.size("leaks") == 0).select("doc").unionByName(others).select("doc.*")


def document_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    return find_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
