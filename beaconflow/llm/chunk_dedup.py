"""Find passages that repeat across documents by content-defined chunking.

A gear hash rolls over the text, and a chunk ends wherever the hash of the last
characters is small.  Chunk borders thus depend on nearby text only: inserting
words before a passage shifts it but leaves its chunks the same.  Neighbouring
chunks that just reach the wanted number of words make up a stretch, and
stretches are matched by digest, so another document must hold one as a whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconflow.llm.bitmaps import as_bytes, bitmap, may_hold
from beaconflow.llm.staging import frequent, read_table, skew_join, small_batches, staged

MEAN_CHUNK = 24  # characters between borders, on average
APART = 8  # a border this close behind another one is none
_ODD = np.uint64(0x9E3779B97F4A7C15)


def stretches(text: str, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start and end (code points), words begun before each of them, and digest.

    The stretches are all runs of chunks with ``min_words`` words that lose them
    without their first or without their last chunk.  They cover every longer run.
    """
    c = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    gear = (c + np.uint64(1)) * _ODD
    gear ^= gear >> np.uint64(32)
    gear *= np.uint64(0xD6E8FEB86659FD93)
    rolling = (gear >> np.uint64(48)).astype(np.uint16)
    for step in (1, 2, 4, 8):  # sums gear values shifted by their distance, over 16 characters
        rolling[step:] += rolling[:-step].copy() << np.uint16(step)
    small = rolling < 65536 // MEAN_CHUNK
    seen = np.concatenate((np.zeros(APART + 1, np.int64), np.cumsum(small)))
    small &= seen[APART:-1] == seen[: -APART - 1]
    ends = np.flatnonzero(small) + 1
    if not len(ends) or ends[-1] != len(c):
        ends = np.append(ends, len(c))
    starts = np.concatenate(([0], ends[:-1]))
    blank = (c == 32) | ((c >= 9) & (c <= 13))
    begun = np.concatenate(([0], np.cumsum(~blank & np.concatenate(([True], blank[:-1])))))
    # A word cut by the start counts, whatever stands before it: equal stretches have equal counts.
    before, upto, each = begun[starts + 1] - ~blank[starts], begun[ends], np.arange(len(starts))
    last = np.maximum(np.searchsorted(upto, before + min_words), each)
    first = np.minimum(np.searchsorted(before, upto - min_words, "right") - 1, each)
    pairs = np.concatenate((each * len(each) + last, first * len(each) + each))
    pairs = np.unique(pairs[np.concatenate((last < len(each), first >= 0))])
    starts, ends = starts[pairs // len(each)], ends[pairs % len(each)]
    # A polynomial prefix sum gives every stretch's hash; its start is divided out by the inverse power.
    power = np.cumprod(np.full(len(c), _ODD))
    inverse = np.cumprod(np.full(len(c), np.uint64(pow(int(_ODD), -1, 1 << 64))))
    prefix = np.concatenate((np.zeros(1, np.uint64), np.cumsum(gear * power)))
    digest = (prefix[ends] - prefix[starts]) * inverse[starts] + (ends - starts).astype(np.uint64)
    digest = (digest ^ (digest >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return starts, ends, begun[starts], begun[ends], (digest ^ (digest >> np.uint64(29))).view(np.int64)


def _stretches_of(b: pd.DataFrame, min_words: int) -> Iterator[pd.DataFrame]:
    """The stretches of a batch of documents, some hundred texts at a time."""
    for part in np.array_split(np.arange(len(b)), len(b) // 500 + 1):
        rows = [(i, *stretches(t, min_words)) for i, t in zip(b["doc_id"].iloc[part], b["text"].iloc[part], strict=True) if t]
        if rows:
            ids, *columns = zip(*rows, strict=True)
            found = {"doc_id": np.repeat(np.array(ids, np.int64), [len(s) for s in columns[0]])}
            names = ("start", "end", "start_word", "end_word", "digest")
            yield pd.DataFrame(found | {n: np.concatenate(x) for n, x in zip(names, columns, strict=True)})


def _digests(min_words: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for found in _stretches_of(b, min_words):
                yield found[["doc_id", "digest"]]

    return find


def _candidates(min_words: int, known: np.ndarray) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """The stretches whose digest may be among the ``known`` ones."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for found in _stretches_of(b, min_words):
                yield found[may_hold(known, found["digest"].to_numpy())]

    return find


def merged(start: np.ndarray, end: np.ndarray, start_word: np.ndarray, end_word: np.ndarray, first_doc: np.ndarray) -> list[tuple[int, int, int, int]]:
    """``(start, end, words, first_doc)`` of the passages that a document's repeated stretches make up.

    Every place goes to the smallest document that any stretch over it was found in.
    """
    borders, at = np.unique(np.concatenate((start, end)), return_index=True)
    words = np.concatenate((start_word, end_word))[at]
    lo, hi = np.searchsorted(borders, start), np.searchsorted(borders, end)
    size = hi - lo
    offset = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    place, doc = np.repeat(lo, size) + offset, np.repeat(first_doc, size)
    none = np.iinfo(np.int64).max
    owner, across = np.full(len(borders), none), np.full(len(borders), none)
    np.minimum.at(owner, place, doc)
    np.minimum.at(across, place[offset > 0], doc[offset > 0])  # stretches that run over a border
    new = np.concatenate(([True], (owner[1:] != owner[:-1]) | (across[1:] != owner[1:])))
    edges = np.flatnonzero(new | (owner == none))
    return [
        (int(borders[i]), int(borders[j]), int(words[j] - words[i]), int(owner[i]))
        for i, j in zip(edges[:-1], edges[1:], strict=True) if owner[i] != none
    ]


def _merged_column(found: Column) -> Column:
    columns, names = ("start", "end", "start_word", "end_word", "first_doc"), ("start", "end", "words", "first_doc")

    @F.pandas_udf("array<struct<start:int,end:int,words:int,first_doc:long>>")
    def merge(start: pd.Series, end: pd.Series, start_word: pd.Series, end_word: pd.Series, first_doc: pd.Series) -> pd.Series:
        rows = zip(start, end, start_word, end_word, first_doc, strict=True)
        return pd.Series([[dict(zip(names, p, strict=True)) for p in merged(*row)] for row in rows], dtype=object)

    return merge(*[found[c] for c in columns])


def repeated_passages(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """One row per document that shares a passage with another one.

    ``passages`` lists ``start`` and ``end`` in code points, the number of words
    begun, ``first_doc`` (the smallest doc_id that has the text) and ``kept``,
    true where this document is the first.  ``min_words`` holds for the text
    shared with one other document; where parts of it have different first
    documents, each part is a passage of its own and may be shorter.  The
    characters up to the first border inside a passage and after the last one
    stay unmatched, so ``min_words`` should lie well below the length of the
    passages sought.  Repeats within one document do not count.  Null and empty
    texts and rows without a doc_id have no passages; an empty table gives an
    empty result.
    """
    texts = small_batches(docs).where("doc_id is not null").select("doc_id", "text")
    digests = texts.mapInPandas(_digests(min_words), "doc_id long, digest long").groupBy("digest")
    holders = digests.agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"), F.count("*").alias("n"))
    holders = staged(holders.where("first_doc < last_doc").drop("last_doc"), "shared-digests")
    # Most stretches stand in one document only.  Finding them again costs less than storing and joining them all.
    known = as_bytes(bitmap(holders, "digest"))
    found = texts.mapInPandas(
        _candidates(min_words, known), "doc_id long, start int, end int, start_word int, end_word int, digest long"
    )
    shared = skew_join(found, holders.drop("n"), "digest", "doc_id", hot=frequent(holders, "digest", "n"))
    by_doc = shared.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end", "start_word", "end_word", "first_doc")).alias("found"))
    passages = by_doc.select("doc_id", _merged_column(F.col("found")).alias("passages"))
    passages = passages.select("doc_id", F.transform("passages", lambda p: p.withField("kept", p["first_doc"] == F.col("doc_id"))).alias("passages"))
    surplus = F.filter("passages", lambda p: ~p["kept"])
    chars = F.aggregate(surplus, F.lit(0).cast("long"), lambda n, p: n + p["end"] - p["start"])
    return passages.select("doc_id", chars.alias("repeated_chars"), "passages")


def cut_out(text: Column, passages: Column) -> Column:
    """A text without its repeated passages, except where this document keeps them."""
    gone = F.filter(passages, lambda p: ~p["kept"])
    edges = F.concat(F.array(F.struct(F.lit(0).alias("end"))), F.transform(gone, lambda p: F.struct(p["end"].alias("end"))))
    stops = F.concat(F.transform(gone, lambda p: p["start"]), F.array(F.length(text)))
    kept = F.zip_with(edges, stops, lambda e, s: F.substring(text, e["end"] + 1, s - e["end"]))
    return F.when(passages.isNull(), text).otherwise(F.array_join(kept, ""))


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passages that documents share."""
    return repeated_passages(read_table(spark, sf_dir, "documents"))
