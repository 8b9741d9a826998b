"""Ranked word search over all documents by the Best Position Algorithm.

Documents are indexed in shards.  For each of its terms a shard has an impact list:
the documents that hold the term, those it counts most for first.  A search reads
the lists of its terms from the top, side by side.  Each document it meets is looked
up in all lists at once, which also marks its positions there as seen.  The best
position of a list is the end of its unbroken run of seen positions; no unseen
document can score more than the impacts at the best positions together.  The
search of a shard ends when that sum is strictly below the score of rank ``k``,
so equal scores are never cut off.

A document ``d`` scores, for each occurrence of a term in the query,
``w * (10**9 * tf div (1000 * tf + 8 * m))``, with ``w = floor(1000 * ln((2 N + 2) /
(2 df + 1)))`` and ``m = 25 + 75 * n * N div L``: ``tf`` occurrences in ``d``, ``n``
terms in ``d``, ``N`` documents with terms, ``L`` terms in all of them, ``df``
documents with the term.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beaconflow.llm.slices import by_size
from beaconflow.llm.staging import read_table, small_batches, staged

SHARD_POSTINGS = 4_000_000  # (document, term) pairs after which a shard is closed
BLOCK_ITEMS = 5_000  # queries that one task answers at a time
FIRST_DEPTH = 64  # positions read from each list at first; doubled each time
INDEX = "shard long, term string, df long, length long, docs binary, counts binary"
# Terms are runs of ASCII letters and digits and of all other characters beyond ASCII.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str) -> list[bytes]:
    """The terms of a text in order, with A-Z lower-cased."""
    return text.encode("utf-8", "replace").translate(_TERM_BYTES).split()


class _Shard:
    """Postings collected until the shard is full."""

    def __init__(self) -> None:
        self.codes: defaultdict[bytes, int] = defaultdict()
        self.codes.default_factory = self.codes.__len__
        self.pairs, self.counts, self.ids, self.sizes = [], [], [], []
        self.n_pairs = self.n_docs = 0

    def add(self, ids: np.ndarray, texts: pd.Series) -> None:
        found = [terms(t) for t in texts]
        sizes = np.array([len(f) for f in found], np.int64)
        codes = np.fromiter((self.codes[t] for f in found for t in f), np.int64, sizes.sum())
        docs = np.repeat(np.arange(self.n_docs, self.n_docs + len(found)), sizes)
        pairs, counts = np.unique(codes << 32 | docs, return_counts=True)
        self.pairs.append(pairs)
        self.counts.append(counts.astype(np.uint32))
        self.ids.append(ids)
        self.sizes.append(sizes)
        self.n_pairs += len(pairs)
        self.n_docs += len(found)

    def rows(self, shard: int) -> Iterator[pd.DataFrame]:
        """One row per term, and one without a term that lists the documents and their lengths."""
        pairs, counts, sizes = np.concatenate(self.pairs), np.concatenate(self.counts), np.concatenate(self.sizes)
        head = (shard, None, int((sizes > 0).sum()), int(sizes.sum()), np.concatenate(self.ids).tobytes(), sizes.tobytes())
        yield pd.DataFrame([head], columns=["shard", "term", "df", "length", "docs", "counts"])
        order = np.argsort(pairs, kind="stable")
        pairs, counts = pairs[order], counts[order]
        docs = (pairs & 0xFFFFFFFF).astype(np.uint32)
        ends = np.append(np.flatnonzero(np.diff(pairs >> 32)) + 1, len(pairs))
        names = list(self.codes)
        for part in np.array_split(np.arange(len(names)), len(names) // 20_000 + 1):
            rows = [
                (shard, names[i].decode(), int(b - a), None, docs[a:b].tobytes(), counts[a:b].tobytes())
                for i, a, b in zip(part, np.append(0, ends)[part], ends[part], strict=True)
            ]
            yield pd.DataFrame(rows, columns=["shard", "term", "df", "length", "docs", "counts"])


def _index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    number, shard = TaskContext.get().partitionId() << 32, _Shard()
    for b in batches:
        for texts in by_size(b["text"]):
            shard.add(b["doc_id"].loc[texts.index].to_numpy(np.int64), texts)
            if shard.n_pairs >= SHARD_POSTINGS:
                yield from shard.rows(number)
                number, shard = number + 1, _Shard()
    if shard.n_docs:
        yield from shard.rows(number)


def _item_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        rows = [(i, t.decode()) for i, text in zip(b["item_id"], b["text"], strict=True) for t in terms(text)]
        yield pd.DataFrame(rows, columns=["item_id", "term"])


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring rows of ``docs(doc_id, text)`` for each of ``items(item_id, text)``.

    Returns ``item_id, rank, doc_id, score``, highest score first and equal scores by
    doc_id; scores of 0 are left out.  Null texts have no terms.  Rows with a null id
    take no part.  Repeated documents each have their own rank; repeated items count
    once, and different texts under one item_id are one query.  Empty tables give an
    empty result, and other columns are ignored.
    """
    texts = small_batches(docs).where("doc_id is not null and text is not null").select("doc_id", "text")
    index = staged(texts.mapInPandas(_index, INDEX), "impact-index")
    heads = index.where("term is null")
    total = heads.agg(F.sum("df"), F.sum("length")).first()
    n_docs, n_terms = total[0] or 0, total[1] or 0

    asked = items.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    asked = asked.mapInPandas(_item_terms, "item_id long, term string").groupBy("item_id", "term").agg(F.count("*").alias("times"))
    asked = staged(asked, "queries")
    wanted = asked.select("term").distinct()
    lists = index.join(wanted, "term", "left_semi")
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.sum("df") + 1)))
    weights = lists.groupBy("term").agg(weight.alias("weight"))

    blocks = asked.select("item_id").distinct().count() // BLOCK_ITEMS + 1
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    of_block = asked.join(weights, "term").groupBy(F.pmod(F.xxhash64("item_id"), F.lit(blocks)).cast("int").alias("block")).agg(
        F.collect_list(F.struct("item_id", "term", (F.col("weight") * F.col("times")).alias("weight"))).alias("q")
    )
    queries = of_block.select("block", "q.item_id", "q.term", "q.weight")
    shards = heads.select(F.col("shard").alias("in_shard"), F.col("docs").alias("ids"), F.col("counts").alias("sizes"), every_block).join(queries, "block")
    lists = lists.select("shard", "term", "docs", "counts", every_block.alias("of_block"))
    found = shards.groupBy("in_shard", "block").cogroup(lists.groupBy("shard", "of_block")).applyInPandas(
        _searcher(k, n_docs, n_terms), "item_id long, doc_id long, score long"
    )
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


class ImpactList:
    """The documents of one term: by number for direct access, and by impact for reading from the top."""

    def __init__(self, docs: np.ndarray, impact: np.ndarray) -> None:
        self.docs, self.impact = docs, impact
        self.order = np.argsort(-impact, kind="stable")
        self.place = np.empty_like(self.order)
        self.place[self.order] = np.arange(len(docs))


def best_positions(lists: list[ImpactList], weights: list[int], size: int, k: int) -> np.ndarray:
    """The scores of ``size`` documents, complete for every one that can be among the ``k`` highest."""
    score = np.zeros(size, np.int64)
    met = np.zeros(size, bool)
    seen = [np.zeros(len(x.docs) + 1, bool) for x in lists]  # the last entry ends the run
    best = [0] * len(lists)
    start, depth = 0, FIRST_DEPTH
    while any(b < len(x.docs) for b, x in zip(best, lists, strict=True)):
        top = np.concatenate([x.docs[x.order[start : start + depth]] for x in lists])
        new = np.unique(top[~met[top]])
        met[new] = True
        limit = 0
        for i, (x, w) in enumerate(zip(lists, weights, strict=True)):
            at = np.minimum(np.searchsorted(x.docs, new), len(x.docs) - 1)
            hit = x.docs[at] == new
            at = at[hit]
            score[new[hit]] += w * x.impact[at]
            seen[i][x.place[at]] = True
            best[i] += int(seen[i][best[i] :].argmin())
            if best[i] < len(x.docs):
                limit += w * int(x.impact[x.order[best[i] - 1]])
        if met.sum() >= k and limit < np.partition(score, size - k)[size - k]:
            break
        start, depth = start + depth, 2 * depth
    return score


def _searcher(k: int, n_docs: int, n_terms: int):
    """The ``k`` best documents of one shard for each query of one block."""

    def run(shard: pd.DataFrame, lists: pd.DataFrame) -> pd.DataFrame:
        none = pd.DataFrame({"item_id": [], "doc_id": [], "score": []}).astype("int64")
        if shard.empty or lists.empty:
            return none
        head = shard.iloc[0]
        ids, sizes = np.frombuffer(head["ids"], np.int64), np.frombuffer(head["sizes"], np.int64)
        slow = 8 * (25 + 75 * sizes * n_docs // n_terms)
        index = {}
        for term, d, c in zip(lists["term"], lists["docs"], lists["counts"], strict=True):
            docs, tf = np.frombuffer(d, np.uint32), np.frombuffer(c, np.uint32).astype(np.int64)
            index[term] = ImpactList(docs, 1_000_000_000 * tf // (1000 * tf + slow[docs]))
        out = []
        query = pd.DataFrame({c: head[c] for c in ("item_id", "term", "weight")})
        for item, part in query[query["term"].isin(index.keys()) & (query["weight"] > 0)].groupby("item_id"):
            score = best_positions([index[t] for t in part["term"]], part["weight"].tolist(), len(ids), min(k, len(ids)))
            found = np.flatnonzero(score)
            if len(found) > k:
                found = found[score[found] >= np.partition(score[found], len(found) - k)[len(found) - k]]
            found = found[np.lexsort((ids[found], -score[found]))[:k]]
            out.append(pd.DataFrame({"item_id": item, "doc_id": ids[found], "score": score[found]}))
        return pd.concat(out) if out else none

    return run


def benchmark_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
