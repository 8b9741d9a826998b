"""Toxicity scores from the highest-scoring passages of a text.

Every word gets the log-odds of occurring in toxic texts.  Counts are smoothed
with Dirichlet priors along a chain of prefixes: a word leans on its longest
prefix, that one on the next shorter, so unseen inflections inherit evidence.
One linear scan then finds all passages whose summed log-odds cannot be
improved by growing or shrinking.  Under harmless text the best sum of a text
follows an extreme-value law that depends on its length; the surprise of the
passages under that law is calibrated to a probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pandas.util import hash_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconflow.llm.slices import by_size
from beaconflow.llm.staging import read_table, small_batches

BUCKETS = 1 << 20
PREFIXES = (4, 5, 6, 7)  # then the whole word
PRIOR = 2.0  # texts' worth of the parent's odds that each feature starts with
DRIFT = 1.0  # taken from every word, so that harmless text sums to less than nothing
FIT_ROWS = 50_000  # expected bound on the labelled texts the model is fitted on
_WORD = re.compile(r"\w+")


def _features(words: np.ndarray) -> np.ndarray:
    """Hash bucket of each prefix of each word, and of the word itself: one row per word."""
    columns = [np.array([w[:n] for w in words], dtype=object) for n in PREFIXES]
    columns.append(np.array([w + " " for w in words], dtype=object))
    return np.stack([hash_array(c, categorize=False) % np.uint64(BUCKETS) for c in columns], axis=1).astype(np.int64)


def _tokens(text: str | None) -> list[str]:
    return _WORD.findall(text.lower()) if text else []


@dataclass
class ToxicityModel:
    toxic: np.ndarray  # toxic texts per feature bucket
    clean: np.ndarray
    base: float  # share of toxic texts
    slope: float = 1.0  # of the extreme-value law of the best passage
    offset: float = 0.0
    weights: tuple[float, float] = (0.0, 1.0)  # calibration of the surprise

    def word_scores(self, words: np.ndarray) -> np.ndarray:
        """Smoothed log-odds of each distinct word, less the drift."""
        odds = np.full(len(words), self.base)
        if len(words):
            for bucket in _features(words).T:
                odds = (self.toxic[bucket] + PRIOR * odds) / (self.toxic[bucket] + self.clean[bucket] + PRIOR)
        return np.log(odds / (1 - odds)) - np.log(self.base / (1 - self.base)) - DRIFT

    def passages(self, texts: pd.Series) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
        """Word count and maximal passages of each text."""
        for part in by_size(texts):
            yield from self._passages(part)

    def _passages(self, texts: pd.Series) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
        words = [_tokens(t) for t in texts]
        codes, distinct = pd.factorize(np.array([w for ws in words for w in ws], dtype=object))
        scores = self.word_scores(np.asarray(distinct, dtype=object))[codes] if len(codes) else np.zeros(0)
        start = 0
        for ws in words:
            yield len(ws), maximal_segments(scores[start : start + len(ws)])
            start += len(ws)

    def surprise(self, n_words: int, found: list[tuple[int, int, float]]) -> float:
        """How unlikely the passages are in harmless text of this length, summed over them."""
        room = np.log(max(n_words, 1))
        return sum(max(0.0, self.slope * s - self.offset - room) for _, _, s in found)

    def probability(self, surprise: float) -> float:
        a, b = self.weights
        return float(1 / (1 + np.exp(-np.clip(a + b * np.log1p(surprise), -30, 30))))


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as ``(start, end, sum)``, by start, in linear time.

    A segment is maximal if every part of it sums to less, and no longer
    segment around it has that property.
    """
    total = np.concatenate(([0.0], np.cumsum(scores)))
    stack: list[tuple[int, int, float, float, int]] = []  # start, end, sum before, sum after, nearest with a smaller sum before
    for i in np.flatnonzero(scores > 0):
        start, end, left, right = int(i), int(i) + 1, total[i], total[i + 1]
        while True:
            j = len(stack) - 1
            while j >= 0 and stack[j][2] >= left:
                j = stack[j][4]
            if j < 0 or stack[j][3] >= right:
                break
            start, left = stack[j][0], stack[j][2]
            del stack[j:]
        stack.append((start, end, left, right, j))
    return [(s, e, float(r - b)) for s, e, b, r, _ in stack]


def fit_toxicity(labelled: DataFrame, max_rows: int = FIT_ROWS) -> ToxicityModel:
    """Fit on ``labelled(doc_id, text, toxic)``.

    Three quarters of the texts give the word counts and the rest, which the
    counts have not seen, the extreme-value law and the calibration.  Rows
    without a 0 or 1 label are ignored.  Without both labels every score is low.
    """
    rows = labelled.select("doc_id", "text", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    fold = F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(4))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hits, texts = np.zeros((2, BUCKETS), np.int32), np.zeros(2, np.int64)
        for b in batches:
            for text, label in zip(b["text"], b["toxic"], strict=True):
                words = np.array(sorted(set(_tokens(text))), dtype=object)
                texts[label] += 1
                if len(words):
                    hits[label][np.unique(_features(words))] += 1
        label, bucket = np.nonzero(hits)
        yield pd.DataFrame({"label": label, "bucket": bucket, "n": hits[label, bucket]})
        yield pd.DataFrame({"label": [0, 1], "bucket": -1, "n": texts})

    counts = rows.where(fold > 0).mapInPandas(count, "label int, bucket int, n long").groupBy("bucket").agg(
        F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0)).alias("clean"),
        F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("toxic"),
    ).toPandas().set_index("bucket")
    clean, toxic = counts.loc[-1] if -1 in counts.index else (0, 0)
    counts = counts[counts.index >= 0]
    model = ToxicityModel(np.zeros(BUCKETS), np.zeros(BUCKETS), (toxic + 1) / (toxic + clean + 2))
    model.toxic[counts.index], model.clean[counts.index] = counts["toxic"], counts["clean"]

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = list(model.passages(b["text"]))
            sums = [[s for _, _, s in f] for _, f in found]
            yield pd.DataFrame({"toxic": b["toxic"].to_numpy(), "n_words": [n for n, _ in found], "sums": sums})

    held = rows.where(fold == 0).mapInPandas(best, "toxic int, n_words int, sums array<double>").toPandas()
    _calibrate(model, held)
    return model


def _calibrate(model: ToxicityModel, held: pd.DataFrame) -> None:
    """Fit the law of the best sum in harmless texts, then a logistic curve on the surprise."""
    top = np.array([max(s, default=0.0) for s in held["sums"]], float)
    rest = held["toxic"].to_numpy(int) == 0
    if rest.sum() < 10 or rest.all():
        model.weights = (-3.0, 1.0)
        return
    room = np.log(np.maximum(held["n_words"].to_numpy(float), 1))
    # A Gumbel variable has variance pi^2 / 6 / slope^2 and mean (offset + Euler's constant) / slope.
    model.slope = float(np.pi / np.sqrt(6) / max(top[rest].std(), 0.1))
    model.offset = float((model.slope * top[rest] - room[rest]).mean() - np.euler_gamma)
    x = np.log1p([model.surprise(n, [(0, 0, v) for v in s]) for n, s in zip(held["n_words"], held["sums"], strict=True)])
    y, w = 1.0 - rest, np.zeros(2)
    design = np.stack([np.ones_like(x), x], axis=1)
    for _ in range(50):  # Newton's method with a light ridge
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        w += np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2), design.T @ (y - p) - 0.1 * w)
    model.weights = (float(w[0]), float(w[1]))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """``struct<score, passages>``; passages are ``(first word, end word, log-odds)`` that stand out.

    Null and empty texts have no passages and the lowest score.
    """

    @F.pandas_udf("score double, passages array<struct<start:int,end:int,log_odds:double>>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            score, passages = [], []
            for n, found in model.passages(texts):
                found = [p for p in found if model.surprise(n, [p]) > 0]
                score.append(model.probability(model.surprise(n, found)))
                passages.append([{"start": s, "end": e, "log_odds": v} for s, e, v in found])
            yield pd.DataFrame({"score": score, "passages": passages})

    return run(text)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for every document; a quarter of the ids never gives labels."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))
    usable = labels.where("toxic is not null").where(~held_out).select("doc_id", "toxic").dropDuplicates(["doc_id"])
    share = F.lit(max(usable.count(), 1))
    sample = usable.where(F.pmod(F.xxhash64("doc_id"), share) < FIT_ROWS)
    model = fit_toxicity(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))
    scored = small_batches(docs).select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model).alias("t"))
    return scored.select("doc_id", "held_out", "t.score", (F.col("t.score") >= 0.3).cast("int").alias("predicted"), "t.passages")
