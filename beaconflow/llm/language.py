"""Language identification by fusing independent evidence with Bayes' rule.

Four sources vote: the likelihood of the text's character trigrams, the
language a page declares in its markup, a language code in its address, and a
prior for its host.  Host priors are counted by grouped aggregation and smoothed
step by step: a host leans on its domain, a domain on the whole collection.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconflow.llm.staging import read_table, skew_join, small_batches, staged
from beaconflow.operators.joins import broadcast_if_small

LANGUAGES = ("de", "en", "es", "fr")
BUCKETS = 1 << 15
FIT_ROWS = 20_000  # expected bound on the labelled texts the trigram model is fitted on
TEMPER = 0.25  # trigrams overlap, so each counts for less than a whole observation
DECLARED_RIGHT = 0.9  # how often a declared language is taken to be true
ADDRESS_RIGHT = 0.8
SMOOTHING = 5.0  # rows' worth of the parent's prior that each host and domain starts with


def _buckets(text: str | None) -> np.ndarray:
    """Hash bucket of every character trigram that holds a letter."""
    if not text:
        return np.zeros(0, np.int64)
    text = f" {text.lower()} "
    c = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = ((c >= 97) & (c <= 122)) | (c >= 0xC0)
    c = np.where(letter, c, np.uint32(32))
    keep = letter[:-2] | letter[1:-1] | letter[2:]
    h = (c[:-2] * np.uint32(0x9E3779B1)) ^ (c[1:-1] * np.uint32(0x85EBCA77)) ^ (c[2:] * np.uint32(0xC2B2AE3D))
    return ((h * np.uint32(0x27D4EB2F)) >> np.uint32(17)).astype(np.int64)[keep]


def fit_trigrams(labelled: DataFrame, languages: tuple[str, ...] = LANGUAGES, max_rows: int = FIT_ROWS) -> np.ndarray:
    """Log-likelihood of each trigram bucket per language, from ``labelled(doc_id, text, lang)``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hits = np.zeros((len(languages), BUCKETS), np.int64)
        for b in batches:
            for text, lang in zip(b["text"], b["lang"], strict=True):
                np.add.at(hits[languages.index(lang)], _buckets(text), 1)
        k, bucket = np.nonzero(hits)
        yield pd.DataFrame({"k": k, "bucket": bucket, "n": hits[k, bucket]})

    rows = small_batches(labelled).where(F.col("lang").isin(*languages)).select("doc_id", "text", "lang")
    share = F.lit(rows.count())
    sample = rows.where(F.pmod(F.xxhash64("doc_id"), F.greatest(share, F.lit(1))) < max_rows)
    counts = sample.mapInPandas(count, "k int, bucket int, n long").groupBy("k", "bucket").agg(F.sum("n").alias("n")).toPandas()
    table = np.full((len(languages), BUCKETS), 0.5)
    table[counts["k"].to_numpy(int), counts["bucket"].to_numpy(int)] += counts["n"].to_numpy(float)
    return np.log(table / table.sum(axis=1, keepdims=True)).T.astype(np.float32)


def text_evidence(text: Column, model: np.ndarray) -> Column:
    """Log-likelihood per language as an array; null when the text has no letters."""

    @F.pandas_udf("array<double>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            out = []
            for t in texts:
                b = _buckets(t)
                ll = model[b].sum(axis=0, dtype=np.float64) * TEMPER
                out.append(ll - ll.max() if len(b) else None)
            yield pd.Series(out, dtype=object)

    return score(text)


def _vote(code: Column, right: float, languages: tuple[str, ...]) -> Column:
    """Log-likelihood of seeing ``code`` under each language; flat for unknown codes."""
    wrong = (1 - right) / (len(languages) - 1)
    known = F.coalesce(code.isin(*languages), F.lit(False))
    return F.array(*[F.when(known, F.log(F.when(code == lang, right).otherwise(wrong))).otherwise(0.0) for lang in languages])


def _plus(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: x + y)


def _posterior(scores: Column) -> Column:
    """Probabilities from log scores."""
    raised = F.transform(scores, lambda x: F.exp(x - F.array_max(scores)))
    return F.transform(raised, lambda x: x / F.aggregate(raised, F.lit(0.0), lambda s, y: s + y))


def host_priors(seen: DataFrame, languages: tuple[str, ...]) -> DataFrame:
    """``(host, prior)`` from ``seen(host, domain, scores)``: expected counts, smoothed from the top down.

    Rows without scores count nothing.  A filter on them would score every text twice.
    The counts are written once, as several steps need them and scoring texts is the costly part.
    """
    p = seen.select("host", "domain", _posterior(F.col("scores")).alias("p"))
    sums = [F.coalesce(F.sum(F.get("p", F.lit(k))), F.lit(0.0)).alias(f"s{k}") for k in range(len(languages))]
    hosts = staged(p.groupBy("host", "domain").agg(*sums), "hosts")
    ks = range(len(languages))
    top = hosts.agg(*[F.sum(f"s{k}") for k in ks]).first()
    total = sum(x or 0.0 for x in top)
    world = [((x or 0.0) + 1) / (total + len(languages)) for x in top]

    def smoothed(prefix: str, parent: list[Column]) -> list[Column]:
        size = sum((F.col(f"{prefix}{k}") for k in ks), F.lit(SMOOTHING))
        return [(F.col(f"{prefix}{k}") + SMOOTHING * parent[k]) / size for k in ks]

    domains = hosts.groupBy("domain").agg(*[F.sum(f"s{k}").alias(f"d{k}") for k in ks])
    domains = domains.select("domain", *[c.alias(f"q{k}") for k, c in enumerate(smoothed("d", [F.lit(w) for w in world]))])
    both = hosts.join(domains, "domain")
    return both.select("host", F.array(*[F.log(c) for c in smoothed("s", [F.col(f"q{k}") for k in ks])]).alias("prior"))


def identify(rows: DataFrame, key: str, model: np.ndarray, languages: tuple[str, ...] = LANGUAGES) -> DataFrame:
    """``rows`` with ``language`` and its probability ``certainty`` added.

    ``rows`` is ``(data, text, declared, address, host, domain)``; ``data`` is any
    struct to carry along, with a field ``key`` that tells its rows apart.  Texts
    without letters get no language.  Missing evidence is neutral, and a null
    host shares one prior.
    """
    text = text_evidence(F.col("text"), model)
    votes = _plus(_vote(F.col("declared"), DECLARED_RIGHT, languages), _vote(F.col("address"), ADDRESS_RIGHT, languages))
    seen = rows.select("data", F.coalesce("host", F.lit("")).alias("host"), F.coalesce("domain", F.lit("")).alias("domain"), text.alias("likelihood"), votes.alias("votes"))
    priors = host_priors(seen.select("host", "domain", _plus(F.col("likelihood"), F.col("votes")).alias("scores")), languages)
    small = broadcast_if_small(priors)
    if small is priors:
        joined = skew_join(seen.withColumn("_row", F.col(f"data.{key}")), priors, "host", "_row", "left")
    else:
        joined = seen.join(small, "host", "left")
    fused = joined.select("data", _posterior(_plus(_plus(F.col("likelihood"), F.col("votes")), F.col("prior"))).alias("p"))
    best = F.array_max("p")
    name = F.get(F.array(*map(F.lit, languages)), (F.array_position("p", best) - 1).cast("int"))
    return fused.select("data", name.alias("language"), best.alias("certainty"))


def page_evidence(pages: DataFrame) -> DataFrame:
    """The evidence that ``pages(page_id, url, html)`` hold."""
    host = F.lower(F.regexp_extract("url", r"(?i)^[a-z]+://(?:[^/@]*@)?([^/:?#]+)", 1))
    path = F.regexp_extract("url", r"(?i)^[a-z]+://[^/]+/([a-z]{2})(?:[-_][a-z]+)?(?:[/?#]|$)", 1)
    suffix = F.regexp_extract(host, r"\.([a-z]{2})$", 1)
    # What is never closed goes on to the end of the page, so each pattern reads a page once.
    declared = F.lower(F.regexp_extract("html", r"""(?i)<html\b[^>]*?(?:\slang\s*=\s*["']?([a-z]{2})|>|\z)""", 1))
    hidden = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[a-z/!?][^>]*(?:>|\z)|&[a-z0-9#]+;"
    plain = F.regexp_replace("html", hidden, " ")
    return pages.select(
        F.struct("page_id").alias("data"), plain.alias("text"), declared.alias("declared"),
        F.lower(F.when(path != "", path).otherwise(suffix)).alias("address"), host.alias("host"),
        F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1).alias("domain"),
    )


def keep_known_languages(docs: DataFrame, min_certainty: float = 0.5) -> DataFrame:
    """The documents with a recognised language, with all their columns.

    ``lang`` counts as the declared language and ``source`` as the host.
    Rejected are texts that are null, empty or without letters, and those whose
    best language stays under ``min_certainty``.
    """
    model = fit_trigrams(docs)
    rows = docs.select(F.struct("*").alias("data"), "text", F.lower("lang").alias("declared"), F.lit(None).cast("string").alias("address"), F.col("source").alias("host"), F.lit("").alias("domain"))
    found = identify(rows, "doc_id", model).where(F.col("certainty") >= min_certainty)
    return found.select(*[F.col(f"data.`{c}`").alias(c) for c in docs.columns])


def page_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every web page; the text model is fitted on labelled documents."""
    model = fit_trigrams(read_table(spark, sf_dir, "documents"))
    return identify(page_evidence(read_table(spark, sf_dir, "pages")), "page_id", model).select("data.page_id", "language", "certainty")
