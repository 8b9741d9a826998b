"""Find licence notices in texts with a positional index of rare words.

Every notice is indexed by its rarest words (by inverse document frequency
over the scanned corpus) and their positions.  A text's occurrences of those
words point to places where the notice would have to start; the place stands
if the notice's other rare words are at the same relative positions and its
key phrase is there word for word.  All of it runs in Spark's own expressions,
next to the scan and without a shuffle of texts.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconflow.llm.staging import read_table

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that alone name a licence, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Notices by label: the words of the notice, and the phrase in it that must not differ.
NOTICES = {
    "agpl-3.0": ("under the terms of the gnu affero general public license", "gnu affero general public license"),
    "apache-2.0": ("licensed under the apache license version 2 0", "apache license version 2 0"),
    "bsd": ("redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    "cc-by-nc-4.0": ("licensed under cc by nc 4 0", "cc by nc 4 0"),
    "cc-by-sa-4.0": ("licensed under cc by sa 4 0", "cc by sa 4 0"),
    "gpl-3.0": ("licensed under the gnu general public license version 3", "gnu general public license version 3"),
    "isc": ("permission to use copy modify and or distribute this software for any purpose", "modify and or distribute this software"),
    "lgpl": ("under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    "mit": ("released under the mit license", "mit license"),
    "mit-text": ("permission is hereby granted free of charge to any person obtaining a copy", "hereby granted free of charge"),
    "mpl-2.0": ("subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
}
RARE_WORDS = 3


def _words(text: Column) -> Column:
    low = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(low, F.lit(WORD), F.lit(0))


def word_rarity(docs: DataFrame) -> dict[str, float]:
    """Inverse document frequency, over all of ``docs``, of the words that notices use."""
    vocabulary = sorted({w for p in PHRASES for w in p.split()} | {w for n, _ in NOTICES.values() for w in n.split()})
    used = F.array_intersect(_words(F.col("text")), F.array(*map(F.lit, vocabulary)))
    rows = docs.select(F.explode(F.concat(used, F.array(F.lit("")))).alias("w")).groupBy("w").count().collect()
    counts = {r["w"]: r["count"] for r in rows}
    total = counts.get("", 0)
    return {w: math.log((total + 1) / (counts.get(w, 0) + 1)) + 1e-6 for w in vocabulary}


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0.0), lambda s, x: s + x)


def _template(label: str, words: list[str], phrase: list[str], base: bool, rarity: dict[str, float]) -> tuple[Column, str]:
    """One notice (next rare words, key phrase, weights) and its anchor, the rarest word of the phrase."""
    order = sorted(range(len(words)), key=lambda i: (-rarity[words[i]], i))
    at = next(i for i in range(len(words)) if words[i : i + len(phrase)] == phrase)
    inside = [i for i in order if at <= i < at + len(phrase)]  # edits outside the phrase are allowed
    anchor, others = inside[0], inside[1:RARE_WORDS]
    return F.struct(
        F.lit(label).alias("label"),
        F.lit(base).alias("base"),
        F.lit(anchor - at).alias("anchor"),
        F.array(*[F.struct(F.lit(i - at).alias("at"), F.lit(words[i]).alias("word")) for i in others]).alias("others"),
        F.array(*map(F.lit, phrase)).alias("phrase"),
        F.lit(at).alias("lead"),
        F.array(*map(F.lit, words)).alias("words"),
        F.array(*[F.lit(rarity[w]) for w in words]).alias("weights"),
    ), words[anchor]


def scan_licences(docs: DataFrame) -> DataFrame:
    """One row per document with the licence notices found in its whole text.

    ``n_base``, ``first_word`` and ``last_word`` describe the places of
    ``PHRASES``; ``labels`` adds the notices.  ``score`` is the share of a
    notice, weighted by rarity, that stands in place at its best match (1 for
    a phrase, 0 without any).  Null and empty texts have no words.  Rows are
    independent, so repeated rows and ids do no harm.
    """
    docs = docs.select("doc_id", "text")
    rarity = word_rarity(docs)
    postings: dict[str, list[Column]] = {}
    for phrase, label in PHRASES.items():
        entry, anchor = _template(label, phrase.split(), phrase.split(), True, rarity)
        postings.setdefault(anchor, []).append(entry)
    for label, (notice, phrase) in NOTICES.items():
        entry, anchor = _template(label, notice.split(), phrase.split(), False, rarity)
        postings.setdefault(anchor, []).append(entry)

    words = F.col("words")
    index = F.create_map(*[c for w, ts in postings.items() for c in (F.lit(w), F.array(*ts))])
    spots = F.filter(F.transform(words, lambda w, i: F.when(w.isin(*postings), i)), lambda i: i.isNotNull())

    def word_at(i: Column) -> Column:
        return F.get(words, i)

    def matches(i: Column) -> Column:
        """The notices of the rare word at ``i`` that really stand around it."""
        def stands(t: Column) -> Column:
            start = i - t["anchor"]
            near = F.forall(t["others"], lambda o: F.coalesce(word_at(start + o["at"]) == o["word"], F.lit(False)))
            return (start >= 0) & near & (F.slice(words, F.greatest(start, F.lit(0)) + 1, F.size(t["phrase"])) == t["phrase"])

        def share(t: Column) -> Column:
            first = i - t["anchor"] - t["lead"]
            in_place = F.zip_with(
                F.transform(t["words"], lambda w, k: F.coalesce(word_at(first + k) == w, F.lit(False))), t["weights"],
                lambda same, weight: F.when(same, weight).otherwise(0.0),
            )
            return _total(in_place) / _total(t["weights"])

        return F.transform(
            F.filter(F.element_at(index, word_at(i)), stands),
            lambda t: F.struct(t["label"].alias("label"), t["base"].alias("base"), (i - t["anchor"]).alias("start"), share(t).alias("share")),
        )

    found = docs.select("doc_id", _words(F.col("text")).alias("words"))
    found = found.select("doc_id", F.size("words").cast("long").alias("n_words"), F.flatten(F.transform(spots, matches)).alias("m"))
    base = F.filter("m", lambda x: x["base"])

    def labels(a: Column) -> Column:
        return F.concat_ws(",", F.array_sort(F.array_distinct(F.transform(a, lambda x: x["label"]))))

    starts = F.transform(base, lambda x: x["start"].cast("long"))
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("m")).alias("labels"),
        F.coalesce(F.array_max(F.transform("m", lambda x: F.least(x["share"], F.lit(1.0)))), F.lit(0.0)).alias("score"),
    )


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return scan_licences(read_table(spark, sf_dir, "documents"))
