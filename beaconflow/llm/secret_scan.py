"""Find secrets in texts: known credential forms, and random strings a tokenizer cannot compress.

Ordinary text packs several characters into each token of a large vocabulary;
random keys do not.  A run of key characters whose characters-per-token ratio
is low is therefore reported, unless it has the form of a digest or an
identifier, which look random but are public.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from beaconflow.llm.staging import read_table, small_batches

# Credential forms: kind, pattern, the group that must be long enough, its least length.
_FORMS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}"), 0, 24),
)
_KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
KINDS = ("assign", "access", "hex", "random")

_RUN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
# Digests by their usual lengths, UUIDs, and plain numbers with separators.
_PUBLIC = re.compile(
    r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9+/_=-]+)"
)
# Splits text before merging; the vocabulary's own rule.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PIECE = 512  # long runs are encoded in pieces, so that the cost stays linear


@lru_cache(maxsize=2)
def _encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})


def find_secrets(text: str | None, encoding: tiktoken.Encoding, max_ratio: float) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` by start, in code points; null and empty texts have none."""
    if not text:
        return []
    low = text.lower()
    found = []
    for kind, pattern, group, least in _FORMS:
        if kind != "assign" or any(k in low for k in _KEYWORDS):
            found += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if len(m[group]) >= least]
    known = list(found)
    for m in _RUN.finditer(text):
        run = m[0]
        if _PUBLIC.fullmatch(run) or any(s < m.end() and m.start() < e for _, s, e in known):
            continue
        tokens = sum(len(encoding.encode_ordinary(run[i : i + _PIECE])) for i in range(0, len(run), _PIECE))
        if len(run) < max_ratio * tokens and any(c.isdigit() for c in run):
            found.append(("random", m.start(), m.end()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def secret_spans(text: Column, vocabulary: str | None = None, max_ratio: float = 2.2) -> Column:
    """The secrets of a text column as ``array<struct<kind, start, end>>``; never null.

    ``vocabulary`` is a tiktoken rank file, by default byte_bpe_50k.tiktoken
    in the folder that TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = _encoding(path)
        for texts in batches:
            yield pd.Series([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_secrets(t, encoding, max_ratio)] for t in texts], dtype=object)

    return scan(text)


def masked(text: str, spans: list[tuple[str, int, int]]) -> str:
    """A text with its secrets replaced by their kind in angle brackets."""
    parts, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def without_secrets(docs: DataFrame, vocabulary: str | None = None, max_ratio: float = 2.2) -> DataFrame:
    """``docs`` with every secret masked in ``text`` and ``n_chars`` brought up to date.

    All rows and columns stay; texts without secrets are returned unchanged.
    One function finds and masks, so that a task needs one Python process, and
    only changed texts come back from it.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    @F.pandas_udf(StringType())
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = _encoding(path)
        for texts in batches:
            found = (find_secrets(t, encoding, max_ratio) for t in texts)
            yield pd.Series([masked(t, spans) if spans else None for t, spans in zip(texts, found, strict=True)], dtype=object)

    found = small_batches(docs).select(F.struct("*").alias("doc"), clean(F.col("text")).alias("clean"))
    new = {
        "text": F.coalesce("clean", "doc.text"),
        "n_chars": F.when(F.col("clean").isNotNull(), F.length("clean").cast("long")).otherwise(F.col("doc.n_chars")) if "n_chars" in docs.columns else None,
    }
    return found.select(*[new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def scan_secrets(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """One row per document: counts per kind, and where its secrets stand.

    Spans are written ``kind:start:end`` and joined by commas; the digest
    covers those of the credential forms only.  Null texts count as empty.
    """
    found = small_batches(docs).select("doc_id", secret_spans(F.col("text"), vocabulary).alias("spans"))

    def joined(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"), count("random"),
    )


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document."""
    return scan_secrets(read_table(spark, sf_dir, "documents"))
