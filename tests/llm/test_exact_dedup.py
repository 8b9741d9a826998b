"""Exact duplicates against a plain comparison of the texts (all texts are made up)."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from beaconflow.llm.exact_dedup import exact_groups

SCHEMA = "doc_id long, text string, ids string"


def _expected(rows):
    groups = {}
    for at, (doc_id, text, _) in enumerate(rows):
        plain = re.sub("[\x20\x09-\x0D]", "", text or "")
        groups.setdefault(plain, []).append((-len(text or ""), doc_id is None, doc_id or 0, at))
    out = []
    for plain, members in groups.items():
        keep = min(members)
        for m in members:
            doc_id, keep_id = rows[m[3]][0], rows[keep[3]][0]
            out.append((doc_id, keep_id, len(members), hashlib.sha256(plain.encode()).hexdigest()))
    return sorted(out, key=str)


def _rows():
    rng = random.Random(5)
    words = ["alpha", "beta,", "gamma.", "déjà", "\U0001f600", "x" * 900]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 400))) for _ in range(12)]
    texts += [texts[0].replace(" ", "\n"), texts[1] + " \t", texts[2][:-1], None, "", " \n ", "y" * 9001, "y" * 9000, "　", "a b", "ab"]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, texts[0], "x"), (3, texts[3], "x"), (3, texts[3], "x"), (None, "alone", None)]
    return rows + [(1000 + i, "the same text", None) for i in range(300)]


def test_equal_texts_are_one_group(spark):
    rows = _rows()
    got = exact_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=str) == _expected(rows)
    kept = [r.text_sha256 for r in got if r.kept]
    assert len(kept) == len(set(kept)) == len({r.text_sha256 for r in got})
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_chunks_that_share_an_identifier_stay_apart(spark):
    rows = _rows()[:60]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = exact_groups(docs, identifier=lambda chunk: F.length(chunk).cast("long") % 3).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=str) == _expected(rows)


def test_no_documents(spark):
    assert exact_groups(spark.createDataFrame([], SCHEMA)).collect() == []
