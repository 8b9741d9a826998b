"""Toxicity, language, vectors, components and WARC records."""

import time
import base64
import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from beaconflow.llm import language, neighbours, toxicity, warc
from beaconflow.llm.components import connected_components


def test_maximal_segments_equal_the_definition():
    def split(scores, lo, hi):
        """Take the best segment, then search on both sides of it."""
        sums = [(sum(scores[i:j]), i - j, i, j) for i in range(lo, hi) for j in range(i + 1, hi + 1)]
        best = max(sums, default=(0,))
        if best[0] <= 0:
            return []
        _, _, i, j = max(s for s in sums if s[0] == best[0])
        return split(scores, lo, i) + [(i, j, best[0])] + split(scores, j, hi)

    rng = random.Random(4)
    for _ in range(200):
        scores = [rng.choice([-1, 1]) * rng.random() for _ in range(rng.randrange(14))]
        got = toxicity.maximal_segments(np.array(scores))
        want = split(scores, 0, len(scores))
        assert [g[:2] for g in got] == [w[:2] for w in want]


def test_toxicity_on_unseen_texts(spark):
    rng = random.Random(6)
    rows = []
    for i in range(1_200):  # "grumble..." stands for an insult in this made-up language
        words = ["w" + str(rng.randrange(300)) for _ in range(rng.randrange(5, 80))]
        if i % 6 == 0:
            words[rng.randrange(len(words))] = "grumble" + str(rng.randrange(20))
        rows.append((i, " ".join(words), int(i % 6 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.where("doc_id < 900"))
    new = table.where("doc_id >= 900").unionByName(spark.createDataFrame([(-1, None, 0), (-2, "", 0)], table.schema))
    got = new.select("toxic", toxicity.toxicity(F.col("text"), model)["score"].alias("s")).collect()
    assert sum((r["s"] >= 0.3) == bool(r["toxic"]) for r in got) >= 0.95 * len(got)
    assert all(0 <= r["s"] <= 1 for r in got)


def test_language_uses_all_evidence(spark):
    text = {"en": "the cat and the dog with this house", "de": "der Hund und die Katze mit dem Haus", "fr": "le chien et la chatte avec une maison", "es": "el perro y la gata con una casa"}
    labelled = spark.createDataFrame([(i, t, lang) for i, (lang, t) in enumerate(sorted(text.items()) * 20)], "doc_id long, text string, lang string")
    model = language.fit_trigrams(labelled)
    pages = [(i, f"http://a.example/{lang}/x", f'<html lang="{lang}"><p>{t}</p>') for i, (lang, t) in enumerate(sorted(text.items()))]
    pages += [(10, "http://b.example/", "<p>zzz</p>"), (11, "http://b.example/", '<html lang="fr"><p>zzz</p>'), (12, None, None), (13, "", "<p>123</p>")]
    rows = language.identify(language.page_evidence(spark.createDataFrame(pages, "page_id long, url string, html string")), "page_id", model)
    got = {r["data"]["page_id"]: r["language"] for r in rows.collect()}
    assert [got[i] for i in range(4)] == sorted(text)
    assert got[11] == "fr" and got[12] is None and got[13] is None and len(got) == len(pages)


def test_neighbours(spark):
    rng = np.random.default_rng(1)
    x = rng.standard_normal((300, 12)).astype(np.float32)
    x[100:160] = x[100]  # copies
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 12), (902, [float("nan")] * 12), (903, [None] + [1.0] * 11), (904, [float("inf")] * 12)]
    got = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0, k=20).collect()
    exact = x.astype(float) @ x.astype(float).T
    for q in range(0, 300, 20):
        mine = sorted((r for r in got if r["query_id"] == q), key=lambda r: r["rank"])
        same = {i: 100 if 100 <= i < 160 else i for i in range(300)}
        want = sorted((i for i in range(300) if i != q), key=lambda i: (-exact[q, same[i]], i))[:20]
        assert [r["vec_id"] for r in mine] == want and [r["rank"] for r in mine] == list(range(1, 21))
    assert len(got) == 15 * 20


def test_recall_on_vectors_without_structure(spark):
    x = np.random.default_rng(2).standard_normal((9_000, 32))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = neighbours.nearest(table, F.col("vec_id") % 100 == 0, k=10).toPandas().groupby("query_id")["vec_id"].apply(set)
    found = 0
    for q, near in got.items():
        s = x @ x[q]
        s[q] = -np.inf
        found += len(near & set(np.argsort(-s)[:10]))
    assert found >= 0.9 * 10 * 90


def test_equally_near_vectors_come_in_order_of_their_ids(spark):
    rng = np.random.default_rng(5)
    rows = [(0, [1.0, 0.0, 0.0])] + [(i, [0.5, *rng.standard_normal(2).tolist()]) for i in rng.permutation(np.arange(1, 200)).tolist()]
    table = spark.createDataFrame(rows + rows[:9], "vec_id long, embedding array<double>")
    got = neighbours.nearest(table, F.col("vec_id") == 0).collect()
    assert [(r["rank"], r["vec_id"], r["score"]) for r in sorted(got, key=lambda r: r["rank"])] == [(i, i, 0.5) for i in range(1, 21)]


def test_grouped_vectors_need_a_small_window(spark):
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((400, 64)) * 3
    x = centres[rng.integers(0, 400, 20_000)] + rng.standard_normal((20_000, 64)) * 0.4
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    asks = F.col("vec_id") % 200 == 0
    for window in (None, 1_000):
        got = neighbours.nearest(table, asks, window=window).toPandas().groupby("query_id")["vec_id"].apply(set)
        found = sum(len(near & set(np.argsort(-(x @ x[q]))[1:21])) for q, near in got.items())
        assert len(got) == 100 and found >= 0.9 * 20 * 100


def test_components(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 180)] + [(5, 5), (None, 3), (200, 190), (190, 200)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 180)} | {190: 190, 200: 190}


def test_warc_records_keep_the_response_headers(spark):
    # The responses are made up for the test.
    lines = "WARC/1.1\r\nWARC-IP-Address: 192.0.2.7\r\nContent-Type: application/http;\r\n msgtype=response\r\nWARC-Payload-Digest: sha1:OLD\r\n"
    rows = [(1, "<urn:a>", "http://h.example/", "2020-01-01T00:00:00Z", "x", lines, None), (2, "<urn:b>", None, "2020-01-01T00:00:00Z", "x", None, "sha1:GIVEN")]
    names = "page_id long, response_id string, url string, date string, html string, headers string, payload_digest string"
    got = warc.derivative_records(spark.createDataFrame(rows, names)).collect()
    assert len(got) == 4
    for r in got:
        headers = r["headers"].split("\r\n")
        digests = [h for h in headers if h.startswith("WARC-Source-Payload-Digest")]
        assert digests == ["WARC-Source-Payload-Digest: sha1:" + ("OLD" if r["page_id"] == 1 else "GIVEN")]
        kept = {"WARC-Source-IP-Address: 192.0.2.7", "WARC-Source-Content-Type: application/http; msgtype=response"}
        assert kept & set(headers) == (kept if r["page_id"] == 1 else set())


def test_warc_records(spark, tmp_path):
    page = '<html lang="de"><title>A &amp; B</title><script>x<1</script><p>Gr&uuml;n</p><a href="/n?x=1">n</a>'
    pages = spark.createDataFrame([(1, "http://h.example/d/", page), (2, None, None)], "page_id long, url string, html string")
    rows = warc.derivative_records(warc.page_responses(pages, "2020-01-01T00:00:00Z"))
    got = {(r["page_id"], r["type"]): r for r in rows.collect()}
    assert len(got) == 4 and len({r["record_id"] for r in got.values()}) == 4
    text = got[1, "conversion"]
    assert text["block"] == "A & B\nGrün\nn"
    assert f"WARC-Refers-To: {text['refers_to']}\r\n" in text["headers"]
    digest = base64.b32encode(hashlib.sha1(text["block"].encode()).digest()).decode()
    assert f"WARC-Block-Digest: sha1:{digest}\r\nContent-Type: text/plain; charset=utf-8\r\nContent-Length: 13\r\n" in text["headers"]
    assert "outlink: http://h.example/n?x=1 a/@href\r\n" in got[1, "metadata"]["block"]
    warc.write_warc(rows, str(tmp_path / "out"))
    whole = b"".join(r[0] for r in spark.read.format("binaryFile").load(str(tmp_path / "out")).select("content").collect())
    assert whole[:2] == b"\x1f\x8b"


BROKEN = ["<a href=x ", "<script>", "<!-- ", "<title>", "<html lang ", "<", "</script ", "&lt"]


def test_pages_of_unclosed_tags_take_seconds(spark):
    pages = [(i, "http://a.example/x", tag * (3_000_000 // len(tag))) for i, tag in enumerate(BROKEN)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(4)
    start = time.monotonic()
    assert language.page_evidence(table).where("declared is not null").agg(F.sum(F.length("text"))).first()[0] >= 0
    assert warc.derivative_records(warc.page_responses(table, "2020-01-01T00:00:00Z")).agg(F.sum(F.length("block"))).first()[0] > 0
    assert time.monotonic() - start < 90


def test_warc_records_of_incomplete_and_repeated_responses(spark):
    rows = [(1, None, None, None, None), (2, "<urn:x:1>", "http://a.example/", None, "<p>x"), (2, "<urn:x:1>", "http://a.example/", None, "<p>x")]
    got = warc.derivative_records(spark.createDataFrame(rows, "page_id long, response_id string, url string, date string, html string")).collect()
    assert [r.refers_to for r in got] == ["<urn:page:1>"] * 2 + ["<urn:x:1>"] * 4
    assert len({r.record_id for r in got}) == 4 and {r.block for r in got if r.type == "conversion"} == {"", "x"}
    assert all("WARC-Date: 1970-01-01T00:00:00Z" in r.headers for r in got)
