"""Secrets, licences, benchmark passages, repeats and pieces on small texts."""

import hashlib
import itertools
import os
import random
import re

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from beaconflow.llm import chunk_dedup, decontaminate, licence_scan, pieces, secret_scan

DOCS = "doc_id long, text string, spans string, n_chars long"


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "clash", len(t or "")) for i, t in enumerate(texts)], DOCS)


# All credentials below are made up for the test.
SECRETS = [
    ("token=abcdef", ["assign:0:12"]),
    ("secret=token:abcdefgh", []),  # the failing match takes the keyword with it
    ("PassWord: 'hunter22' api_key=x", ["assign:0:19"]),
    ("toKen=abcdef", []),
    ("é AKIA" + "A" * 16, ["access:2:22"]),
    ("AKIA" + "A" * 15, []),
    ("x" + "0a" * 12 + "g", ["hex:1:25"]),
    ("see kJ8xQ2vLp9ZrT4mWs7Yb1NcD for it", ["random:4:28"]),
    ("id 123e4567-e89b-12d3-a456-426614174000 internationalization-of-everything", []),
    (None, []),
    ("", []),
]


def test_secrets(spark):
    got = secret_scan.scan_secrets(docs(spark, [t for t, _ in SECRETS])).orderBy("doc_id").collect()
    for row, (_, spans) in zip(got, SECRETS, strict=True):
        assert row["spans"] == ",".join(spans)
        base = ",".join(s for s in spans if not s.startswith("random"))
        assert row["base_sha256"] == hashlib.sha256(base.encode()).hexdigest()


def test_masking_keeps_clean_rows(spark):
    table = docs(spark, ["a token=abcdef b", "plain", None])
    rows = secret_scan.without_secrets(table).orderBy("doc_id").collect()
    assert [(r["text"], r["n_chars"]) for r in rows] == [("a <assign> b", 12), ("plain", 5), (None, 0)]
    assert rows[0]["spans"] == "clash"


def test_licence_places_equal_a_scan(spark):
    rng = random.Random(3)
    parts = ["cc", "by", "BY-NC", "4.0", "Licensed under", "general", "public", "license", "all", "rights", "reserved", "é", "GNU", "\n"]
    texts = [" ".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(150)] + [None, "", "Released under the MIT License."]
    got = licence_scan.scan_licences(docs(spark, texts)).orderBy("doc_id").collect()
    for row, text in zip(got, texts, strict=True):
        words = re.findall(licence_scan.WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(i, label) for p, label in licence_scan.PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        assert (row["n_words"], row["n_base"]) == (len(words), len(places))
        assert (row["first_word"], row["last_word"]) == (min(places, default=(None,))[0], max(places, default=(None,))[0])
        assert row["base_labels"] == ",".join(sorted({label for _, label in places}))
        assert 0 <= row["score"] <= 1 and (row["score"] > 0) == bool(row["labels"])
    assert got[-1]["labels"] == "mit"


def test_leaks_tolerate_replaced_words(spark):
    rng = random.Random(1)
    def word():
        return "".join(rng.choices("abcdefgh", k=6))

    item = [word() for _ in range(40)]
    changed = [word() if i % 9 == 5 else w for i, w in enumerate(item)]
    texts = [" ".join([word() for _ in range(30)] + part) for part in (item, changed, item[:15], item[:8], [])] + [None, ""]
    bench = spark.createDataFrame([(7, " ".join(item)), (7, " ".join(item)), (8, "too short"), (9, None)], "item_id long, text string")
    rows = decontaminate.find_leaks(docs(spark, texts), bench).orderBy("doc_id").collect()
    assert [(r["doc_id"], r["item_id"], r["doc_word"], r["n_words"]) for r in rows] == [(0, 7, 30, 40), (1, 7, 30, 40), (2, 7, 30, 15)]
    assert [r["doc_id"] for r in decontaminate.without_leaks(docs(spark, texts), bench).orderBy("doc_id").collect()] == [3, 4, 5, 6]
    assert decontaminate.find_leaks(docs(spark, texts), bench.limit(0)).count() == 0


def test_leaks_are_found_wherever_words_are_replaced(spark):
    # The items and their damaged copies are made up for the test.
    bench, texts, want = [], [], []
    for n in range(8, 21):
        item = [f"w{n}x{k}" for k in range(n)]
        bench.append((n, " ".join(item)))
        for gone in itertools.combinations(range(n), n // 5):
            texts.append(" ".join(["x"] * 3 + ["x" if k in gone else w for k, w in enumerate(item)] + ["x"] * 3))
            want.append(n)
        texts.append(" ".join(item[: min(12, n) * 4 // 5 - 1] + ["x"] * n))
        want.append(None)
    rows = decontaminate.find_leaks(docs(spark, texts), spark.createDataFrame(bench, "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in rows) == [(i, n) for i, n in enumerate(want) if n]
    assert all(r["n_words"] >= min(12, r["item_id"]) and r["n_equal"] * 5 >= r["n_words"] * 4 for r in rows)


def test_leaks_equal_a_comparison_of_all_alignments(spark):
    rng = random.Random(6)
    items = [[rng.choice("abcdefgh") * 2 for _ in range(rng.randint(5, 30))] for _ in range(12)]
    texts = []
    for _ in range(120):
        copy = [w if rng.random() < 0.85 else "zz" for w in rng.choice(items)]
        texts.append([rng.choice("abcdefgh") * 2 for _ in range(rng.randrange(20))] + copy[rng.randrange(8) :])

    def holds(text, item):
        need = min(12, len(item))
        for shift in range(-len(item), len(text)):
            equal = [text[k + shift] == w for k, w in enumerate(item) if 0 <= k + shift < len(text)]
            total = [0, *itertools.accumulate(equal)]
            if any((total[b] - total[a]) * 5 >= (b - a) * 4 for a in range(len(equal)) for b in range(a + need, len(equal) + 1)):
                return True
        return False

    want = {(d, i) for d, t in enumerate(texts) for i, item in enumerate(items) if len(item) >= 8 and holds(t, item)}
    bench = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    table = docs(spark, [" ".join(t) for t in texts])
    assert {(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(table, bench).collect()} == want
    clean = {r["doc_id"] for r in decontaminate.without_leaks(table.withColumn("digest", F.lit(1)), bench).collect()}
    assert clean == set(range(len(texts))) - {d for d, _ in want} and 0 < len(clean) < len(texts)


def test_repeats_survive_shifts(spark):
    rng = random.Random(5)
    def some(n):
        return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))

    passage = some(60)
    texts = [some(40) + " " + passage, some(7) + " " + passage + " " + some(50), some(100), "a" * 20_000, None, "", some(9)]
    rows = chunk_dedup.repeated_passages(docs(spark, texts)).orderBy("doc_id").collect()
    assert [r["doc_id"] for r in rows] == [0, 1]
    for r in rows:
        (p,) = r["passages"]
        assert texts[r["doc_id"]][p["start"] : p["end"]] in passage
        assert (p["first_doc"], p["kept"]) == (0, r["doc_id"] == 0)
    both = docs(spark, texts).join(chunk_dedup.repeated_passages(docs(spark, texts)), "doc_id", "left")
    left = {r[0]: r[1] for r in both.select("doc_id", chunk_dedup.cut_out(F.col("text"), F.col("passages"))).collect()}
    assert left[0] == texts[0] and left[2] == texts[2] and left[4] is None
    assert len(left[1]) == len(texts[1]) - rows[1]["repeated_chars"]


def test_repeats_are_whole_and_stay_once(spark):
    rng = random.Random(8)
    def some(n):
        return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))

    p, q, phrases = some(60), some(60), [some(12) for _ in range(6)]
    # Document 1 repeats p and is the first with q; document 3 joins phrases that stand in different documents.
    texts = [p, p + " " + q, q, " ".join(phrases)] + [some(30) + " " + x + " " + some(30) for x in phrases]
    found = chunk_dedup.repeated_passages(docs(spark, texts))
    rows = {r["doc_id"]: r["passages"] for r in found.collect()}
    assert {i: [(x["first_doc"], x["kept"]) for x in r] for i, r in rows.items()} == {
        0: [(0, True)], 1: [(0, False), (1, True)], 2: [(1, False)],
    }
    both = docs(spark, texts).join(found, "doc_id", "left")
    left = {r[0]: r[1] for r in both.select("doc_id", chunk_dedup.cut_out(F.col("text"), F.col("passages"))).collect()}
    assert left[0] == p and left[1].endswith(q) and len(left[1]) < len(q) + 100 and len(left[2]) < 100
    assert left[3] == texts[3]


def test_every_shared_run_is_covered():
    rng = random.Random(4)
    text = " ".join("".join(rng.choices("abcdefghij", k=rng.choice((1, 3, 30)))) for _ in range(300))
    start, end, *_ = chunk_dedup.stretches(text, 0)
    chunks = sorted(set(zip(start.tolist(), end.tolist(), strict=True)))
    start, end, *_ = chunk_dedup.stretches(text, 20)
    found = list(zip(start.tolist(), end.tolist(), strict=True))
    for i, (a, _) in enumerate(chunks):
        for _, b in chunks[i:]:
            inside = [x for x in found if a <= x[0] and x[1] <= b]
            assert bool(inside) == (len(text[a:b].split()) >= 20)
            assert not inside or (min(inside)[0], max(x[1] for x in inside)) == (a, b)


def test_best_segmentation_equals_search():
    vocabulary = [("a", -3.0), ("b", -3.0), ("ab", -4.0), ("aba", -4.5), ("▁a", -3.5), ("▁", -2.0), ("bab", -5.0)]
    codec = pieces.PieceCodec(vocabulary + [None] * 256, list(range(7, 263)))
    score = dict(vocabulary)

    def search(s):
        if not s:
            return 0.0
        return max(score[p] + search(s[len(p) :]) for p in score if s.startswith(p))

    rng = random.Random(2)
    for _ in range(200):
        text = "".join(rng.choices("ab ", k=rng.randrange(9)))
        got = sum(vocabulary[i][1] for i in codec.encode(text))
        assert got == pytest.approx(search("▁" + text.replace(" ", "▁")))


def test_pieces_round_trip(spark):
    texts = ["", " ", "Hello  world\n\t", "▁ literal ▁▁", "é 漢字 🎉 \x00  ", "x" * 3_000, None]
    rows = pieces.encoded(docs(spark, texts)).collect()
    assert len(rows) == len(texts) and all(r["lossless"] for r in rows)
    back = docs(spark, texts).select("text", pieces.decode_pieces(pieces.encode_pieces(F.col("text"))).alias("back"))
    assert all(r["text"] == r["back"] for r in back.collect())
    assert os.path.exists(pieces.default_model())


def test_pieces_are_those_of_the_vocabulary(sf001, spark):
    texts = [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect() if r.text]
    texts += ["", "  two  spaces ", "naïve \U0001f600 ▁ x", "aaaaaaaaaaaaaaaaa", "\n\n", "ﬁ ½"]
    library = SentencePieceProcessor(model_file=pieces.default_model())
    codec = pieces.PieceCodec.load(pieces.default_model())
    # The library gives no pieces for an empty text, and may normalise rare characters.
    same = [t for t in texts if t and library.decode(library.encode(t)) == t and "▁" not in t]
    assert len(same) > 0.9 * len(texts)
    assert [codec.encode(t).tolist() for t in same] == library.encode(same)
    assert [codec.decode(codec.encode(t)) for t in texts] == texts
