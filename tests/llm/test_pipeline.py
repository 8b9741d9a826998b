"""All stages of the corpus pipeline on a small made-up collection with odd rows."""

import random

import corpus_pipeline
from beaconflow.llm.pieces import decode_pieces

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "the quick brown fox and a lazy dog went over to see how their old friends are doing with this new house".split()


def _folder(spark, tmp_path, docs, items):
    spark.createDataFrame(docs, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(WORDS, k=60)) for _ in range(40)]
    texts[1] = texts[0]
    texts[2] = texts[3].replace("fox", "fax", 1)
    item = " ".join(rng.choices(WORDS, k=30))
    texts[5] += " " + item
    texts[6] += " password = hunter2hunter2"  # made up
    rows = [(i, t, "en", "a", len(t)) for i, t in enumerate(texts)]
    rows += [(100, None, None, None, None), (101, "", "en", "a", 0), (102, "12 34 !", "en", "a", 7), (7, texts[7], "en", "a", 1), (None, texts[8] + " tail", None, None, None)]
    got = corpus_pipeline.run(spark, _folder(spark, tmp_path, rows, [(1, item), (None, None), (2, "short")]))
    kept = {r.doc_id: r.text for r in got.select("doc_id", decode_pieces("pieces").alias("text")).collect()}
    assert set(range(40)) - {1, 3, 5} <= set(kept) and not {1, 5, 100, 101, 102} & set(kept)
    assert "hunter2" not in kept[6] and kept[6].startswith(texts[6][:200]) and kept[9] == texts[9]


def test_no_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, _folder(spark, tmp_path, [], [])).collect() == []
