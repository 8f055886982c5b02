"""The corpus pipeline on small documents made up for the test."""

import os
import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _id string, _language string"
WORDS = ("river stone market window letter garden winter bridge candle forest harbour music paper silver travel "
         "morning kitchen quiet village engine doctor island summer teacher weather").split()


def prose(seed, words=120):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed"]) for _ in range(words))


@pytest.fixture()
def corpus(spark, tmp_dir):
    texts = {n: prose(n) for n in range(1, 40)}
    shared = prose("shared", 60)
    texts[3] = texts[2] + " end"          # near copy
    texts[5] = f"{texts[5]} {shared}"     # a passage that two documents share
    texts[6] = f"{texts[6]} {shared}"
    texts[7] = None
    texts[8] = "   "
    item = prose("benchmark item", 40)
    texts[9] = f"{texts[9]} {item} {prose('tail')}"
    rows = [(n, t, "en", "example.org", len(t or ""), "x", "y") for n, t in texts.items()]
    rows += [rows[9], rows[9], (None, prose("no id"), "en", None, 1, None, None), (None, prose("no id"), "en", None, 1, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(os.path.join(tmp_dir, "documents.parquet"))
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(
        os.path.join(tmp_dir, "benchmark.parquet"))
    return tmp_dir, texts, shared


def test_stages_keep_each_clean_document_once(spark, corpus):
    folder, texts, shared = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        assert docs.columns == columns and docs.schema["_language"].dataType.simpleString() == "string"
    left = docs.collect()
    assert sorted(r.doc_id or 0 for r in left) == [0] + [n for n in texts if n not in (3, 7, 8, 9)]
    for row in left:
        expected = prose("no id") if row.doc_id is None else texts[row.doc_id].replace(shared, "")
        assert row.text.strip() == expected.strip()


def test_run_gives_token_ids(spark, corpus):
    tokens = corpus_pipeline.run(spark, corpus[0]).collect()
    assert len(tokens) == 36 and all(r.n_tokens == len(r.ids) > 0 for r in tokens)


def test_no_documents(spark, tmp_dir):
    spark.createDataFrame([], SCHEMA).write.parquet(os.path.join(tmp_dir, "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(os.path.join(tmp_dir, "benchmark.parquet"))
    assert corpus_pipeline.run(spark, tmp_dir).count() == 0
