"""The stages of the corpus pipeline on made-up rows: null and repeated ids,
copies, a benchmark item, contacts, and an empty table."""

import os

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = "Which made up river runs past the old glass mill? The river Tarn runs past the glass mill."
WORDS = " ".join(f"w{n}" for n in range(80))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    texts = [(1, WORDS), (2, WORDS), (None, WORDS), (3, WORDS + " end"), (4, "all alone here"), (4, "another under one id"),
             (5, f"before it {ITEM} after it"), (None, f"{ITEM} without an id"), (6, None), (7, ""),
             (8, "write to someone@example.com today"), (None, "call +1 (269) 555-3296 now")]
    docs = spark.createDataFrame([(doc, text, "en", "s", len(text or "")) for doc, text in texts], SCHEMA)
    docs.coalesce(1).write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(os.path.join(folder, "labels.parquet"))
    return folder


def test_stages_judge_rows(spark, tables):
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    stages = dict(corpus_pipeline.STAGES)
    clean = stages["toxicity"](spark, docs, tables)
    assert clean.count() == 12
    single = stages["near_duplicates"](spark, clean, tables)
    texts = sorted(row.text or "" for row in single.collect())
    assert texts.count(WORDS) == 1 and WORDS + " end" not in texts
    assert "another under one id" in texts and texts.count("") == 1
    kept = stages["decontamination"](spark, single, tables)
    assert sorted(row.text or "" for row in kept.collect()) == [text for text in texts if "Tarn" not in text]
    found = {row.text: row.n_chars for row in stages["personal_data"](spark, kept, tables).collect()}
    assert found["write to [email] today"] == 22 and found["call [phone] now"] == 16
    assert single.columns == kept.columns == docs.columns


def test_stages_take_an_empty_table(spark, tables):
    docs = spark.createDataFrame([], SCHEMA)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, tables).count() == 0, name
