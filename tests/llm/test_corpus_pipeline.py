import os

import pytest

import corpus_pipeline
from trafficlens.session import checkpoint_root

ENGLISH = "the quick brown fox jumps over the lazy dog and runs through the green field towards the old river bank"
OTHER = "several engineers measured how warm water moves between two large tanks while pumps were switched off at night"
THIRD = "my grandmother kept her recipes in a small tin box that nobody else in our family was ever allowed to open"


def rows_of(df):
    return sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=str)


def test_rows_are_judged_by_themselves(spark, scratch):
    """Made-up documents without ids, and different texts under one id."""
    schema = "doc_id long, text string, lang string"
    samples = [(100 + i, f"{text} {i}", "en") for i, text in enumerate([ENGLISH, OTHER, THIRD] * 8)]
    docs = spark.createDataFrame([*samples, (1, ENGLISH, "en"), (1, "12 34", "en"), (None, OTHER, "en"), (None, "!", "en")], schema)
    kept = corpus_pipeline.keep_documents_with_a_language(spark, docs, scratch)
    assert kept.columns == docs.columns
    assert rows_of(kept) == rows_of(docs.where("text not in ('12 34', '!')"))

    docs = spark.createDataFrame([(i, t, "en") for i, t in [
        (None, ENGLISH), (None, OTHER), (None, OTHER), (7, THIRD), (7, ENGLISH), (7, THIRD), (3, THIRD), (8, ""), (8, "")]], schema)
    kept = corpus_pipeline.keep_one_of_similar_documents(spark, docs, scratch)
    assert rows_of(kept) == sorted([(None, OTHER), (3, THIRD), (7, ENGLISH), (8, "")], key=str)
    assert "hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString(), "whole texts are moved"

    spark.createDataFrame([(1, OTHER)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([(1, OTHER, "en"), (1, THIRD, "en"), (None, OTHER, "en"), (None, ENGLISH, "en")], schema)
    assert rows_of(corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch)) == rows_of(docs.where(docs.text != OTHER))


def test_texts_are_not_moved_however_many_are_kept(spark, scratch, monkeypatch):
    """Made-up documents in several files, with more kept ids than Spark would send to every task by itself."""
    monkeypatch.setattr(corpus_pipeline, "FILES_AT_ONCE", 2)
    texts = [" ".join(f"w{(i // 2) * 50 + k}" for k in range(30)) for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = corpus_pipeline.keep_one_of_similar_documents(spark, docs, scratch)
        plan = kept._jdf.queryExecution().executedPlan().toString()
        assert rows_of(kept) == sorted(((i, texts[i]) for i in range(0, 400, 2)), key=str)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "hashpartitioning" not in plan


def stored_folders(spark):
    root = checkpoint_root(spark).removeprefix("file:")
    return {os.path.join(a, x) for a, folders, _ in os.walk(f"{root}/trafficlens") for x in folders}


@pytest.mark.parametrize("rows,lang", [(24, None), (24, "en"), (0, None)])
def test_a_run_keeps_clean_documents_and_only_its_result(spark, scratch, rows, lang):
    """Made-up texts with and without languages, an empty table, and columns named like inner ones."""
    texts = [" ".join(w[i % len(w):] + w[:i % len(w)] for w in (ENGLISH + " " + THIRD).split()) for i in range(rows)]
    schema = "doc_id long, text string, lang string, _row long, _ROW_ string, rank int, n_chars long"
    docs = spark.createDataFrame([(i, t, lang, 1, "x", 2, len(t)) for i, t in enumerate(texts)], schema)
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, OTHER)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    before = stored_folders(spark)
    packed = corpus_pipeline.run(spark, scratch)
    assert {r["doc_id"] for r in packed.collect()} == set(range(rows))
    assert len([f for f in stored_folders(spark) - before if "/stored/" in f]) == 1
