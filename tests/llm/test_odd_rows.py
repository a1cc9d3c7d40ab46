"""Every operator on rows that go against the usual shape of a table, and on none at all."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm import (decontamination, packing,
                         toxicity)


def _decontaminate(docs):
    items = docs.sparkSession.createDataFrame(
        [("i1", "ba do ki"), (None, "x y"), ("i2", None), ("i2", "")], "item_id string, text string")
    return docs.select("doc_id", decontamination.contamination(docs, items, slop=1).alias("f"))


def _toxicity(docs):
    labelled = docs.withColumn("toxic", F.when(F.col("lang") == "en", 1).when(F.col("lang") == "de", 0))
    return docs.select("doc_id", toxicity.toxicity(
        docs.sparkSession, toxicity.train_toxicity(labelled, labelled)).alias("score"))


def test_packing_covers_odd_rows(odd_docs):
    packed = packing.pack(odd_docs, packing.token_counts(odd_docs), longest=1000)
    assert packed.select("doc_id").distinct().count() == 10
    assert packing.pack(odd_docs.limit(0), F.lit(3)).collect() == []


def test_pipeline_stages_take_odd_and_empty_tables(spark, odd_docs, tmp_path):
    spark.createDataFrame([(1, "ba do ki")], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    docs = odd_docs.withColumn("n_chars", F.length("text").cast("long"))
    for start in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, start, str(tmp_path))
            assert kept.columns == docs.columns, name
            kept.collect()


def test_a_corpus_without_language_labels_is_kept(spark, odd_docs):
    docs = odd_docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.known_languages(spark, docs, "")
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 1, 5, 6, 7]
