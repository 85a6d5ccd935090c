"""The stages from raw documents to tokens."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from crashframe.llm import simhash
from crashframe.llm.tables import stored


def test_stages_keep_columns_and_clean_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stored(stage(spark, docs, odd), "stage")
        assert kept.columns == docs.columns and 0.8 * docs.count() < kept.count() <= docs.count(), name
        if "duplicates" in name:
            groups = simhash.near_duplicates(docs).where("doc_id is not null")
            assert kept.where("doc_id is not null").select("doc_id").distinct().count() == groups.select("component_id").distinct().count()
        docs = kept
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, odd)
    assert tokens.columns == ["doc_id", "n_tokens", "tokens"] and tokens.count() == docs.count()


def test_stages_accept_an_empty_table(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").limit(0)
    assert all(stage(spark, docs, odd).count() == 0 for _, stage in corpus_pipeline.STAGES)


def test_only_named_languages_stay_and_labels_are_filled(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    unlabelled = docs.withColumn("lang", F.when(F.col("doc_id") % 3 > 0, F.col("lang")))
    kept = corpus_pipeline.keep_languages(spark, unlabelled, sf0001, ["de", "fr"])
    assert kept.columns == docs.columns
    truth = {r.doc_id: r.lang for r in docs.where("lang is not null").collect()}
    found = {r.doc_id: r.lang for r in kept.collect() if r.doc_id in truth}
    wanted = {i for i, lang in truth.items() if lang in ("de", "fr")}
    assert len(wanted & set(found)) >= 0.95 * len(wanted) and len(set(found) - wanted) <= 0.05 * len(truth)
    assert sum(found[i] == truth[i] for i in found) >= 0.95 * len(found)
