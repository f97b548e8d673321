"""The corpus pipeline on the smallest tables: every stage keeps what it should."""

from __future__ import annotations

import os

import corpus_pipeline


def test_pipeline(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = {r.doc_id: r for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    kept = corpus_pipeline.drop_low_quality(spark, docs, folder)
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert kept.columns == docs.columns
    assert not any(r.quality == 0 for i, r in labels.items() if i in ids)
    result = corpus_pipeline.run(spark, folder)
    assert 0 < result.count() < len(ids)
    assert {r.doc_id for r in result.collect()} <= ids
