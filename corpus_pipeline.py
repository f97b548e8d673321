"""Turns raw documents into a tokenized training corpus, stage by stage.

Each stage takes what its predecessor kept, as a Parquet table; all but the
last return the columns of ``documents``. The folder of the tables also
holds ``labels`` (for the two filters that learn from labelled documents) and
``benchmark`` (the test items to keep out of training data).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fillmark.llm import bpe, decontaminate, quality, queries, simhash, toxicity
from fillmark.session import run_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    ratios = queries.trusted_ratios(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality.keep_good_documents(docs, ratios)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    network = queries.toxicity_network(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.keep_harmless_documents(docs, network)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return simhash.keep_one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return decontaminate.keep_clean_documents(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return bpe.encode_and_decode(docs, queries.word_tokenizer())


STAGES = [
    ("quality", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_copies", keep_one_near_copy),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; every stage's result is written to the shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    target = run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
