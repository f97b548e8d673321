"""The operators applied to the tables of a folder: each function takes (spark, folder).

Tokenizer files are looked up in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import string

import numpy as np
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fillmark.llm import (
    alignment, bpe, chat, decontaminate, merkle, pseudo_likelihood, quality, sharding, simhash, token_counts,
    token_files, toxicity,
)
from fillmark.session import run_dir


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def trusted_ratios(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Likelihood ratios against the corpus of the documents labelled as good ones."""
    return quality.log_ratios(docs, quality.trusted_ids(labels, "quality = 1"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts, likelihood-ratio score and verdict of every document."""
    docs = _read(spark, folder, "documents")
    return quality.judge_documents(docs, trusted_ratios(docs, _read(spark, folder, "labels")))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    return simhash.near_copy_groups(_read(spark, folder, "documents"))


def _held_out() -> Column:
    """Marks the fifth of the documents whose labels are kept for measuring the toxicity classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_network(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityNetwork | None:
    """A classifier trained on the labels that are not held out."""
    return toxicity.train(docs, labels.where(~_held_out()))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, by a classifier that never saw the labels of held-out ones."""
    docs = _read(spark, folder, "documents")
    scores = toxicity.score_documents(docs, toxicity_network(docs, _read(spark, folder, "labels")))
    return scores.select("doc_id", _held_out().alias("held_out"), "score", "predicted")


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def word_tokenizer() -> str:
    """The JSON text of the word-level BPE tokenizer."""
    with open(_tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def document_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text decoded from them."""
    return bpe.encode_and_decode(_read(spark, folder, "documents"), word_tokenizer())


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that quotes a benchmark item, small changes included."""
    return decontaminate.benchmark_leaks(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


#: Id that ends each document in token files.
END_ID = 2
#: Bytes of text that one part of the token files is made from, about.
PART_BYTES = 32_000_000
#: Token count from which a document no longer fits a training sequence.
TOKEN_LIMIT = 4096


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as binary token files in the shared folder, and read every document's place back from them."""
    docs = _read(spark, folder, "documents")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    with open(_tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        source = f.read()
    target = run_dir(spark, "token_files")
    token_files.write_token_files(docs, source, target, END_ID, parts=8 + size // PART_BYTES)
    return token_files.read_token_files(spark, target)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, counted from an empty cache, and whether it exceeds the sequence limit."""
    with open(_tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    counts = token_counts.count_tokens(_read(spark, folder, "documents"), model, run_dir(spark, "token_counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_pseudo_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How well a masked language model trained on the documents predicts each of them."""
    # The texts are read once; counting, two rounds of learning and scoring use their tokens.
    target = run_dir(spark, "pseudo_likelihood")
    pseudo_likelihood.encode_words(_read(spark, folder, "documents")).write.parquet(target)
    words = spark.read.parquet(target)
    return pseudo_likelihood.score_documents(words, pseudo_likelihood.train(words))


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """All conversations with legal role sequences, rendered turn by turn."""
    return chat.format_conversations(_read(spark, folder, "conversations"))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle proof of every document, and whether it still holds: a fifth of them are checked in lower case."""
    docs, text = _read(spark, folder, "documents"), F.col("text")
    digest = lambda written: merkle.digest_of(*map(F.col, ["doc_id", "source", "lang", "n_chars"]), written)
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, digest(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))
    leaves = docs.select("doc_id", "source", digest(text).alias("leaf"), changed.alias("changed"))
    proved = merkle.prove_rows(leaves, "source", "doc_id", "leaf", run_dir(spark, "manifest"))
    found = merkle.folded_root(F.coalesce("row.changed", "row.leaf"), F.col("siblings"))
    return proved.select(
        "row.doc_id", "row.leaf", "subroot", "root", merkle.proof_digest(F.col("siblings")).alias("proof_sha256"),
        found.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in every document, and how common their links are."""
    with open(_tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as a, open(_tokenizer_file("piece_bpe_32k.model"), "rb") as b:
        source, model = a.read(), b.read()
    size = sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size()
    aligned = alignment.align_documents(_read(spark, folder, "documents"), source, model)
    aligned = aligned.withColumn("groups_sha256", F.coalesce(F.sha2("groups", 256), F.lit(""))).drop("groups")
    # Encoding takes longest, so its result is kept for the counts and for their use.
    target = run_dir(spark, "token_alignment")
    aligned.write.option("compression", "zstd").parquet(target)
    aligned = spark.read.schema(aligned.schema).parquet(target)
    return alignment.rate_links(aligned, alignment.count_links(aligned, size), size)


#: Shards that the corpus is dealt to.
SHARDS = 40


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle the corpus into shards of equal row counts, and read every document's place back from them."""
    shards = sharding.write_shards(_read(spark, folder, "documents"), run_dir(spark, "shards"), SHARDS)
    text = F.coalesce("row.text", F.lit(""))
    return shards.select(
        "row.doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
