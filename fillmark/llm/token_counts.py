"""Token counts kept in a cache, keyed by digests of the content and of the tokenizer.

Counting tokens is expensive and corpora repeat themselves, within a crawl and
from one crawl to the next. Each text is reduced to a digest; the digests are
joined to the counts stored so far; only distinct texts without one are encoded,
and their counts are appended to the cache. The tokenizer's own digest is part
of the key, so another version never reads stale counts.

The cache is a Parquet folder with ``content``, ``tokenizer`` and ``n_tokens``.
Runs that append at the same time may store a count twice; it is read once.

Null texts count as empty ones: no bytes and no tokens. Repeated rows are all
returned. A very long text is held whole by one task.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillmark.functions.shipping import ship_by_value
from fillmark.llm.pieces import PieceEncoder
from fillmark.session import shared_dir

ship_by_value(__name__)

CACHE_SCHEMA = "content binary, tokenizer string, n_tokens long"
_COUNTED_AT_ONCE = 500  # texts


def piece_counter(model: bytes) -> PieceEncoder:
    """Counts tokens with a ``sentencepiece`` model, which adds a blank before every text it encodes."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    # A vocabulary entry with a blank after other characters could join words; such models get whole texts.
    joins = any("▁" in processor.id_to_piece(i).lstrip("▁") for i in range(processor.get_piece_size()))
    count = lambda texts: [len(x) for x in processor.encode(texts, num_threads=1)]
    return PieceEncoder(count, "", "" if joins else r"  |^ | $|▁|</?s>|<unk>|^$")


def _stored(docs: DataFrame, cache: str, version: str) -> DataFrame:
    spark = docs.sparkSession
    try:
        stored = spark.read.schema(CACHE_SCHEMA).parquet(cache)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = spark.createDataFrame([], CACHE_SCHEMA)
    return stored.where(F.col("tokenizer") == version).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def _distinct_within_task(batches):
    """Drop repeats of a digest within the task, so a text copied a million times crosses the network a few times."""
    seen, pack = set(), zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        digests = batch.column(0).to_pylist()
        new = [i for i, d in enumerate(digests) if d not in seen and not seen.add(d)]
        texts = batch.column(1).take(pa.array(new, pa.int64())).to_pylist()
        yield pa.RecordBatch.from_arrays(
            [pa.array([digests[i] for i in new], pa.binary()), pa.array([pack((t or "").encode()) for t in texts], pa.binary())],
            ["content", "packed"])


def count_tokens(docs: DataFrame, model: bytes, cache: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its id, ``n_bytes`` (UTF-8) and ``n_tokens``. New counts are appended to the folder ``cache``.

    ``model`` is the content of a ``sentencepiece`` model file.
    """
    shared_dir(docs.sparkSession)  # sets a checkpoint folder where the session has none
    version = hashlib.sha256(model).hexdigest()
    sent = docs.sparkSession.sparkContext.broadcast(model)
    content = F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256)).alias("content")

    def count(batches):
        counter, seen, unpack = piece_counter(sent.value), set(), zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for first in range(0, len(batch), _COUNTED_AT_ONCE):
                digests, packed = (c.to_pylist() for c in batch.slice(first, _COUNTED_AT_ONCE).columns)
                new = [i for i, d in enumerate(digests) if d not in seen and not seen.add(d)]
                totals = [sum(x) for x in counter(unpack(packed[i]).decode() for i in new)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([digests[i] for i in new], pa.binary()), pa.array(totals, pa.int64())], ["content", "n_tokens"])

    # Texts move once: their repeats meet in the tasks that also compare them with the cache and count.
    texts = docs.select(content, F.col(text).alias("text")).mapInArrow(_distinct_within_task, "content binary, packed binary")
    missing = texts.repartition("content").join(_stored(docs, cache, version), "content", "left_anti")
    counted = missing.mapInArrow(count, "content binary, n_tokens long")
    counted.select("content", F.lit(version).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache)
    sizes = docs.select(F.col(doc_id), content, F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"))
    return sizes.join(_stored(docs, cache, version), "content").select(doc_id, "n_bytes", "n_tokens")
