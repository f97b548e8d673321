"""Shuffle a whole corpus into shards of equal row counts, in two passes.

Training reads shards from front to back, so their order has to be random over the
whole corpus, which fits into no memory. The first pass scatters the rows into
buckets of a stated size by a seeded hash of their content. In the second, each
bucket is put in a random order of its own (a Fisher-Yates shuffle of its row numbers)
and written. Buckets one after another are the corpus in its new order; cut into
equal lengths, that order gives the shards.

A task holds the row numbers of one bucket only. The rows themselves pass through and
are sorted by Spark, which spills to disk, so long texts and rows that occur a million
times do no harm. The same rows, seed and sizes give the same shards, however the
input is stored. Nulls are values like any other; an empty table gives empty shards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fillmark.functions.shipping import ship_by_value

ship_by_value(__name__)

#: Bytes of text in a bucket, about.
BUCKET_BYTES = 32 << 20


def write_shards(docs: DataFrame, folder: str, shards: int, seed: int = 1, text: str = "text",
                 bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write all rows to a new ``folder``, shard by shard, and return them as written.

    Columns: ``row`` (the row's own columns), ``shard`` from 0 on, and ``slot``, the
    place within the shard. Row counts of shards differ by one at most.
    """
    buckets = 1 + (docs.agg(F.sum(F.octet_length(text))).first()[0] or 0) // bucket_bytes
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    rows = rows.withColumn("hash", F.xxhash64(F.lit(seed), "row"))
    rows = rows.withColumn("bucket", F.pmod("hash", F.lit(buckets)).cast("int"))
    sizes = np.zeros(buckets, np.int64)
    for bucket, n in rows.groupBy("bucket").count().collect():
        sizes[bucket] = n
    bases, total = np.cumsum(sizes) - sizes, int(sizes.sum())
    sent = docs.sparkSession.sparkContext.broadcast((sizes, bases))

    def place(batches):
        places, done = None, 0
        for batch in batches:
            if places is None:
                sizes, bases = sent.value
                bucket = batch.column(1)[0].as_py()
                places = bases[bucket] + np.random.default_rng([seed, bucket]).permutation(sizes[bucket])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(places[done : done + len(batch)])], ["row", "place"])
            done += len(batch)

    scattered = rows.repartitionById(buckets, F.col("bucket")).sortWithinPartitions("hash").select("row", "bucket")
    placed = scattered.mapInArrow(place, T.StructType([rows.schema["row"], T.StructField("place", T.LongType())]))
    placed = placed.withColumn("shard", F.expr(f"int(place * {shards} div {max(total, 1)})"))
    first = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    written = placed.select("row", (F.col("place") - first).alias("slot"), "shard").sortWithinPartitions("shard", "slot")
    written.write.partitionBy("shard").parquet(folder)
    return docs.sparkSession.read.schema(written.schema).parquet(folder)
