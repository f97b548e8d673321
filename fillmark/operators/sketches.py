"""Bounded-memory summaries: heavy hitters (Misra-Gries) for one-pass frequent-item reports.

Each partition keeps at most ``k`` counters. Batches are pre-counted with
pandas and merged into the partition's summary with the mergeable-summary
rule (add counters, then subtract the (k+1)-th largest and drop what is not
positive), so every count is an underestimate by at most n / (k + 1). The
partition summaries are merged the same way across the cluster: only
``k`` rows per partition are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fillmark.functions.shipping import ship_by_value
from fillmark.session import shared_dir

ship_by_value(__name__)


def _shrink(counts: pd.Series, k: int) -> pd.Series:
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    counts = counts - cut
    return counts[counts > 0]


def misra_gries(df: DataFrame, item: str, k: int) -> DataFrame:
    """Heavy-hitter summary of column ``item``: (item, count) underestimates plus the total.

    Returns rows (item string, count bigint, total bigint); every item whose
    true count exceeds total / (k + 1) is present, and each count is within
    total / (k + 1) below the true count. Null items are counted in the total only.
    """
    out_schema = T.StructType([T.StructField("item", T.StringType()), T.StructField("count", T.LongType())])

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        n = 0
        for b in batches:
            n += len(b)
            vc = b[item].dropna().value_counts()
            summary = _shrink(summary.add(vc, fill_value=0).astype("int64"), k)
        rows = pd.DataFrame({"item": summary.index.astype(str), "count": summary.values.astype("int64")})
        total = pd.DataFrame({"item": [None], "count": [n]})
        yield pd.concat([rows, total], ignore_index=True)

    shared_dir(df.sparkSession)  # sets a checkpoint folder where the session has none
    parts = df.select(F.col(item).cast("string").alias(item)).mapInPandas(summarise, out_schema)
    merged = parts.groupBy("item").agg(F.sum("count").alias("count")).checkpoint()
    total = merged.where(F.col("item").isNull()).agg(F.sum("count")).first()[0] or 0
    counters = merged.where(F.col("item").isNotNull())
    # subtract the (k+1)-th largest merged counter from all (nothing when at most k remain)
    top = counters.orderBy(F.col("count").desc()).limit(k + 1).agg(F.count(F.lit(1)), F.min("count")).first()
    cut = top[1] if top[0] > k else 0
    shrunk = counters.select("item", (F.col("count") - F.lit(cut)).alias("count"))
    return shrunk.where(F.col("count") > 0).withColumn("total", F.lit(int(total)).cast("bigint"))
