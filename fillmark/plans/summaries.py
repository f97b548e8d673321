"""Price improvement over any span of days, from one stored summary per day.

A summary holds what can be added up (row counts, weighted sums) and a sketch of the
day's improvements from which quantiles can be read. Summaries merge, so a span costs
as many rows as it has days, and a restated day replaces only its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fillmark.sinks.tables import PartitionedTable

#: Size of a KLL sketch: about 0.35 % error in rank; days with fewer values than this are exact.
SKETCH_K = 800
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
#: Spans that end with each day, by how many earlier days they reach back (None: to the first).
SPANS = {"week": 6, "all": None}

SUMMARIES = T.StructType([
    T.StructField("rows", T.LongType()), T.StructField("matched", T.LongType()), T.StructField("value", T.DoubleType()),
    T.StructField("weight", T.DoubleType()), T.StructField("sketch", T.BinaryType()), T.StructField("day", T.DateType())])


def summary_table(spark: SparkSession, location: str) -> PartitionedTable:
    return PartitionedTable(spark, location, SUMMARIES, ["day"])


def store_summaries(table: PartitionedTable, results: DataFrame) -> None:
    """Summarise stored results day by day; each of their days replaces its summary."""
    improvement, weight = F.col("price_improvement"), F.col("units_bought").cast("double")
    days = results.groupBy("day").agg(
        F.count("*").alias("rows"), F.count(improvement).alias("matched"), F.sum(improvement * weight).alias("value"),
        F.sum(weight).alias("weight"), F.kll_sketch_agg_double(improvement, SKETCH_K).alias("sketch"))
    staged = table.stage(days, "daily_summaries")
    table.replace_partitions(staged, [r.asDict() for r in staged.select("day").collect()])


def improvement_to_date(summaries: DataFrame) -> DataFrame:
    """Counts, weighted mean and quantiles of every span that ends with a stored day.

    One task merges all days; there are a few thousand in a decade.
    """
    until = Window.orderBy(F.unix_date("day"))
    spans = []
    for name, back in SPANS.items():
        span = until.rangeBetween(Window.unboundedPreceding if back is None else -back, Window.currentRow)
        spans.append(summaries.select(
            "day", F.lit(name).alias("span"), *[F.sum(c).over(span).alias(c) for c in ("rows", "matched", "value", "weight")],
            F.kll_merge_agg_double("sketch", SKETCH_K).over(span).alias("sketch")))
    both = spans[0].unionByName(spans[1])
    known = F.col("matched") > 0
    return both.select(
        "day", "span", "rows", "matched", F.when(known, F.try_divide("value", "weight")).alias("weighted_improvement"),
        *[F.when(known, F.kll_sketch_get_quantile_double("sketch", F.lit(q))).alias(name) for name, q in QUANTILES.items()])
