"""Approximate summaries with stated error bounds, for dashboards over long histories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillmark.operators.sketches import misra_gries
from fillmark.plans.fills import _with_pair
from fillmark.plans.inputs import unique_fills
from fillmark.plans.nearest import nearest_fills

QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)
# percentile_approx accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# HyperLogLog register count 2^14: relative standard error about 0.8 %; small sets stay exact in list mode.
HLL_LG_K = 14


def approx_improvement_quantiles(fills: DataFrame, tape: DataFrame) -> DataFrame:
    nf = nearest_fills(fills, tape).where(F.col("price_improvement").isNotNull())
    q = F.percentile_approx("price_improvement", list(QUANTILES), QUANTILE_ACCURACY)
    per = nf.groupBy("day").agg(F.count(F.lit(1)).alias("matched"), q.alias("_q"))
    names = ["p05", "p25", "p50", "p75", "p95"]
    return per.select("day", "matched", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def trader_sketches(fills: DataFrame) -> DataFrame:
    """Per (day, token pair): exact fill count and a mergeable HLL sketch of traders."""
    f = _with_pair(unique_fills(fills, ["block_time", "trader", "sell_token_address", "buy_token_address"]))
    return f.groupBy("day", "token_a", "token_b").agg(
        F.count(F.lit(1)).alias("fills"),
        F.hll_sketch_agg("trader", HLL_LG_K).alias("traders_sketch"),
    )


def approx_distinct_traders(fills: DataFrame) -> DataFrame:
    s = trader_sketches(fills)
    return s.select("day", "token_a", "token_b", "fills",
                    F.hll_sketch_estimate("traders_sketch").cast("bigint").alias("traders_approx"))


# Counters per summary; estimates are within total / (k + 1) of the true counts.
HEAVY_HITTER_COUNTERS = 1000
HEAVY_HITTER_SHARE = 0.01
REPORT_SHARE = 0.0075


def approx_top_traders(fills: DataFrame, k: int = HEAVY_HITTER_COUNTERS, report_share: float = REPORT_SHARE) -> DataFrame:
    """Traders with at least about 1 % of all fills, from a one-pass bounded-memory summary.

    Counts undercount by at most N / (k + 1); reporting at ``report_share``
    keeps every trader at 1 % or more and none below 0.5 %.
    """
    f = unique_fills(fills, ["trader"]).select("trader")
    s = misra_gries(f, "trader", k)
    return s.where(F.col("count") >= F.col("total") * report_share).select(
        F.col("item").alias("trader"), F.col("count").alias("fills_estimate")
    )
