"""Nearest mode: each fill against the nearest tick within a tolerance, both sides.

This is the intended measurement: the closest
market price in time (across midnight, earlier tick on a tie), improvement
signed so that positive means the trader did better, for purchases and sales.
Every per-fill analysis below starts from :func:`nearest_fills`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillmark.functions.pricing import (
    baseline_amount,
    side,
    side_base_amount,
    side_cow_price,
    side_improvement,
)
from fillmark.operators.asof import BACKWARD, FORWARD, asof_lookup, nearest_lookup
from fillmark.plans.inputs import BASE, QUOTE, SYMBOL, TOLERANCE_MS, market_ticks, pair_fills

_FILL_COLS = ["block_time", "buy_token", "sell_token", "units_bought", "units_sold"]

NEAREST_COLUMNS = [
    "order_uid", "tx_hash", "cow_ts", "day", "buy_token", "sell_token", "cow_price",
    "binance_weighted_price", "binance_ts", "diff_ms", "price_improvement", "units_bought", "units_sold",
]


def match_nearest(pf: DataFrame, ticks: DataFrame, tolerance_ms: int = TOLERANCE_MS,
                  base: str = BASE, quote: str = QUOTE) -> DataFrame:
    """Add tick, side, price, improvement and base amount columns to pair fills ``pf``."""
    m = nearest_lookup(pf, ticks, probe_time="cow_ts", value_cols=("vwap",), tolerance_ms=tolerance_ms)
    s = side(base, quote)
    return (
        m.withColumn("side", s)
        .withColumn("cow_price", side_cow_price("side"))
        .withColumn("binance_ts", F.col("match.time"))
        .withColumn("binance_weighted_price", F.col("match.vwap"))
        .withColumn("diff_ms", F.abs(F.col("cow_ts") - F.col("match.time")).cast("double"))
        .withColumn("price_improvement", side_improvement("side", "cow_price", "binance_weighted_price"))
        .withColumn("base_amount", side_base_amount("side"))
        .drop("match")
    )


def nearest_fills(fills: DataFrame, tape: DataFrame, tolerance_ms: int = TOLERANCE_MS, symbol: str = SYMBOL,
                  extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """Every pair fill with its nearest tick within ``tolerance_ms`` (inclusive) and its improvement."""
    pf = pair_fills(fills, columns=[*_FILL_COLS, *extra_columns])
    return match_nearest(pf, market_ticks(tape, symbol), tolerance_ms)


def price_improvements_nearest(fills: DataFrame, tape: DataFrame, tolerance_ms: int = TOLERANCE_MS) -> DataFrame:
    return nearest_fills(fills, tape, tolerance_ms).select(*NEAREST_COLUMNS)


def _matched_weight() -> F.Column:
    return F.when(F.col("price_improvement").isNotNull(), F.col("base_amount"))


def improvement_summary(df: DataFrame, *keys: str, mean: bool = True) -> DataFrame:
    """fills, matched, optional plain mean and matched-only weighted mean per group."""
    imp = F.col("price_improvement")
    w = _matched_weight().cast("double")
    aggs = [F.count(F.lit(1)).alias("fills"), F.count(imp).alias("matched")]
    if mean:
        aggs.append(F.avg(imp).alias("mean_improvement"))
    aggs.append(F.try_divide(F.sum(imp * w), F.sum(F.when(imp.isNotNull(), w))).alias("weighted_improvement"))
    return df.groupBy(*keys).agg(*aggs)


def daily_improvement(fills: DataFrame, tape: DataFrame, tolerance_ms: int = TOLERANCE_MS) -> DataFrame:
    """Per UTC day: fills, matched, plain and base-weighted mean improvement."""
    return improvement_summary(nearest_fills(fills, tape, tolerance_ms), "day")


def improvement_by_side_daily(fills: DataFrame, tape: DataFrame) -> DataFrame:
    nf = nearest_fills(fills, tape).where(F.col("side").isNotNull())
    imp = F.col("price_improvement")
    w = _matched_weight().cast("double")
    return nf.groupBy("day", "side").agg(
        F.count(F.lit(1)).alias("fills"),
        F.count(imp).alias("matched"),
        F.sum("base_amount").alias("base_volume"),
        F.try_divide(F.sum(imp * w), F.sum(F.when(imp.isNotNull(), w))).alias("weighted_improvement"),
    )


def improvement_by_order_type(fills: DataFrame, tape: DataFrame) -> DataFrame:
    nf = nearest_fills(fills, tape, extra_columns=("order_type", "partial_fill"))
    return improvement_summary(nf, "day", "order_type", "partial_fill", mean=False)


def hourly_improvement_profile(fills: DataFrame, tape: DataFrame) -> DataFrame:
    nf = nearest_fills(fills, tape).withColumn("hour", F.hour("block_time"))
    return improvement_summary(nf, "hour")


def _improvement_value() -> F.Column:
    return F.sum(F.col("price_improvement") * _matched_weight().cast("double"))


def surplus_vs_improvement_daily(fills: DataFrame, tape: DataFrame) -> DataFrame:
    nf = nearest_fills(fills, tape, extra_columns=("surplus_usd",))
    return nf.groupBy("day").agg(
        F.count(F.lit(1)).alias("fills"),
        F.sum("surplus_usd").alias("reported_surplus_usd"),
        F.count("price_improvement").alias("matched"),
        _improvement_value().alias("improvement_value"),
    )


def trader_improvement_ranking(fills: DataFrame, tape: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` traders by total improvement value (a top-k report)."""
    nf = nearest_fills(fills, tape, extra_columns=("trader",))
    per = nf.groupBy("trader").agg(
        F.count(F.lit(1)).alias("fills"),
        F.count("price_improvement").alias("matched"),
        F.sum(_matched_weight().cast("double")).alias("base_volume"),
        _improvement_value().alias("improvement_value"),
    ).where(F.col("matched") > 0)
    ranked = per.orderBy(F.col("improvement_value").desc(), F.col("trader").asc()).limit(top)
    from pyspark.sql import Window

    w = Window.orderBy(F.col("improvement_value").desc(), F.col("trader").asc())
    return ranked.select(F.row_number().over(w).alias("rank"), "trader", "fills", "matched", "base_volume", "improvement_value")


def fill_price_outliers(fills: DataFrame, tape: DataFrame, threshold: float = 0.05) -> DataFrame:
    nf = nearest_fills(fills, tape, extra_columns=("trader",))
    dev = F.try_divide(F.col("cow_price"), F.col("binance_weighted_price")) - 1
    return (
        nf.where(F.col("binance_ts").isNotNull() & F.col("cow_price").isNotNull())
        .withColumn("deviation", dev)
        .where(F.abs(F.col("deviation")) > threshold)
        .select("order_uid", "tx_hash", "cow_ts", "trader", "cow_price",
                F.col("binance_weighted_price").alias("ref_price"), "deviation")
    )


def baseline_execution(fills: DataFrame, tape: DataFrame) -> DataFrame:
    nf = nearest_fills(fills, tape)
    ref = F.col("binance_weighted_price")
    base_amt = baseline_amount("side", ref)
    return nf.select(
        "order_uid", "tx_hash", "side", ref.alias("ref_price"),
        base_amt.alias("baseline_amount"),
        (F.col("units_bought").cast("double") - base_amt).alias("excess_amount"),
    )


def asof_join_fills(fills: DataFrame, tape: DataFrame, direction: str = BACKWARD, symbol: str = SYMBOL) -> DataFrame:
    """Each pair fill with the tick at-or-before (backward) or at-or-after (forward) it, no tolerance."""
    pf = pair_fills(fills, columns=["block_time"]).select("order_uid", "tx_hash", "cow_ts")
    m = asof_lookup(pf, market_ticks(tape, symbol), probe_time="cow_ts", value_cols=("vwap",), direction=direction)
    gap = (F.col("cow_ts") - F.col("match.time")) if direction == BACKWARD else (F.col("match.time") - F.col("cow_ts"))
    return m.select(
        "order_uid", "tx_hash", "cow_ts",
        F.col("match.time").alias("binance_ts"),
        F.col("match.vwap").alias("binance_weighted_price"),
        gap.alias("lag_ms" if direction == BACKWARD else "lead_ms"),
    )


def asof_backward_join(fills: DataFrame, tape: DataFrame) -> DataFrame:
    return asof_join_fills(fills, tape, BACKWARD)


def asof_forward_join(fills: DataFrame, tape: DataFrame) -> DataFrame:
    return asof_join_fills(fills, tape, FORWARD)


TOLERANCE_SWEEP_MS = (1000, 5000, 10000, 30000, 60000)


def nearest_tolerance_sweep(fills: DataFrame, tape: DataFrame, tolerances=TOLERANCE_SWEEP_MS, symbol: str = SYMBOL) -> DataFrame:
    """Per day and tolerance: the share of pair fills with some tick within it.

    One nearest lookup at the largest tolerance gives each fill's distance to
    its nearest tick; every smaller tolerance is a threshold on that distance.
    """
    pf = pair_fills(fills, columns=["block_time"]).select("order_uid", "tx_hash", "cow_ts", "day")
    ticks = market_ticks(tape, symbol).select("symbol", "time")
    m = nearest_lookup(pf, ticks, probe_time="cow_ts", tolerance_ms=max(tolerances))
    dist = F.abs(F.col("cow_ts") - F.col("match.time"))
    t = F.explode(F.array(*[F.lit(int(x)).cast("bigint") for x in tolerances])).alias("tolerance_ms")
    per = m.select("day", dist.alias("dist"), t)
    out = per.groupBy("day", "tolerance_ms").agg(
        F.count(F.lit(1)).alias("fills"),
        F.count(F.when(F.col("dist") <= F.col("tolerance_ms"), 1)).alias("matched"),
    )
    return out.withColumn("share", F.col("matched") / F.col("fills"))


def strict_vs_nearest_daily(fills: DataFrame, tape: DataFrame) -> DataFrame:
    from fillmark.plans.strict import price_improvements_strict

    strict = price_improvements_strict(fills, tape, with_day=True)
    s = strict.groupBy("day").agg(
        F.count(F.lit(1)).alias("strict_rows"),
        F.try_divide(F.sum(F.col("price_improvement") * F.col("units_bought").cast("double")),
                     F.sum(F.col("units_bought")).cast("double")).alias("strict_weighted"),
    )
    n = improvement_summary(nearest_fills(fills, tape), "day", mean=False).select(
        "day", F.col("fills").alias("nearest_fills"), F.col("matched").alias("nearest_matched"),
        F.col("weighted_improvement").alias("nearest_weighted"),
    )
    out = n.join(s, on="day", how="left")
    return out.select("day", F.coalesce("strict_rows", F.lit(0)).alias("strict_rows"), "strict_weighted",
                      "nearest_fills", "nearest_matched", "nearest_weighted")
