"""Nearest-tick price improvement for every market the exchange lists.

Fills are assigned to a market by their token addresses, never by symbol, so
look-alike tokens never borrow a listed market's price.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillmark.functions.pricing import ratio
from fillmark.functions.text import unordered_pair
from fillmark.operators.asof import asof_lookup, nearest_lookup
from fillmark.plans.inputs import TOLERANCE_MS, market_ticks, unique_fills


def market_fills(fills: DataFrame, markets: DataFrame) -> DataFrame:
    """Fills (once per key) whose two token addresses are a market's base and quote tokens."""
    f = unique_fills(fills, ["block_time", "sell_token_address", "buy_token_address", "units_sold", "units_bought"])
    a, b = unordered_pair("sell_token_address", "buy_token_address")
    f = f.withColumn("_a", a).withColumn("_b", b)
    ma, mb = unordered_pair("base_token_address", "quote_token_address")
    m = markets.select("symbol", "base_token_address", ma.alias("_a"), mb.alias("_b"))
    j = f.join(m, on=["_a", "_b"], how="inner")
    buys_base = F.col("buy_token_address") == F.col("base_token_address")
    side = F.when(buys_base, F.lit("buy")).otherwise(F.lit("sell"))
    base_amt = F.when(buys_base, F.col("units_bought")).otherwise(F.col("units_sold"))
    quote_amt = F.when(buys_base, F.col("units_sold")).otherwise(F.col("units_bought"))
    return j.select(
        "order_uid", "tx_hash", "symbol", "cow_ts", "day", side.alias("side"),
        base_amt.alias("base_amount"), ratio(quote_amt, base_amt).alias("exec_price"),
    )


def multi_market_nearest(fills: DataFrame, tape: DataFrame, markets: DataFrame, tolerance_ms: int = TOLERANCE_MS) -> DataFrame:
    mf = market_fills(fills, markets)
    m = nearest_lookup(mf, market_ticks(tape, None), probe_time="cow_ts", by=("symbol",), value_cols=("vwap",),
                       tolerance_ms=tolerance_ms)
    ref = F.col("match.vwap")
    imp = F.when(F.col("side") == "buy", ref - F.col("exec_price")).otherwise(F.col("exec_price") - ref)
    return m.select(
        "order_uid", "tx_hash", "symbol", "cow_ts", "day", "side", "base_amount", "exec_price",
        ref.alias("ref_price"),
        F.abs(F.col("cow_ts") - F.col("match.time")).cast("double").alias("diff_ms"),
        imp.alias("price_improvement"),
    )


def multi_market_daily_improvement(fills: DataFrame, tape: DataFrame, markets: DataFrame) -> DataFrame:
    m = multi_market_nearest(fills, tape, markets)
    imp = F.col("price_improvement")
    w = F.when(imp.isNotNull(), F.col("base_amount")).cast("double")
    return m.groupBy("symbol", "day").agg(
        F.count(F.lit(1)).alias("fills"),
        F.count(imp).alias("matched"),
        F.sum("base_amount").alias("base_volume"),
        F.try_divide(F.sum(imp * w), F.sum(F.when(imp.isNotNull(), w))).alias("weighted_improvement"),
    )


#: Times after a fill (ms) at which a markout curve is read, from a minute before it to an hour after.
MARKOUT_OFFSETS_MS = (-60_000, 0, 10_000, 60_000, 300_000, 3_600_000)


def fill_markouts(fills: DataFrame, tape: DataFrame, markets: DataFrame, offsets: tuple[int, ...] = MARKOUT_OFFSETS_MS) -> DataFrame:
    """Per market and day, the improvement of fills against the market's price at each offset from the fill.

    The price is the latest tick's. Fills with an offset outside their market's tape are left out of the
    whole curve, so that all its points describe the same fills.
    """
    ticks = market_ticks(tape, None).where(F.col("vwap").isNotNull())
    spans = ticks.groupBy("symbol").agg(F.min("time").alias("first"), F.max("time").alias("last"))
    mf = market_fills(fills, markets).where((F.col("base_amount") > 0) & (F.col("exec_price") > 0)).join(spans, "symbol")
    mf = mf.where((F.col("cow_ts") + min(offsets) >= F.col("first")) & (F.col("cow_ts") + max(offsets) <= F.col("last")))
    offset = F.explode(F.array(*[F.lit(x).cast("long") for x in offsets])).alias("offset_ms")
    probes = mf.select("symbol", "day", "side", "cow_ts", "exec_price", F.col("base_amount").cast("double").alias("weight"), offset)
    m = asof_lookup(probes, ticks, probe_time=F.col("cow_ts") + F.col("offset_ms"), by=("symbol",), value_cols=("vwap",))
    gain = (F.col("match.vwap") - F.col("exec_price")) * F.when(F.col("side") == "buy", 1).otherwise(-1)
    return m.groupBy("symbol", "day", "offset_ms").agg(
        F.count(F.lit(1)).alias("fills"), (F.sum(gain * F.col("weight")) / F.sum("weight")).alias("weighted_improvement"))
