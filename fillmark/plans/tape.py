"""Analyses of the exchange trade tape: ticks, intervals, gaps, coverage, bars, keys, validity."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillmark.functions.time import ms_day
from fillmark.operators.asof import FORWARD, asof_lookup
from fillmark.operators.intervals import validity_intervals
from fillmark.operators.ticks import time_bars
from fillmark.plans.inputs import SYMBOL, market_ticks, pair_fills, unique_trades

# Largest allowed difference between quoteQty and price * qty (one unit of the 8th place).
QUOTE_TOLERANCE = Decimal("0.00000001")


def tape_vwap_ticks(tape: DataFrame) -> DataFrame:
    return market_ticks(tape, None).select("symbol", "time", "vwap", "qty", "quote_qty", "trades")


def tick_validity_intervals(tape: DataFrame) -> DataFrame:
    iv = validity_intervals(market_ticks(tape, None), by=("symbol",))
    return iv.select("symbol", "day", "time", "vwap", "next_time")


def tape_window_fill_coverage(fills: DataFrame, tape: DataFrame, symbol: str = SYMBOL) -> DataFrame:
    """Per UTC day, the share of pair fills between the day's first and last loaded trade."""
    loaded = tape.where(F.col("symbol") == symbol).groupBy(ms_day("time").alias("day")).agg(
        F.min("time").alias("first_tick_ts"), F.max("time").alias("last_tick_ts"))
    window = ["day", "first_tick_ts", "last_tick_ts"]
    per = pair_fills(fills, columns=["block_time"]).join(loaded, "day", "left").groupBy(*window).agg(
        F.count(F.lit(1)).alias("fills"),
        F.count_if(F.col("cow_ts").between(F.col("first_tick_ts"), F.col("last_tick_ts"))).alias("covered"),
    )
    return per.select("day", "fills", "first_tick_ts", "last_tick_ts", "covered", (F.col("covered") / F.col("fills")).alias("share"))


def tape_gaps(tape: DataFrame, min_gap_ms: int = 60_000) -> DataFrame:
    """Stretches longer than ``min_gap_ms`` between consecutive distinct trade times per symbol.

    Times are bucketed by ``min_gap_ms``: two consecutive times in one bucket
    are closer than the threshold, so only each non-empty bucket's last time
    and the first time of the series' next non-empty bucket can bound a gap.
    The next bucket is found with a forward as-of lookup over the per-bucket
    summary, across days.
    """
    b = F.floor(F.col("time") / min_gap_ms).cast("bigint")
    buckets = tape.select("symbol", "time").withColumn("_b", b).groupBy("symbol", "_b").agg(
        F.min("time").alias("first_time"), F.max("time").alias("last_time")
    )
    probes = buckets.select("symbol", "last_time")
    facts = buckets.select("symbol", F.col("first_time").alias("time"))
    m = asof_lookup(probes, facts, probe_time=F.col("last_time") + 1, by=("symbol",), direction=FORWARD)
    gap = F.col("match.time") - F.col("last_time")
    return m.where(gap > min_gap_ms).select(
        "symbol", F.col("last_time").alias("gap_start"), F.col("match.time").alias("gap_end"), gap.alias("gap_ms")
    )


def tape_daily_coverage(tape: DataFrame) -> DataFrame:
    trades = tape.select("symbol", "id", "time", "qty")
    per_tick = (
        trades.repartition("symbol", "time")
        .groupBy("symbol", "time", "id").agg(F.first("qty").alias("qty"))
        .groupBy("symbol", "time").agg(
            F.count(F.lit(1)).alias("trades"),
            F.count(F.when(F.col("qty") == 0, 1)).alias("zero_qty_trades"),
        )
    )
    iv = validity_intervals(per_tick)
    return iv.groupBy("symbol", "day").agg(
        F.sum("trades").alias("trades"),
        F.count(F.lit(1)).alias("ticks"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.max(F.col("next_time") - F.col("time")).alias("max_gap_ms"),
        F.sum("zero_qty_trades").alias("zero_qty_trades"),
    )


def tape_vwap_bars(tape: DataFrame, bar_ms: int = 60_000) -> DataFrame:
    bars = time_bars(unique_trades(tape), bar_ms)
    return bars.select("symbol", "minute", "open", "high", "low", "close", "vwap", "qty", "trades")


def tape_key_violations(tape: DataFrame) -> DataFrame:
    """Trade ids held by more than one row: repeats of one trade versus ids shared by markets."""
    per = tape.select("id", "symbol").groupBy("id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("symbol").alias("symbols"),
    )
    return per.where(F.col("rows") > 1).select(
        "id", "rows", "symbols", F.col("symbols").alias("trades"), (F.col("rows") - F.col("symbols")).alias("copies")
    )


def tape_reasons(tape: DataFrame) -> DataFrame:
    t = unique_trades(tape)
    diff = F.abs(F.col("quoteQty") - F.col("price") * F.col("qty"))
    reasons = F.array(
        F.when(F.col("qty") == 0, F.lit("zero_qty")),
        F.when(F.col("price") <= 0, F.lit("nonpositive_price")),
        F.when(diff > F.lit(QUOTE_TOLERANCE), F.lit("quote_mismatch")),
    )
    return t.withColumn("reasons", F.array_sort(F.array_distinct(F.array_compact(reasons))))


def tape_validation(tape: DataFrame) -> DataFrame:
    r = tape_reasons(tape)
    return r.where(F.size("reasons") > 0).select("symbol", "id", "time", "reasons")
