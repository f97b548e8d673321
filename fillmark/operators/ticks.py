"""Volume-weighted price per instant (a tick) and time bars from a trade tape."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillmark.functions.pricing import ratio


def vwap_ticks(
    trades: DataFrame,
    by: Sequence[str] = ("symbol",),
    time: str = "time",
    trade_id: str | None = "id",
    qty: str = "qty",
    quote: str = "quoteQty",
) -> DataFrame:
    """One row per ``(*by, time)``: exact ``qty`` and ``quote_qty`` sums, ``trades`` and ``vwap``.

    With ``trade_id``, repeated trades count once. Copies of a trade share its
    instant, so both the de-duplication and the tick sum run after a single
    shuffle on ``(*by, time)``: the first aggregate's output keeps that
    partitioning and the second needs no exchange.
    """
    by = list(by)
    df = trades
    if trade_id is not None:
        df = (
            df.repartition(*by, time)
            .groupBy(*by, time, trade_id)
            .agg(F.first(qty).alias(qty), F.first(quote).alias(quote))
        )
    out = df.groupBy(*by, time).agg(
        F.sum(qty).alias("qty"),
        F.sum(quote).alias("quote_qty"),
        F.count(F.lit(1)).alias("trades"),
    )
    return out.withColumn("vwap", ratio("quote_qty", "qty"))


def time_bars(trades: DataFrame, bar_ms: int = 60_000, by: Sequence[str] = ("symbol",)) -> DataFrame:
    """OHLC bars of width ``bar_ms``: open/close by smallest/largest (time, id), VWAP, volume."""
    by = list(by)
    order = F.struct(F.col("time"), F.col("id"))
    bars = trades.withColumn("minute", (F.floor(F.col("time") / bar_ms) * bar_ms).cast("bigint"))
    out = bars.groupBy(*by, "minute").agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("quoteQty").alias("_quote"),
        F.sum("qty").alias("qty"),
        F.count(F.lit(1)).alias("trades"),
    )
    return out.withColumn("vwap", ratio("_quote", "qty")).drop("_quote")
