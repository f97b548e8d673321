"""Shared inputs of the pricing analyses: pair fills and market ticks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillmark.functions.time import ntz_epoch_ms
from fillmark.operators.dedup import distinct_by_key, latest_per_key
from fillmark.operators.ticks import vwap_ticks

# The two spellings of the WETH/USDC pair that the fill extract accepts, compared exactly.
PAIR_SPELLINGS = ("WETH-USDC", "USDC-WETH")
# Base and quote token symbols of the measured pair, and the exchange market pricing it.
BASE = "WETH"
QUOTE = "USDC"
SYMBOL = "ETHUSDC"
# Strict-mode padding of tick validity intervals and nearest-mode tolerance, in ms.
PAD_MS = 10_000
TOLERANCE_MS = 10_000

FILL_KEY = ("order_uid", "tx_hash")
TRADE_KEY = ("symbol", "id")


def unique_fills(fills: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Fills once per (order_uid, tx_hash) with the values of the latest delivery.

    ``columns`` prunes the scan to what the caller needs (keys and
    ``fetched_at`` are always kept). Adds ``cow_ts`` (UTC epoch ms of
    ``block_time``) and ``day`` (its UTC date) when ``block_time`` is kept.
    """
    if columns is not None:
        keep = list(dict.fromkeys([*FILL_KEY, "fetched_at", *columns]))
        fills = fills.select(*keep)
    out = latest_per_key(fills, FILL_KEY, "fetched_at")
    if "block_time" in out.columns:
        out = out.withColumn("cow_ts", ntz_epoch_ms("block_time")).withColumn("day", F.to_date("block_time"))
    return out


def pair_fills(fills: DataFrame, pairs: Sequence[str] = PAIR_SPELLINGS, columns: Sequence[str] | None = None) -> DataFrame:
    """Fills of the measured pair, once per key; see :func:`unique_fills`."""
    cols = None if columns is None else ["block_time", "token_pair", *columns]
    if cols is not None:
        fills = fills.select(*dict.fromkeys([*FILL_KEY, "fetched_at", *cols]))
    return unique_fills(fills.where(F.col("token_pair").isin(list(pairs))), cols)


def unique_trades(tape: DataFrame) -> DataFrame:
    """Tape trades once per (symbol, id)."""
    return distinct_by_key(tape, TRADE_KEY)


def market_ticks(tape: DataFrame, symbol: str | None = SYMBOL) -> DataFrame:
    """Per-millisecond VWAP ticks of one market (or all markets with ``symbol=None``)."""
    trades = tape.select("symbol", "id", "time", "qty", "quoteQty")
    if symbol is not None:
        trades = trades.where(F.col("symbol") == symbol)
    return vwap_ticks(trades, by=("symbol",))
