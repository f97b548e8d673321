"""Volume-matched baselines against a plain walk through the tape."""

from __future__ import annotations

import math
import os
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from fillmark.functions.time import ntz_epoch_ms
from fillmark.operators.running import running_totals
from fillmark.plans.volume import order_vwap_slippage, volume_matched_baseline
from fillmark.schemas import MARKETS
from fillmark.sources import tables as T
from tests.conftest import DAY0_MS, fill_row, make_fills, make_tape, tape_rows


def walk(fills, tape, markets):
    """{fill key: (symbol, side, trades, last time, baseline, excess)} by taking one trade after another."""
    latest = {}
    for f in fills:
        key = f.order_uid, f.tx_hash
        if key not in latest or f.fetched_at > latest[key].fetched_at:
            latest[key] = f
    trades = defaultdict(dict)
    for t in tape:
        if t.qty > 0 and t.quoteQty > 0:
            trades[t.symbol][t.time, t.id] = t
    trades = {s: [t for _, t in sorted(ts.items())] for s, ts in trades.items()}
    out = {}
    for key, f in latest.items():
        for m in markets:
            ends = m.base_token_address, m.quote_token_address
            if {f.buy_token_address, f.sell_token_address} != set(ends):
                continue
            side = "buy" if f.buy_token_address == ends[0] else "sell"
            left, got, n, result = f.units_sold, Decimal(0), 0, (None, None, None, None)
            for t in trades.get(m.symbol, []) if left and left > 0 else []:
                if t.time < f.cow_ts:
                    continue
                spent, received = (t.quoteQty, t.qty) if side == "buy" else (t.qty, t.quoteQty)
                n += 1
                if spent >= left:
                    got += received * left / spent
                    result = n, t.time, float(got), None if f.units_bought is None else float(f.units_bought - got)
                    break
                left, got = left - spent, got + received
            out[key] = (m.symbol, side, *result)
    return out


def check(fills, tape, markets):
    want = walk(fills.withColumn("cow_ts", ntz_epoch_ms("block_time")).collect(), tape.collect(), markets.collect())
    got = {(r.order_uid, r.tx_hash): tuple(r)[2:3] + tuple(r)[4:] for r in volume_matched_baseline(fills, tape, markets).collect()}
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert got[key][:4] == row[:4], key
        for a, b in zip(got[key][4:], row[4:]):
            assert a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-24), (key, a, b)
    return want


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_stored_tables(spark, data_dir, size):
    root = os.path.join(data_dir, size)
    if not os.path.exists(root):
        pytest.skip(f"no tables in {root}")
    want = check(T.read_fills(spark, root), T.read_tape(spark, root), T.read_markets(spark, root))
    assert any(r[2] and r[2] > 5 for r in want.values())


def test_exact_edges(spark):
    rng = random.Random(2)
    rows = [(i, DAY0_MS + rng.choice([0, 5, 86_399_999, 86_400_000, 200_000_000]) + i // 4, 2000, rng.choice(["0.1", "0.3", "7"]))
            for i in range(60)] + [(99, DAY0_MS, 2000, 0)]
    tape = make_tape(spark, tape_rows(rows) * 2)  # every trade is stored twice
    at = lambda: DAY0_MS + rng.choice([-5, 0, 3, 86_400_000, 200_000_010, 300_000_000])
    # Amounts that end exactly with a trade, just before or after one, or beyond the tape.
    amounts = ["0.1", "0.4", "0.100000000000000001", "0.099999999999999999", "500", None, 0, "7.3"]
    fills = [fill_row(f"s{i}", at(), "USDC", 100, "WETH", amounts[i % 8]) for i in range(60)]
    fills += [fill_row(f"b{i}", at(), "WETH", None, "USDC", [200, 600, 14000, "0.000000000000000001"][i % 4]) for i in range(40)]
    markets = spark.createDataFrame([("ETHUSDC", "ETH", "USDC", "0xWETH", "0xUSDC", Decimal("0.01"))], MARKETS)
    check(make_fills(spark, fills), tape, markets)
    assert volume_matched_baseline(make_fills(spark, fills), tape.limit(0), markets).where("trades IS NOT NULL").count() == 0


def test_running_totals(spark):
    rng = random.Random(5)
    rows = [(s, i, rng.randrange(4 * 86_400_000), Decimal(rng.randrange(10**9)).scaleb(-8)) for s in "ab" for i in range(300)]
    df = running_totals(spark.createDataFrame(rows, "symbol string, id long, time long, qty decimal(18,8)"), ["qty"], by=["symbol"])
    got = {(r.symbol, r.id): r.total_qty for r in df.collect()}
    for s in "ab":
        total = Decimal(0)
        for _, i, _, qty in sorted((r for r in rows if r[0] == s), key=lambda r: (r[2], r[1])):
            total += qty
            assert got[s, i] == total


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_order_slippage(spark, data_dir, size):
    root = os.path.join(data_dir, size)
    if not os.path.exists(root):
        pytest.skip(f"no tables in {root}")
    fills, tape, markets = T.read_fills(spark, root), T.read_tape(spark, root), T.read_markets(spark, root)
    orders, want = defaultdict(dict), {}
    for f in fills.withColumn("cow_ts", ntz_epoch_ms("block_time")).orderBy("fetched_at").collect():
        orders[f.order_uid][f.tx_hash] = f
    trades = {(t.symbol, t.id): t for t in tape.collect()}.values()
    listed = {(m.base_token_address, m.quote_token_address): m.symbol for m in markets.collect()}
    for uid, parts in orders.items():
        parts = list(parts.values())
        ways = {(f.buy_token_address, f.sell_token_address) for f in parts}
        if len(parts) < 2 or len(ways) > 1 or not all(f.units_sold and f.units_bought and min(f.units_sold, f.units_bought) > 0 for f in parts):
            continue
        (way,) = ways
        symbol, buys = listed.get(way) or listed.get(way[::-1]), way in listed
        if symbol:
            first, last = min(f.cow_ts for f in parts), max(f.cow_ts for f in parts)
            own = [t for t in trades if t.symbol == symbol and first <= t.time <= last]
            sold, bought, qty = sum(f.units_sold for f in parts), sum(f.units_bought for f in parts), sum(t.qty for t in own)
            price, vwap = float(sold / bought if buys else bought / sold), float(sum(t.quoteQty for t in own) / qty) if qty else None
            gain = None if vwap is None else vwap - price if buys else price - vwap
            want[uid] = (symbol, "buy" if buys else "sell", len(parts), first, last, len(own), price, vwap, gain)
    got = {r.order_uid: tuple(r)[1:] for r in order_vwap_slippage(fills, tape, markets).collect()}
    assert want and got.keys() == want.keys()
    for uid, row in want.items():
        assert got[uid][:6] == row[:6], uid
        assert all(a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-7) for a, b in zip(got[uid][6:], row[6:])), (got[uid], row)
