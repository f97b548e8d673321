"""Routed baselines against a plain search for every fill and route."""

from __future__ import annotations

import bisect
import math
import os
from collections import defaultdict
from decimal import Decimal

import pytest

from fillmark.functions.time import ntz_epoch_ms
from fillmark.plans.routes import market_routes, routed_baselines
from fillmark.schemas import MARKETS
from fillmark.sources import tables as T
from tests.conftest import DAY0_MS, fill_row, make_fills, make_tape, tape_rows

WETH, USDC, WBTC = "0xWETH", "0xUSDC", "0xWBTC"


def searched(fills, tape, markets):
    sums = defaultdict(lambda: [Decimal(0), Decimal(0)])
    for t in {(t.symbol, t.id): t for t in tape}.values():
        sums[t.symbol, t.time][0] += t.quoteQty
        sums[t.symbol, t.time][1] += t.qty
    ticks = defaultdict(list)
    for (symbol, time), (quote, base) in sorted(sums.items()):
        if quote and base:
            ticks[symbol].append((time, float(quote) / float(base)))
    latest = {}
    for f in sorted(fills, key=lambda f: f.fetched_at):
        latest[f.order_uid, f.tx_hash] = f
    ends = {m.symbol: (m.base_token_address, m.quote_token_address) for m in markets}
    routes = [(s,) for s in ends] + [(s, t) for s in ends for t in ends if s != t]
    out = {}
    for key, f in latest.items():
        for route in routes:
            token, amount, age, passed = f.sell_token_address, f.units_sold, 0, []
            for symbol in route:
                if token not in ends[symbol]:
                    break
                forward = token == ends[symbol][0]
                token = ends[symbol][forward]
                passed.append(token)
                k = bisect.bisect_right(ticks[symbol], (f.cow_ts, math.inf))
                if not k:
                    age = amount = None
                else:
                    time, price = ticks[symbol][k - 1]
                    age = age if age is None else max(age, f.cow_ts - time)
                    amount = None if amount is None else float(amount) * price if forward else float(amount) / price
            else:
                if token == f.buy_token_address and not {f.sell_token_address, token} & set(passed[:-1]):
                    got = None if amount is None or f.units_bought is None else float(f.units_bought) - amount
                    out[(*key, "+".join(route))] = (f.cow_ts, age, amount, got)
    return out


def check(fills, tape, markets):
    want = searched(fills.withColumn("cow_ts", ntz_epoch_ms("block_time")).collect(), tape.collect(), markets.collect())
    got = {tuple(r)[:3]: tuple(r)[3:] for r in routed_baselines(fills, tape, markets).collect()}
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert got[key][:2] == row[:2], key
        for a, b in zip(got[key][2:], row[2:]):
            assert a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), (key, a, b)
    return want


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_stored_tables(spark, data_dir, size):
    root = os.path.join(data_dir, size)
    if not os.path.exists(root):
        pytest.skip(f"no tables in {root}")
    want = check(T.read_fills(spark, root), T.read_tape(spark, root), T.read_markets(spark, root))
    assert any("+" in route for _, _, route in want)


def test_worked_example(spark):
    markets = spark.createDataFrame([
        ("ETHUSDC", "ETH", "USDC", WETH, USDC, Decimal("0.01")), ("BTCUSDC", "BTC", "USDC", WBTC, USDC, Decimal("0.01")),
        ("ETHBTC", "ETH", "BTC", WETH, WBTC, Decimal("0.01"))], MARKETS)
    assert {r.route for r in market_routes(markets).where(f"start = '{WBTC}' AND end = '{WETH}'").collect()} == {"ETHBTC", "BTCUSDC+ETHUSDC"}
    tape = make_tape(spark, tape_rows([(1, DAY0_MS, 2000, 1), (2, DAY0_MS + 50, 1, 0)]) + tape_rows([(1, DAY0_MS - 7, 50_000, 1)], "BTCUSDC"))
    fills = make_fills(spark, [fill_row("a", DAY0_MS + 60, "WETH", 26, "WBTC", 1), fill_row("b", DAY0_MS - 1, "WETH", 1, "USDC", 2000),
                               fill_row("c", DAY0_MS, "WETH", None, "USDC", None)])
    got = {(r.order_uid, r.route): tuple(r)[4:] for r in routed_baselines(fills, tape, markets).collect()}
    assert got["a", "BTCUSDC+ETHUSDC"] == (67, 25.0, 1.0)
    assert got["a", "ETHBTC"] == got["b", "ETHUSDC"] == (None, None, None)
    assert got["c", "ETHUSDC"] == (0, None, None)
