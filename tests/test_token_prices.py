"""Token prices carried over from fills, against hops done one by one."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import pytest

from fillmark.plans.token_prices import token_prices
from fillmark.sources import tables as T
from tests.conftest import DAY0_MS, fill_row, make_fills


def hops(fills):
    latest = {(f.order_uid, f.tx_hash): f for f in sorted(fills, key=lambda f: f.fetched_at)}
    ends = []
    for f in latest.values():
        if f.sell_token_address != f.buy_token_address and f.units_sold and f.units_bought and min(f.units_sold, f.units_bought) > 0:
            day, sold, bought = f.block_time.date(), float(f.units_sold), float(f.units_bought)
            ends += [((day, f.sell_token_address), (day, f.buy_token_address), sold, bought, f.sell_price),
                     ((day, f.buy_token_address), (day, f.sell_token_address), bought, sold, f.buy_price)]
    out, hop = {}, 0
    while True:
        rests = {}
        for token, other, units, other_units, price in ends:
            value = None
            if hop == 0 and price is not None:
                value = float(price) * units
            elif hop and token not in out and other in out:
                value = other_units * out[other][2]
            if value is not None:
                rests.setdefault(token, []).append((value, units))
        new = {t: (hop, len(r), sum(v for v, _ in r) / sum(u for _, u in r)) for t, r in rests.items()}
        if hop and not new:
            return out
        out, hop = out | new, hop + 1


def check(fills):
    want = hops(fills.collect())
    got = {(r.day, r.token_address): (r.hop, r.fills, r.usd_price) for r in token_prices(fills).collect()}
    assert got.keys() == want.keys()
    assert all(got[k][:2] == w[:2] and math.isclose(got[k][2], w[2], rel_tol=1e-9) for k, w in want.items())
    return want


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_stored_tables(spark, data_dir, size):
    root = os.path.join(data_dir, size)
    if not os.path.exists(root):
        pytest.skip(f"no tables in {root}")
    assert check(T.read_fills(spark, root))


def test_chain_of_tokens(spark):
    chain = [fill_row(f"c{i}", DAY0_MS + i, f"T{i}", 2, f"T{i + 1}", 1, sell_price=Decimal(3) if i == 4 else None) for i in range(5)]
    lone = [fill_row("x", DAY0_MS, "X", 1, "Y", 1), fill_row("next", DAY0_MS + 86_400_000, "T0", 1, "T1", 1)]
    want = check(make_fills(spark, chain + lone))
    assert max(hop for hop, _, _ in want.values()) == 5 and len(want) == 6
