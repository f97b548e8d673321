"""Keyed order loads against loads run one by one."""

from __future__ import annotations

import os
import random

import pytest

from fillmark.plans.orders import OrderStore, load_orders
from fillmark.sources import tables as T
from tests.conftest import DAY0_MS, fill_row, make_fills

LOAD = ["day", "token_a", "token_b"]


def one_by_one(fills, stored=None):
    """({load: (orders, conflicts)}, {order: load that stores it})."""
    loads, stored = {}, dict(stored or {})
    for f in {(f.order_uid, f.tx_hash): f for f in fills}.values():
        tokens = sorted([f.sell_token_address, f.buy_token_address])
        loads.setdefault((f.block_time.date(), *tokens), set()).add(f.order_uid)
    verdicts = {}
    for load, orders in sorted(loads.items()):
        conflicts = {o for o in orders if stored.get(o, load) != load}
        verdicts[load] = (len(orders), len(conflicts), not conflicts)
        if not conflicts:
            stored = {o: at for o, at in stored.items() if at != load} | dict.fromkeys(orders, load)
    return verdicts, stored


def loaded(store, fills, report):
    return {tuple(r[c] for c in LOAD): (r.orders, r.conflicts, r.accepted) for r in load_orders(store, fills, report).collect()}


def held(store):
    rows = store.orders.read().collect()
    assert len({r.order_uid for r in rows}) == len(rows)
    return {r.order_uid: tuple(r[c] for c in LOAD) for r in rows}


def chained(n_days):
    """Made-up fills: order i is filled on day i and on the next, so every load depends on the one before."""
    rng = random.Random(1)
    rows = [fill_row(f"chain{d}", DAY0_MS + (d + k) * 86_400_000, "WETH", 1, "USDC", 2, tx_hash=f"t{d}{k}") for d in range(n_days) for k in (0, 1)]
    rows += [fill_row(f"o{rng.randrange(60)}", DAY0_MS + rng.randrange(n_days) * 86_400_000, *rng.choice([("WETH", 1, "DAI", 2), ("DAI", 1, "WETH", 2),
             ("USDT", 1, "DAI", 2), ("A", 1, "B", 2)]), tx_hash=f"r{i}") for i in range(80)]
    return rows


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_stored_tables(spark, data_dir, scratch_dir, size):
    root = os.path.join(data_dir, size)
    if not os.path.exists(root):
        pytest.skip(f"no tables in {root}")
    fills, store = T.read_fills(spark, root), OrderStore(spark, f"{scratch_dir}/store")
    want, stored = one_by_one(fills.collect())
    assert loaded(store, fills, f"{scratch_dir}/report") == want
    assert held(store) == stored


def test_later_runs_and_reruns(spark, scratch_dir):
    fills, store = make_fills(spark, chained(6)), OrderStore(spark, f"{scratch_dir}/store")
    later = fills.where("block_date > '2024-10-15'")
    want, stored = one_by_one(later.collect())
    assert loaded(store, later, f"{scratch_dir}/a") == want and held(store) == stored
    want, stored = one_by_one(fills.collect(), stored)  # now earlier days meet orders stored by later ones
    assert loaded(store, fills, f"{scratch_dir}/b") == want and held(store) == stored
    assert not all(accepted for _, _, accepted in want.values())
    one_day = fills.where("block_date = '2024-10-16'")
    assert loaded(store, one_day, f"{scratch_dir}/c") == one_by_one(one_day.collect(), stored)[0]
    assert held(store) == stored
    assert spark.read.parquet(f"{scratch_dir}/b").where("holder = struct(day, token_a, token_b)").count() == 0
