"""Nightly restatements against runs done one by one in plain Python."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from fillmark.plans.restatements import ImprovementVersions, replay_runs
from fillmark.sources import tables as T
from fillmark.sources.pages import page_trades

COLUMNS = ["day", "run_date", "fills", "new_fills", "matched", "weighted_improvement", "previous_improvement"]


def nights(fills, trades):
    """{(day, run date): figures}, each run looking through all deliveries again."""
    quote, base = {}, {}
    for t in {t.id: t for t in trades}.values():
        quote[t.time], base[t.time] = quote.get(t.time, 0) + t.quoteQty, base.get(t.time, 0) + t.qty
    times = sorted(quote)

    def improvement(f):
        at = (f.block_time - dt.datetime(1970, 1, 1)) // dt.timedelta(milliseconds=1)
        near = min(times, key=lambda t: (abs(t - at), t))
        if abs(near - at) > 10_000 or not base[near]:
            return None
        price = float(quote[near]) / float(base[near])
        if (f.buy_token, f.sell_token) == ("WETH", "USDC"):
            return price - float(f.units_sold) / float(f.units_bought), float(f.units_bought)
        if (f.buy_token, f.sell_token) == ("USDC", "WETH"):
            return float(f.units_bought) / float(f.units_sold) - price, float(f.units_sold)

    out, seen, last = {}, {}, {}
    score = {id(f): improvement(f) for f in fills}
    run = min(f.fetched for f in fills).date()
    while run <= max(f.fetched for f in fills).date() + dt.timedelta(days=40):
        visible = [f for f in fills if f.fetched <= dt.datetime.combine(run, dt.time(10)) and f.block_time.date() < run]
        for day in sorted({f.block_time.date() for f in visible}):
            rows = {(f.order_uid, f.tx_hash, f.fetched): f for f in visible if f.block_time.date() == day}
            known = seen.get(day, set())
            if rows.keys() <= known:
                continue
            newest = {k[:2]: f for k, f in sorted(rows.items(), key=lambda x: x[0][2])}
            scores = [s for f in newest.values() if (s := score[id(f)])]
            weight = sum(w for _, w in scores)
            weighted = sum(i * w for i, w in scores) / weight if weight else None
            out[day, run] = (len(newest), len(newest.keys() - {k[:2] for k in known}), len(scores), weighted, last.get(day))
            seen[day], last[day] = set(rows), weighted
        run += dt.timedelta(days=1)
    return out


def figures(rows):
    return {(r.day, r.run_date): tuple(r[c] for c in COLUMNS[2:]) for r in rows.select(*COLUMNS).collect()}


def same(got, want):
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert got[key][:3] == row[:3], key
        assert all(a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) for a, b in zip(got[key][3:], row[3:])), (key, got[key], row)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_equals_runs_one_by_one(spark, data_dir, scratch_dir, size):
    root = os.path.join(data_dir, size)
    if not os.path.exists(root):
        pytest.skip(f"no tables in {root}")
    fills, tape, pages = T.read_fills(spark, root), T.read_tape(spark, root), T.read_tape_pages(spark, root)
    pair = fills.where("token_pair IN ('WETH-USDC', 'USDC-WETH')")
    usable = pair.where("units_sold > 0 AND units_bought > 0").withColumn("fetched", F.col("fetched_at").cast("timestamp_ntz"))
    trades = tape.unionByName(page_trades(pages, with_position=False).select(*tape.columns)).where("symbol = 'ETHUSDC'")
    want = nights(usable.collect(), trades.collect())
    assert any(r[4] is not None for r in want.values())

    all_at_once = ImprovementVersions(spark, f"{scratch_dir}/a")
    same(figures(replay_runs(all_at_once, fills, tape, pages, f"{scratch_dir}/aside")), want)
    assert spark.read.parquet(f"{scratch_dir}/aside").count() == pair.count() - usable.count()

    # In two parts, then an old run again: the same versions, and no file of another day is touched.
    store, cut = ImprovementVersions(spark, f"{scratch_dir}/b"), sorted(r for _, r in want)[len(want) // 2]
    replay_runs(store, fills, tape, pages, f"{scratch_dir}/aside1", last_run=cut)
    replay_runs(store, fills, tape, pages, f"{scratch_dir}/aside2", first_run=cut + dt.timedelta(days=1))
    same(figures(store.versions.read()), want)
    files = {f for f in store.scored.read().inputFiles()}
    again = replay_runs(store, fills, tape, pages, f"{scratch_dir}/aside3", first_run=cut, last_run=cut)
    same(figures(again), {k: v for k, v in want.items() if k[1] == cut})
    same(figures(store.versions.read()), want)
    changed = files ^ set(store.scored.read().inputFiles())
    assert changed and all(f"run_date={cut}" in f for f in changed)
