"""Markouts, strict against nearest ticks, and tape coverage, each against a plain search over all ticks."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from fillmark.plans.inputs import PAIR_SPELLINGS
from fillmark.plans.markets import MARKOUT_OFFSETS_MS, fill_markouts
from fillmark.plans.tape import tape_window_fill_coverage
from fillmark.sources import tables as T

DAY = 86_400_000


@pytest.fixture(scope="module")
def stored(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    return T.read_fills(spark, root), T.read_tape(spark, root), T.read_markets(spark, root)


def ticks_of(tape):
    sums = defaultdict(lambda: [0, 0])
    for t in {(r.symbol, r.id): r for r in tape.collect()}.values():
        sums[t.symbol, t.time][0] += t.quoteQty
        sums[t.symbol, t.time][1] += t.qty
    ticks = defaultdict(list)
    for (symbol, time), (quote, qty) in sorted(sums.items()):
        ticks[symbol].append((time, float(quote / qty) if qty else None))
    return ticks


def fills_of(fills):
    latest = {}
    for r in sorted(fills.collect(), key=lambda r: r.fetched_at):
        latest[r.order_uid, r.tx_hash] = r
    epoch = dt.datetime(1970, 1, 1)
    return [(r, (r.block_time - epoch) // dt.timedelta(milliseconds=1)) for r in latest.values()]


def test_markouts(stored):
    fills, tape, markets = stored
    ticks, sums = ticks_of(tape), defaultdict(lambda: [0, 0.0, 0.0])
    for f, ts in fills_of(fills):
        if not (f.units_sold and f.units_bought):
            continue
        for m in markets.collect():
            if {f.buy_token_address, f.sell_token_address} != {m.base_token_address, m.quote_token_address}:
                continue
            priced = [t for t in ticks[m.symbol] if t[1] is not None]
            if not priced or ts - 60_000 < priced[0][0] or ts + 3_600_000 > priced[-1][0]:
                continue
            buys = f.buy_token_address == m.base_token_address
            base, quote = (f.units_bought, f.units_sold) if buys else (f.units_sold, f.units_bought)
            for offset in MARKOUT_OFFSETS_MS:
                gain = max(t for t in priced if t[0] <= ts + offset)[1] - float(quote) / float(base)
                total = sums[m.symbol, ts // DAY, offset]
                total[0] += 1
                total[1] += (gain if buys else -gain) * float(base)
                total[2] += float(base)
    got = {(r.symbol, (r.day - dt.date(1970, 1, 1)).days, r.offset_ms): r for r in fill_markouts(fills, tape, markets).collect()}
    assert sums and got.keys() == sums.keys()
    for key, (count, gain, weight) in sums.items():
        assert got[key].fills == count and got[key].weighted_improvement == pytest.approx(gain / weight, rel=1e-6, abs=1e-6)


def test_coverage_of_the_loaded_tape(stored):
    fills, tape, _ = stored
    times, want = [t for t, _ in ticks_of(tape)["ETHUSDC"]], {}
    pair = [ts for f, ts in fills_of(fills) if f.token_pair in PAIR_SPELLINGS]
    for day in {ts // DAY for ts in pair}:
        own, loaded = [ts for ts in pair if ts // DAY == day], [t for t in times if t // DAY == day]
        covered = sum(loaded[0] <= ts <= loaded[-1] for ts in own) if loaded else 0
        want[day] = (len(own), covered, covered / len(own))
    got = tape_window_fill_coverage(fills, tape).collect()
    assert {(r.day - dt.date(1970, 1, 1)).days: (r.fills, r.covered, r.share) for r in got} == want
