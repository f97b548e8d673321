"""The hand-worked example in both modes."""

from __future__ import annotations

import pytest

from fillmark.plans import nearest
from tests.conftest import DAY0_MS


def _rows(df, key):
    return {r[key]: r for r in df.collect()}


def test_nearest_golden(golden):
    fills, tape = golden
    got = _rows(nearest.price_improvements_nearest(fills, tape), "order_uid")
    expected = {
        "o01": (2399, -1, 2390, 1, -9),
        "o03": (2402, 35000, 2405, 1000, 3),
        "o04": (2410, 50000, 2406, 2000, 4),
        "o05": (2408, 61000, 2407, 1000, -1),
        "o06": (2404, 61000, 2407, 1000, 3),
        "o07": (2409, 70000, 2408, 2000, 1),
        "o08": (2400, 70000, 2408, 2000, 8),
    }
    for uid, (cp, bts, bp, diff, pi) in expected.items():
        r = got[uid]
        assert r.cow_price == pytest.approx(cp)
        assert r.binance_ts - DAY0_MS == bts
        assert r.binance_weighted_price == pytest.approx(bp)
        assert r.diff_ms == diff
        assert r.price_improvement == pytest.approx(pi)
    for uid in ("o09", "o10"):
        assert got[uid].binance_ts is None and got[uid].price_improvement is None
    assert "o02" not in got


def test_daily_improvement_golden(golden):
    fills, tape = golden
    day = {r.day.isoformat(): r for r in nearest.daily_improvement(fills, tape).collect()}["2024-10-13"]
    assert day.fills == 9 and day.matched == 7
    assert day.mean_improvement == pytest.approx(9 / 7)
    assert day.weighted_improvement == pytest.approx(1.8)
