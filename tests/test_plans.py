"""Plan shapes of the core pricing analyses: no nested-loop or Cartesian joins, filters reach the scan."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from fillmark import catalog


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", [
    "price_improvements_strict", "farthest_tick_per_fill", "padded_interval_join", "price_improvements_nearest",
    "asof_backward_join", "asof_forward_join", "multi_market_nearest", "tick_validity_intervals", "tape_gaps",
])
def test_no_nested_loop_or_cartesian(spark, data_dir, name):
    plan = _plan(getattr(catalog, name)(spark, os.path.join(data_dir, "sf0.001")))
    assert "NestedLoopJoin" not in plan
    assert "CartesianProduct" not in plan


def test_market_filter_reaches_the_tape_scan(spark, data_dir):
    plan = _plan(catalog.price_improvements_nearest(spark, os.path.join(data_dir, "sf0.001")))
    assert "PushedFilters: [IsNotNull(symbol), EqualTo(symbol,ETHUSDC)]" in plan
    assert "PushedFilters: [In(token_pair, [USDC-WETH,WETH-USDC])" in plan
