"""Each analysis on the sf0.01 and odd tables against cross-check SQL run by DuckDB."""

from __future__ import annotations

import os

import pytest

from fillmark import catalog
from fillmark.plans import nearest_sql, strict_sql, tables_sql
from tests.compare import assert_same, duckdb_connection

CASES = {
    "price_improvements_strict": strict_sql.PRICE_IMPROVEMENTS_STRICT_SQL,
    "farthest_tick_per_fill": strict_sql.FARTHEST_TICK_PER_FILL_SQL,
    "padded_interval_join": strict_sql.PADDED_INTERVAL_JOIN_SQL,
    "strict_dropped_fills": strict_sql.STRICT_DROPPED_FILLS_SQL,
    "price_improvements_nearest": nearest_sql.PRICE_IMPROVEMENTS_NEAREST_SQL,
    "daily_improvement": nearest_sql.DAILY_IMPROVEMENT_SQL,
    "improvement_by_side_daily": nearest_sql.IMPROVEMENT_BY_SIDE_DAILY_SQL,
    "hourly_improvement_profile": nearest_sql.HOURLY_IMPROVEMENT_PROFILE_SQL,
    "improvement_by_order_type": nearest_sql.IMPROVEMENT_BY_ORDER_TYPE_SQL,
    "surplus_vs_improvement_daily": nearest_sql.SURPLUS_VS_IMPROVEMENT_DAILY_SQL,
    "baseline_execution": nearest_sql.BASELINE_EXECUTION_SQL,
    "fill_price_outliers": nearest_sql.FILL_PRICE_OUTLIERS_SQL,
    "trader_improvement_ranking": nearest_sql.TRADER_IMPROVEMENT_RANKING_SQL,
    "nearest_tolerance_sweep": nearest_sql.NEAREST_TOLERANCE_SWEEP_SQL,
    "asof_backward_join": nearest_sql.ASOF_BACKWARD_JOIN_SQL,
    "asof_forward_join": nearest_sql.ASOF_FORWARD_JOIN_SQL,
    "tape_vwap_ticks": tables_sql.TAPE_VWAP_TICKS_SQL,
    "tick_validity_intervals": tables_sql.TICK_VALIDITY_INTERVALS_SQL,
    "tape_gaps": tables_sql.TAPE_GAPS_SQL,
    "tape_daily_coverage": tables_sql.TAPE_DAILY_COVERAGE_SQL,
    "tape_vwap_bars": tables_sql.TAPE_VWAP_BARS_SQL,
    "tape_key_violations": tables_sql.TAPE_KEY_VIOLATIONS_SQL,
    "tape_validation": tables_sql.TAPE_VALIDATION_SQL,
    "fill_key_violations": tables_sql.FILL_KEY_VIOLATIONS_SQL,
    "late_fill_days": tables_sql.LATE_FILL_DAYS_SQL,
    "daily_pair_volume": tables_sql.DAILY_PAIR_VOLUME_SQL,
    "order_fill_rollup": tables_sql.ORDER_FILL_ROLLUP_SQL,
    "settlement_batch_summary": tables_sql.SETTLEMENT_BATCH_SUMMARY_SQL,
    "trader_daily_activity": tables_sql.TRADER_DAILY_ACTIVITY_SQL,
    "weighted_price_improvement": tables_sql.WEIGHTED_PRICE_IMPROVEMENT_SQL,
    "daily_weighted_improvement_history": tables_sql.DAILY_WEIGHTED_IMPROVEMENT_HISTORY_SQL,
    "history_duplicate_rows": tables_sql.HISTORY_DUPLICATE_ROWS_SQL,
    "tape_json_flatten": tables_sql.TAPE_JSON_FLATTEN_SQL,
    "tape_page_window_coverage": tables_sql.TAPE_PAGE_WINDOW_COVERAGE_SQL,
    "page_fetch_summary": tables_sql.PAGE_FETCH_SUMMARY_SQL,
    "multi_market_nearest": tables_sql.MULTI_MARKET_NEAREST_SQL,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    root = os.path.join(data_dir, request.param)
    if not os.path.exists(os.path.join(root, "fills.parquet")):
        pytest.skip(f"no tables in {root}")
    return root, duckdb_connection(root)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_cross_check_sql(spark, tables, name):
    root, con = tables
    assert_same(getattr(catalog, name)(spark, root), con, CASES[name])
