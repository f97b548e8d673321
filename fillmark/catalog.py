"""Every analysis of the library as a function of (spark, table_root).

``table_root`` is a folder holding the stored tables as ``<name>.parquet``
(fills, tape, tape_pages, markets, tokens, price_improvements). Each function
reads what it needs with explicit schemas and returns a lazy DataFrame; jobs
that store tables write under the session's shared folder (see
:mod:`fillmark.session`) and return what they stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fillmark.plans import approx, fills as fill_plans, history, markets, nearest, pages, regression, strict, tape as tape_plans
from fillmark.sources import tables as T

# Day whose window the page-walk replay marks (the last loaded day of the stored pages).
PAGE_WALK_DAY = dt.date(2025, 3, 12)


def _ft(spark: SparkSession, root: str):
    return T.read_fills(spark, root), T.read_tape(spark, root)


# --- strict mode: the rule of the stored daily history -------------------------------------------

def price_improvements_strict(spark: SparkSession, root: str) -> DataFrame:
    return strict.price_improvements_strict(*_ft(spark, root))


def farthest_tick_per_fill(spark: SparkSession, root: str) -> DataFrame:
    return strict.farthest_tick_per_fill(*_ft(spark, root))


def padded_interval_join(spark: SparkSession, root: str) -> DataFrame:
    return strict.padded_candidates(*_ft(spark, root))


def strict_dropped_fills(spark: SparkSession, root: str) -> DataFrame:
    return strict.strict_dropped_fills(T.read_fills(spark, root))


# --- nearest mode ---------------------------------------------------------------------------------

def price_improvements_nearest(spark: SparkSession, root: str) -> DataFrame:
    return nearest.price_improvements_nearest(*_ft(spark, root))


def daily_improvement(spark: SparkSession, root: str) -> DataFrame:
    """Store the daily summary, replacing the recomputed days, and return it."""
    from fillmark.plans.daily import daily_summary_table, store_daily_improvement
    from fillmark.session import run_dir

    table = daily_summary_table(spark, run_dir(spark, "daily_improvement"))
    stored = store_daily_improvement(table, *_ft(spark, root))
    return stored.select("day", "fills", "matched", "mean_improvement", "weighted_improvement")


def baseline_execution(spark: SparkSession, root: str) -> DataFrame:
    return nearest.baseline_execution(*_ft(spark, root))


def asof_backward_join(spark: SparkSession, root: str) -> DataFrame:
    return nearest.asof_backward_join(*_ft(spark, root))


def asof_forward_join(spark: SparkSession, root: str) -> DataFrame:
    return nearest.asof_forward_join(*_ft(spark, root))


def improvement_by_side_daily(spark: SparkSession, root: str) -> DataFrame:
    return nearest.improvement_by_side_daily(*_ft(spark, root))


def trader_improvement_ranking(spark: SparkSession, root: str) -> DataFrame:
    return nearest.trader_improvement_ranking(*_ft(spark, root))


def fill_price_outliers(spark: SparkSession, root: str) -> DataFrame:
    return nearest.fill_price_outliers(*_ft(spark, root))


def nearest_tolerance_sweep(spark: SparkSession, root: str) -> DataFrame:
    return nearest.nearest_tolerance_sweep(*_ft(spark, root))


def improvement_by_order_type(spark: SparkSession, root: str) -> DataFrame:
    return nearest.improvement_by_order_type(*_ft(spark, root))


def hourly_improvement_profile(spark: SparkSession, root: str) -> DataFrame:
    return nearest.hourly_improvement_profile(*_ft(spark, root))


def surplus_vs_improvement_daily(spark: SparkSession, root: str) -> DataFrame:
    return nearest.surplus_vs_improvement_daily(*_ft(spark, root))


def strict_vs_nearest_daily(spark: SparkSession, root: str) -> DataFrame:
    return nearest.strict_vs_nearest_daily(*_ft(spark, root))


def approx_improvement_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_improvement_quantiles(*_ft(spark, root))


def improvement_size_regression(spark: SparkSession, root: str) -> DataFrame:
    return regression.improvement_size_regression(*_ft(spark, root))


def multi_market_nearest(spark: SparkSession, root: str) -> DataFrame:
    return markets.multi_market_nearest(*_ft(spark, root), T.read_markets(spark, root)).drop("day")


def multi_market_daily_improvement(spark: SparkSession, root: str) -> DataFrame:
    return markets.multi_market_daily_improvement(*_ft(spark, root), T.read_markets(spark, root))


def fill_markouts(spark: SparkSession, root: str) -> DataFrame:
    return markets.fill_markouts(*_ft(spark, root), T.read_markets(spark, root))


def volume_matched_baseline(spark: SparkSession, root: str) -> DataFrame:
    from fillmark.plans.volume import volume_matched_baseline as baseline

    return baseline(*_ft(spark, root), T.read_markets(spark, root))


def order_vwap_slippage(spark: SparkSession, root: str) -> DataFrame:
    from fillmark.plans.volume import order_vwap_slippage as slippage

    return slippage(*_ft(spark, root), T.read_markets(spark, root))


def routed_baselines(spark: SparkSession, root: str) -> DataFrame:
    from fillmark.plans.routes import routed_baselines as baselines

    return baselines(*_ft(spark, root), T.read_markets(spark, root))


def strict_vs_nearest_fill_diff(spark: SparkSession, root: str) -> DataFrame:
    return strict.strict_vs_nearest_fill_diff(*_ft(spark, root))


# --- stored results --------------------------------------------------------------------------------

def weighted_price_improvement(spark: SparkSession, root: str) -> DataFrame:
    return history.weighted_price_improvement(T.read_price_improvements(spark, root))


def daily_weighted_improvement_history(spark: SparkSession, root: str) -> DataFrame:
    return history.daily_weighted_improvement_history(T.read_price_improvements(spark, root))


def history_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    return history.history_duplicate_rows(T.read_price_improvements(spark, root))


def stored_result_audit(spark: SparkSession, root: str) -> DataFrame:
    return history.stored_result_audit(*_ft(spark, root), T.read_price_improvements(spark, root))


# --- fills ------------------------------------------------------------------------------------------

def late_fill_days(spark: SparkSession, root: str) -> DataFrame:
    return fill_plans.late_fill_days(T.read_fills(spark, root))


def fill_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Load the fills into a table keyed by order id alone; returns the repeated ids that refuse the load."""
    from fillmark.plans.loads import RAW_FILLS, load_unless_repeated
    from fillmark.session import run_dir
    from fillmark.sinks.tables import PartitionedTable

    base = run_dir(spark, "fill_key_violations")
    table = PartitionedTable(spark, f"{base}/raw_fills", RAW_FILLS, ["day"])
    return load_unless_repeated(table, T.read_fills(spark, root), f"{base}/repeated_keys")


def fill_validation(spark: SparkSession, root: str) -> DataFrame:
    """Load the consistent fills; returns the quarantined ones with the reasons against each."""
    from fillmark.plans.loads import keyed_fills_table, load_valid_fills
    from fillmark.session import run_dir

    base = run_dir(spark, "fill_validation")
    table = keyed_fills_table(spark, f"{base}/fills")
    rejected = load_valid_fills(table, T.read_fills(spark, root), T.read_tokens(spark, root), f"{base}/quarantine")
    return rejected.select("order_uid", "tx_hash", "fetched_at", "reasons")


def spoofed_token_fills(spark: SparkSession, root: str) -> DataFrame:
    return fill_plans.spoofed_token_fills(T.read_fills(spark, root), T.read_tokens(spark, root), T.read_markets(spark, root))


def pair_spelling_audit(spark: SparkSession, root: str) -> DataFrame:
    return fill_plans.pair_spelling_audit(T.read_fills(spark, root))


def token_prices_from_fills(spark: SparkSession, root: str) -> DataFrame:
    from fillmark.plans.token_prices import token_prices

    return token_prices(T.read_fills(spark, root))


def daily_pair_volume(spark: SparkSession, root: str) -> DataFrame:
    return fill_plans.daily_pair_volume(T.read_fills(spark, root))


def order_fill_rollup(spark: SparkSession, root: str) -> DataFrame:
    return fill_plans.order_fill_rollup(T.read_fills(spark, root))


def settlement_batch_summary(spark: SparkSession, root: str) -> DataFrame:
    return fill_plans.settlement_batch_summary(T.read_fills(spark, root))


def trader_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    return fill_plans.trader_daily_activity(T.read_fills(spark, root))


def approx_distinct_traders(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_traders(T.read_fills(spark, root))


def approx_top_traders(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_top_traders(T.read_fills(spark, root))


# --- tape --------------------------------------------------------------------------------------------

def tape_vwap_ticks(spark: SparkSession, root: str) -> DataFrame:
    return tape_plans.tape_vwap_ticks(T.read_tape(spark, root))


def tick_validity_intervals(spark: SparkSession, root: str) -> DataFrame:
    return tape_plans.tick_validity_intervals(T.read_tape(spark, root))


def tape_gaps(spark: SparkSession, root: str) -> DataFrame:
    return tape_plans.tape_gaps(T.read_tape(spark, root))


def tape_window_fill_coverage(spark: SparkSession, root: str) -> DataFrame:
    return tape_plans.tape_window_fill_coverage(*_ft(spark, root))


def tape_daily_coverage(spark: SparkSession, root: str) -> DataFrame:
    return tape_plans.tape_daily_coverage(T.read_tape(spark, root))


def tape_vwap_bars(spark: SparkSession, root: str) -> DataFrame:
    return tape_plans.tape_vwap_bars(T.read_tape(spark, root))


def tape_key_violations(spark: SparkSession, root: str) -> DataFrame:
    return tape_plans.tape_key_violations(T.read_tape(spark, root))


def tape_validation(spark: SparkSession, root: str) -> DataFrame:
    return tape_plans.tape_validation(T.read_tape(spark, root))


# --- fetched pages -----------------------------------------------------------------------------------

def tape_json_flatten(spark: SparkSession, root: str) -> DataFrame:
    return pages.tape_json_flatten(T.read_tape_pages(spark, root))


def tape_page_window_coverage(spark: SparkSession, root: str) -> DataFrame:
    return pages.tape_page_window_coverage(T.read_tape_pages(spark, root))


def page_fetch_summary(spark: SparkSession, root: str) -> DataFrame:
    return pages.page_fetch_summary(T.read_tape_pages(spark, root))


def page_chain_walk(spark: SparkSession, root: str) -> DataFrame:
    return pages.page_chain_walk(T.read_tape_pages(spark, root), PAGE_WALK_DAY)


# --- jobs that store tables ----------------------------------------------------------------------------
# Each run writes under a fresh folder of the session's shared folder and returns what it stored.

def _store_with_history(spark: SparkSession, root: str, job: str):
    from fillmark.plans.loads import Store
    from fillmark.session import run_dir

    store = Store(spark, run_dir(spark, job))
    history_rows = store.results.stage(T.read_price_improvements(spark, root), "history_seed")
    store.results.replace_partitions(history_rows, [r.asDict() for r in history_rows.select("day").distinct().collect()])
    return store


def _loaded_days(spark: SparkSession, root: str, symbol: str) -> list:
    """UTC days that hold trades of ``symbol`` or fills of its pair (a short list of dates)."""
    from pyspark.sql import functions as F

    from fillmark.functions.time import ms_day
    from fillmark.plans.inputs import PAIR_SPELLINGS

    tape = T.read_tape(spark, root).where(F.col("symbol") == symbol).select(ms_day("time").alias("day"))
    fills = T.read_fills(spark, root).where(F.col("token_pair").isin(list(PAIR_SPELLINGS)))
    return sorted(r.day for r in tape.union(fills.select(F.to_date("block_time").alias("day"))).distinct().collect())


def fill_extract_load(spark: SparkSession, root: str) -> DataFrame:
    from fillmark.plans.loads import RAW_FILLS, load_fills
    from fillmark.schemas import FILL_EXTRACT_COLUMNS
    from fillmark.session import run_dir
    from fillmark.sinks.tables import PartitionedTable

    base = run_dir(spark, "fill_extract_load")
    table = PartitionedTable(spark, f"{base}/raw_fills", RAW_FILLS, ["day"])
    extract = load_fills(table, T.read_fills(spark, root))
    extract.quarantined.write.parquet(f"{base}/fills_without_key")
    extract.repeated_keys.write.parquet(f"{base}/repeated_fill_keys")
    return table.read().select(*FILL_EXTRACT_COLUMNS, "day")


def tape_page_ingest(spark: SparkSession, root: str) -> DataFrame:
    from fillmark.plans.loads import ingest_pages, raw_tape_table
    from fillmark.session import run_dir

    base = run_dir(spark, "tape_page_ingest")
    table = raw_tape_table(spark, f"{base}/raw_tape")
    ingest_pages(table, T.read_tape_pages(spark, root), quarantine_path=f"{base}/failed_pages")
    return table.read()


def tape_page_merge(spark: SparkSession, root: str) -> DataFrame:
    from fillmark.plans.loads import ingest_pages, merge_trades, raw_tape_table
    from fillmark.session import run_dir

    base = run_dir(spark, "tape_page_merge")
    table = raw_tape_table(spark, f"{base}/raw_tape")
    merge_trades(table, T.read_tape(spark, root))
    ingest_pages(table, T.read_tape_pages(spark, root))
    return table.read().drop("day")


def fill_upsert(spark: SparkSession, root: str) -> DataFrame:
    from fillmark.plans.loads import keyed_fills_table, upsert_fills
    from fillmark.session import run_dir

    table = keyed_fills_table(spark, run_dir(spark, "fill_upsert"))
    upsert_fills(table, T.read_fills(spark, root))
    return table.read().drop("delivery_times", "day")


def fills_sql_store(spark: SparkSession, root: str) -> DataFrame:
    """Append the fills to an in-process Derby database table and read them back."""
    import uuid

    from fillmark.sinks.jdbc import append_jdbc, read_jdbc

    url = f"jdbc:derby:memory:fillmark_{uuid.uuid4().hex[:12]};create=true"
    append_jdbc(T.read_fills(spark, root), url, "FILLS")
    return read_jdbc(spark, url, "FILLS")


def daily_run(spark: SparkSession, root: str) -> DataFrame:
    """Run the daily job for every logical date whose previous day the stored tape covers."""
    import datetime as _dt

    from pyspark.sql import functions as F

    from fillmark.plans.daily import run_day
    from fillmark.plans.inputs import SYMBOL

    store = _store_with_history(spark, root, "daily_run")
    fills, tape = _ft(spark, root)
    days = _loaded_days(spark, root, SYMBOL)
    for d in days:
        run_day(spark, store, fills, tape, d + _dt.timedelta(days=1))
    return store.results.read().where(F.col("day").isin(days))


def backfill_days(spark: SparkSession, root: str) -> DataFrame:
    """Backfill every day the stored tape covers into a copy of the stored result table."""
    from fillmark.plans.daily import backfill
    from fillmark.plans.inputs import SYMBOL

    store = _store_with_history(spark, root, "backfill_days")
    days = _loaded_days(spark, root, SYMBOL)
    fills, tape = _ft(spark, root)
    return backfill(spark, store, fills, tape, days[0], days[-1])


def keyed_order_load(spark: SparkSession, root: str) -> DataFrame:
    """Load all fills by day and pair of tokens into a table keyed by order; returns the verdict on each load."""
    from fillmark.plans.orders import OrderStore, load_orders
    from fillmark.session import run_dir

    base = run_dir(spark, "keyed_order_load")
    return load_orders(OrderStore(spark, base), T.read_fills(spark, root), f"{base}/conflicts")


def improvement_to_date(spark: SparkSession, root: str) -> DataFrame:
    """Summarise the stored results by day, and report each day's last week and whole past from the summaries."""
    from fillmark.plans import summaries
    from fillmark.session import run_dir

    table = summaries.summary_table(spark, run_dir(spark, "improvement_to_date"))
    summaries.store_summaries(table, T.read_price_improvements(spark, root))
    return summaries.improvement_to_date(table.read())


def tape_paged_fetch(spark: SparkSession, root: str) -> DataFrame:
    """The last full day of the measured market, from the pages of a walk back from its newest trade."""
    from fillmark.plans.inputs import SYMBOL
    from fillmark.plans.reload import last_full_day

    fetched = T.read_tape_pages(spark, root)
    return pages.walked_trades(fetched, SYMBOL, last_full_day(fetched) or PAGE_WALK_DAY)


def tape_catch_up(spark: SparkSession, root: str) -> DataFrame:
    """Continue the stored tape with the fetched pages; returns the trades added. Where each market stands is stored beside it."""
    from fillmark.plans import catchup
    from fillmark.session import run_dir

    base, tape = run_dir(spark, "tape_catch_up"), T.read_tape(spark, root)
    store = catchup.GrowingTape(spark, base)
    catchup.start_from(store, tape)
    catchup.catch_up(store, T.read_tape_pages(spark, root)).write.parquet(f"{base}/standing")
    return catchup.trades_after(store, tape)


def tape_day_reload(spark: SparkSession, root: str) -> DataFrame:
    """Reload the day before the latest fetch from the fetched pages; returns what is stored for it then."""
    from pyspark.sql import functions as F

    from fillmark.plans import reload
    from fillmark.schemas import TAPE_COLUMNS
    from fillmark.session import run_dir

    base = run_dir(spark, "tape_day_reload")
    table, fetched = reload.marked_tape_table(spark, f"{base}/tape"), T.read_tape_pages(spark, root)
    reload.store_tape(table, T.read_tape(spark, root))
    day = reload.last_full_day(fetched)
    if day is not None:
        reload.reload_day(table, fetched, day, f"{base}/verdicts")
    return table.read().where(F.col("day") == F.lit(day)).select(*TAPE_COLUMNS, "reloaded")


def nightly_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Replay all nightly runs on what had been delivered by then; returns every version of every day's figures."""
    from fillmark.plans.restatements import ImprovementVersions, replay_runs
    from fillmark.session import run_dir

    base = run_dir(spark, "nightly_restatements")
    versions = replay_runs(ImprovementVersions(spark, base), *_ft(spark, root), T.read_tape_pages(spark, root), f"{base}/unusable_fills")
    return versions.select("day", "run_date", "fills", "new_fills", "matched", "weighted_improvement", "previous_improvement")


# --- streaming jobs, run over the stored tables as file streams until all files are processed -----------

def _stream_dirs(spark: SparkSession, job: str):
    from fillmark.session import run_dir

    base = run_dir(spark, job)
    return base, f"{base}/_checkpoint"


def streaming_tape_ticks(spark: SparkSession, root: str) -> DataFrame:
    from fillmark.streaming.jobs import stream_tape_ticks, ticks_table
    from fillmark.streaming.sources import read_table_stream

    base, ckpt = _stream_dirs(spark, "streaming_tape_ticks")
    table = ticks_table(spark, f"{base}/ticks")
    stream_tape_ticks(spark, read_table_stream(spark, root, "tape"), table, ckpt)
    return table.read().select("symbol", "time", "vwap", "qty", "trades")


def streaming_tick_intervals(spark: SparkSession, root: str) -> DataFrame:
    from fillmark.streaming.jobs import IntervalTables, stream_tick_intervals
    from fillmark.streaming.sources import read_table_stream

    base, ckpt = _stream_dirs(spark, "streaming_tick_intervals")
    tables = IntervalTables(spark, base)
    stream_tick_intervals(read_table_stream(spark, root, "tape"), tables, ckpt)
    return tables.intervals.read().select("symbol", "day", "time", "vwap", "next_time")


def streaming_page_ingest(spark: SparkSession, root: str) -> DataFrame:
    from fillmark.plans.loads import raw_tape_table
    from fillmark.streaming.jobs import stream_page_ingest
    from fillmark.streaming.sources import read_table_stream

    base, ckpt = _stream_dirs(spark, "streaming_page_ingest")
    table = raw_tape_table(spark, f"{base}/raw_tape")
    stream_page_ingest(spark, read_table_stream(spark, root, "tape_pages"), table, f"{base}/failed_pages", ckpt)
    return table.read()


def streaming_fill_landing(spark: SparkSession, root: str) -> DataFrame:
    from fillmark.plans.loads import keyed_fills_table
    from fillmark.streaming.jobs import stream_fill_landing
    from fillmark.streaming.sources import read_table_stream

    base, ckpt = _stream_dirs(spark, "streaming_fill_landing")
    table = keyed_fills_table(spark, f"{base}/fills")
    stream_fill_landing(spark, read_table_stream(spark, root, "fills"), table, ckpt)
    return table.read().drop("delivery_times", "day")


def streaming_late_fill_alerts(spark: SparkSession, root: str) -> DataFrame:
    from fillmark.sinks.tables import PartitionedTable
    from fillmark.streaming.jobs import ALERTS, ARRIVALS, stream_late_fill_alerts
    from fillmark.streaming.sources import read_table_stream

    base, ckpt = _stream_dirs(spark, "streaming_late_fill_alerts")
    arrivals = PartitionedTable(spark, f"{base}/arrivals", ARRIVALS, ["day"])
    alerts = PartitionedTable(spark, f"{base}/alerts", ALERTS, ["batch"])
    stream_late_fill_alerts(spark, read_table_stream(spark, root, "fills"), arrivals, alerts, ckpt)
    return alerts.read().drop("batch")


def _nearest_stream(spark: SparkSession, root: str, job: str, daily: bool):
    from fillmark.streaming.jobs import NearestMatchTables, stream_nearest_match
    from fillmark.streaming.sources import read_table_stream

    base, ckpt = _stream_dirs(spark, job)
    tables = NearestMatchTables(spark, base)
    stream_nearest_match(spark, read_table_stream(spark, root, "fills"), read_table_stream(spark, root, "tape"),
                         tables, ckpt, daily=daily)
    return tables


def streaming_nearest_match(spark: SparkSession, root: str) -> DataFrame:
    from fillmark.streaming.jobs import nearest_output

    return nearest_output(_nearest_stream(spark, root, "streaming_nearest_match", daily=False))


def streaming_daily_improvement(spark: SparkSession, root: str) -> DataFrame:
    return _nearest_stream(spark, root, "streaming_daily_improvement", daily=True).daily.read()
