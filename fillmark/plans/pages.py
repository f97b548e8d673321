"""Analyses of fetched tape pages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillmark.functions.time import MS_PER_DAY, ms_day
from fillmark.operators.lists import walk_chains
from fillmark.schemas import TAPE_COLUMNS
from fillmark.sources.pages import page_edges, page_status, page_trades


def tape_json_flatten(pages: DataFrame) -> DataFrame:
    return page_trades(pages)


def tape_page_window_coverage(pages: DataFrame) -> DataFrame:
    """One row per (page, UTC day) whose window overlaps the page's [first, last] time range."""
    e = page_edges(pages)
    d0 = F.floor(F.col("first_time") / MS_PER_DAY).cast("bigint")
    d1 = F.floor(F.col("last_time") / MS_PER_DAY).cast("bigint")
    days = e.withColumn("_d", F.explode(F.sequence(F.least(d0, d1), F.greatest(d0, d1))))
    start = F.col("_d") * MS_PER_DAY
    keep = (F.col("last_time") >= start) & (F.col("first_time") < start + MS_PER_DAY)
    return days.where(keep).select(
        "page_id", "symbol", F.date_from_unix_date(F.col("_d").cast("int")).alias("day"),
        "first_id", "last_id", "first_time", "last_time", "trades",
    )


def page_fetch_summary(pages: DataFrame) -> DataFrame:
    s = page_status(pages)
    ok = F.col("ok")
    per_page = s.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(ok, 1)).alias("ok"),
        F.count(F.when(~ok, 1)).alias("failed"),
        F.count(F.when(ok & (F.col("n_trades") == 0), 1)).alias("empty"),
        F.count_distinct(F.when(ok, F.struct("from_id", "body"))).alias("_distinct_ok"),
        F.coalesce(F.sum(F.when(ok, F.col("n_trades"))), F.lit(0)).cast("bigint").alias("trades"),
    )
    t = page_trades(pages, with_position=False)
    per_trade = t.groupBy("symbol").agg(
        F.count_distinct("id").alias("distinct_trades"),
        F.min("id").alias("min_id"), F.max("id").alias("max_id"),
        F.min("time").alias("min_time"), F.max("time").alias("max_time"),
    )
    out = per_page.join(per_trade, on="symbol", how="left")
    return out.select(
        "symbol", "requests", "ok", "failed", "empty",
        (F.col("ok") - F.col("_distinct_ok")).alias("repeated"),
        "trades", F.coalesce("distinct_trades", F.lit(0)).alias("distinct_trades"),
        "min_id", "max_id", "min_time", "max_time",
    )


def page_chain_walk(pages: DataFrame, window_start: dt.date, window_end: dt.date | None = None) -> DataFrame:
    """Replay the paging client's walk over stored pages for the window [start, end) (UTC days).

    Per symbol the walk starts at the earliest-requested ok page without a
    cursor; the next page is the earliest-requested ok page whose cursor equals
    the current page's first id minus its page size; the walk stops after a page
    that starts before the window. Chains are followed with pointer jumping, so
    the number of Spark jobs grows with the logarithm of the chain length.
    """
    window_end = window_end or (window_start + dt.timedelta(days=1))
    s = int((window_start - dt.date(1970, 1, 1)).days) * MS_PER_DAY
    e = int((window_end - dt.date(1970, 1, 1)).days) * MS_PER_DAY
    edges = page_edges(pages)
    order = F.struct("requested_at", "page_id")
    roots = (
        edges.where(F.col("from_id").isNull())
        .groupBy("symbol").agg(F.min_by("page_id", order).alias("page_id"))
    )
    succ = (
        edges.where(F.col("from_id").isNotNull())
        .groupBy("symbol", "from_id").agg(F.min_by("page_id", order).alias("next_page"))
    )
    nodes = edges.withColumn("_cursor", F.col("first_id") - F.col("req_limit"))
    nodes = nodes.join(
        succ.withColumnRenamed("from_id", "_cursor"), on=["symbol", "_cursor"], how="left"
    ).withColumn("next_page", F.when(F.col("first_time") >= s, F.col("next_page")))
    walked = walk_chains(nodes.select("page_id", "next_page"), roots.select("page_id"), node="page_id", nxt="next_page")
    out = walked.join(edges, on="page_id", how="inner")
    kept = (F.col("last_time") >= s) & (F.col("first_time") < e)
    return out.select("symbol", F.col("step").cast("int").alias("step"), "page_id", "first_time", "last_time", kept.alias("kept"))


def walked_trades(pages: DataFrame, symbol: str, day: dt.date) -> DataFrame:
    """The trades of one UTC day of a market, from the pages of a walk back from its newest trade, each once."""
    own = pages.where(F.col("symbol") == symbol)
    kept = page_chain_walk(own, day).where("kept").select("page_id")
    trades = page_trades(own.join(kept, "page_id", "left_semi"), with_position=False)
    return trades.where(ms_day("time") == F.lit(day)).dropDuplicates(["id"]).select(*TAPE_COLUMNS)
