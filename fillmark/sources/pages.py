"""Fetched tape pages: JSON bodies to typed trade rows.

A page is one response of the exchange's paging endpoint. Only status 200
responses whose body is a JSON array carry trades; error objects, null bodies
and failed requests carry none. ``json_array_length`` is null for anything that
is not a JSON array, which keeps error objects from being read as one empty
trade. Bodies are parsed with an explicit schema on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillmark.schemas import PAGE_BODY, TAPE_COLUMNS


def page_status(pages: DataFrame) -> DataFrame:
    """Add ``ok`` (200 with a JSON-array body) and ``n_trades`` (array length, null unless ok)."""
    n = F.json_array_length("body")
    ok = (F.col("status") == 200) & n.isNotNull()
    return pages.withColumn("ok", F.coalesce(ok, F.lit(False))).withColumn("n_trades", F.when(F.col("ok"), n))


def ok_pages(pages: DataFrame) -> DataFrame:
    """Pages that carry trades, with the body parsed into ``trades``."""
    return page_status(pages).where("ok").withColumn("trades", F.from_json("body", PAGE_BODY))


def failed_pages(pages: DataFrame) -> DataFrame:
    """Pages set aside: non-200 status, null or non-array body."""
    return page_status(pages).where(~F.col("ok")).drop("ok", "n_trades")


def page_trades(pages: DataFrame, with_position: bool = True) -> DataFrame:
    """One row per trade element of every ok page, repeats kept (a bag union of pages).

    Columns: page_id, symbol (of the page), pos (0-based), then the tape columns.
    """
    exploded = ok_pages(pages).select("page_id", "symbol", F.posexplode("trades").alias("pos", "t"))
    cols = ["page_id", "symbol"] + (["pos"] if with_position else [])
    trade_cols = [F.col(f"t.{c}").alias(c) for c in TAPE_COLUMNS if c != "symbol"]
    return exploded.select(*cols, *trade_cols)


def page_edges(pages: DataFrame) -> DataFrame:
    """Ok non-empty pages with their first and last trade (array order) and size."""
    p = ok_pages(pages).where(F.col("n_trades") > 0)
    first = F.element_at("trades", 1)
    last = F.element_at("trades", -1)
    return p.select(
        "page_id", "symbol", "from_id", "req_limit", "requested_at",
        first["id"].alias("first_id"), last["id"].alias("last_id"),
        first["time"].alias("first_time"), last["time"].alias("last_time"),
        F.col("n_trades").cast("int").alias("trades"),
    )
