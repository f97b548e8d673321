"""Stored tables keep their other days, whatever jobs share the session; merges read only what they touch."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fillmark.functions.time import ms_day
from fillmark.operators.lists import walk_chains
from fillmark.plans.pages import walked_trades
from fillmark.plans.reload import last_full_day
from fillmark.schemas import TAPE_COLUMNS
from fillmark.sinks.tables import PartitionedTable
from fillmark.sources import tables as T
from fillmark.sources.fetch import fetch_tape
from fillmark.sources.pages import page_trades

SCHEMA = "k int, v string, day date"


def make(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).selectExpr("k", "v", "day")


def days(*numbers):
    import datetime as dt

    return [dt.date(2025, 3, n) for n in numbers]


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_replacing_a_day_keeps_the_others_in_any_session_mode(spark, scratch_dir, mode):
    one, two, three = days(1, 2, 3)
    rows = make(spark, [(1, "a", one), (2, "b", two), (3, "c", three)])
    table = PartitionedTable(spark, f"{scratch_dir}/t", rows.schema, ["day"])
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)  # as another job may do at any time
    try:
        table.replace_partitions(table.stage(rows), [{"day": d} for d in (one, two, three)])
        table.replace_partitions(table.stage(make(spark, [(9, "z", two)])), [{"day": two}, {"day": three}])
        assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == mode
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, "a", one), (9, "z", two)]
    again = PartitionedTable(spark, f"{scratch_dir}/t", rows.schema, ["day"])
    assert again.read().count() == 2


def test_merge_prunes_the_partitions_it_does_not_touch(spark, scratch_dir):
    one, two = days(1, 2)
    rows = make(spark, [(1, "a", one), (2, "b", two)])
    table = PartitionedTable(spark, f"{scratch_dir}/t", rows.schema, ["day"])
    table.replace_partitions(table.stage(rows), [{"day": one}, {"day": two}])
    plans = []

    def combine(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df.dropDuplicates(["k"])

    table.merge(make(spark, [(2, "b", two), (5, "e", two)]), combine)
    assert "PartitionFilters: [isnotnull(day" in plans[0]
    assert sorted(r.k for r in table.read().collect()) == [1, 2, 5]


def test_paged_fetch_crosses_a_gap_in_the_ids(spark):
    def page(symbol, from_id, limit):  # a made-up exchange whose ids jump from 300 to 5000
        ids = [*range(300), *range(5000, 5050)]
        ids = ids[-limit:] if from_id is None else [i for i in ids if from_id <= i < from_id + limit]
        return [{"id": i, "price": "1", "qty": "1", "quoteQty": "1", "time": i, "isBuyerMaker": True, "isBestMatch": True} for i in ids]

    got = fetch_tape(spark, page, "ETHUSDC", 0, 10_000, limit=50)
    assert got.columns == list(TAPE_COLUMNS) and got.count() == 350


def test_a_cycle_is_an_error(spark):
    links = spark.createDataFrame([(1, 2), (2, 1)], "node int, next int")
    with pytest.raises(ValueError, match="cycle"):
        walk_chains(links, links.where("node = 1"), max_rounds=3)


def test_merges_keep_rows_without_a_day(spark, scratch_dir):
    table = PartitionedTable(spark, f"{scratch_dir}/t", StructType.fromDDL("id long, day date"), ["day"])
    for i in range(3):
        table.merge(spark.createDataFrame([(i, None)], "id long, day date"), lambda rows: rows)
    assert sorted(r.id for r in table.read_partitions("day", [None]).collect()) == [0, 1, 2]
    table.replace_partitions(table.stage(table.read().where("id < 0")), [{"day": None}])
    assert table.read().count() == 0


def test_walked_day_equals_stored_day(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    pages = T.read_tape_pages(spark, root)
    day = last_full_day(pages)
    fetched = {r.id: r for r in page_trades(pages).where("symbol = 'ETHUSDC'").where(ms_day("time") == F.lit(day)).collect()}
    got = walked_trades(pages, "ETHUSDC", day).collect()
    assert got and sorted(r.id for r in got) == sorted(fetched)
    assert all((r.price, r.time) == (fetched[r.id].price, fetched[r.id].time) for r in got)
    stored = T.read_tape(spark, root).where("symbol = 'ETHUSDC'").where(ms_day("time") == F.lit(day)).select("id").distinct()
    assert {r.id for r in stored.collect()} <= set(fetched)
