"""Catching up with the exchange: contiguous ids only, whatever the order of pages."""

from __future__ import annotations

import json
import os
import random

import pytest
from pyspark.sql import functions as F

from fillmark.plans import catchup
from fillmark.schemas import TAPE_PAGES
from fillmark.sources import tables as T
from fillmark.sources.pages import page_trades
from tests.conftest import DAY0_MS, make_tape, tape_rows


def continued(tape_ids, fetched):
    """{(symbol, id)} that go on after each market's tape."""
    out = set()
    for s in {s for s, _ in fetched}:
        own = {i for t, i in fetched if t == s}
        stored = [i for t, i in tape_ids if t == s]
        i = max(stored) + 1 if stored else min(own)
        while i in own:
            out.add((s, i))
            i += 1
    return out


def keys(df):
    rows = [(r.symbol, r.id) for r in df.select("symbol", "id").collect()]
    assert len(set(rows)) == len(rows)
    return set(rows)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_stored_tables(spark, data_dir, scratch_dir, size):
    root = os.path.join(data_dir, size)
    if not os.path.exists(root):
        pytest.skip(f"no tables in {root}")
    tape, pages, store = T.read_tape(spark, root), T.read_tape_pages(spark, root), catchup.GrowingTape(spark, f"{scratch_dir}/store")
    catchup.start_from(store, tape)
    catchup.catch_up(store, pages)
    tape_ids = {(r.symbol, r.id) for r in tape.select("symbol", "id").collect()}
    want = continued(tape_ids, {(r.symbol, r.id) for r in page_trades(pages).select("symbol", "id").collect()})
    assert want and keys(catchup.trades_after(store, tape)) == want


def test_any_order_of_pages(spark, scratch_dir):
    # Made-up pages: OLD has a tape up to 5 and misses 30; NEW has none, and its pages come newest first.
    page = lambda k, s, ids: (k, s, None, 10, None, 200, json.dumps([
        {"id": i, "price": "1", "qty": "1", "quoteQty": "1", "time": DAY0_MS + i * 10_000_000, "isBuyerMaker": True, "isBestMatch": True} for i in ids]))
    ranges = [("OLD", range(3, 12)), ("OLD", range(12, 20)), ("OLD", range(20, 30)), ("OLD", range(31, 40)),
              ("NEW", range(70, 80)), ("NEW", range(60, 70)), ("NEW", range(40, 50)), ("NEW", range(50, 55))]
    pages = [page(k, s, ids) for k, (s, ids) in enumerate(ranges)]
    tape = make_tape(spark, tape_rows([(i, DAY0_MS, 1, 1) for i in (1, 2, 5)], "OLD"))
    want = {("OLD", i) for i in range(6, 30)} | {("NEW", i) for i in range(40, 55)}
    random.Random(2).shuffle(pages)
    for n, batches in enumerate([[pages], [[p] for p in pages]]):
        store = catchup.GrowingTape(spark, f"{scratch_dir}/{n}")
        catchup.start_from(store, tape)
        for batch in batches:
            standing = catchup.catch_up(store, spark.createDataFrame(batch, TAPE_PAGES))
        assert keys(catchup.trades_after(store, tape)) == want
        if len(batches) == 1:
            assert {(r.symbol, r.last_id, r.waiting) for r in standing.collect()} == {("OLD", 29, 9), ("NEW", 54, 20)}
    # The missing trades arrive, by stream this time; reading the stream again adds nothing.
    spark.createDataFrame([page(9, "OLD", [30]), page(10, "NEW", range(55, 60))], TAPE_PAGES).write.parquet(f"{scratch_dir}/pages")
    for checkpoint in ("a", "a", "b"):
        stream = spark.readStream.schema(TAPE_PAGES).parquet(f"{scratch_dir}/pages")
        catchup.stream_catch_up(store, stream, f"{scratch_dir}/{checkpoint}")
        assert keys(catchup.trades_after(store, tape)) == {("OLD", i) for i in range(6, 40)} | {("NEW", i) for i in range(40, 80)}
    assert store.tape.read().where(F.col("id") < 6).count() == 3 and store.waiting.read().count() == 0
