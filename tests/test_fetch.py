"""The exchange as a data source, with a made-up exchange that has missing ids and shared instants."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import functions as F

from fillmark.functions.shipping import ship_by_value
from fillmark.sources.fetch import FORMAT, Market, fetch_tape, tape_source

ship_by_value(__name__)


def trades(n):
    rng, time, out = random.Random(4), 1_000_000, []
    for i in range(50, 50 + n):
        time += rng.choice([0, 0, 7, 4000])
        if not 300 <= i < 520 and i % 11:
            out.append({"id": i, "price": "2000.10000000", "qty": 0.5, "quoteQty": "1000.05", "time": time, "isBuyerMaker": True, "isBestMatch": False})
    return out


def exchange(held):
    def fetch_page(symbol, from_id, limit):
        if symbol != "ETHUSDC":
            return []
        return held[-limit:] if from_id is None else [t for t in held if from_id <= t["id"] < from_id + limit]
    return fetch_page


def ids(rows):
    return sorted(r.id for r in rows.collect())


def test_windows_read_their_pages_only(spark):
    held = trades(2000)
    for start, end in [(0, 10**9), (held[700]["time"], held[900]["time"]), (held[200]["time"] + 1, held[260]["time"]), (10**9, 10**10), (5, 5)]:
        want = [t["id"] for t in held if start <= t["time"] < end]
        assert ids(fetch_tape(spark, exchange(held), "ETHUSDC", start, end, limit=10)) == want
    assert ids(fetch_tape(spark, exchange(held), "OTHER", 0, 10**9)) == []
    row = fetch_tape(spark, exchange(held), "ETHUSDC", 0, 10**9).first()
    assert (row.price, row.qty, row.quoteQty) == (Decimal("2000.1"), Decimal("0.5"), Decimal("1000.05"))
    market = Market(exchange(held), {"symbol": "ETHUSDC", "limit": 10})
    after = held[-1]["id"] + 1
    assert held[700]["id"] - 20 < market.first_since(held[700]["time"], after) <= held[700]["id"]


def test_stream_goes_on_by_id(spark, scratch_dir):
    def run(held):
        spark.dataSource.register(tape_source(exchange(held)))
        stream = spark.readStream.format(FORMAT).options(symbol="ETHUSDC", limit=100).load().where(F.col("id") % 2 == 0)
        query = stream.writeStream.option("checkpointLocation", f"{scratch_dir}/checkpoint").trigger(availableNow=True).start(f"{scratch_dir}/out")
        query.awaitTermination()
        assert ids(spark.read.parquet(f"{scratch_dir}/out")) == [t["id"] for t in held if t["id"] % 2 == 0]

    run(trades(700))
    run(trades(1100))
