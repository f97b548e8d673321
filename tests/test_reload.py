"""Reloading a day of the tape: markets accepted and refused in one job."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from fillmark.plans import reload
from fillmark.schemas import TAPE_PAGES
from tests.conftest import DAY0_MS, make_tape, tape_rows

DAY = dt.date(2024, 10, 13)
NEXT = dt.datetime(2024, 10, 14, 0, 30, tzinfo=dt.timezone.utc)


def page(page_id, symbol, trades, status=200, quoted=True):
    """A made-up response holding (id, time, price) trades of one unit each."""
    number = (lambda x: f"{x:.8f}") if quoted else float
    body = [{"id": i, "price": number(p), "qty": number(1), "quoteQty": number(p), "time": t, "isBuyerMaker": True, "isBestMatch": True}
            for i, t, p in trades]
    return page_id, symbol, None, 1000, NEXT, status, json.dumps(body)


def test_sound_loads_replace_their_market_only(spark, scratch_dir):
    t = DAY0_MS
    stored = [r for s, ids in {"GOOD": [1, 2, 2], "TWICE": [1, 1], "SHORT": [1, 2], "GONE": [5]}.items()
              for r in tape_rows([(i, t + i, 10, 1) for i in ids] + [(90, t - 1, 10, 1), (91, t + 86_400_000, 10, 1)], s)]
    pages = spark.createDataFrame([
        page(1, "GOOD", [(90, t - 1, 77), (1, t, 10.1), (2, t + 2, 11)]), page(2, "GOOD", [(3, t + 86_399_999, 12), (91, t + 86_400_000, 77)], quoted=False),
        page(3, "TWICE", [(1, t + 1, 11)]), page(4, "TWICE", [(1, t + 1, 11)]), page(5, "SHORT", [(1, t + 1, 11), (3, t + 3, 11)]),
        page(6, "NEW", [(8, t + 8, 9)]), page(7, "SHORT", [(2, t + 2, 11)], status=502)], TAPE_PAGES)
    table = reload.marked_tape_table(spark, f"{scratch_dir}/tape")
    reload.store_tape(table, make_tape(spark, stored))
    before = sorted(map(tuple, table.read().where(F.col("day") != F.lit(DAY)).collect()))
    assert reload.last_full_day(pages) == DAY
    for run in range(2):
        verdicts = {r.symbol: (r.rows, r.repeated_ids, r.missing_ids, r.reasons) for r in reload.reload_day(table, pages, DAY, f"{scratch_dir}/report{run}").collect()}
        assert verdicts == {
            "GOOD": (3, 0, 0, []), "NEW": (1, 0, 0, []), "TWICE": (2, 1, 0, ["repeats ids"]), "SHORT": (2, 0, 1, ["lacks stored trades"]),
            "GONE": (0, 0, 1, ["lacks stored trades"])}
        rows = table.read_partitions("day", [DAY]).collect()
        assert sorted((r.symbol, r.id, r.price, r.reloaded) for r in rows) == [
            ("GONE", 5, 10, False), ("GOOD", 1, Decimal("10.1"), True), ("GOOD", 2, 11, True), ("GOOD", 3, 12, True), ("NEW", 8, 9, True),
            ("SHORT", 1, 10, False), ("SHORT", 2, 10, False), ("TWICE", 1, 10, False), ("TWICE", 1, 10, False)]
        assert sorted(map(tuple, table.read().where(F.col("day") != F.lit(DAY)).collect())) == before
