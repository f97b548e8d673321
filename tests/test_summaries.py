"""Improvement to date: stored summaries against a full scan of each span."""

from __future__ import annotations

import bisect
import datetime as dt
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from fillmark.plans.summaries import QUANTILES, improvement_to_date, store_summaries, summary_table
from fillmark.sources import tables as T


def check(got, rows):
    days = {r.day for r in rows}
    assert {(r.day, r.span) for r in got} == {(d, s) for d in days for s in ("week", "all")} and len(got) == 2 * len(days)
    for r in got:
        own = [x for x in rows if x.day <= r.day and (r.span == "all" or x.day > r.day - dt.timedelta(days=7))]
        values = sorted(x.price_improvement for x in own if x.price_improvement is not None)
        n, weight = len(values), sum(float(x.units_bought) for x in own)
        assert (r.rows, r.matched) == (len(own), n)
        if not n:
            assert (r.weighted_improvement, r.p05, r.p50, r.p95) == (None,) * 4
            continue
        mean = sum(x.price_improvement * float(x.units_bought) for x in own if x.price_improvement is not None) / weight if weight else None
        assert r.weighted_improvement == mean or math.isclose(r.weighted_improvement, mean, rel_tol=1e-9, abs_tol=1e-9)
        for name, q in QUANTILES.items():
            first, last = bisect.bisect_left(values, r[name]) + 1, bisect.bisect_right(values, r[name])
            assert first <= last, "not one of the improvements"
            assert first - (0.01 * n + 1) <= q * n <= last + 0.01 * n + 1


@pytest.mark.parametrize("size", ["sf0.1", "odd"])
def test_equals_full_scans(spark, data_dir, scratch_dir, size):
    root = os.path.join(data_dir, size)
    if not os.path.exists(root):
        pytest.skip(f"no tables in {root}")
    results, table = T.read_price_improvements(spark, root), summary_table(spark, f"{scratch_dir}/summaries")
    store_summaries(table, results)
    check(improvement_to_date(table.read()).collect(), results.collect())


def test_a_replaced_day_changes_its_spans_only(spark, scratch_dir):
    rng, start = random.Random(8), dt.date(2024, 2, 20)
    days = [start + dt.timedelta(days=i) for i in (0, 1, 6, 7, 8, 30)]
    rows = [(d, rng.choice([None, rng.gauss(0, 1)]) if d != days[0] else None, rng.randrange(3) * 1.0) for d in days for _ in range(20)]
    table, schema = summary_table(spark, f"{scratch_dir}/summaries"), "day date, price_improvement double, units_bought double"
    store_summaries(table, spark.createDataFrame(rows, schema))
    before = improvement_to_date(table.read()).collect()
    check(before, spark.createDataFrame(rows, schema).collect())
    new = [(days[3], 5.0, 1.0)]
    store_summaries(table, spark.createDataFrame(new, schema))
    after = improvement_to_date(table.read()).collect()
    check(after, spark.createDataFrame([r for r in rows if r[0] != days[3]] + new, schema).collect())
    kept = lambda rows: sorted((r for r in rows if r.day < days[3] or r.span == "week" and r.day > days[3] + dt.timedelta(days=6)), key=str)
    assert kept(before) == kept(after)
    assert table.read().where(F.length("sketch") > 20_000).count() == 0
