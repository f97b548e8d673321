"""The bucketed as-of and nearest lookups equal a brute-force search, across bucket and day edges."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import types as T

from fillmark.operators.asof import BACKWARD, FORWARD, asof_lookup, nearest_lookup
from fillmark.operators.intervals import padded_interval_join, validity_intervals

DAY = 86_400_000
FACTS = T.StructType([T.StructField("g", T.StringType()), T.StructField("time", T.LongType()), T.StructField("v", T.LongType())])
PROBES = T.StructType([T.StructField("pid", T.LongType()), T.StructField("g", T.StringType()), T.StructField("t", T.LongType())])


def _case(seed: int):
    rnd = random.Random(seed)
    facts, probes = [], []
    for g in ("a", "b"):
        # clustered times near bucket edges and midnight, plus sparse far-away ones
        times = set()
        for _ in range(rnd.randint(0, 40)):
            base = rnd.choice([0, 59_990, 60_000, DAY - 5, DAY, 3 * DAY + 120_000])
            times.add(base + rnd.randint(-15_000, 15_000))
        for t in sorted(times):
            facts.append((g, t, rnd.randint(0, 100)))
    for i in range(60):
        probes.append((i, rnd.choice(["a", "b", "c"]), rnd.choice([0, 60_000, DAY, 2 * DAY]) + rnd.randint(-20_000, 20_000)))
    return facts, probes


def _brute(facts, probes, direction, tol=None):
    out = {}
    for pid, g, t in probes:
        cands = [(ft, v) for fg, ft, v in facts if fg == g]
        if direction == BACKWARD:
            c = [x for x in cands if x[0] <= t]
            best = max(c) if c else None
        elif direction == FORWARD:
            c = [x for x in cands if x[0] >= t]
            best = min(c) if c else None
        else:
            c = [x for x in cands if abs(x[0] - t) <= tol]
            best = min(c, key=lambda x: (abs(x[0] - t), x[0])) if c else None
        out[pid] = best
    return out


def _got(df):
    return {r.pid: (None if r.match is None else (r.match.time, r.match.v)) for r in df.collect()}


@pytest.mark.parametrize("seed", range(4))
def test_asof_and_nearest_match_brute_force(spark, seed):
    facts, probes = _case(seed)
    f = spark.createDataFrame(facts, FACTS)
    p = spark.createDataFrame(probes, PROBES)
    for direction in (BACKWARD, FORWARD):
        got = _got(asof_lookup(p, f, probe_time="t", by=("g",), value_cols=("v",), direction=direction, bucket_ms=10_000))
        assert got == _brute(facts, probes, direction)
    got = _got(nearest_lookup(p, f, probe_time="t", by=("g",), value_cols=("v",), tolerance_ms=10_000, bucket_ms=10_000))
    assert got == _brute(facts, probes, "nearest", 10_000)


@pytest.mark.parametrize("bin_ms", [1_000, 60_000, 3_600_000])
def test_padded_interval_join_does_not_depend_on_bins(spark, bin_ms):
    facts, probes = _case(7)
    ticks = spark.createDataFrame([(g, t, v) for g, t, v in facts if g == "a"], FACTS).withColumnRenamed("g", "symbol")
    iv = validity_intervals(ticks, by=("symbol",), bucket_ms=60_000)
    pts = spark.createDataFrame([(i, "a", t) for i, _, t in probes], PROBES)
    j = padded_interval_join(pts, iv, point_time="t", pad_ms=10_000, bin_ms=bin_ms)
    got = sorted((r.pid, r.iv_time) for r in j.collect())
    by_day: dict = {}
    for g, t, v in sorted(facts):
        if g == "a":
            by_day.setdefault(t // DAY, []).append(t)
    want = []
    for pid, _, t in probes:
        cands = []
        for ts in by_day.values():
            for a, b in zip(ts, ts[1:]):
                if t > a - 10_000 and t < b + 10_000:
                    cands.append(a)
        want += [(pid, c) for c in cands] or [(pid, None)]
    assert got == sorted(want, key=lambda x: (x[0], -1 if x[1] is None else x[1]))
