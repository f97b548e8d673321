"""Multiset comparison of Spark and DuckDB results with float tolerance."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb
import numpy as np
import pandas as pd

TABLES = ("fills", "tape", "tape_pages", "markets", "tokens", "price_improvements")


def duckdb_connection(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


class Num(float):
    """A numeric value compared with a relative tolerance."""


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float | np.floating):
        if math.isnan(v):
            return None
        return Num(v)
    if isinstance(v, Decimal):
        return Num(float(v))
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if v.time() == dt.time(0):
            return v.date().isoformat()
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, list | tuple | np.ndarray):
        return tuple(_canon(x) for x in v)
    if isinstance(v, bool | np.bool_):
        return bool(v)
    if isinstance(v, int | np.integer):
        return Num(int(v))
    return v


def _split(row):
    exact = tuple(None if isinstance(x, Num) else x for x in row)
    nums = tuple(float(x) if isinstance(x, Num) else None for x in row)
    return exact, nums


def _close(a, b, rel=1e-6, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)


def rows(pdf: pd.DataFrame, columns) -> dict:
    pdf = pdf[list(columns)].astype(object).where(pdf[list(columns)].notna(), None)
    groups: dict = {}
    for r in pdf.itertuples(index=False, name=None):
        exact, nums = _split(tuple(_canon(v) for v in r))
        groups.setdefault(exact, []).append(nums)
    return groups


def _sort_key(nums):
    return tuple((x is None, 0.0 if x is None else round(x, 4)) for x in nums)


def assert_same(spark_df, con, sql: str) -> None:
    got = spark_df.toPandas()
    want = con.execute(sql).df()
    cols = list(got.columns)
    assert sorted(cols) == sorted(want.columns), (cols, list(want.columns))
    assert len(got) == len(want), f"rows {len(got)} vs {len(want)}"
    g, w = rows(got, cols), rows(want, cols)
    only_w = [k for k in w if k not in g][:3]
    only_g = [k for k in g if k not in w][:3]
    assert not only_w and not only_g, f"missing={only_w} extra={only_g}"
    for k, wn in w.items():
        gn = g[k]
        assert len(gn) == len(wn), (k, len(gn), len(wn))
        for a, b in zip(sorted(gn, key=_sort_key), sorted(wn, key=_sort_key)):
            assert all(_close(x, y) for x, y in zip(a, b)), (k, a, b)
