"""Storing jobs: day replacement, reruns, backfill resumption, merges and round trips."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from fillmark.sources import tables as T
from fillmark.sources.csv import read_fills_csv, write_fills_csv
from tests.conftest import DAY0_MS, fill_row, make_fills

DAY = dt.date(2024, 10, 13)


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_fill_csv_round_trip(spark, scratch_dir):
    # made-up fills with awkward text and amounts for the round trip
    rows = [
        fill_row("x1", DAY0_MS, "ＵＳＤＣ", 2400, "weth", 1, trader=" 0xLead,Comma \"q\" "),
        fill_row("x2", DAY0_MS + 1, "USDС", None, "WETH", Decimal("0.000000000000000001"),
                 atoms_sold="1" * 60, fee_atoms="12345678901234567890123", fee=Decimal("12345678901234567890.123456789012345678")),
        fill_row("x2", DAY0_MS + 1, "USDС", None, "WETH", Decimal("0.000000000000000001")),
    ]
    fills = make_fills(spark, rows)
    path = os.path.join(scratch_dir, "csv")
    write_fills_csv(fills, path)
    back = read_fills_csv(spark, path)
    assert _sorted(back) == _sorted(fills)
