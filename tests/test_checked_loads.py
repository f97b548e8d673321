"""Loads refuse or set aside bad rows; stored days change only when a load passes."""

from __future__ import annotations

import os
from fillmark.schemas import TOKENS
from fillmark.sources.csv import read_fills_csv, write_fills_csv
from tests.conftest import DAY0_MS, fill_row, make_fills


def test_csv_keeps_empty_text_apart_from_null(spark, scratch_dir):
    fills = make_fills(spark, [fill_row("a", DAY0_MS, "WETH", 1, "USDC", 2400, trader="", fee_atoms=None)])
    write_fills_csv(fills, f"{scratch_dir}/csv")
    (row,) = read_fills_csv(spark, f"{scratch_dir}/csv").collect()
    assert (row.trader, row.fee_atoms) == ("", None)
