"""Shared fixtures: one local session per test run and builders for small inputs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession

from fillmark import schemas


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="fillmark-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("fillmark-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="fillmark-run-")


DAY0_MS = 1728777600000  # 2024-10-13 00:00 UTC
EPOCH = dt.datetime(1970, 1, 1)


def ntz(ms: int) -> dt.datetime:
    return EPOCH + dt.timedelta(milliseconds=ms)


def tape_rows(rows, symbol="ETHUSDC"):
    """(id, time_ms, price, qty) tuples to tape rows; quoteQty = price * qty."""
    out = []
    for rid, t, price, qty in rows:
        p, q = Decimal(str(price)), Decimal(str(qty))
        out.append((rid, symbol, p, q, (p * q).quantize(Decimal("0.00000001")), t, True, True))
    return out


def fill_row(order_uid, time_ms, buy_token, units_bought, sell_token, units_sold, *, token_pair=None,
             tx_hash=None, trader="0xt", fetched_ms=None, order_type="SELL", partial_fill=False, **extra):
    """A fill with the columns the computations read; the rest are filled with plausible constants."""
    bt = ntz(time_ms)
    pair = token_pair or f"{buy_token}-{sell_token}"
    fetched = dt.datetime.fromtimestamp((fetched_ms or time_ms + 86_400_000) / 1000, tz=dt.timezone.utc)
    row = {
        "block_number": 1, "block_date": bt.date(), "block_time": bt, "tx_hash": tx_hash or f"tx_{order_uid}",
        "order_uid": order_uid, "trader": trader, "sell_token_address": f"0x{sell_token}",
        "sell_token": sell_token, "buy_token_address": f"0x{buy_token}", "buy_token": buy_token,
        "token_pair": pair, "order_type": order_type, "partial_fill": partial_fill,
        "fill_proportion": Decimal(1), "surplus_usd": None,
        "units_sold": None if units_sold is None else Decimal(str(units_sold)), "atoms_sold": "0",
        "units_bought": None if units_bought is None else Decimal(str(units_bought)), "atoms_bought": "0",
        "usd_value": None, "buy_price": None, "buy_value_usd": None, "sell_price": None, "sell_value_usd": None,
        "fee": None, "fee_atoms": None, "fee_usd": None,
        "block_month": bt.date().replace(day=1), "fetched_at": fetched,
    }
    row.update(extra)
    return tuple(row[c] for c in schemas.FILL_COLUMNS)


def make_fills(spark, rows):
    return spark.createDataFrame(rows, schemas.FILLS)


def make_tape(spark, rows):
    return spark.createDataFrame(rows, schemas.TAPE)


# The hand-worked example: eleven tape trades and eleven fills on 2024-10-13.
GOLDEN_TAPE = [
    (1, -1, 2390, 1), (2, 3000, 2400, 1), (3, 8000, 2401, 1), (4, 20000, 2400, 1), (5, 20000, 2404, 3),
    (6, 35000, 2405, 2), (7, 50000, 2406, 1), (8, 61000, 2407, 1), (9, 70000, 2408, 1), (10, 200000, 2410, 1),
    (11, 86400000, 2420, 1),
]
GOLDEN_FILLS = [
    ("o01", 0, "WETH", 1, "USDC", 2399),
    ("o02", 24000, "WETH", 1, "DAI", 2400),
    ("o03", 36000, "WETH", 2, "USDC", 4804),
    ("o04", 48000, "USDC", 2410, "WETH", 1),
    ("o05", 60000, "WETH", 1, "USDC", 2408),
    ("o06", 60000, "WETH", 3, "USDC", 7212),
    ("o07", 72000, "USDC", 2409, "WETH", 1),
    ("o08", 72000, "WETH", 1, "USDC", 2400),
    ("o09", 120000, "WETH", 1, "USDC", 2404),
    ("o10", 216000, "WETH", 5, "USDC", 12050),
    ("o11", 86400000, "WETH", 1, "USDC", 2400),
]


@pytest.fixture()
def golden(spark):
    tape = make_tape(spark, tape_rows([(i, DAY0_MS + t, p, q) for i, t, p, q in GOLDEN_TAPE]))
    fills = make_fills(spark, [
        fill_row(uid, DAY0_MS + t, b, ub, s, us, token_pair="DAI-WETH" if s == "DAI" else None)
        for uid, t, b, ub, s, us in GOLDEN_FILLS
    ])
    return fills, tape
