"""Explicit schemas of the stored tables.

Every reader passes one of these, so nothing is inferred at scale and a value
that does not fit fails the load instead of silently changing type.
"""

from __future__ import annotations

from pyspark.sql import types as T

DEC = T.DecimalType(38, 18)
TAPE_DEC = T.DecimalType(18, 8)
TAPE_SUM_DEC = T.DecimalType(28, 8)

# The 27 columns the fill extract selects, in extract order.
FILL_EXTRACT_FIELDS = [
    T.StructField("block_number", T.IntegerType()),
    T.StructField("block_date", T.DateType()),
    T.StructField("block_time", T.TimestampNTZType()),
    T.StructField("tx_hash", T.StringType()),
    T.StructField("order_uid", T.StringType()),
    T.StructField("trader", T.StringType()),
    T.StructField("sell_token_address", T.StringType()),
    T.StructField("sell_token", T.StringType()),
    T.StructField("buy_token_address", T.StringType()),
    T.StructField("buy_token", T.StringType()),
    T.StructField("token_pair", T.StringType()),
    T.StructField("order_type", T.StringType()),
    T.StructField("partial_fill", T.BooleanType()),
    T.StructField("fill_proportion", DEC),
    T.StructField("surplus_usd", DEC),
    T.StructField("units_sold", DEC),
    T.StructField("atoms_sold", T.StringType()),
    T.StructField("units_bought", DEC),
    T.StructField("atoms_bought", T.StringType()),
    T.StructField("usd_value", DEC),
    T.StructField("buy_price", DEC),
    T.StructField("buy_value_usd", DEC),
    T.StructField("sell_price", DEC),
    T.StructField("sell_value_usd", DEC),
    T.StructField("fee", DEC),
    T.StructField("fee_atoms", T.StringType()),
    T.StructField("fee_usd", DEC),
]
FILL_EXTRACT_COLUMNS = [f.name for f in FILL_EXTRACT_FIELDS]

# Fills as delivered: the extract columns plus the month partition and delivery time.
FILLS = T.StructType(
    FILL_EXTRACT_FIELDS
    + [
        T.StructField("block_month", T.DateType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)
FILL_COLUMNS = FILLS.fieldNames()

TAPE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("price", TAPE_DEC),
        T.StructField("qty", TAPE_DEC),
        T.StructField("quoteQty", TAPE_DEC),
        T.StructField("time", T.LongType()),
        T.StructField("isBuyerMaker", T.BooleanType()),
        T.StructField("isBestMatch", T.BooleanType()),
    ]
)
TAPE_COLUMNS = TAPE.fieldNames()

# One trade object inside a fetched page body. Numbers arrive either quoted or
# bare; the JSON reader parses both exactly into the decimal type.
PAGE_TRADE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("price", TAPE_DEC),
        T.StructField("qty", TAPE_DEC),
        T.StructField("quoteQty", TAPE_DEC),
        T.StructField("time", T.LongType()),
        T.StructField("isBuyerMaker", T.BooleanType()),
        T.StructField("isBestMatch", T.BooleanType()),
    ]
)
PAGE_BODY = T.ArrayType(PAGE_TRADE)

TAPE_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("from_id", T.LongType()),
        T.StructField("req_limit", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

MARKETS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("base_asset", T.StringType()),
        T.StructField("quote_asset", T.StringType()),
        T.StructField("base_token_address", T.StringType()),
        T.StructField("quote_token_address", T.StringType()),
        T.StructField("tick_size", TAPE_DEC),
    ]
)

TOKENS = T.StructType(
    [
        T.StructField("token_address", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("decimals", T.IntegerType()),
    ]
)

# Result rows of the daily price-improvement job, in stored column order.
RESULT_FIELDS = [
    T.StructField("cow_ts", T.LongType()),
    T.StructField("buy_token", T.StringType()),
    T.StructField("sell_token", T.StringType()),
    T.StructField("cow_price", T.DoubleType()),
    T.StructField("binance_weighted_price", T.DoubleType()),
    T.StructField("diff_ms", T.DoubleType()),
    T.StructField("price_improvement", T.DoubleType()),
    T.StructField("units_bought", DEC),
    T.StructField("units_sold", DEC),
    T.StructField("binance_ts", T.LongType()),
]
RESULT_COLUMNS = [f.name for f in RESULT_FIELDS]
PRICE_IMPROVEMENTS = T.StructType(RESULT_FIELDS + [T.StructField("day", T.DateType())])

TABLE_SCHEMAS = {
    "fills": FILLS,
    "tape": TAPE,
    "tape_pages": TAPE_PAGES,
    "markets": MARKETS,
    "tokens": TOKENS,
    "price_improvements": PRICE_IMPROVEMENTS,
}
