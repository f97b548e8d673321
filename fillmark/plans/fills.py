"""Analyses of the delivered fills: rollups, activity, keys, validity and look-alike tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillmark.functions.text import normalize_pair, normalize_symbol, unordered_pair
from fillmark.functions.time import US_PER_DAY, instant_epoch_us
from fillmark.plans.inputs import PAIR_SPELLINGS, unique_fills
from fillmark.schemas import FILL_COLUMNS

# A day's scheduled load starts at 09:00 UTC the next day and is cut off by
# its 60-minute run timeout, so rows fetched after D+1 10:00 missed it.
LOAD_DEADLINE_US = (24 + 10) * 3600 * 1_000_000


def order_fill_rollup(fills: DataFrame) -> DataFrame:
    f = unique_fills(fills, ["trader", "block_time", "units_sold", "units_bought", "partial_fill"])
    return f.groupBy("order_uid").agg(
        F.min("trader").alias("trader"),
        F.count(F.lit(1)).alias("fills"),
        F.min("block_time").alias("first_block_time"),
        F.max("block_time").alias("last_block_time"),
        F.sum("units_sold").alias("units_sold"),
        F.sum("units_bought").alias("units_bought"),
        F.coalesce(F.bool_or("partial_fill"), F.lit(False)).alias("partial"),
    )


def settlement_batch_summary(fills: DataFrame) -> DataFrame:
    f = unique_fills(fills, ["block_number", "block_time", "trader", "sell_token_address", "buy_token_address", "usd_value"])
    tokens = F.array_union(F.collect_set("sell_token_address"), F.collect_set("buy_token_address"))
    return f.groupBy("tx_hash").agg(
        F.min("block_number").alias("block_number"),
        F.min("block_time").alias("block_time"),
        F.count(F.lit(1)).alias("fills"),
        F.count_distinct("trader").alias("traders"),
        F.size(tokens).cast("bigint").alias("tokens"),
        F.sum("usd_value").alias("usd_value"),
    )


def _with_pair(f: DataFrame) -> DataFrame:
    a, b = unordered_pair("sell_token_address", "buy_token_address")
    return f.withColumn("token_a", a).withColumn("token_b", b)


def daily_pair_volume(fills: DataFrame) -> DataFrame:
    f = _with_pair(unique_fills(fills, ["block_time", "trader", "sell_token_address", "buy_token_address", "usd_value"]))
    return f.groupBy("day", "token_a", "token_b").agg(
        F.count(F.lit(1)).alias("fills"),
        F.count_distinct("trader").alias("traders"),
        F.count("usd_value").alias("priced_fills"),
        F.sum("usd_value").alias("usd_volume"),
    )


def trader_daily_activity(fills: DataFrame) -> DataFrame:
    f = _with_pair(unique_fills(fills, ["block_time", "trader", "sell_token_address", "buy_token_address", "usd_value"]))
    return f.groupBy("trader", "day").agg(
        F.count(F.lit(1)).alias("fills"),
        F.count_distinct("order_uid").alias("orders"),
        F.count_distinct("token_a", "token_b").alias("pairs"),
        F.sum("usd_value").alias("usd_volume"),
    )


def first_arrivals(fills: DataFrame) -> DataFrame:
    """One row per fill key: its day, first and last delivery, and whether it missed its day's load."""
    per = fills.where(F.col("order_uid").isNotNull() & F.col("tx_hash").isNotNull()).groupBy("order_uid", "tx_hash").agg(
        F.min("block_time").alias("block_time"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    day = F.to_date("block_time")
    deadline = F.unix_date(day).cast("bigint") * F.lit(US_PER_DAY) + F.lit(LOAD_DEADLINE_US)
    return per.withColumn("day", day).withColumn("delay_us", instant_epoch_us("first_fetched_at") - deadline)


def late_fill_days(fills: DataFrame) -> DataFrame:
    a = first_arrivals(fills.select("order_uid", "tx_hash", "block_time", "fetched_at"))
    out = a.groupBy("day").agg(
        F.count(F.lit(1)).alias("fills"),
        F.count(F.when(F.col("delay_us") > 0, 1)).alias("late_fills"),
        F.max("last_fetched_at").alias("last_fetched_at"),
    )
    return out.where(F.col("late_fills") > 0)


def late_fills(fills: DataFrame) -> DataFrame:
    """Fills whose first delivery came after their day's scheduled load, with the delay in ms."""
    a = first_arrivals(fills.select("order_uid", "tx_hash", "block_time", "fetched_at"))
    return a.where(F.col("delay_us") > 0).select(
        "order_uid", "tx_hash", "day", "first_fetched_at",
        F.floor(F.col("delay_us") / 1000).cast("bigint").alias("delay_ms"),
    )


def fill_key_violations(fills: DataFrame, key: str = "order_uid") -> DataFrame:
    """Values of ``key`` held by more than one row, with how their rows differ."""
    distinct_rows = fills.groupBy(*FILL_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per = distinct_rows.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.sum("_n").alias("rows"),
        F.count_distinct("tx_hash").alias("transactions"),
        F.count_distinct("fetched_at").alias("deliveries"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    return per.where(F.col("rows") > 1)


def pair_spelling_audit(fills: DataFrame, accepted=PAIR_SPELLINGS) -> DataFrame:
    per = fills.groupBy("token_pair").agg(F.count(F.lit(1)).alias("rows"))
    return per.select(
        "token_pair", "rows",
        normalize_pair("token_pair").alias("normalized"),
        F.coalesce(F.col("token_pair").isin(list(accepted)), F.lit(False)).alias("accepted"),
    )


def listed_tokens(markets: DataFrame, tokens: DataFrame) -> DataFrame:
    """Canonical token addresses of the exchange's markets with their recorded symbols."""
    addrs = markets.select(F.col("base_token_address").alias("token_address")).unionByName(
        markets.select(F.col("quote_token_address").alias("token_address"))
    ).distinct()
    return addrs.join(tokens, on="token_address", how="inner").where(F.col("symbol").isNotNull())


def fill_sides(fills: DataFrame) -> DataFrame:
    """Each fill (once per key) as two rows, one per side: side, token_address, symbol."""
    f = unique_fills(fills, ["sell_token_address", "sell_token", "buy_token_address", "buy_token"])
    sides = F.explode(F.array(
        F.struct(F.lit("sell").alias("side"), F.col("sell_token_address").alias("token_address"), F.col("sell_token").alias("symbol")),
        F.struct(F.lit("buy").alias("side"), F.col("buy_token_address").alias("token_address"), F.col("buy_token").alias("symbol")),
    ))
    return f.select("order_uid", "tx_hash", sides.alias("s")).select("order_uid", "tx_hash", "s.*")


def spoofed_token_fills(fills: DataFrame, tokens: DataFrame, markets: DataFrame) -> DataFrame:
    """Fill sides whose symbol normalises to a listed token's symbol at another address."""
    listed = listed_tokens(markets, tokens).select(
        F.col("token_address").alias("listed_address"), F.col("symbol").alias("imitated_symbol"),
        normalize_symbol("symbol").alias("norm"),
    )
    sides = fill_sides(fills).where(F.col("symbol").isNotNull())
    spellings = sides.select("symbol").distinct().withColumn("norm", normalize_symbol("symbol"))
    lookalikes = spellings.join(listed, on="norm", how="inner").drop("norm")
    j = sides.join(lookalikes, on="symbol", how="inner")
    return j.where(F.col("token_address") != F.col("listed_address")).select(
        "order_uid", "tx_hash", "side", "token_address",
        F.col("symbol").alias("reported_symbol"), "imitated_symbol",
    )


def _atoms_match(units_col: str, atoms_col: str, decimals_col: str):
    """True when ``units * 10^decimals`` equals the integer written in the atoms text exactly.

    ``units`` is a decimal(38,18); its plain text is shifted by moving the
    point, so the comparison is exact for atoms of any length and nothing overflows.
    """
    u = f"cast({units_col} AS STRING)"
    frac = f"rpad(coalesce(split({u}, '[.]')[1], ''), 18, '0')"
    digits = (
        f"concat(split(regexp_replace({u}, '^-', ''), '[.]')[0], "
        f"substring({frac}, 1, least({decimals_col}, 18)), repeat('0', greatest({decimals_col} - 18, 0)))"
    )
    return F.expr(
        f"""
        CASE WHEN {units_col} IS NULL OR {decimals_col} IS NULL THEN NULL
        ELSE regexp_replace({digits}, '^0+(?=.)', '') = regexp_replace(regexp_replace({atoms_col}, '^-', ''), '^0+(?=.)', '')
             AND substring({frac}, least({decimals_col}, 18) + 1) RLIKE '^0*$'
             AND ({units_col} < 0) = coalesce(startswith({atoms_col}, '-'), false)
        END
        """
    )


def fill_reasons(fills: DataFrame, tokens: DataFrame) -> DataFrame:
    """Each distinct (order_uid, tx_hash, fetched_at) row with its array of reason codes."""
    f = fills.dropDuplicates(["order_uid", "tx_hash", "fetched_at"])
    dec = tokens.select("token_address", "decimals")
    f = f.join(dec.withColumnRenamed("token_address", "sell_token_address").withColumnRenamed("decimals", "_sell_dec"),
                       on="sell_token_address", how="left")
    f = f.join(dec.withColumnRenamed("token_address", "buy_token_address").withColumnRenamed("decimals", "_buy_dec"),
                       on="buy_token_address", how="left")
    us, ub = F.col("units_sold"), F.col("units_bought")
    mismatch = (~F.coalesce(_atoms_match("units_sold", "atoms_sold", "_sell_dec"), F.lit(True))) | (
        ~F.coalesce(_atoms_match("units_bought", "atoms_bought", "_buy_dec"), F.lit(True))
    )
    bt_date = F.to_date("block_time")
    reasons = F.array(
        F.when(us.isNull() | ub.isNull(), F.lit("null_amount")),
        F.when((us == 0) | (ub == 0), F.lit("zero_amount")),
        F.when(F.col("_sell_dec").isNull() | F.col("_buy_dec").isNull(), F.lit("unknown_token")),
        F.when(mismatch, F.lit("atoms_mismatch")),
        F.when(F.col("sell_token").isNull() | F.col("buy_token").isNull(), F.lit("null_symbol")),
        F.when(
            ~F.coalesce(F.col("block_date") == bt_date, F.lit(False))
            | ~F.coalesce(F.col("block_month") == F.trunc(bt_date, "month"), F.lit(False)),
            F.lit("date_mismatch"),
        ),
    )
    return f.withColumn("reasons", F.array_sort(F.array_distinct(F.array_compact(reasons)))).drop("_sell_dec", "_buy_dec")
