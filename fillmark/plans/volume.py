"""What fills would have got on the exchange at their real size.

One tick's price holds for as much as was traded at that instant; a large fill would
have eaten into the trades that followed. Each fill here takes the market's trades in
order, from the first at or after its own time, until its input amount is spent.

Trades carry running totals, so a fill never walks: the total just before it plus its
amount is the total at which it is done, and the trade that reaches it is looked up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillmark.functions.pricing import ratio
from fillmark.operators.asof import asof_lookup
from fillmark.operators.running import first_to_reach, running_totals
from fillmark.plans.inputs import unique_fills, unique_trades
from fillmark.session import shared_dir

# Two digits short of Spark's longest decimals, so that sums and differences of two or three keep every place.
AMOUNT = "decimal(36,18)"


def market_sides(markets: DataFrame) -> DataFrame:
    """Both ways through each market: its ``symbol``, the tokens sold and bought, and the ``side``: buy or sell of its base token."""
    base, quote = F.col("base_token_address"), F.col("quote_token_address")
    ways = [F.struct(F.lit("buy").alias("side"), quote.alias("sell_token_address"), base.alias("buy_token_address")),
            F.struct(F.lit("sell").alias("side"), base.alias("sell_token_address"), quote.alias("buy_token_address"))]
    return markets.select("symbol", F.inline(F.array(*ways)))


def fills_on_markets(fills: DataFrame, markets: DataFrame) -> DataFrame:
    """Fills once per key whose tokens are a market's, with its ``symbol`` and the ``side``."""
    f = unique_fills(fills, ["block_time", "sell_token_address", "buy_token_address", "units_sold", "units_bought"])
    return f.join(market_sides(markets), ["sell_token_address", "buy_token_address"])


def order_vwap_slippage(fills: DataFrame, tape: DataFrame, markets: DataFrame) -> DataFrame:
    """For orders filled in parts, their average price against the market's over the time they took.

    Orders count if all their fills trade the same two tokens of a market, with amounts above zero.
    What a market traded over any span is the difference of two running totals.
    """
    f = unique_fills(fills, ["block_time", "sell_token_address", "buy_token_address", "units_sold", "units_bought"])
    sound = F.coalesce((F.col("units_sold") > 0) & (F.col("units_bought") > 0), F.lit(False))
    ends = ["sell_token_address", "buy_token_address"]
    orders = f.groupBy("order_uid").agg(
        F.count("*").alias("fills"), F.min("cow_ts").alias("first_ts"), F.max("cow_ts").alias("last_ts"), F.bool_and(sound).alias("sound"),
        F.sum("units_sold").cast("double").alias("sold"), F.sum("units_bought").cast("double").alias("bought"),
        *[F.min(c).alias(c) for c in ends], *[F.max(c).alias(f"last_{c}") for c in ends])
    orders = orders.where("fills > 1 AND sound").where(" AND ".join(f"{c} = last_{c}" for c in ends)).join(market_sides(markets), ends)
    trades = unique_trades(tape.select("symbol", "id", "time", "qty", "quoteQty")).withColumn("one", F.lit(1).cast("long"))
    totals = ["total_qty", "total_quoteQty", "total_one"]
    at_once = running_totals(trades, ["qty", "quoteQty", "one"], by=["symbol"]).groupBy("symbol", "time").agg(*[F.max(t).alias(t) for t in totals])
    edge = lambda at, sign: F.struct(at.alias("at"), F.lit(sign).alias("sign"))
    edges = orders.select("order_uid", "symbol", F.inline(F.array(edge(F.col("first_ts") - 1, -1), edge(F.col("last_ts"), 1))))
    found = asof_lookup(edges, at_once, probe_time="at", by=["symbol"], value_cols=totals)
    # Eight places are kept: the sums are exact.
    spans = found.groupBy("order_uid").agg(*[
        F.sum(F.coalesce(F.col(f"match.{t}").cast("decimal(28,8)"), F.lit(0)) * F.col("sign").cast("decimal(1,0)")).alias(t) for t in totals])
    buys = F.col("side") == "buy"
    quote, base = F.when(buys, F.col("sold")).otherwise(F.col("bought")), F.when(buys, F.col("bought")).otherwise(F.col("sold"))
    priced = orders.join(spans, "order_uid").select(
        "order_uid", "symbol", "side", "fills", "first_ts", "last_ts", F.col("total_one").cast("long").alias("trades"),
        (quote / base).alias("exec_price"), ratio("total_quoteQty", "total_qty").alias("market_vwap"))
    gain = F.col("market_vwap") - F.col("exec_price")
    return priced.withColumn("price_improvement", F.when(F.col("side") == "buy", gain).otherwise(-gain))


def volume_matched_baseline(fills: DataFrame, tape: DataFrame, markets: DataFrame) -> DataFrame:
    """Per fill of a market: the trades it would have taken, and what they would have paid out.

    A purchase spends the quote amounts of trades and receives their base amounts, a
    sale the reverse; the last trade is taken in part. Fills do not compete. Where
    the tape ends first, or nothing was sold, the result is null.
    """
    trades = unique_trades(tape.select("symbol", "id", "time", "qty", "quoteQty")).where("qty > 0 AND quoteQty > 0")
    trades = running_totals(trades.withColumn("one", F.lit(1).cast("long")), ["qty", "quoteQty", "one"], by=["symbol"])
    # Each of the two lookups reads trades and fills more than once.
    shared_dir(fills.sparkSession)  # sets a checkpoint folder where the session has none
    trades = trades.checkpoint()
    totals = ["total_qty", "total_quoteQty", "total_one"]
    at_once = trades.groupBy("symbol", "time").agg(*[F.max(t).alias(t) for t in totals])
    asked = asof_lookup(fills_on_markets(fills, markets), at_once, probe_time=F.col("cow_ts") - 1, by=["symbol"],
                        value_cols=totals, match="before")

    def sided(buy: str, sell: str) -> F.Column:
        amount = F.when(F.col("side") == "buy", F.col(buy)).otherwise(F.col(sell))
        return F.coalesce(amount, F.lit(0)).cast(AMOUNT)

    asked = asked.withColumns({
        "spent_before": sided("before.total_quoteQty", "before.total_qty"),
        "received_before": sided("before.total_qty", "before.total_quoteQty"),
        "trades_before": F.coalesce("before.total_one", F.lit(0)),
    })
    # An amount that does not fit is more than any tape holds.
    sold = F.when(F.col("units_sold") > 0, F.col("units_sold").try_cast(AMOUNT))
    asked = asked.withColumn("done_at", (F.col("spent_before") + sold).cast(AMOUNT)).drop("before").checkpoint()
    way = lambda side, spent, received: F.struct(
        F.lit(side).alias("side"), F.col(spent).alias("spent"), F.col(received).alias("received"),
        F.col(f"total_{spent}").cast(AMOUNT).alias("spent_total"), F.col(f"total_{received}").cast(AMOUNT).alias("received_total"))
    both = trades.select("symbol", "time", "total_one", F.inline(F.array(way("buy", "quoteQty", "qty"), way("sell", "qty", "quoteQty"))))
    m = first_to_reach(asked, both, by=["symbol", "side"], target="done_at", total="spent_total",
                       value_cols=["time", "total_one", "spent", "received", "received_total"])
    # All trades before the last one whole, and of that one the part that was still needed.
    got = (F.col("match.received_total") - F.col("match.received") - F.col("received_before")).cast("double")
    needed = (F.col("done_at") - (F.col("match.total") - F.col("match.spent"))).cast("double")
    baseline = got + F.col("match.received").cast("double") * needed / F.col("match.spent").cast("double")
    return m.select(
        "order_uid", "tx_hash", "symbol", "cow_ts", "side", (F.col("match.total_one") - F.col("trades_before")).alias("trades"),
        F.col("match.time").alias("last_trade_ts"), baseline.alias("baseline_amount"),
        (F.col("units_bought").cast("double") - baseline).alias("excess_amount"))
