"""Baselines of fills from several markets: directly, or over a token that two markets share.

A route from the token sold to the token bought leads over one market or two. Routes
also price pairs that no market lists, and show where the direct market is a poor
yardstick. Every market is asked once for each time that any fill needs, in a single
as-of lookup, whatever number of routes it lies on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillmark.operators.asof import asof_lookup
from fillmark.plans.inputs import FILL_KEY, market_ticks, unique_fills


def market_routes(markets: DataFrame) -> DataFrame:
    """All routes over one or two different markets: the tokens at their ends, ``route`` and its ``legs``.

    A leg has the market's ``symbol``, and ``multiply``: whether the way leads from its base to its quote token.
    """
    way = lambda start, end, multiply: F.struct(
        F.col(start).alias("start"), F.col(end).alias("end"), F.struct("symbol", F.lit(multiply).alias("multiply")).alias("leg"))
    ways = markets.select(F.inline(F.array(
        way("base_token_address", "quote_token_address", True), way("quote_token_address", "base_token_address", False))))
    direct = ways.select("start", "end", F.col("leg.symbol").alias("route"), F.array("leg").alias("legs"))
    a, b = ways.alias("a"), ways.alias("b")
    third = F.col("a.end")
    over_two = a.join(b, (third == F.col("b.start")) & (F.col("a.leg.symbol") != F.col("b.leg.symbol")))
    over_two = over_two.where((third != F.col("a.start")) & (third != F.col("b.end"))).select(
        "a.start", "b.end", F.concat_ws("+", "a.leg.symbol", "b.leg.symbol").alias("route"), F.array("a.leg", "b.leg").alias("legs"))
    return direct.unionByName(over_two)


def _carried(amount: Column, legs: Column) -> Column:
    """An amount after all legs, each at its price; null if one has none."""
    step = lambda x, leg: F.when(leg["multiply"], x * leg["price"]).otherwise(x / leg["price"])
    return F.aggregate(legs, amount.cast("double"), step)


def routed_baselines(fills: DataFrame, tape: DataFrame, markets: DataFrame) -> DataFrame:
    """Per fill and route: what the amount sold would have become at each market's latest price.

    ``max_age_ms`` is the age of the oldest price used. Without a price on every leg, the result is null.
    """
    f = unique_fills(fills, ["block_time", "sell_token_address", "buy_token_address", "units_sold", "units_bought"])
    routes = market_routes(markets).withColumnsRenamed({"start": "sell_token_address", "end": "buy_token_address"})
    legs = f.join(routes, ["sell_token_address", "buy_token_address"]).select(
        *FILL_KEY, "cow_ts", "units_sold", "units_bought", "route", F.posexplode("legs").alias("place", "leg")).select("*", "leg.symbol")
    ticks = market_ticks(tape, None).where("qty != 0 AND quote_qty != 0")
    priced = asof_lookup(legs, ticks, probe_time="cow_ts", by=["symbol"], value_cols=["vwap"])
    leg = F.struct("place", F.col("leg.multiply").alias("multiply"), F.col("match.vwap").alias("price"), F.col("match.time").alias("time"))
    whole = priced.groupBy(*FILL_KEY, "route").agg(
        *[F.first(c).alias(c) for c in ("cow_ts", "units_sold", "units_bought")], F.array_sort(F.collect_list(leg)).alias("legs"))
    known = F.forall("legs", lambda x: x["time"].isNotNull())
    baseline = _carried(F.col("units_sold"), F.col("legs"))
    return whole.select(
        *FILL_KEY, "route", "cow_ts", F.when(known, F.col("cow_ts") - F.array_min("legs.time")).alias("max_age_ms"),
        baseline.alias("baseline_amount"), (F.col("units_bought").cast("double") - baseline).alias("excess_amount"))
