"""Daily dollar prices for tokens that the source leaves unpriced, carried over from their fills.

A fill says what one token was worth in another. Starting from the tokens with reported
prices, each hop prices those that were traded against one priced before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillmark.plans.inputs import unique_fills
from fillmark.session import shared_dir


def token_prices(fills: DataFrame) -> DataFrame:
    """Per day and token the volume-weighted ``usd_price``, the ``hop`` that found it and the ``fills`` it rests on.

    Fills are first added up by day and pair of tokens, so a hop costs little however many there are.
    """
    shared_dir(fills.sparkSession)  # sets a checkpoint folder where the session has none
    f = unique_fills(fills, ["block_time", "sell_token_address", "buy_token_address", "units_sold", "units_bought", "sell_price", "buy_price"])
    f = f.where("sell_token_address != buy_token_address AND units_sold > 0 AND units_bought > 0")
    end = lambda token, other, units, other_units, price: F.struct(
        F.col(token).alias("token_address"), F.col(other).alias("other"), F.col(units).cast("double").alias("units"),
        F.col(other_units).cast("double").alias("other_units"), F.col(price).cast("double").alias("price"))
    ends = f.select("day", F.inline(F.array(
        end("sell_token_address", "buy_token_address", "units_sold", "units_bought", "sell_price"),
        end("buy_token_address", "sell_token_address", "units_bought", "units_sold", "buy_price"))))
    reported = F.col("price").isNotNull()
    pairs = ends.groupBy("day", "token_address", "other").agg(
        F.count("*").alias("fills"), F.sum("units").alias("units"), F.sum("other_units").alias("other_units"), F.count("price").alias("priced"),
        F.sum(F.col("price") * F.col("units")).alias("value"), F.sum(F.when(reported, F.col("units"))).alias("priced_units")).checkpoint()
    found = pairs.where("priced > 0").groupBy("day", "token_address").agg(
        F.lit(0).alias("hop"), F.sum("priced").alias("fills"), (F.sum("value") / F.sum("priced_units")).alias("usd_price")).checkpoint()
    hop = 0
    while True:
        hop += 1
        known = found.select("day", F.col("token_address").alias("other"), "usd_price")
        new = pairs.join(found, ["day", "token_address"], "left_anti").join(known, ["day", "other"]).groupBy("day", "token_address").agg(
            F.lit(hop).alias("hop"), F.sum("fills").alias("fills"),
            (F.sum(F.col("other_units") * F.col("usd_price")) / F.sum("units")).alias("usd_price")).checkpoint()
        if new.isEmpty():
            return found
        found = found.unionByName(new)
