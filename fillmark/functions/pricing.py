"""Price expressions for fills measured against a reference price.

Amounts are exact decimals. A ratio of two decimal(38,18) values would be
truncated to six places by decimal division, so both sides are cast to double
and divided once. ``try_divide`` turns a zero or null divisor into null instead
of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num, den) -> Column:
    """``num / den`` as double; null for a zero or null divisor."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def strict_cow_price(base: str = "WETH", quote: str = "USDC") -> Column:
    """Execution price under the strict rule.

    Buying the quote token prices at bought/sold without checking what was sold;
    buying the base token with the quote token prices at sold/bought.
    """
    buy, sell = F.col("buy_token"), F.col("sell_token")
    return F.when(buy == quote, ratio("units_bought", "units_sold")).when(
        (buy == base) & (sell == quote), ratio("units_sold", "units_bought")
    )


def strict_improvement(ref_price, base: str = "WETH", quote: str = "USDC") -> Column:
    """Signed improvement under the strict rule: positive means the trader did better."""
    buy, sell = F.col("buy_token"), F.col("sell_token")
    ref = _col(ref_price)
    return F.when(buy == quote, ratio("units_bought", "units_sold") - ref).when(
        (buy == base) & (sell == quote), ref - ratio("units_sold", "units_bought")
    )


def side(base: str = "WETH", quote: str = "USDC") -> Column:
    """'buy' for a purchase of the base token with the quote token, 'sell' for the reverse."""
    buy, sell = F.col("buy_token"), F.col("sell_token")
    return F.when((buy == base) & (sell == quote), F.lit("buy")).when(
        (buy == quote) & (sell == base), F.lit("sell")
    )


def side_cow_price(side_col) -> Column:
    """Quote per base paid or received, given the fill's side."""
    s = _col(side_col)
    return F.when(s == "buy", ratio("units_sold", "units_bought")).when(
        s == "sell", ratio("units_bought", "units_sold")
    )


def side_improvement(side_col, cow_price, ref_price) -> Column:
    """Reference minus paid for purchases, received minus reference for sales."""
    s, cp, ref = _col(side_col), _col(cow_price), _col(ref_price)
    return F.when(s == "buy", ref - cp).when(s == "sell", cp - ref)


def side_base_amount(side_col) -> Column:
    """Amount of the base token: bought on purchases, sold on sales."""
    s = _col(side_col)
    return F.when(s == "buy", F.col("units_bought")).when(s == "sell", F.col("units_sold"))


def baseline_amount(side_col, ref_price) -> Column:
    """What the fill's input amount would have obtained at the reference price."""
    s, ref = _col(side_col), _col(ref_price)
    sold = F.col("units_sold").cast("double")
    return F.when(s == "buy", F.try_divide(sold, ref)).when(s == "sell", sold * ref)
