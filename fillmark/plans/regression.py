"""Linear model of price improvement on trade size and side.

Ordinary least squares with an intercept solved from one distributed
aggregate of sample covariances (the centred normal equations), so only a
single row of moments reaches the solver and it stays a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillmark.plans.nearest import nearest_fills

# Relative size below which the centred 2x2 system counts as singular.
SINGULAR_TOLERANCE = 1e-12


def ols_two_features(df: DataFrame, y: str, x1: str, x2: str) -> DataFrame:
    """Fit y = intercept + b1 * x1 + b2 * x2; one row: intercept, b1, b2, n, r2.

    Coefficients are null when the fit is not unique (too few rows or
    collinear features).
    """
    m = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(y).alias("my"), F.avg(x1).alias("m1"), F.avg(x2).alias("m2"),
        F.var_samp(x1).alias("v11"), F.var_samp(x2).alias("v22"), F.covar_samp(x1, x2).alias("v12"),
        F.covar_samp(x1, y).alias("c1"), F.covar_samp(x2, y).alias("c2"), F.var_samp(y).alias("vy"),
    )
    det = F.col("v11") * F.col("v22") - F.col("v12") * F.col("v12")
    unique = (F.col("n") >= 3) & (F.abs(det) > SINGULAR_TOLERANCE * F.col("v11") * F.col("v22")) & (F.col("v11") > 0) & (F.col("v22") > 0)
    b1 = F.when(unique, (F.col("c1") * F.col("v22") - F.col("c2") * F.col("v12")) / det)
    b2 = F.when(unique, (F.col("c2") * F.col("v11") - F.col("c1") * F.col("v12")) / det)
    m = m.withColumn("b1", b1).withColumn("b2", b2)
    intercept = F.col("my") - F.col("b1") * F.col("m1") - F.col("b2") * F.col("m2")
    r2 = F.when(F.col("vy") > 0, (F.col("b1") * F.col("c1") + F.col("b2") * F.col("c2")) / F.col("vy"))
    return m.select(intercept.alias("intercept"), F.col("b1").alias("slope_log_size"), F.col("b2").alias("slope_sale"),
                    F.col("n"), F.when(unique, r2).alias("r2"))


def improvement_size_regression(fills: DataFrame, tape: DataFrame) -> DataFrame:
    nf = nearest_fills(fills, tape)
    rows = nf.where(F.col("price_improvement").isNotNull() & (F.col("base_amount") > 0)).select(
        F.col("price_improvement").alias("y"),
        F.ln(F.col("base_amount").cast("double")).alias("x_size"),
        F.when(F.col("side") == "sell", 1.0).otherwise(0.0).alias("x_sale"),
    )
    return ols_two_features(rows, "y", "x_size", "x_sale")
