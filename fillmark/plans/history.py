"""Analyses over the stored result table of the daily job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillmark.functions.time import ms_day
from fillmark.plans.inputs import pair_fills
from fillmark.plans.strict import price_improvements_strict
from fillmark.schemas import PRICE_IMPROVEMENTS

#: Largest difference between a stored improvement and a new one that still counts as equal.
RESULT_TOLERANCE = 1e-6


def _weighted(matched_only: bool) -> F.Column:
    pi, w = F.col("price_improvement"), F.col("units_bought")
    if matched_only:
        w = F.when(pi.isNotNull(), w)
    return F.try_divide(F.sum(pi * w.cast("double")), F.sum(w).cast("double"))


def weighted_price_improvement(results: DataFrame, matched_only: bool = False) -> DataFrame:
    """One row: sum(improvement * units_bought) / sum(units_bought) over all rows.

    Unmatched rows add their weight but no value, as the historical summary does;
    ``matched_only`` leaves them out of the denominator.
    """
    return results.agg(_weighted(matched_only).alias("weighted_price_improvement"))


def daily_weighted_improvement_history(results: DataFrame) -> DataFrame:
    return results.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("price_improvement").alias("matched"),
        _weighted(False).alias("weighted_all"),
        _weighted(True).alias("weighted_matched"),
        F.avg("diff_ms").alias("mean_diff_ms"),
    )


def history_duplicate_rows(results: DataFrame) -> DataFrame:
    """Distinct stored rows held more than once, with their number of copies.

    Grouping treats nulls as equal and compares doubles exactly.
    """
    cols = PRICE_IMPROVEMENTS.fieldNames()
    return results.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def stored_result_audit(fills: DataFrame, tape: DataFrame, results: DataFrame) -> DataFrame:
    """Per day with fills of the pair, how the stored results differ from what the raw tables give now.

    Any difference means that the day needs a backfill. Stored rows are compared by the UTC day of their fill time.
    """
    columns = ["cow_ts", "units_bought", "units_sold", "binance_ts", "price_improvement"]
    expected = price_improvements_strict(fills, tape).select("cow_ts", F.struct(*columns[1:]).alias("due"))
    both = expected.join(results.select("cow_ts", F.struct(*columns[1:]).alias("found")), "cow_ts", "full")
    equal = F.lit(True)
    for c in columns[1:4]:
        equal = equal & F.col(f"due.{c}").eqNullSafe(F.col(f"found.{c}"))
    due, found = F.col("due.price_improvement"), F.col("found.price_improvement")
    equal = equal & F.coalesce(F.abs(due - found) <= RESULT_TOLERANCE, due.isNull() & found.isNull())
    times = both.groupBy("cow_ts").agg(
        F.count("due").alias("due"), F.count("found").alias("stored"), F.bool_or(F.col("found").isNotNull() & equal).alias("same"))
    is_stored = F.col("stored") > 0
    times = times.withColumn("due", F.col("due") > 0)
    per_day = times.groupBy(ms_day("cow_ts").alias("day")).agg(
        F.count_if("due").alias("expected"), F.sum("stored").alias("stored"), F.count_if(F.col("due") & ~is_stored).alias("missing"),
        F.sum(F.when(~F.col("due"), F.col("stored")).otherwise(0)).alias("left_over"),
        F.sum(F.greatest(F.col("stored") - 1, F.lit(0))).alias("repeated"), F.count_if(F.col("due") & is_stored & ~F.col("same")).alias("changed"))
    days = pair_fills(fills, columns=["block_time"]).select("day").distinct()
    counts = [c for c in per_day.columns if c != "day"]
    audit = days.join(per_day, "day", "left").fillna(0, counts)
    return audit.withColumn("needs_backfill", F.greatest("missing", "left_over", "repeated", "changed") > 0)
