"""Running totals along a series, and lookups by total instead of time.

A running total over one whole series would sort its history in one task. Here rows
add up inside time buckets; the totals of whole buckets add up within their day, and
those of whole days along the series, so that each window sees a short list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from fillmark.functions.time import MS_PER_DAY
from fillmark.operators.asof import FORWARD, asof_lookup


def running_totals(rows: DataFrame, amounts: Sequence[str], *, by: Sequence[str], order: Sequence[str] = ("time", "id"),
                   time: str = "time", bucket_ms: int = 60_000) -> DataFrame:
    """Add ``total_<amount>`` for each of ``amounts``: its sum up to and with each row of the series, exactly.

    ``order`` starts with ``time`` and must tell the rows of a series apart. Rows without
    a series or a time are left out.
    """
    by, totals = list(by), [f"total_{a}" for a in amounts]
    rows = rows.withColumn("_b", F.floor(F.col(time) / bucket_ms))
    for key in [*by, "_b"]:
        rows = rows.where(F.col(key).isNotNull())
    inside = Window.partitionBy(*by, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    own = rows.repartition(*by, "_b").withColumns({t: F.sum(a).over(inside) for t, a in zip(totals, amounts)})
    # A bucket's last row is kept whole: needing the same columns, rows and summary share one shuffle and one scan.
    buckets = own.groupBy(*by, "_b").agg(F.max_by(F.struct(*own.columns), F.struct(*order)).alias("_last"))
    buckets = buckets.withColumn("_d", F.floor(F.col("_b") * bucket_ms / MS_PER_DAY))
    earlier = lambda *keys, at: Window.partitionBy(*keys).orderBy(at).rowsBetween(Window.unboundedPreceding, -1)
    in_bucket = lambda amount: F.col(f"_last.total_{amount}")
    within_day = buckets.select(*by, "_b", "_d", *[F.sum(in_bucket(a)).over(earlier(*by, "_d", at="_b")).alias(f"_in_{a}") for a in amounts])
    days = buckets.groupBy(*by, "_d").agg(*[F.sum(in_bucket(a)).alias(a) for a in amounts])
    days = days.select(*by, "_d", *[F.sum(a).over(earlier(*by, at="_d")).alias(f"_to_{a}") for a in amounts])
    before = within_day.join(days, [*by, "_d"]).drop("_d")
    joined = own.join(before, [*by, "_b"])

    def total(amount: str):
        kind = joined.schema[f"total_{amount}"].dataType
        if isinstance(kind, DecimalType):
            kind = DecimalType(36, kind.scale)  # the sum of three such keeps all places
        part = lambda prefix: F.coalesce(F.col(f"{prefix}_{amount}").cast(kind), F.lit(0).cast(kind))
        return part("total") + part("_in") + part("_to")

    return joined.withColumns({t: total(a) for t, a in zip(totals, amounts)}).drop("_b", *[f"_{p}_{a}" for p in ("in", "to") for a in amounts])


def first_to_reach(probes: DataFrame, facts: DataFrame, *, by: Sequence[str], target: str, total: str,
                   value_cols: Sequence[str], per_cell: int = 256, match: str = "match") -> DataFrame:
    """Add struct column ``match``: the fact of the same series with the smallest ``total`` that is at least ``target``.

    Totals differ within a series. Each series' range of totals is cut into cells of equal
    width, ``per_cell`` facts wide on average. The answer is in the target's own
    cell, or it is the first fact of the next cell that has any. Comparisons are
    exact; only the choice of cells uses floating point, which keeps the order.
    """
    by = list(by)
    widths = facts.groupBy(*by).agg((F.max(total).cast("double") * per_cell / F.count("*")).alias("_width"))
    cell = lambda amount: F.floor(F.col(amount).cast("double") / F.col("_width"))
    fact = F.struct(F.col(total).alias("total"), *value_cols)
    f = facts.join(widths, by).select(*by, cell(total).alias("_cell"), F.col(total).alias("_at"), fact.alias("_f"))
    p = probes.select(*by, F.col(target).alias("_at")).dropna().distinct().join(widths, by)
    p = p.select(*by, cell("_at").alias("_cell"), "_at", F.lit(True).alias("_asks"))
    rows = p.unionByName(f, allowMissingColumns=True)
    # From the top down; a fact that equals the target comes before it and counts.
    down = Window.partitionBy(*by, "_cell").orderBy(F.desc("_at"), F.asc_nulls_first("_asks"))
    found = rows.withColumn("_own", F.last("_f", ignorenulls=True).over(down.rowsBetween(Window.unboundedPreceding, 0))).where("_asks")
    firsts = f.groupBy(*by, "_cell").agg(F.min_by("_f", "_at").alias("_first"))
    found = asof_lookup(found, firsts, probe_time=F.col("_cell") + 1, fact_time="_cell", by=by, value_cols=["_first"],
                        direction=FORWARD, bucket_ms=1_000, levels=(1_000_000, None), match="_next")
    found = found.select(*by, F.col("_at").alias(target), F.coalesce("_own", "_next._first").alias(match))
    return probes.join(found, [*by, target], "left")
