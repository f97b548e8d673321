"""Validity intervals of ticks and the padded interval join.

A tick's price stays current until the series' next tick. ``lead`` over a
whole day of one market would sort that day in one task, so the neighbours
are taken inside fixed time buckets and each bucket's missing edge comes
from a per-bucket summary (one row per non-empty bucket), ordered per day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fillmark.functions.time import MS_PER_DAY, ms_day


def validity_intervals(ticks: DataFrame, by: Sequence[str] = ("symbol",), time: str = "time",
                       bucket_ms: int = 60_000) -> DataFrame:
    """Add ``day`` and ``next_time`` (next tick of the same series and UTC day, else null).

    Ticks without a series or a time have no place in the order and are left out.
    """
    if MS_PER_DAY % bucket_ms:
        raise ValueError("bucket_ms must divide a day")
    by = list(by)
    rows = ticks.withColumn("_b", F.floor(F.col(time) / bucket_ms).cast("bigint"))
    for key in [*by, time, "_b"]:
        rows = rows.where(F.col(key).isNotNull())
    rows = rows.repartition(*by, "_b")
    day = ms_day(F.col("_b") * bucket_ms)
    # The first row is kept whole: needing the same columns, rows and summary share one shuffle and one scan.
    firsts = rows.groupBy(*by, "_b").agg(F.min_by(F.struct(*rows.columns), time).alias("_first")).withColumn("_day", day)
    later = F.lead("_first").over(Window.partitionBy(*by, "_day").orderBy("_b"))
    edges = firsts.select(*by, "_b", later[time].alias("_next_first"))
    inside = F.lead(time).over(Window.partitionBy(*by, "_b").orderBy(time))
    return (
        rows.withColumn("next_time", inside).join(edges, [*by, "_b"], "left")
        .withColumn("next_time", F.coalesce("next_time", "_next_first")).withColumn("day", day)
        .drop("_b", "_next_first")
    )


def padded_interval_join(
    points: DataFrame,
    intervals: DataFrame,
    *,
    point_time: str,
    start: str = "time",
    end: str = "next_time",
    pad_ms: int,
    by: Sequence[tuple[str, str]] = (),
    bin_ms: int = 60_000,
    how: str = "left",
    prefix: str = "iv_",
) -> DataFrame:
    """Pair each point with every interval where ``start - pad < t < end + pad`` (both strict).

    Intervals with a null end never match. Each interval is spread over the
    fixed time bins its padded span touches and each point has one bin, so the
    join is an equi-join on ``(by, bin)`` with the exact bounds as a residual
    condition; a pair meets in exactly one bin. ``by`` lists (point column,
    interval column) pairs that must be equal. Interval columns get ``prefix``.
    With ``how='left'`` a point without intervals keeps one row of nulls.
    """
    iv = intervals.where(F.col(end).isNotNull())
    iv = iv.select(*[F.col(c).alias(prefix + c) for c in iv.columns])
    s, e = F.col(prefix + start), F.col(prefix + end)
    iv = iv.withColumn(
        "_bin",
        F.explode(F.sequence(F.floor((s - pad_ms) / bin_ms).cast("bigint"), F.floor((e + pad_ms) / bin_ms).cast("bigint"))),
    )
    pts = points.withColumn("_pbin", F.floor(F.col(point_time) / bin_ms).cast("bigint"))
    t = F.col(point_time)
    cond = (pts["_pbin"] == iv["_bin"]) & (t > s - pad_ms) & (t < e + pad_ms)
    for pc, ic in by:
        cond = cond & (pts[pc] == iv[prefix + ic])
    return pts.join(iv, cond, how).drop("_pbin", "_bin")
