"""As-of lookups: for each probe row, the fact row nearest in time under a direction.

Spark has no as-of join. A theta join on time plans as a nested loop, and a
window over one whole series puts a market's history in one task. Here the
distinct probe instants and the facts are shuffled once by ``(*by, time
bucket)``. Inside a bucket a running ``last(fact, ignorenulls)`` over rows
ordered by time carries the latest fact to every instant (facts sort before
instants on equal times, so an exact match counts); a descending order turns
it into the next fact. The answers are then joined to the probe rows by
instant, so a busy minute of probes never meets in one window.

Answers in other buckets are found in one of two ways:

* within a tolerance, each fact is also copied to the buckets that the
  tolerance reaches, so a bucket holds every answer of its instants;
* without one, each bucket is reduced to its last (or first) fact, and the same
  lookup runs one level up: buckets within days, then days within a series. The
  summaries read the same shuffled rows as the window, so facts are scanned once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BACKWARD = "backward"
FORWARD = "forward"

# Bucket widths (ms) of the levels above the first: days, then the whole series.
DEFAULT_LEVELS = (86_400_000, None)


def _bucket(time: Column, width: int | None) -> Column:
    return F.lit(0).cast("bigint") if width is None else F.floor(time / F.lit(width)).cast("bigint")


def _carried(direction: str, keys: Sequence[str]) -> Column:
    """The latest fact at or before (or the first at or after) each row of its bucket."""
    time = F.col("_t").asc() if direction == BACKWARD else F.col("_t").desc()
    rows = Window.partitionBy(*keys, "_b").orderBy(time, F.col("_is_probe").asc())
    return F.last("_f", ignorenulls=True).over(rows.rowsBetween(Window.unboundedPreceding, Window.currentRow))


def _series(df: DataFrame, by: Sequence[str], time, *more: Column) -> tuple[DataFrame, list[str]]:
    """``df`` as series keys ``_g0, _g1, …`` and time ``_t``, followed by ``more`` columns."""
    keys = [f"_g{i}" for i in range(len(by))]
    t = F.col(time) if isinstance(time, str) else time
    return df.select(*[F.col(c).alias(k) for c, k in zip(by, keys)], t.cast("bigint").alias("_t"), *more), keys


def _instants_and_facts(probes, facts, by, probe_time, fact_time, value_cols):
    p, keys = _series(probes, by, probe_time)
    value = F.struct(F.col(fact_time).cast("bigint").alias("time"), *[F.col(c) for c in value_cols])
    f, _ = _series(facts, by, fact_time, value.alias("_f"))
    known = [*keys, "_t"]
    return (p.dropna(subset=known).distinct().withColumn("_is_probe", F.lit(True)),
            f.dropna(subset=known).withColumn("_is_probe", F.lit(False)), keys)


def _attach(probes: DataFrame, found: DataFrame, by: Sequence[str], probe_time, match: str) -> DataFrame:
    """Every probe row with the answer of its instant; null keys and times have none."""
    p, keys = _series(probes, by, probe_time, F.struct(*[F.col(c) for c in probes.columns]).alias("_p"))
    return p.join(found, [*keys, "_t"], "left").select("_p.*", F.col("_m").alias(match))


def _carry(events: DataFrame, keys: list[str], direction: str, widths: Sequence[int | None]) -> DataFrame:
    """The answer ``_m`` of every probe instant among ``events``, looked up level by level."""
    width, *upper = widths
    rows = events.withColumn("_b", _bucket(F.col("_t"), width)).repartition(*keys, "_b")
    found = rows.withColumn("_m", _carried(direction, keys)).where("_is_probe").select(*keys, "_b", "_t", "_m")
    if width is None:
        return found.drop("_b")
    fact_time = F.when(~F.col("_is_probe"), F.col("_t"))
    if direction == BACKWARD:
        edge_fact, edge_time = F.max_by("_f", fact_time), F.max(fact_time)
        outside = F.col("_b") * width - 1
        inside = _bucket(F.col("_t") + 1, width)
    else:
        edge_fact, edge_time = F.min_by("_f", fact_time), F.min(fact_time)
        outside = (F.col("_b") + 1) * width
        inside = _bucket(F.col("_t"), width) - 1
    # Each bucket asks the level above for the fact just outside it, and offers its own edge fact.
    edges = rows.groupBy(*keys, "_b").agg(edge_fact.alias("_f"), edge_time.alias("_t"))
    no_fact = F.when(F.lit(False), F.col("_f"))
    events_above = edges.select(*keys, F.inline(F.array(
        F.struct(outside.alias("_t"), no_fact.alias("_f"), F.lit(True).alias("_is_probe")),
        F.struct(F.col("_t"), F.col("_f"), F.lit(False).alias("_is_probe")),
    ))).where(F.col("_t").isNotNull())
    above = _carry(events_above, keys, direction, upper).select(*keys, inside.alias("_b"), F.col("_m").alias("_above"))
    return found.join(above, [*keys, "_b"], "left").select(*keys, "_t", F.coalesce("_m", "_above").alias("_m"))


def asof_lookup(
    probes: DataFrame,
    facts: DataFrame,
    *,
    probe_time,
    fact_time: str = "time",
    by: Sequence[str] = (),
    value_cols: Sequence[str] = (),
    direction: str = BACKWARD,
    bucket_ms: int = 60_000,
    levels: Sequence[int | None] = DEFAULT_LEVELS,
    match: str = "match",
) -> DataFrame:
    """Add struct column ``match`` (``time`` and ``value_cols``) to every probe row.

    ``backward`` finds the fact with the greatest time <= the probe time,
    ``forward`` the smallest time >= it, both within equal ``by`` values; an
    exact time match counts, and null keys or times match nothing.
    ``probe_time`` is a column name or expression. Fact times must be unique per
    ``by``. ``levels`` are the bucket widths above ``bucket_ms``, ending in None.
    """
    p, f, keys = _instants_and_facts(probes, facts, by, probe_time, fact_time, value_cols)
    found = _carry(p.unionByName(f, allowMissingColumns=True), keys, direction, (bucket_ms, *levels))
    return _attach(probes, found, by, probe_time, match)


def nearest_lookup(
    probes: DataFrame,
    facts: DataFrame,
    *,
    probe_time,
    fact_time: str = "time",
    by: Sequence[str] = (),
    value_cols: Sequence[str] = (),
    tolerance_ms: int,
    bucket_ms: int | None = None,
    match: str = "match",
) -> DataFrame:
    """Add struct column ``match``: the fact nearest in time within ``tolerance_ms`` (inclusive).

    Ties go to the earlier fact; null keys or times match nothing.
    """
    width = bucket_ms or max(60_000, int(tolerance_ms))
    p, f, keys = _instants_and_facts(probes, facts, by, probe_time, fact_time, value_cols)
    reached = F.sequence(_bucket(F.col("_t") - tolerance_ms, width), _bucket(F.col("_t") + tolerance_ms, width))
    rows = p.withColumn("_b", _bucket(F.col("_t"), width)).unionByName(
        f.withColumn("_b", F.explode(reached)), allowMissingColumns=True)
    both = rows.withColumn("_before", _carried(BACKWARD, keys)).withColumn("_after", _carried(FORWARD, keys))
    since, until = F.col("_t") - F.col("_before.time"), F.col("_after.time") - F.col("_t")
    nearest = (F.when((since <= tolerance_ms) & (until.isNull() | (since <= until)), F.col("_before"))
               .when(until <= tolerance_ms, F.col("_after")))
    found = both.where("_is_probe").select(*keys, "_t", nearest.alias("_m"))
    return _attach(probes, found, by, probe_time, match)
