"""Nightly scoring of fills as they are delivered, with every earlier figure kept.

Fills keep arriving for days after they were executed, so a day's improvement is
restated. A run on some date sees what was delivered until 10:00 UTC that morning
and scores each earlier day that has gained fills since it was last scored.

Which run first sees a delivery follows from its delivery time alone. So all deliveries
are priced in one pass and filed under their run, and any number of nights is replayed
as one job. A day's figures at some run come from the newest delivery of each of its
fills until then. Nothing a run has written changes later: replaying it writes the same.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fillmark.functions.time import US_PER_DAY, instant_epoch_us, ntz_epoch_ms
from fillmark.plans.inputs import FILL_KEY, PAIR_SPELLINGS, SYMBOL, TOLERANCE_MS, market_ticks
from fillmark.plans.nearest import match_nearest
from fillmark.sinks.tables import PartitionedTable
from fillmark.sources.pages import page_trades

#: Time of day (UTC) until when a run sees deliveries.
CUTOFF = dt.timedelta(hours=10)

_DAYS = [T.StructField("day", T.DateType()), T.StructField("run_date", T.DateType())]
SCORED = T.StructType([
    T.StructField("order_uid", T.StringType()), T.StructField("tx_hash", T.StringType()), T.StructField("price_improvement", T.DoubleType()),
    T.StructField("weight", T.DoubleType()), *_DAYS])
VERSIONS = T.StructType([
    T.StructField("fills", T.LongType()), T.StructField("new_fills", T.LongType()), T.StructField("matched", T.LongType()),
    T.StructField("weighted_improvement", T.DoubleType()), T.StructField("previous_improvement", T.DoubleType()), *_DAYS])


class ImprovementVersions:
    """``scored``: each fill as a run first saw or restated it. ``versions``: every figure of every day."""

    def __init__(self, spark: SparkSession, location: str):
        self.scored = PartitionedTable(spark, f"{location}/scored_fills", SCORED, ["day", "run_date"])
        self.versions = PartitionedTable(spark, f"{location}/daily_versions", VERSIONS, ["run_date"])


def with_run(fills: DataFrame) -> DataFrame:
    """Add ``day`` and ``run_date``, the first run that scores the day with this delivery."""
    after_cutoff = instant_epoch_us("fetched_at") - int(CUTOFF.total_seconds()) * 1_000_000
    seen = F.date_from_unix_date((-F.floor(-after_cutoff / US_PER_DAY)).cast("int"))
    return fills.withColumn("day", F.to_date("block_time")).withColumn("run_date", F.greatest(seen, F.date_add("day", 1)))


def score_deliveries(deliveries: DataFrame, trades: DataFrame) -> DataFrame:
    """The newest delivery of each fill at each run, with its improvement over the nearest tick and its weight."""
    columns = ["fetched_at", "block_time", "buy_token", "sell_token", "units_bought", "units_sold"]
    newest = deliveries.groupBy("day", "run_date", *FILL_KEY).agg(F.max_by(F.struct(*columns), "fetched_at").alias("_f"))
    newest = newest.select("day", "run_date", *FILL_KEY, "_f.*").withColumn("cow_ts", ntz_epoch_ms("block_time"))
    scored = match_nearest(newest, market_ticks(trades, SYMBOL))
    return scored.withColumn("weight", F.col("base_amount").cast("double")).select(*SCORED.fieldNames())


def daily_versions(scored: DataFrame) -> DataFrame:
    """Every day's figures as of every run that scored it."""
    of_fill = Window.partitionBy("day", *FILL_KEY).orderBy("run_date")
    spans = scored.withColumn("until", F.lead("run_date").over(of_fill)).withColumn("new", F.lag("run_date").over(of_fill).isNull())
    value, matched = F.col("price_improvement"), F.col("price_improvement").isNotNull()
    # Few runs score one day, so what is true from one run until another adds up to a short list.
    spans = spans.groupBy("day", F.col("run_date").alias("since"), "until").agg(
        F.count("*").alias("fills"), F.count_if("new").alias("new_fills"), F.count(value).alias("matched"),
        F.sum(value * F.col("weight")).alias("value"), F.sum(F.when(matched, F.col("weight"))).alias("weight"))
    runs = spans.select("day", F.col("since").alias("run_date")).distinct()
    current = (F.col("since") <= F.col("run_date")) & (F.col("until").isNull() | (F.col("until") > F.col("run_date")))
    figures = runs.join(spans, "day").where(current).groupBy("day", "run_date").agg(
        F.sum("fills").alias("fills"), F.sum(F.when(F.col("since") == F.col("run_date"), F.col("new_fills")).otherwise(0)).alias("new_fills"),
        F.sum("matched").alias("matched"), F.try_divide(F.sum("value"), F.sum("weight")).alias("weighted_improvement"))
    before = F.lag("weighted_improvement").over(Window.partitionBy("day").orderBy("run_date"))
    return figures.withColumn("previous_improvement", before)


def replay_runs(store: ImprovementVersions, fills: DataFrame, tape: DataFrame, pages: DataFrame, set_aside: str,
                first_run: dt.date | None = None, last_run: dt.date | None = None) -> DataFrame:
    """Do the runs from ``first_run`` to ``last_run`` (all, when unbounded) at once; returns their versions.

    Earlier runs must have been done. Fills of the pair without usable amounts go to the new folder ``set_aside``.
    """
    own = with_run(fills.where(F.col("token_pair").isin(list(PAIR_SPELLINGS))))
    bounds = [F.col("run_date") >= F.lit(first_run)] * (first_run is not None) + [F.col("run_date") <= F.lit(last_run)] * (last_run is not None)
    for bound in bounds:
        own = own.where(bound)
    usable = F.coalesce((F.col("units_sold") > 0) & (F.col("units_bought") > 0), F.lit(False))
    own.where(~usable).write.parquet(set_aside)
    own = own.where(usable)
    touched = [r.asDict() for r in own.select("day", "run_date").distinct().collect()]
    if not touched:
        return store.versions.read().where(F.lit(False))
    days, runs = sorted({t["day"] for t in touched}), sorted({t["run_date"] for t in touched})
    start_ms = lambda day: (day - dt.date(1970, 1, 1)).days * 86_400_000
    fetched = page_trades(pages, with_position=False).select(*tape.columns)
    trades = tape.unionByName(fetched).where(
        (F.col("symbol") == SYMBOL) & (F.col("time") >= start_ms(days[0]) - TOLERANCE_MS) & (F.col("time") < start_ms(days[-1]) + 86_400_000 + TOLERANCE_MS))
    store.scored.replace_partitions(store.scored.stage(score_deliveries(own, trades), "scored_fills"), touched)
    known = store.scored.read_partitions("day", days).where(F.col("run_date") <= F.lit(runs[-1]))
    store.versions.replace_partitions(
        store.versions.stage(daily_versions(known).where(F.col("run_date").isin(runs)), "daily_versions"), [{"run_date": r} for r in runs])
    return store.versions.read_partitions("run_date", runs)
