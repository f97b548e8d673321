"""Reloading a day of the tape from fetched pages, market by market.

A fetch can fall short: pages lost on the way leave holes, pages fetched twice repeat
trades. Each market's load is checked on its own before anything is replaced. One that
repeats an id, or lacks one that is already stored, is refused and its stored
rows stay as they are; the others replace the day's rows of their market.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fillmark.functions.time import ms_day
from fillmark.plans.loads import DAY
from fillmark.schemas import TAPE, TAPE_COLUMNS
from fillmark.sinks.tables import PartitionedTable
from fillmark.sources.pages import page_trades

#: Stored trades, marked when they came from a reload.
MARKED_TAPE = T.StructType([*TAPE.fields, T.StructField("reloaded", T.BooleanType()), DAY])


def marked_tape_table(spark: SparkSession, location: str) -> PartitionedTable:
    return PartitionedTable(spark, location, MARKED_TAPE, ["symbol", "day"])


def store_tape(table: PartitionedTable, tape: DataFrame) -> None:
    """Put a tape as it is, copies included, into an empty table."""
    rows = tape.withColumn("reloaded", F.lit(False)).withColumn("day", ms_day("time"))
    staged = table.stage(rows, "tape_stage")
    table.replace_partitions(staged, [r.asDict() for r in staged.select("symbol", "day").distinct().collect()])


def last_full_day(pages: DataFrame) -> dt.date | None:
    """The UTC day before the latest page request."""
    latest = pages.agg(F.max(F.unix_date(ms_day(F.unix_millis("requested_at"))))).first()[0]
    return None if latest is None else dt.date(1970, 1, 1) + dt.timedelta(days=latest - 1)


def judge_loads(loads: DataFrame, stored: DataFrame) -> DataFrame:
    """Per market: how many rows its load has, how many ids it repeats, how many stored ids it lacks, and ``reasons`` to refuse it.

    Ids are compared as two sets in one grouping, so no market's ids ever meet in one task.
    """
    ids = loads.select("symbol", "id", F.lit(1).alias("loaded")).unionByName(stored.select("symbol", "id", F.lit(0).alias("loaded")))
    per_id = ids.groupBy("symbol", "id").agg(F.sum("loaded").alias("loaded"))
    per_market = per_id.groupBy("symbol").agg(
        F.sum("loaded").alias("rows"), F.count_if(F.col("loaded") > 1).alias("repeated_ids"), F.count_if(F.col("loaded") == 0).alias("missing_ids"))
    reasons = F.array_compact(F.array(
        F.when(F.col("repeated_ids") > 0, F.lit("repeats ids")), F.when(F.col("missing_ids") > 0, F.lit("lacks stored trades"))))
    return per_market.withColumn("reasons", reasons)


def reload_day(table: PartitionedTable, pages: DataFrame, day: dt.date, report: str) -> DataFrame:
    """Replace ``day`` in ``table`` by the trades of ``pages`` for every market whose load is sound.

    The verdicts are written to the new folder ``report`` and returned.
    """
    loads = page_trades(pages, with_position=False).select(*TAPE_COLUMNS, F.lit(True).alias("reloaded"), ms_day("time").alias("day"))
    staged = table.stage(loads.where(F.col("day") == F.lit(day)), "tape_reload")
    judge_loads(staged, table.read_partitions("day", [day])).withColumn("day", F.lit(day)).write.parquet(report)
    verdicts = table.spark.read.parquet(report)
    accepted = [r.symbol for r in verdicts.where(F.size("reasons") == 0).collect()]
    table.replace_partitions(staged.where(F.col("symbol").isin(accepted)), [{"symbol": s, "day": day} for s in accepted])
    return verdicts
