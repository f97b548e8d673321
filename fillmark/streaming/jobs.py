"""Streaming jobs: tick maintenance, page ingest, fill landing, late-fill alerts and nearest matching."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fillmark.functions.pricing import ratio
from fillmark.functions.time import MS_PER_DAY, ms_day, ntz_epoch_ms
from fillmark.operators.intervals import validity_intervals
from fillmark.plans.fills import first_arrivals
from fillmark.plans.inputs import FILL_KEY, PAIR_SPELLINGS, SYMBOL, TOLERANCE_MS, market_ticks
from fillmark.plans.loads import KEYED_FILLS, RAW_TAPE, ingest_pages, merge_trades, upsert_fills
from fillmark.plans.nearest import NEAREST_COLUMNS, improvement_summary, match_nearest
from fillmark.schemas import TAPE_DEC, TAPE_SUM_DEC
from fillmark.sinks.tables import PartitionedTable
from fillmark.streaming.sources import run_to_end

TICKS = T.StructType([
    T.StructField("time", T.LongType()),
    T.StructField("vwap", T.DoubleType()),
    T.StructField("qty", TAPE_SUM_DEC),
    T.StructField("trades", T.LongType()),
    T.StructField("version", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("day", T.DateType()),
])


def _days(df: DataFrame) -> list[dt.date]:
    """The UTC days of a batch's rows, which name the partitions to read."""
    return [r.day for r in df.select("day").distinct().collect()]


def _latest_version(keys):
    def combine(df: DataFrame) -> DataFrame:
        cols = df.columns
        return df.groupBy(*keys).agg(F.max_by(F.struct(*cols), "version").alias("_r")).select("_r.*")
    return combine


def stream_tape_ticks(spark: SparkSession, tape_stream: DataFrame, table: PartitionedTable, checkpoint: str) -> None:
    """Keep per-millisecond VWAP ticks current while trades stream in, however late.

    Repeated trades are dropped by the checkpointed de-duplication state and
    each tick's totals by the checkpointed aggregation state; every batch
    upserts the ticks it changed, tagged with the batch id.
    """
    agg = (
        tape_stream.dropDuplicates(["symbol", "id"])
        .groupBy("symbol", "time")
        .agg(F.sum("qty").alias("qty"), F.sum("quoteQty").alias("quote_qty"), F.count(F.lit(1)).alias("trades"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        updates = batch.select(
            "time", ratio("quote_qty", "qty").alias("vwap"), "qty", "trades",
            F.lit(batch_id).cast("bigint").alias("version"), "symbol", ms_day("time").alias("day"),
        )
        table.merge(updates, _latest_version(["symbol", "time"]), "ticks_merge")

    run_to_end(agg.writeStream.outputMode("update").foreachBatch(write), checkpoint)


def ticks_table(spark: SparkSession, location: str) -> PartitionedTable:
    return PartitionedTable(spark, location, TICKS, ["symbol", "day"])


INTERVALS = T.StructType([
    T.StructField("time", T.LongType()), T.StructField("vwap", T.DoubleType()), T.StructField("next_time", T.LongType()),
    T.StructField("symbol", T.StringType()), T.StructField("day", T.DateType()),
])


class IntervalTables:
    """The landed ``tape``, and the ``intervals`` during which its ticks are current."""

    def __init__(self, spark: SparkSession, location: str):
        self.tape = PartitionedTable(spark, f"{location}/tape", RAW_TAPE, ["symbol", "day"])
        self.intervals = PartitionedTable(spark, f"{location}/intervals", INTERVALS, ["symbol", "day"])


def stream_tick_intervals(tape_stream: DataFrame, tables: IntervalTables, checkpoint: str) -> None:
    """Keep tick validity intervals right while trades stream in, late and repeated ones included.

    A late trade changes its own instant and the interval before it, both on its market's
    day. So each batch lands its trades, then works out anew the days it touched. The
    landed tape is the only state: none grows in memory, and a batch that runs again
    after a stop writes the same.
    """
    def write(batch: DataFrame, _: int) -> None:
        trades = batch.withColumn("day", ms_day("time")).persist()
        touched = [r.asDict() for r in trades.select("symbol", "day").distinct().collect()]
        if touched:
            merge_trades(tables.tape, batch)
            tape = tables.tape.read_partitions("day", {t["day"] for t in touched})
            tape = tape.where(F.col("symbol").isin([t["symbol"] for t in touched])).join(
                trades.select("symbol", "day"), ["symbol", "day"], "left_semi")
            intervals = validity_intervals(market_ticks(tape, None))
            tables.intervals.replace_partitions(tables.intervals.stage(intervals, "tick_intervals"), touched)
        trades.unpersist()

    run_to_end(tape_stream.writeStream.foreachBatch(write), checkpoint)


def stream_page_ingest(spark: SparkSession, pages_stream: DataFrame, table: PartitionedTable, quarantine: str,
                       checkpoint: str) -> None:
    """Parse pages as they arrive; failed pages go to quarantine, trades land once in the raw tape."""

    def write(batch: DataFrame, batch_id: int) -> None:
        ingest_pages(table, batch, quarantine_path=quarantine, batch=batch_id)

    run_to_end(pages_stream.writeStream.foreachBatch(write), checkpoint)


def stream_fill_landing(spark: SparkSession, fills_stream: DataFrame, table: PartitionedTable, checkpoint: str) -> None:
    """Upsert each delivery batch into the keyed fills table (newest delivery wins)."""
    run_to_end(fills_stream.writeStream.foreachBatch(lambda b, i: upsert_fills(table, b)), checkpoint)


ARRIVALS = T.StructType([
    T.StructField("order_uid", T.StringType()),
    T.StructField("tx_hash", T.StringType()),
    T.StructField("first_fetched_at", T.TimestampType()),
    T.StructField("first_batch", T.LongType()),
    T.StructField("day", T.DateType()),
])
ALERTS = T.StructType([
    T.StructField("order_uid", T.StringType()),
    T.StructField("tx_hash", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("first_fetched_at", T.TimestampType()),
    T.StructField("delay_ms", T.LongType()),
    T.StructField("batch", T.LongType()),
])


def stream_late_fill_alerts(spark: SparkSession, fills_stream: DataFrame, arrivals: PartitionedTable,
                            alerts: PartitionedTable, checkpoint: str) -> None:
    """Alert once per fill whose first delivery missed its day's scheduled load.

    Fills arrive in delivery order. A key's first batch is recorded with it;
    a replayed batch recognises its own keys by that batch id, rewrites the
    same alert partition and emits nothing twice.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        a = first_arrivals(batch.select("order_uid", "tx_hash", "block_time", "fetched_at"))
        seen = arrivals.read_partitions("day", _days(a)).where(F.col("first_batch") < batch_id)
        new = a.join(seen.select(*FILL_KEY), on=list(FILL_KEY), how="left_anti")
        late = new.where(F.col("delay_us") > 0).select(
            "order_uid", "tx_hash", "day", "first_fetched_at",
            F.floor(F.col("delay_us") / 1000).cast("bigint").alias("delay_ms"),
            F.lit(batch_id).cast("bigint").alias("batch"),
        )
        staged = alerts.stage(late, "alerts_stage")
        alerts.replace_partitions(staged, [{"batch": batch_id}])
        marks = new.select(*FILL_KEY, "first_fetched_at", F.lit(batch_id).cast("bigint").alias("first_batch"), "day")

        def keep_first(df: DataFrame) -> DataFrame:
            return df.groupBy(*FILL_KEY, "day").agg(
                F.min("first_fetched_at").alias("first_fetched_at"), F.min("first_batch").alias("first_batch"))

        arrivals.merge(marks, keep_first, "arrivals_merge")

    run_to_end(fills_stream.writeStream.foreachBatch(write), checkpoint)


NEAREST_RESULT = T.StructType(
    [T.StructField(c, t) for c, t in [
        ("order_uid", T.StringType()), ("tx_hash", T.StringType()), ("cow_ts", T.LongType()),
        ("buy_token", T.StringType()), ("sell_token", T.StringType()), ("cow_price", T.DoubleType()),
        ("binance_weighted_price", T.DoubleType()), ("binance_ts", T.LongType()), ("diff_ms", T.DoubleType()),
        ("price_improvement", T.DoubleType()), ("units_bought", KEYED_FILLS["units_bought"].dataType),
        ("units_sold", KEYED_FILLS["units_sold"].dataType), ("base_amount", KEYED_FILLS["units_sold"].dataType),
        ("version", T.LongType()), ("day", T.DateType()),
    ]]
)
DAILY = T.StructType([
    T.StructField("fills", T.LongType()), T.StructField("matched", T.LongType()),
    T.StructField("mean_improvement", T.DoubleType()), T.StructField("weighted_improvement", T.DoubleType()),
    T.StructField("day", T.DateType()),
])


class NearestMatchTables:
    """Tables the streaming nearest match maintains under one folder."""

    def __init__(self, spark: SparkSession, location: str):
        self.fills = PartitionedTable(spark, f"{location}/fills", KEYED_FILLS, ["day"])
        self.tape = PartitionedTable(spark, f"{location}/tape", RAW_TAPE, ["symbol", "day"])
        self.matches = PartitionedTable(spark, f"{location}/matches", NEAREST_RESULT, ["day"])
        self.daily = PartitionedTable(spark, f"{location}/daily", DAILY, ["day"])


def _as_events(fills_stream: DataFrame, tape_stream: DataFrame, pairs, symbol: str) -> DataFrame:
    f = fills_stream.where(F.col("token_pair").isin(list(pairs))).select(
        F.lit("fill").alias("kind"), F.struct(*fills_stream.columns).alias("fill"),
        F.lit(None).cast(tape_stream.select(F.struct(*tape_stream.columns)).schema[0].dataType).alias("trade"),
    )
    t = tape_stream.where(F.col("symbol") == symbol).select(
        F.lit("trade").alias("kind"),
        F.lit(None).cast(fills_stream.select(F.struct(*fills_stream.columns)).schema[0].dataType).alias("fill"),
        F.struct(*tape_stream.columns).alias("trade"),
    )
    return f.unionByName(t)


def rematch_touched(tables: NearestMatchTables, new_fills: DataFrame, new_trades: DataFrame,
                    tolerance_ms: int = TOLERANCE_MS, symbol: str = SYMBOL) -> DataFrame:
    """Match anew the stored fills that a batch touched: its own, and those near any of its trades.

    Only the days of those fills are read, and of the tape also the days that the tolerance reaches.
    """
    width = max(60_000, tolerance_ms)
    reach = F.explode(F.array(F.col("time") - tolerance_ms, F.col("time") + tolerance_ms)).alias("at")
    fill_days = {*_days(new_fills.select(F.to_date("block_time").alias("day"))),
                 *_days(new_trades.select(reach).select(ms_day("at").alias("day")))}
    margin = -(-tolerance_ms // MS_PER_DAY)
    tape_days = {d + dt.timedelta(days=i) for d in fill_days for i in range(-margin, margin + 1)}
    stored = tables.fills.read_partitions("day", fill_days).withColumn("cow_ts", ntz_epoch_ms("block_time"))
    bucket = F.floor(F.col("cow_ts") / width)
    near = new_trades.select(F.explode(F.sequence(
        F.floor((F.col("time") - tolerance_ms) / width), F.floor((F.col("time") + tolerance_ms) / width))).alias("_b"))
    touched = (stored.withColumn("_b", bucket).join(near.distinct(), "_b", "left_semi").select(*FILL_KEY)
               .unionByName(new_fills.select(*FILL_KEY)).distinct())
    tape = tables.tape.read_partitions("day", tape_days).drop("day")
    return match_nearest(stored.join(touched, list(FILL_KEY), "left_semi"), market_ticks(tape, symbol), tolerance_ms)


def stream_nearest_match(spark: SparkSession, fills_stream: DataFrame, tape_stream: DataFrame,
                         tables: NearestMatchTables, checkpoint: str, tolerance_ms: int = TOLERANCE_MS,
                         pairs=PAIR_SPELLINGS, symbol: str = SYMBOL, daily: bool = True) -> None:
    """Match pair fills to the nearest tick while fills and trades both stream in.

    Each batch lands its fills and trades in keyed tables, then re-matches
    the fills it touched: its own fills and the stored fills within the
    tolerance of any trade it brought. A match changes when a nearer tick
    arrives; nothing is dropped for lateness. With ``daily``, the daily
    summary of every touched day is recomputed from the stored matches.
    """
    events = _as_events(fills_stream, tape_stream, pairs, symbol)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        new_fills = batch.where(F.col("kind") == "fill").select("fill.*")
        new_trades = batch.where(F.col("kind") == "trade").select("trade.*")
        upsert_fills(tables.fills, new_fills)
        merge_trades(tables.tape, new_trades)
        matched = rematch_touched(tables, new_fills, new_trades, tolerance_ms, symbol)
        updates = matched.withColumn("version", F.lit(batch_id).cast("bigint")).select(*NEAREST_RESULT.fieldNames())
        updates = updates.persist()
        tables.matches.merge(updates, _latest_version(list(FILL_KEY)), "matches_merge")
        days = _days(updates)
        if daily and days:
            staged = tables.daily.stage(improvement_summary(tables.matches.read_partitions("day", days), "day"), "daily_stage")
            tables.daily.replace_partitions(staged, [{"day": d} for d in days])
        updates.unpersist()
        batch.unpersist()

    run_to_end(events.writeStream.foreachBatch(write), checkpoint)


def nearest_output(tables: NearestMatchTables) -> DataFrame:
    return tables.matches.read().select(*NEAREST_COLUMNS)
