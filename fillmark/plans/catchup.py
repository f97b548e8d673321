"""Bringing the stored tape up to what has been fetched, without leaving a hole.

Trade ids of a market are consecutive. The tape of each market goes on after its last
stored id for as long as the next id has been fetched; trades beyond a missing id wait
in a table of their own until a later fetch brings it. Pages may come in any order, more
than once, and overlap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fillmark.plans.inputs import TRADE_KEY
from fillmark.plans.loads import merge_trades, raw_tape_table
from fillmark.schemas import TAPE, TAPE_COLUMNS
from fillmark.sinks.tables import PartitionedTable
from fillmark.sources.pages import page_trades
from fillmark.streaming.sources import run_to_end

#: First and last id of each market's tape; the first is null where the tape was there before.
ENDS = T.StructType([T.StructField("first_id", T.LongType()), T.StructField("last_id", T.LongType()), T.StructField("symbol", T.StringType())])


class GrowingTape:
    """``tape`` as it grows, each market's ``ends``, and trades ``waiting`` for a missing one."""

    def __init__(self, spark: SparkSession, location: str):
        self.tape = raw_tape_table(spark, f"{location}/tape")
        self.waiting = PartitionedTable(spark, f"{location}/waiting", TAPE, ["symbol"])
        self.ends = PartitionedTable(spark, f"{location}/ends", ENDS, ["symbol"])

    def hold(self, trades: DataFrame) -> None:
        """Let trades wait, each once."""
        self.waiting.merge(trades.select(*TAPE_COLUMNS), lambda rows: rows.dropDuplicates(list(TRADE_KEY)), "waiting_trades")

    def set_ends(self, ends: DataFrame) -> None:
        staged = self.ends.stage(ends, "tape_ends")
        self.ends.replace_partitions(staged, [{"symbol": r.symbol} for r in staged.select("symbol").collect()])


def reachable(trades: DataFrame, ends: DataFrame) -> DataFrame:
    """Per market the id up to which ``trades`` continue its tape without a hole, as ``until``.

    That is the first id whose successor is missing. Ids are joined to their successors, so no
    market's ids meet in one task. A market without a tape starts at its smallest id.
    """
    firsts = trades.groupBy("symbol").agg(F.min("id").alias("first")).join(ends, "symbol", "left")
    starts = firsts.select("symbol", F.coalesce("last_id", F.col("first") - 1).alias("id"))
    held = trades.select("symbol", "id").join(starts.withColumnRenamed("id", "start"), "symbol").where("id > start").select("symbol", "id")
    held = held.unionByName(starts)
    last = held.join(held.select("symbol", (F.col("id") - 1).alias("id")), ["symbol", "id"], "left_anti")
    return last.groupBy("symbol").agg(F.min("id").alias("until"))


def _start_over(store: GrowingTape, ends: DataFrame) -> DataFrame:
    """Take back the tape of new markets for which an earlier trade has turned up; returns the other markets' ends.

    Without a tape to go on from, the smallest id fetched so far is the start, and pages come newest first.
    """
    early = store.waiting.read().join(ends, "symbol").where("id < first_id").select("symbol").distinct()
    symbols = [r.symbol for r in early.collect()]
    if symbols:
        begun = store.tape.read_partitions("symbol", symbols).checkpoint()
        store.hold(begun)
        nothing = store.tape.stage(begun.where(F.lit(False)), "tape_taken_back")
        store.tape.replace_partitions(nothing, [r.asDict() for r in begun.select("symbol", "day").distinct().collect()])
    return ends.where(~F.col("symbol").isin(symbols))


def catch_up(store: GrowingTape, pages: DataFrame) -> DataFrame:
    """Add the fetched trades that continue each market's tape; returns where each market stands.

    ``waiting`` counts the trades held back behind a missing id, which is ``last_id`` + 1.
    """
    fetched = page_trades(pages, with_position=False).where(F.col("id").isNotNull() & F.col("time").isNotNull())
    store.hold(fetched)
    # The tables are rewritten below, so what they hold now is put aside first.
    ends = _start_over(store, store.ends.read().checkpoint())
    trades = store.waiting.read().join(ends, "symbol", "left").where("last_id IS NULL OR id > last_id")
    trades = trades.drop("first_id", "last_id").checkpoint()
    until = reachable(trades, ends.select("symbol", "last_id")).checkpoint()
    ready, later = (trades.join(until, "symbol").where(f"id {sign} until").drop("until") for sign in ("<=", ">"))
    merge_trades(store.tape, ready.select(*TAPE_COLUMNS))
    begun = trades.groupBy("symbol").agg(F.min("id").alias("smallest")).join(until, "symbol").join(ends, "symbol", "left")
    first = F.when(F.col("last_id").isNull(), F.col("smallest")).otherwise(F.col("first_id"))
    store.set_ends(begun.select(first.alias("first_id"), F.col("until").alias("last_id"), "symbol"))
    held_back = store.waiting.stage(later, "waiting_trades")
    standing = store.ends.read().join(held_back.groupBy("symbol").agg(F.count("*").alias("waiting")), "symbol", "left").checkpoint()
    parts = store.waiting.read().select("symbol").distinct().collect()
    store.waiting.replace_partitions(held_back, [r.asDict() for r in parts])
    return standing.select("symbol", "last_id", F.coalesce("waiting", F.lit(0)).alias("waiting"))


def start_from(store: GrowingTape, tape: DataFrame) -> None:
    """Put an existing tape into an empty store."""
    merge_trades(store.tape, tape)
    store.set_ends(tape.groupBy("symbol").agg(F.lit(None).cast("long").alias("first_id"), F.max("id").alias("last_id")))


def stream_catch_up(store: GrowingTape, pages_stream: DataFrame, checkpoint: str) -> None:
    """The same from a stream of pages. A batch that runs again after a stop finds its trades stored and adds nothing."""
    run_to_end(pages_stream.writeStream.foreachBatch(lambda batch, _: catch_up(store, batch) and None), checkpoint)


def trades_after(store: GrowingTape, tape: DataFrame) -> DataFrame:
    """The stored trades that came after those of ``tape``."""
    last = tape.groupBy("symbol").agg(F.max("id").alias("last_id"))
    return store.tape.read().join(last, "symbol", "left").where("last_id IS NULL OR id > last_id").select(*TAPE_COLUMNS)
