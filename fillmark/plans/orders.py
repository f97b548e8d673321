"""Loading orders under a key that holds for the whole stored table.

A load holds the orders of one day and one pair of tokens. An order may be stored by
one load only, so a load is refused when another one has stored any of its orders. Loads
count as run one after another, by day and pair, yet a whole history is decided at once:
only orders that occur in several loads matter, and a load is accepted as soon as it comes
first for all of those that are still open.

Each stored day keeps a list of 64-bit hashes of its orders. New orders are compared with
these lists, and only days with a hit are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fillmark.functions.text import unordered_pair
from fillmark.plans.inputs import unique_fills
from fillmark.schemas import DEC
from fillmark.session import run_dir, shared_dir
from fillmark.sinks.tables import PartitionedTable

LOAD = ["day", "token_a", "token_b"]
_DAY = T.StructField("day", T.DateType())
ORDERS = T.StructType([
    T.StructField("order_uid", T.StringType()), T.StructField("token_a", T.StringType()), T.StructField("token_b", T.StringType()),
    T.StructField("fills", T.LongType()), T.StructField("first_ts", T.LongType()), T.StructField("last_ts", T.LongType()),
    T.StructField("units_sold", DEC), T.StructField("units_bought", DEC), _DAY])
KEYS = T.StructType([T.StructField("key", T.LongType()), _DAY])


class OrderStore:
    """The stored orders, and the hashes of their keys, both by day."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.orders = PartitionedTable(spark, f"{location}/orders", ORDERS, ["day"])
        self.keys = PartitionedTable(spark, f"{location}/keys", KEYS, ["day"])

    def holding(self, orders: DataFrame) -> DataFrame:
        """The stored orders among ``orders``, with the load that stored them."""
        hits = self.keys.read().join(orders.select(F.xxhash64("order_uid").alias("key")), "key", "left_semi")
        days = [r.day for r in hits.select("day").distinct().collect()]
        stored = self.orders.read_partitions("day", days).select("order_uid", F.struct(*LOAD).alias("holder"))
        return stored.join(orders.select("order_uid"), "order_uid", "left_semi")

    def replace_loads(self, loads: DataFrame, orders: DataFrame) -> None:
        """Store ``orders`` in place of what ``loads`` have stored; other rows of their days stay."""
        days = [r.day for r in loads.select("day").distinct().collect()]
        others = self.orders.read_partitions("day", days).join(loads, LOAD, "left_anti")
        staged = self.orders.stage(others.unionByName(orders.select(*ORDERS.fieldNames())), "orders")
        keys = self.keys.stage(staged.select(F.xxhash64("order_uid").alias("key"), "day"), "order_keys")
        # Keys first: a hash without an order costs a look, an order without a hash could be stored twice.
        self.keys.replace_partitions(keys, [{"day": d} for d in days])
        self.orders.replace_partitions(staged, [{"day": d} for d in days])


def orders_by_load(fills: DataFrame) -> DataFrame:
    """One row per order and load."""
    f = unique_fills(fills, ["block_time", "sell_token_address", "buy_token_address", "units_sold", "units_bought"])
    a, b = unordered_pair("sell_token_address", "buy_token_address")
    return f.groupBy("day", a.alias("token_a"), b.alias("token_b"), "order_uid").agg(
        F.count("*").alias("fills"), F.min("cow_ts").alias("first_ts"), F.max("cow_ts").alias("last_ts"),
        F.sum("units_sold").cast(DEC).alias("units_sold"), F.sum("units_bought").cast(DEC).alias("units_bought"))


def refused_loads(claims: DataFrame) -> DataFrame:
    """The loads among ``claims`` (``order_uid``, ``load``) that come too late for an order, when run in order.

    A load that was refused itself blocks no other. Each round settles the loads that come first for all
    their open orders, and those that lose an order to them; a chain of n loads takes n / 2 rounds.
    """
    shared = claims.groupBy("order_uid").count().where("count > 1")
    still = claims.join(shared, "order_uid", "left_semi").checkpoint()
    refused = still.select("load").where(F.lit(False))
    while not still.isEmpty():
        first = still.groupBy("order_uid").agg(F.min("load").alias("first"))
        ranked = still.join(first, "order_uid")
        accepted = ranked.groupBy("load").agg(F.bool_and(F.col("load") == F.col("first")).alias("leads")).where("leads").select("load")
        lost = ranked.where("load != first").join(accepted.withColumnRenamed("load", "first"), "first", "left_semi").select("load").distinct()
        refused = refused.unionByName(lost).checkpoint()
        still = still.join(accepted.unionByName(refused), "load", "left_anti").checkpoint()
    return refused


def load_orders(store: OrderStore, fills: DataFrame, report: str) -> DataFrame:
    """Run the loads of ``fills`` in order; returns each with its ``orders``, ``conflicts`` and whether it was ``accepted``.

    The conflicting orders of refused loads are written to the new folder ``report``, with the load that holds them.
    """
    shared_dir(store.spark)  # sets a checkpoint folder where the session has none
    path = run_dir(store.spark, "order_loads")
    orders_by_load(fills).withColumn("load", F.struct(*LOAD)).write.parquet(path)
    orders = store.spark.read.parquet(path)
    stored = store.holding(orders).checkpoint()
    barred = orders.join(stored, "order_uid").where("load != holder").select("load").distinct()
    claims = orders.select("order_uid", "load").join(barred, "load", "left_anti")
    refused = barred.unionByName(refused_loads(claims)).checkpoint()
    accepted = orders.join(refused, "load", "left_anti")
    holders = stored.unionByName(accepted.select("order_uid", F.col("load").alias("holder"))).distinct()
    # Of this run's own loads, only earlier ones had stored an order by then.
    before = stored.select("order_uid", F.lit(True).alias("was_stored")).distinct()
    conflicts = orders.select("order_uid", "load").join(holders, "order_uid").join(before, "order_uid", "left")
    conflicts = conflicts.where((F.col("holder") < F.col("load")) | (F.col("was_stored") & (F.col("holder") != F.col("load"))))
    conflicts.select("load.*", "order_uid", "holder").write.parquet(report)
    found = store.spark.read.parquet(report).groupBy(*LOAD).agg(F.count_distinct("order_uid").alias("conflicts"))
    store.replace_loads(accepted.select(*LOAD).distinct(), accepted)
    verdicts = orders.groupBy(*LOAD).agg(F.count("*").alias("orders")).join(found, LOAD, "left")
    return verdicts.withColumn("conflicts", F.coalesce("conflicts", F.lit(0))).withColumn("accepted", F.col("conflicts") == 0)
