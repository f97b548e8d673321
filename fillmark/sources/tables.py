"""Parquet table readers with explicit schemas.

Each stored table lives at ``<root>/<name>.parquet`` (a file or a folder of
files). Reading with the declared schema keeps types stable across deliveries
and lets Catalyst push filters and column pruning into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fillmark import schemas


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema."""
    schema = schemas.TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_fills(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fills")


def read_tape(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tape")


def read_tape_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tape_pages")


def read_markets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "markets")


def read_tokens(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tokens")


def read_price_improvements(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "price_improvements")
