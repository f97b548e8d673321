"""Streaming readers of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fillmark import schemas


def read_table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` under ``root`` (a ``<name>.parquet`` file or folder)."""
    r = spark.readStream.schema(schemas.TABLE_SCHEMAS[name]).option("basePath", root.rstrip("/"))
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    # a one-character class makes the path a glob, which also matches a single file
    return r.parquet(f"{root.rstrip('/')}/{name}.parq[u]et")


def run_to_end(writer, checkpoint: str) -> None:
    """Start a streaming write that processes everything available, then wait for it."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
