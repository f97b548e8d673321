"""Streaming jobs equal their batch counterparts, across several micro-batches and a restart."""

from __future__ import annotations

import os
import re

from pyspark.sql import Window
from pyspark.sql import functions as F

from fillmark.plans import fills as fill_plans
from fillmark.plans import nearest
from fillmark.plans.tape import tape_vwap_ticks, tick_validity_intervals
from fillmark.sinks.tables import PartitionedTable
from fillmark.sources import tables as T
from fillmark.streaming import jobs
from fillmark.streaming.sources import read_table_stream


def _split(df, folder, name, parts, order):
    """Write ``df`` as ``parts`` files of table ``name`` under ``folder``, in ``order``."""
    path = os.path.join(folder, f"{name}.parquet")
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(path)
    return path


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_streaming_ticks_equal_batch_with_restart(spark, data_dir, scratch_dir):
    tape = T.read_tape(spark, os.path.join(data_dir, "sf0.001"))
    first = os.path.join(scratch_dir, "in")
    _split(tape.union(tape.limit(50)), first, "tape", 3, ["time", "id"])
    table = jobs.ticks_table(spark, os.path.join(scratch_dir, "ticks"))
    ckpt = os.path.join(scratch_dir, "ckpt")
    jobs.stream_tape_ticks(spark, read_table_stream(spark, first, "tape", 1), table, ckpt)
    # a restart with the same checkpoint and one more (repeated) file changes nothing
    tape.limit(30).coalesce(1).write.mode("append").parquet(os.path.join(first, "tape.parquet"))
    jobs.stream_tape_ticks(spark, read_table_stream(spark, first, "tape", 1), table, ckpt)
    got = table.read().select("symbol", "time", "vwap", "qty", "trades")
    want = tape_vwap_ticks(tape).select("symbol", "time", "vwap", "qty", "trades")
    assert _sorted(got) == _sorted(want)


def test_streaming_late_alerts_equal_batch(spark, data_dir, scratch_dir):
    fills = T.read_fills(spark, os.path.join(data_dir, "sf0.001"))
    folder = os.path.join(scratch_dir, "in")
    _split(fills, folder, "fills", 3, ["fetched_at"])
    base = os.path.join(scratch_dir, "out")
    arrivals = PartitionedTable(spark, f"{base}/arrivals", jobs.ARRIVALS, ["day"])
    alerts = PartitionedTable(spark, f"{base}/alerts", jobs.ALERTS, ["batch"])
    jobs.stream_late_fill_alerts(spark, read_table_stream(spark, folder, "fills", 1), arrivals, alerts, f"{base}/ckpt")
    assert _sorted(alerts.read().drop("batch")) == _sorted(fill_plans.late_fills(fills))


def test_streaming_nearest_equals_batch(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "sf0.001")
    fills, tape = T.read_fills(spark, root), T.read_tape(spark, root)
    folder = os.path.join(scratch_dir, "in")
    _split(fills, folder, "fills", 2, ["fetched_at"])
    _split(tape, folder, "tape", 3, ["time", "id"])
    tables = jobs.NearestMatchTables(spark, os.path.join(scratch_dir, "out"))
    jobs.stream_nearest_match(spark, read_table_stream(spark, folder, "fills", 1), read_table_stream(spark, folder, "tape", 1),
                              tables, os.path.join(scratch_dir, "ckpt"))
    assert _sorted(jobs.nearest_output(tables)) == _sorted(nearest.price_improvements_nearest(fills, tape))
    assert _sorted(tables.daily.read().select("day", "fills", "matched")) == _sorted(
        nearest.daily_improvement(fills, tape).select("day", "fills", "matched"))


def test_tick_intervals_in_any_order(spark, data_dir, scratch_dir):
    tape = T.read_tape(spark, os.path.join(data_dir, "sf0.001"))
    tables, want = jobs.IntervalTables(spark, f"{scratch_dir}/tables"), tick_validity_intervals(tape)
    # Three files in an order that has nothing to do with time, the second delivered twice; the stream stops after each.
    parts = tape.withColumn("part", F.pmod(F.xxhash64("symbol", "id"), F.lit(3))).persist()
    for run, part in enumerate([0, 1, 1, 2]):
        parts.where(F.col("part") == part).drop("part").write.mode("append").parquet(f"{scratch_dir}/tape")
        stream = spark.readStream.schema(tape.schema).parquet(f"{scratch_dir}/tape")
        jobs.stream_tick_intervals(stream, tables, f"{scratch_dir}/checkpoint")
        if run == 1:
            so_far = tick_validity_intervals(parts.where("part < 2").drop("part"))
            assert _rows(tables.intervals.read().select(*want.columns)) == _rows(so_far)
    assert _rows(tables.intervals.read().select(*want.columns)) == _rows(want)


def _rows(df):
    return sorted((r.symbol, r.time, r.day, r.next_time, None if r.vwap is None else round(r.vwap, 9)) for r in df.collect())
