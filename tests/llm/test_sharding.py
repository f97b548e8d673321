"""Shards: every row once, equal counts, gapless slots, an order that depends on content and seed alone."""

from __future__ import annotations

from collections import Counter

import pytest

from fillmark.llm import sharding

SCHEMA = "doc_id long, text string, shard string, slot string"


def shards(docs, folder, count=7, **options):
    """(shard, slot, row) of every row, in order."""
    return sorted((r.shard, r.slot, tuple(r.row)) for r in sharding.write_shards(docs, folder, count, **options).collect())


@pytest.fixture(scope="module")
def rows():
    odd = [(None, None, None, None)] * 30 + [(1, "", "a", None)] * 2 + [(2, "long " * 300_000, None, "b")]
    return [(i, f"text {i % 50}", "s", None) for i in range(3000)] + odd


@pytest.mark.parametrize("bucket_bytes", [1000, 1 << 30])
def test_every_row_once_in_equal_shards(spark, rows, scratch_dir, bucket_bytes):
    got = shards(spark.createDataFrame(rows, SCHEMA), f"{scratch_dir}/a", bucket_bytes=bucket_bytes)
    assert Counter(r for _, _, r in got) == Counter(rows)
    sizes = Counter(s for s, _, _ in got)
    assert len(sizes) == 7 and max(sizes.values()) - min(sizes.values()) <= 1
    assert [x[:2] for x in got] == [(s, k) for s in range(7) for k in range(sizes[s])]


def test_order_follows_content_and_seed(spark, rows, scratch_dir):
    docs = spark.createDataFrame(rows, SCHEMA)
    first = shards(docs, f"{scratch_dir}/a", bucket_bytes=20_000)
    assert shards(docs.repartition(3, "text"), f"{scratch_dir}/b", bucket_bytes=20_000) == first
    other = shards(docs, f"{scratch_dir}/c", bucket_bytes=20_000, seed=2)
    same_shard = sum(a[0] == b[0] for a, b in zip(sorted(first, key=lambda x: str(x[2])), sorted(other, key=lambda x: str(x[2]))))
    assert same_shard < len(rows) / 4
    # Neighbours in the input are as far apart as any two rows: a third of all shards on average.
    at = {r[0]: s for s, _, r in first}
    assert 1.8 < sum(abs(at[i] - at[i + 1]) for i in range(10, 2999)) / 2989 < 2.8


def test_fewer_rows_than_shards(spark, scratch_dir):
    docs = spark.createDataFrame([(1, "a", None, None), (2, None, None, None)], SCHEMA)
    assert [x[1] for x in shards(docs, f"{scratch_dir}/a")] == [0, 0]
    assert shards(docs.limit(0), f"{scratch_dir}/b") == []
