"""Merkle manifests against trees built plainly in memory, and proofs of changed rows."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from fillmark.llm import merkle

SCHEMA = "id long, origin string, text string, root string, tree string"


def hashed(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def written(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def proofs(nodes):
    """Root of a list of digests, and the siblings of each on its way up."""
    paths, spans, level = [[] for _ in nodes], [[i] for i in range(len(nodes))], nodes
    while len(level) > 1:
        above, above_spans = [], []
        for first in range(0, len(level), 16):
            run = level[first : first + 16]
            for k, below in enumerate(spans[first : first + 16]):
                for i in below:
                    paths[i] += run[:k] + run[k + 1 :]
            above.append(hashed(*run))
            above_spans.append(sum(spans[first : first + 16], []))
        level, spans = above, above_spans
    return level[0], paths


def plain_manifest(rows):
    """(row, subroot, root, all siblings) of every row."""
    groups = sorted({r[1] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    trees = []
    for g in groups:
        leaves = sorted(((r[0] is not None, r[0] or 0, hashed(*map(written, r[:3]))), r) for r in rows if r[1] == g)
        trees.append(([r for _, r in leaves], *proofs([key[2] for key, _ in leaves])))
    root, above = proofs([subroot for _, subroot, _ in trees])
    return [(r, subroot, root, hashed(*path, *up)) for (members, subroot, paths), up in zip(trees, above) for r, path in zip(members, paths)]


def prove(spark, rows, folder):
    docs = spark.createDataFrame(rows, SCHEMA)
    docs = docs.withColumn("digest", merkle.digest_of(F.col("id"), F.col("origin"), F.col("text")))
    return merkle.prove_rows(docs, "origin", "id", "digest", folder)


# Sizes around the widths of runs and blocks; one group needs three blocks of blocks.
@pytest.mark.parametrize("sizes", [[1], [2], [16, 1], [17, 256, 257], [1] * 40 + [4500, 300]])
def test_equals_a_plain_tree(spark, scratch_dir, sizes):
    rng, rows = random.Random(3), []
    for g, size in enumerate(sizes):
        name = None if g == 1 else ["Zoë", "a", "", "É", "b b"][g] if g < 5 else f"s{g}"
        rows += [(rng.randrange(10**9), name, rng.choice([None, "", "x", "é" * 9]), "r", "t") for _ in range(size)]
    got = prove(spark, rows, scratch_dir).select("row", "subroot", "root", merkle.proof_digest(F.col("siblings")))
    assert sorted(map(str, ((tuple(r[0])[:5], *r[1:]) for r in got.collect()))) == sorted(map(str, plain_manifest(rows)))


def test_repeated_and_missing_keys(spark, scratch_dir):
    rows = [(None, None, None, None, None)] * 20 + [(5, "a", "x", None, None)] * 20 + [(5, "a", "y", None, None), (None, "a", "z", None, None)]
    got = prove(spark, rows, scratch_dir).select("row", "subroot", "root", merkle.proof_digest(F.col("siblings")))
    assert sorted(map(str, ((tuple(r[0])[:5], *r[1:]) for r in got.collect()))) == sorted(map(str, plain_manifest(rows)))


def test_changed_rows_fail(spark, scratch_dir):
    rows = [(i, f"s{i % 3}", "Text " * (i % 5), None, None) for i in range(700)] + [(700, "s0", "A very long text. " * 100_000, None, None)]
    changed = merkle.digest_of(F.col("row.id"), F.col("row.origin"), F.lower("row.text"))
    got = prove(spark, rows, scratch_dir).select(
        "row.text", "root", merkle.folded_root(F.col("row.digest"), F.col("siblings")).alias("own"),
        merkle.folded_root(changed, F.col("siblings")).alias("changed")).collect()
    assert len({r.root for r in got}) == 1
    assert all(r.own == r.root and (r.changed == r.root) == (r.text == r.text.lower()) for r in got)


def test_no_rows(spark, scratch_dir):
    assert prove(spark, [], scratch_dir).count() == 0
