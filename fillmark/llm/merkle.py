"""Merkle manifest of a dataset: one digest that commits to every row, and a proof for each of them.

Rows are leaves. Those of one group (a source, say) form a tree, in the order of
their keys: as long as more than one node is left, every :data:`FANOUT` consecutive
ones are hashed into their parent. The groups' roots, in the order of the groups'
names, form a last tree in the same way, whose root stands for the dataset. Whoever
holds that root can check one row with its proof alone: the siblings on its way up.

No task ever sees a whole tree. A tree is cut into aligned blocks of :data:`BLOCK`
nodes, each of which keeps a level as one string of digests. Parents are hashes of
its fixed-width substrings, and the siblings of a node are the substrings on either
side of it. The blocks' tops are the nodes of a tree that many times smaller, which
is cut again. A group with most of the rows is thus many blocks like any other.

Rows without a group form one of their own, which comes first; within a group, rows
without a key do. Repeated keys are ordered by their digests, so equal data give
equal roots. An empty table has no root and gives an empty result.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FANOUT = 16
#: Levels that a block climbs, and the nodes it starts with.
HEIGHT = 2
BLOCK = FANOUT**HEIGHT

_DIGEST = 64  # characters
_SIBLINGS = "array<struct<left: binary, right: binary>>"


def digest_of(*columns: Column) -> Column:
    """Digest of some values: each as its length in bytes, a colon and its text, or a dash for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _number(rows: DataFrame, order: list[str], folder: str) -> tuple[DataFrame, int]:
    """Give the rows of each ``tree`` their ``position`` in ``order`` and the tree's ``size``; also the largest size.

    The rows are sorted by range, so a tree may span many tasks, and written down:
    sorting them again could draw other ranges. Then only the runs of a tree within
    the parts need adding up.
    """
    by, path = ["tree", *order], f"{folder}/{uuid.uuid4().hex}"
    # The id holds the number of the part and the place within it.
    sorted_rows = rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("place", F.monotonically_increasing_id())
    sorted_rows.write.parquet(path)
    placed = rows.sparkSession.read.schema(sorted_rows.schema).parquet(path).withColumn("part", F.shiftright("place", 33))
    tree = Window.partitionBy("tree")
    runs = placed.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(tree.orderBy("part")) - F.col("n")
    runs = runs.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    numbered = placed.join(runs, ["tree", "part"]).withColumn("position", F.col("place") + F.col("shift"))
    return numbered.drop("place", "part", "shift"), runs.agg(F.max("size")).first()[0] or 0


def _parents(level: Column) -> Column:
    """The level above one: the hash of each run of siblings."""
    width = FANOUT * _DIGEST
    runs = F.sequence(F.lit(0), ((F.octet_length(level) - 1) / width).cast("int"))
    return F.array_join(F.transform(runs, lambda run: F.sha2(F.substring(level, run * width + 1, F.lit(width)), 256)), "").cast("binary")


def _siblings(level: Column, place: Column) -> Column:
    """What stands before and after one node of a level within its run."""
    within = place % FANOUT
    return F.struct(
        F.substring(level, (place - within) * _DIGEST + 1, within * _DIGEST).alias("left"),
        F.substring(level, (place + 1) * _DIGEST + 1, (FANOUT - 1 - within) * _DIGEST).alias("right"))


def _climb(nodes: DataFrame, largest: int, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add to each node ``up``: the siblings on its way to the top, and what ``finish`` says of its tree's top.

    ``nodes`` have ``tree``, ``position``, ``size`` (of the tree), ``digest`` and any
    columns to carry. ``finish`` gets the only node left of each tree, and returns
    its ``tree``, ``position`` and ``up``.
    """
    carried = [c for c in nodes.columns if c not in ("tree", "size")]
    member = F.struct("position", *[c for c in carried if c != "position"])
    blocks = nodes.groupBy("tree", "size", F.floor(F.col("position") / BLOCK).alias("block")).agg(
        F.array_sort(F.collect_list(member)).alias("members"))
    blocks = blocks.withColumn("level0", F.array_join("members.digest", "").cast("binary"))
    for k in range(HEIGHT):
        level = F.col(f"level{k}")
        blocks = blocks.withColumn(f"level{k + 1}", F.when(F.col("size") > FANOUT**k, _parents(level)).otherwise(level))
    tops = blocks.select("tree", F.col("block").alias("position"), F.ceil(F.col("size") / BLOCK).alias("size"),
                         F.col(f"level{HEIGHT}").cast("string").alias("digest"))
    above = _climb(tops, -(-largest // BLOCK), finish) if largest > BLOCK else finish(tops)

    def complete(node: Column) -> Column:
        place = (node["position"] % BLOCK).cast("int")
        own = [F.when(F.col("size") > FANOUT**k, _siblings(F.col(f"level{k}"), F.floor(place / FANOUT**k).cast("int")))
               for k in range(HEIGHT)]
        siblings = F.concat(F.array_compact(F.array(*own)), F.col("up.siblings"))
        return F.struct(*[node[c].alias(c) for c in carried], F.col("up").withField("siblings", siblings).alias("up"))

    above = above.select("tree", F.col("position").alias("block"), "up")
    return blocks.join(above, ["tree", "block"]).select("tree", F.inline(F.transform("members", complete)))


def prove_rows(rows: DataFrame, group: str, key: str, digest: str, folder: str) -> DataFrame:
    """Every row with its proof: ``row`` (its columns), ``subroot``, ``root`` and ``siblings``.

    ``digest`` names the column with the rows' own digests, from :func:`digest_of`.
    The rows are written to ``folder``, so leave out large columns. ``siblings`` has
    the digests before and after the row's ancestor on each level, from the row up.
    """
    # Named so, a missing group can be joined and comes first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(key).alias("key"), F.col(digest).alias("digest"),
                         F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"))
    leaves, largest = _number(leaves, ["key", "digest"], folder)

    def end(tops: DataFrame) -> DataFrame:
        none = F.array().cast(_SIBLINGS)
        return tops.select("tree", "position", F.struct(
            none.alias("siblings"), F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root")).alias("up"))

    def join_groups(subroots: DataFrame) -> DataFrame:
        groups, count = _number(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"], folder)
        return _climb(groups, count, end).select(
            F.col("name").alias("tree"), F.lit(0).cast("long").alias("position"), F.col("up").withField("subroot", F.col("digest")).alias("up"))

    proved = _climb(leaves.drop("key"), largest, join_groups)
    return proved.select("row", "up.subroot", "up.root", "up.siblings")


def proof_digest(siblings: Column) -> Column:
    """Digest of a whole proof: its siblings level by level, each from left to right."""
    return F.sha2(F.aggregate(siblings, F.lit(b""), lambda all_, s: F.concat(all_, s["left"], s["right"])), 256)


def folded_root(digest: Column, siblings: Column) -> Column:
    """The root that a row's digest leads to with its proof: the manifest's, unless the row has changed."""
    return F.aggregate(siblings, digest.cast("binary"),
                       lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256).cast("binary")).cast("string")
