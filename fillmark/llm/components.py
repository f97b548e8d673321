"""Connected components of a graph given as an edge table, without collecting any part of it.

Alternates two star operations (large-star and small-star, Kiveris et al.,
2014): each hangs a node's neighbours on the smallest node in reach, so
long chains shrink quickly, and a node with many neighbours costs one row per
neighbour, never a list. Every round ends in a checkpoint in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillmark.session import shared_dir


def _hang(edges: DataFrame, hung: DataFrame) -> DataFrame:
    """Hang the far ends of ``hung`` (a, b) on the smallest node among ``a`` and its neighbours in ``edges``."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return hung.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Every node of ``edges`` (columns ``a`` and ``b``, in any direction) with the smallest node it reaches.

    Returns ``node`` and ``root``. Repeated edges and loops change nothing; an
    empty table gives an empty result. Null ends are ignored.
    """
    shared_dir(edges.sparkSession)  # sets a checkpoint folder where the session has none
    # Each edge is stored once, from its larger to its smaller end.
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = edges.distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = state
        # Large-star: neighbours above a node go to the smallest node around it.
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _hang(both, both.where("b > a")).distinct()
        # Small-star: a node and its neighbours below it go to the smallest of them.
        own = edges.select("a", F.col("a").alias("b")).distinct()
        edges = _hang(edges, edges.unionByName(own)).distinct().checkpoint()
