"""Following linked lists stored as rows (node, next) with pointer jumping.

Walking a chain one hop per Spark job costs as many jobs as the chain is long.
Pointer jumping doubles the hop length each round: after round i every node
knows its 2^i-th successor, and the set of nodes reached from the heads grows
by the same factor. Each round is one join; lineage is cut with a reliable
checkpoint so that long chains do not build deep plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillmark.session import shared_dir


def walk_chains(links: DataFrame, heads: DataFrame, node: str = "node", nxt: str = "next",
                max_rounds: int = 64) -> DataFrame:
    """Nodes reachable from each head with their distance ``step`` (head = 0).

    ``links`` has one row per node with its successor (null at a chain end);
    chains must be acyclic. Returns (node, step).
    """
    shared_dir(links.sparkSession)  # sets a checkpoint folder where the session has none
    jump = links.select(F.col(node).alias("_n"), F.col(nxt).alias("_j"))
    reached = heads.select(F.col(node).alias("_n"), F.lit(0).cast("bigint").alias("step"))
    frontier = reached
    hop = 1
    for _ in range(max_rounds):
        # every reached node at step s reaches its hop-th successor at step s + hop
        nxt_nodes = (
            frontier.join(jump, on="_n", how="inner")
            .where(F.col("_j").isNotNull())
            .select(F.col("_j").alias("_n"), (F.col("step") + hop).alias("step"))
        )
        nxt_nodes = nxt_nodes.checkpoint()
        if nxt_nodes.isEmpty():
            break
        reached = reached.unionByName(nxt_nodes).checkpoint()
        frontier = reached
        jump = (
            jump.alias("a").join(jump.alias("b"), F.col("a._j") == F.col("b._n"), "left")
            .select(F.col("a._n").alias("_n"), F.col("b._j").alias("_j"))
            .checkpoint()
        )
        hop *= 2
    else:
        raise ValueError(f"a chain does not end within 2**{max_rounds} steps; the links hold a cycle")
    return reached.select(F.col("_n").alias(node), "step")
