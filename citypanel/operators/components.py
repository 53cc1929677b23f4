"""Connected components of an edge list, by alternating large-star and small-star rounds.

Each round is a pair of grouped aggregations and joins over the edge list; it
never gathers a component in one task. The method (Kiveris et al., 2014,
"Connected Components in MapReduce and Beyond") converges in a logarithmic
number of rounds even on long chains, where plain label propagation needs as
many rounds as the chain is long. Every round's edges are checkpointed to the
session's checkpoint directory, which cuts the lineage and makes a lost
executor cost at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypanel.session import checkpoint_dir


def _both_ways(edges: DataFrame) -> DataFrame:
    e = edges.select("src", "dst").filter(F.col("src") != F.col("dst"))
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour (or itself)."""
    low = edges.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("m"))
    return (edges.join(low, "src").filter(F.col("dst") > F.col("src"))
            .select(F.col("dst").alias("src"), F.col("m").alias("dst")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smaller = edges.filter(F.col("dst") < F.col("src"))
    low = smaller.groupBy("src").agg(F.min("dst").alias("m"))
    to_min = smaller.join(low, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    self_link = low.select(F.col("src"), F.col("m").alias("dst"))
    return to_min.unionByName(self_link)


def _differ(a: DataFrame, b: DataFrame) -> bool:
    """Whether two distinct edge lists differ, in one job (an edge missing from either side)."""
    left = a.select("src", "dst", F.lit(True).alias("_in_a"))
    right = b.select("src", "dst", F.lit(True).alias("_in_b"))
    diff = left.join(right, ["src", "dst"], "full").filter(F.col("_in_a").isNull() | F.col("_in_b").isNull())
    return not diff.isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame, node_col: str = "id") -> DataFrame:
    """Component label (smallest node id of the component) of every node.

    ``nodes`` has the node ids in ``node_col``; ``edges`` has ``src`` and ``dst``
    (undirected). Nodes without edges are their own component.
    """
    spark = nodes.sparkSession
    checkpoint_dir(spark)
    current = _both_ways(edges).checkpoint()
    changed = True
    while changed:
        nxt = _both_ways(_small_star(_both_ways(_large_star(current)))).checkpoint()
        changed = _differ(nxt, current)
        current = nxt
    labels = current.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("component"))
    return (nodes.select(F.col(node_col).alias("_node")).distinct()
            .join(labels, F.col("_node") == F.col("src"), "left")
            .select(F.col("_node").alias(node_col), F.coalesce(F.col("component"), F.col("_node")).alias("component")))
