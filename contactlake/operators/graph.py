"""Connected components of an undirected graph given as an edge list.

The alternating large-star / small-star algorithm (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) converges in O(log n) rounds.
Each round is two grouped minima with a join each; no node's neighbourhood is ever
collected into one row, and a node with millions of neighbours is handled by
partial aggregation. Lineage is cut with a reliable checkpoint every round.

Edges are kept as (a, b) with a < b throughout, so each star reads them once for the
minima and once for the join. Spark's driver plans every round anew, and the memory it
takes for that follows the size of the plan, not of the graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactlake.session import ensure_checkpoint_dir


def _norm(edges: DataFrame) -> DataFrame:
    """Undirected edges as (a, b) with a < b, without loops or repeats."""
    return edges.where(F.col("a") != F.col("b")).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _smallest(edges: DataFrame) -> DataFrame:
    """The smallest neighbour ``m`` of every node that has a smaller one."""
    return edges.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("m"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every strictly larger neighbour b of a to the smallest of a and its neighbours."""
    nearest = edges.join(_smallest(edges), F.col("a") == F.col("node"), "left")
    return nearest.select(F.coalesce("m", "a").alias("a"), "b")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect b and all its smaller neighbours to the smallest of them."""
    nearest = edges.join(_smallest(edges), F.col("b") == F.col("node"))
    return nearest.select(F.col("m").alias("a"), F.explode(F.array("a", "b")).alias("b")).where("a != b").distinct()


def _all_stars(edges: DataFrame) -> bool:
    """Whether each component is a star around its smallest node: all others have that one edge only."""
    ends = edges.select(F.col("a").alias("node"), F.lit(0).alias("smaller")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(1).alias("smaller"))
    )
    nodes = ends.groupBy("node").agg(F.sum("smaller").alias("smaller"), F.count(F.lit(1)).alias("n"))
    return nodes.where("smaller > 0 and n > 1").count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node that has an edge to its component's smallest node: (node, component)."""
    ensure_checkpoint_dir(edges.sparkSession)
    current = _norm(edges.select(F.col("a"), F.col("b"))).checkpoint()
    while not _all_stars(current):
        current = _small_star(_large_star(current)).checkpoint()
    return current.select(F.explode(F.array("a", "b")).alias("node"), F.col("a").alias("component")).distinct()
