"""Connected components of an undirected graph given as an edge DataFrame.

The alternating large-star / small-star algorithm (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) converges in O(log^2 n) rounds of
joins and aggregations and copes with high-degree nodes, because every node only ever
links to the smallest node it knows.  Each round's edges are checkpointed to the
shared folder, which cuts the lineage and lets a lost executor recompute one round
instead of all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.session import work_dir


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"),
                                                           F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of u to the smallest node of u's neighbourhood."""
    nbr = _both_ways(edges)
    m = nbr.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return (nbr.join(m, "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .where(F.col("u") != F.col("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node of u's smaller neighbourhood (and u) to its smallest node."""
    oriented = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    m = oriented.groupBy("u").agg(F.min("v").alias("m"))
    linked = oriented.join(m, "u").select(F.col("v").alias("u"), "m")
    selves = m.select("u", "m")
    return (linked.unionByName(selves).where(F.col("u") != F.col("m"))
            .select("u", F.col("m").alias("v")).distinct())


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` where component is the smallest node of the node's
    component (nodes compare as their type orders, strings by code point)."""
    work_dir(edges.sparkSession)
    e = (edges.select(F.col(src).alias("u"), F.col(dst).alias("v"))
         .where(F.col("u").isNotNull() & F.col("v").isNotNull() & (F.col("u") != F.col("v")))
         .distinct().checkpoint(eager=True))
    nodes = (edges.select(F.col(src).alias("node")).unionByName(
        edges.select(F.col(dst).alias("node"))).where(F.col("node").isNotNull()).distinct())
    while True:
        nxt = _small_star(_large_star(e)).checkpoint(eager=True)
        # One job: an edge found on one side only means the round changed something.
        diff = (nxt.withColumn("__new", F.lit(True))
                .join(e.withColumn("__old", F.lit(True)), ["u", "v"], "full_outer")
                .where(F.col("__new").isNull() | F.col("__old").isNull()))
        changed = diff.limit(1).count() > 0
        e = nxt
        if not changed:
            break
    # At convergence every non-root node has exactly one edge, to its root.
    roots = e.groupBy("u").agg(F.min("v").alias("component"))
    return (nodes.join(roots, nodes["node"] == roots["u"], "left")
            .select("node", F.coalesce("component", "node").alias("component")))
