"""Connected components of a large undirected graph, as DataFrame jobs.

Alternating Large-Star and Small-Star rounds (Kiveris et al., "Connected Components in
MapReduce and Beyond", SoCC 2014) turn every component into a star around its smallest node in
O(log^2 n) rounds. Each round is two aggregations and two joins over the edge list; the edge
list is checkpointed every round so the plan stays short and a lost executor recomputes one
round, not the whole history. A node of huge degree is handled by partial aggregation (its
minimum is one row per map task) and by the adaptive skew join on the edge side.

The loop stops as soon as the edge list is a star forest: every edge runs from a leaf to a
smaller centre, no leaf has two centres and no node is both a leaf and a centre. Such a list is
a fixed point of both steps, so testing its shape, one aggregation over the new list alone, ends
the loop a round earlier than comparing each round with the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tvlens.session import cut_lineage


def _large_star(edges: DataFrame) -> DataFrame:
    sym = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    mins = sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (sym.where(F.col("v") > F.col("u")).join(mins, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    mins = down.groupBy("u").agg(F.min("v").alias("m"))
    joined = down.join(mins, "u")
    out = (joined.select(F.col("v").alias("u"), F.col("m").alias("v"))
           .unionByName(joined.select("u", F.col("m").alias("v"))))
    return out.where(F.col("u") != F.col("v")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Whether every edge (u, v), u > v, joins a leaf u to its only centre v, no centre a leaf.

    One aggregation per node with map-side combine, so a centre with millions of leaves costs one
    partial row per map task.
    """
    roles = (edges.select(F.col("u").alias("node"), F.lit(1).alias("leaf"), F.lit(0).alias("centre"))
             .unionByName(edges.select(F.col("v").alias("node"), F.lit(0).alias("leaf"),
                                       F.lit(1).alias("centre"))))
    per_node = roles.groupBy("node").agg(F.sum("leaf").alias("leaf"), F.max("centre").alias("centre"))
    bad = per_node.where((F.col("leaf") > 1) | ((F.col("leaf") == 1) & (F.col("centre") == 1)))
    return bad.limit(1).count() == 0


def connected_components(edges: DataFrame, nodes: DataFrame | None = None,
                         max_rounds: int = 100) -> DataFrame:
    """Component of every node: its smallest node (in the column's ordering).

    ``edges`` has columns ``u`` and ``v`` of one orderable type; ``nodes`` (column ``node``)
    adds isolated nodes. Returns ``node``, ``component``.
    """
    # Oriented larger to smaller, the orientation of a star's edges (both steps symmetrise).
    e = cut_lineage(edges.where(F.col("u") != F.col("v"))
                    .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    for _ in range(max_rounds):
        if _is_star_forest(e):
            break
        e = cut_lineage(_small_star(_large_star(e)))
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    # Converged: every edge is (node, centre) with centre < node.
    members = e.select(F.col("u").alias("node"), F.col("v").alias("component"))
    centres = e.select(F.col("v").alias("node"), F.col("v").alias("component"))
    labelled = members.unionByName(centres).distinct()
    if nodes is not None:
        all_nodes = nodes.select("node").distinct()
        labelled = (all_nodes.join(labelled, "node", "left")
                    .select("node", F.coalesce("component", "node").alias("component")))
    return labelled
