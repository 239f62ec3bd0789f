"""Genre label propagation over keywords searched in the same session.

Edge weight of two keywords = number of sessions holding both. The weight is never built as
keyword pairs: the total weight of category c around keyword u equals the sum, over the
sessions holding u, of the number of other keywords of that session labelled c. Each round
counts labelled keywords per (session, category), spreads the counts back to the session's
keywords, and picks per keyword the heaviest category (ties to the smallest name). Work per
round is linear in session memberships times categories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tvlens.session import cut_lineage


def propagate_labels(members: DataFrame, seeds: DataFrame, max_rounds: int = 30,
                     nodes: DataFrame | None = None) -> DataFrame:
    """Synchronous label propagation.

    ``members``: distinct (session, node); ``seeds``: (node, category), fixed. ``nodes``
    adds nodes that no session holds, which can only keep a seed's label. Returns one row per node: node, category (null if never labelled), seed.
    """
    members = cut_lineage(members.select("session", "node").distinct())
    nodes = members.select("node").unionByName((members if nodes is None else nodes).select("node")).distinct()
    seeds = seeds.select("node", "category").join(nodes, "node")
    sessions_per_node = members.groupBy("node").agg(F.count("*").alias("k"))
    state = cut_lineage(nodes.join(seeds.withColumn("seed", F.lit(True)), "node", "left")
                        .select("node", "category", F.coalesce("seed", F.lit(False)).alias("seed")))
    for round_no in range(max_rounds):
        labelled = state.where(F.col("category").isNotNull()).select("node", "category")
        per_session = (members.join(labelled, "node")
                       .groupBy("session", "category").agg(F.count("*").alias("c")))
        around = (members.join(per_session, "session")
                  .groupBy("node", "category").agg(F.sum("c").alias("w")))
        own = state.select("node", F.col("category").alias("own")).join(sessions_per_node, "node")
        scores = (around.join(own, "node")
                  .withColumn("w", F.col("w") - F.when(F.col("own") == F.col("category"), F.col("k"))
                              .otherwise(0))
                  .where(F.col("w") > 0))
        best = scores.groupBy("node").agg(
            F.min(F.struct((-F.col("w")).alias("neg"), F.col("category").alias("category")))
            .alias("b")).select("node", F.col("b.category").alias("new"))
        new_category = F.when(F.col("seed") | F.col("new").isNull(), F.col("category")).otherwise(F.col("new"))
        nxt = cut_lineage(state.join(best, "node", "left").select(
            "node", new_category.alias("category"), "seed",
            (~new_category.eqNullSafe(F.col("category"))).alias("changed")))
        state = nxt.select("node", "category", "seed")
        if nxt.where(F.col("changed")).limit(1).count() == 0:
            break
    return state
