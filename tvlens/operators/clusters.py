"""Groups found as connected components: contracts sharing set-top boxes, and keyword spellings.

Links are never materialised as all pairs of a group. Contracts link through box nodes (a
bipartite graph), and spellings through key nodes: the spacing-free form, and for each
position the form with that position's code point deleted. Two folded keywords of equal length
share a deletion key at position i exactly when they differ only at i (one substitution); a
keyword whose deletion equals another keyword is one insertion away from it. Both are exact
for edit distance 1, and every group is a star around its key, not a clique.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tvlens.operators.graph import connected_components
from tvlens.session import cut_lineage

MIN_TYPO_LENGTH = 5


def shared_device_groups(records: DataFrame) -> DataFrame:
    """Contracts linked through a common box (case-insensitive Mac), transitively.

    ``records`` has ``Contract`` and ``Mac``. Returns Contract, group_id (smallest contract of
    the group), group_size (contracts), boxes (distinct boxes of the group).
    """
    pairs = cut_lineage(records.where(F.col("Contract").isNotNull() & F.col("Mac").isNotNull())
                        .select("Contract", F.lower("Mac").alias("box")).distinct())
    # Only boxes seen with two or more contracts link anything.
    shared = pairs.groupBy("box").agg(F.count("*").alias("n")).where(F.col("n") >= 2).select("box")
    edges = pairs.join(shared, "box").select(F.concat(F.lit("c:"), "Contract").alias("u"),
                                             F.concat(F.lit("m:"), "box").alias("v"))
    nodes = pairs.select(F.concat(F.lit("c:"), "Contract").alias("node")).distinct()
    comp = connected_components(edges, nodes)
    contracts = (comp.where(F.col("node").startswith("c:"))
                 .select(F.expr("substring(node, 3)").alias("Contract"), "component"))
    per_group = contracts.groupBy("component").agg(
        F.min("Contract").alias("group_id"), F.count("*").alias("group_size"))
    box_counts = (pairs.join(contracts, "Contract").groupBy("component")
                  .agg(F.count_distinct("box").alias("boxes")))
    return (contracts.join(per_group, "component").join(box_counts, "component", "left")
            .select("Contract", "group_id", "group_size",
                    F.coalesce("boxes", F.lit(0)).cast("bigint").alias("boxes")))


def deletions(norms: DataFrame, min_length: int, keep: Sequence[str] = ("keyword_norm",)) -> DataFrame:
    """(keyword_norm, pos, deleted), the last as an MD5 digest, for every code point position of the norms that can have a
    partner one edit away: another norm of the same length (a substitution) or a norm one code
    point shorter (an insertion). Other norms, such as most very long pasted texts, have a
    length of their own and need no keys; skipping them keeps the work linear for them.

    ``keep`` names the columns that stand for a norm in the result, such as a short id for long norms.
    """
    with_len = norms.where(F.length("keyword_norm") >= min_length).withColumn("L", F.length("keyword_norm"))
    # one row per distinct length: bounded by the longest norm, broadcast
    lengths = with_len.groupBy("L").agg(F.count("*").alias("n"))
    same = lengths.where(F.col("n") >= 2).select("L")
    shorter = lengths.select((F.col("L") + 1).alias("L"))
    useful = same.unionByName(shorter).distinct()
    long_enough = with_len.join(F.broadcast(useful), "L", "left_semi")
    exploded = long_enough.withColumn("pos", F.explode(F.sequence(F.lit(1), F.length("keyword_norm"))))
    return exploded.select(*keep, "pos", F.expr(
        "md5(concat(substring(keyword_norm, 1, pos - 1), substring(keyword_norm, pos + 1)))").alias("deleted"))


def spelling_clusters(norms: DataFrame, min_length: int = MIN_TYPO_LENGTH) -> DataFrame:
    """Clusters of folded keywords equal without spaces or one edit apart (both >= min_length).

    ``norms`` has distinct non-empty ``keyword_norm``. Returns keyword_norm, cluster_id (the
    smallest norm of its cluster), cluster_size.
    """
    node = F.concat(F.lit("n:"), F.col("keyword_norm"))
    spacing = norms.select(node.alias("u"),
                           F.concat(F.lit("w:"), F.regexp_replace("keyword_norm", " ", "")).alias("v"))
    dels = deletions(norms, min_length)
    substitution = dels.select(node.alias("u"), F.concat(
        F.lit("d:"), F.col("pos").cast("string"), F.lit(":"), F.col("deleted")).alias("v"))
    shorter = norms.where(F.length("keyword_norm") >= min_length).select(
        F.md5("keyword_norm").alias("deleted"), F.col("keyword_norm").alias("shorter"))
    insertion = (dels.where(F.length("keyword_norm") > min_length).join(shorter, "deleted")
                 .select(node.alias("u"), F.concat(F.lit("n:"), F.col("shorter")).alias("v")))
    keyed = spacing.unionByName(substitution)
    # A key node held by a single norm links nothing.
    shared_keys = keyed.groupBy("v").agg(F.count("*").alias("n")).where(F.col("n") >= 2).select("v")
    edges = keyed.join(shared_keys, "v").select("u", "v").unionByName(insertion)
    comp = connected_components(edges, norms.select(node.alias("node")))
    members = (comp.where(F.col("node").startswith("n:"))
               .select(F.expr("substring(node, 3)").alias("keyword_norm"), "component"))
    per = members.groupBy("component").agg(F.min("keyword_norm").alias("cluster_id"),
                                            F.count("*").alias("cluster_size"))
    return members.join(per, "component").select("keyword_norm", "cluster_id", "cluster_size")
