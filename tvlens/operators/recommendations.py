"""Titles that a user may like next, from what other users watched around the same titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tvlens.operators.numbering import number_rows
from tvlens.session import cut_lineage

#: How many of the user's next titles count as watched nearby, and how many nearby titles are kept for each title.
NEARBY, KEPT = 5, 100
#: Watched titles for each part of the users. A part is one task, which gets the nearby titles of all that its users watched.
PER_PART = 40_000


def nearby_titles(watched: DataFrame) -> DataFrame:
    """Per ``title`` those watched ``NEARBY`` it by the same users, with a ``weight``: ``near`` holds the best ``KEPT``.

    ``watched`` has one row per ``user_id`` and ``title`` with the time ``at`` of the first play. Weights are whole numbers,
    so that their sums don't depend on the order of rows. Pairs grow with the rows, not with their square.
    """
    order = Window.partitionBy("user_id").orderBy("at", "title")
    after = F.array_compact(F.array(*[F.lead("title", i).over(order) for i in range(1, NEARBY + 1)]))
    pairs = watched.select("title", after.alias("after")).select("title", F.explode("after").alias("other"))
    both = pairs.unionByName(pairs.select(F.col("other").alias("title"), F.col("title").alias("other")))
    counts = both.groupBy("title", "other").agg(F.count("*").alias("n"))
    viewers = watched.groupBy("title").agg(F.count("*").alias("viewers"))
    # A title that everybody watches says less about its viewers.
    weighted = counts.join(viewers, "title").select("title", "other", F.round(1e6 * F.col("n") / F.sqrt("viewers")).cast("bigint").alias("weight"))
    rank = F.row_number().over(Window.partitionBy("title").orderBy(F.desc("weight"), "other"))
    return (weighted.withColumn("rank", rank).where(F.col("rank") <= KEPT)
            .groupBy("title").agg(F.collect_list(F.struct("other", "weight")).alias("near")))


def popular_titles(watched: DataFrame, n: int = 10) -> DataFrame:
    """For each user the ``n`` titles with most viewers that the user hasn't watched: ``user_id``, ``rank`` and ``title``.

    Somebody with m titles finds them among the first m + ``n``, so only that many are looked at.
    """
    ranked = number_rows(watched.groupBy("title").agg(F.count("*").alias("viewers")), [F.desc("viewers"), F.col("title")], "position")
    looked_at = watched.groupBy("user_id").agg(F.count("*").alias("m")).select("user_id", F.explode(F.sequence(F.lit(1), F.col("m") + n)).alias("position"))
    new = looked_at.join(ranked, "position").join(watched, ["user_id", "title"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy("position"))
    return new.select("user_id", "title", rank.alias("rank")).where(F.col("rank") <= n)


def likely_titles(watched: DataFrame, n: int = 10) -> DataFrame:
    """For each user up to ``n`` titles not watched yet, by the weights with which they are near the user's own: ``user_id``, ``title`` and ``weight``.

    Weights are summed where all titles of a user lie together, so that what is near each of them isn't shuffled:
    a part of the users gets the nearby titles of a title once, however many of its users watched it.
    """
    names = cut_lineage(number_rows(watched.select("title").distinct(), [F.col("title")], "number").select("title", F.col("number").cast("int").alias("number")))
    other = names.select(F.col("title").alias("other"), F.col("number").alias("other_number"))
    near = (nearby_titles(watched).select("title", F.inline("near")).join(other, "other").join(names, "title")
            .groupBy("number").agg(F.collect_list(F.struct("other_number", "weight")).alias("near")))
    near = cut_lineage(near.select("number", F.col("near.other_number").alias("others"), F.col("near.weight").alias("weights")))
    parts = watched.count() // PER_PART + 1
    part = F.pmod(F.xxhash64("user_id"), F.lit(parts)).cast("int").alias("part")
    mine = cut_lineage(watched.join(names, "title").select(part, "user_id", "number"))
    needed = mine.select("part", "number").distinct().join(near, "number").repartitionById(parts, F.col("part"))
    # A merge join keeps the parts as they are, so that neither the sums nor the ranks need a shuffle.
    found = mine.repartitionById(parts, F.col("part")).join(needed.hint("merge"), ["part", "number"])
    # A title of the user's own has no weight, which leaves it out.
    own = F.array(F.struct(F.col("number").alias("other"), F.lit(None).cast("bigint").alias("weight")))
    nearby = F.transform(F.arrays_zip("others", "weights"), lambda x: F.struct(x["others"].alias("other"), x["weights"].alias("weight")))
    summed = (found.select("part", "user_id", F.inline(F.concat(nearby, own))).groupBy("part", "user_id", "other")
              .agg(F.sum("weight").alias("weight"), F.count_if(F.col("weight").isNull()).alias("watched")).where("watched = 0"))
    # Numbers are in the order of titles.
    rank = F.row_number().over(Window.partitionBy("part", "user_id").orderBy(F.desc("weight"), "other"))
    best = summed.withColumn("rank", rank).where(F.col("rank") <= n)
    return best.join(names.withColumnRenamed("number", "other"), "other").select("user_id", "title", "weight")


def recommend(watched: DataFrame, popular: DataFrame, n: int = 10) -> DataFrame:
    """For each user ``n`` titles not watched yet: ``user_id``, ``rank`` and ``title``.

    Titles come by the weights with which they are near the user's own; ``popular`` (see ``popular_titles``) fills what is left.
    """
    filling = popular.select("user_id", "title", (-F.col("rank")).cast("bigint").alias("weight"))
    best = likely_titles(watched, n).unionByName(filling).groupBy("user_id", "title").agg(F.max("weight").alias("weight"))
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("weight"), "title"))
    return best.select("user_id", rank.alias("rank"), "title").where(F.col("rank") <= n)


def with_hits(recommended: DataFrame, later: DataFrame) -> DataFrame:
    """Add whether the user watched the title ``later`` (distinct ``user_id`` and ``title``)."""
    seen = later.select("user_id", "title", F.lit(True).alias("seen"))
    return recommended.join(seen, ["user_id", "title"], "left").select("user_id", "rank", "title", F.coalesce("seen", F.lit(False)).alias("hit"))


def recommend_and_compare(plays: DataFrame, until) -> tuple[DataFrame, dict[str, float | None]]:
    """Recommendations from the plays before ``until``, and their share of hits after it next to that of popular titles.

    ``plays`` has ``user_id``, ``started_at`` and ``title``.
    """
    past = F.col("started_at") < F.lit(until)
    watched = cut_lineage(plays.where(past).groupBy("user_id", "title").agg(F.min("started_at").alias("at")))
    later = cut_lineage(plays.where(~past).select("user_id", "title").distinct())
    popular = cut_lineage(popular_titles(watched))
    found = cut_lineage(with_hits(recommend(watched, popular), later))
    share = lambda rows: rows.agg(F.avg(F.col("hit").cast("int"))).first()[0]
    return found, {"hits": share(found), "popular": share(with_hits(popular, later))}
