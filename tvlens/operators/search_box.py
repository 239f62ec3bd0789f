"""What the search box needs to know: titles that begin as typed, and what people watch after a search."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def completions(searchers: DataFrame, longest: int = 20, n: int = 10) -> DataFrame:
    """For each prefix of up to ``longest`` characters the ``n`` keywords with most users that begin with it.

    ``searchers`` has ``keyword_norm`` and ``user_id``; repeated rows change nothing. Prefixes that end in a space are left
    out, and ties go to the smaller keyword. Each task keeps only its own best ``n`` of a prefix before the shuffle.
    """
    users = searchers.distinct().groupBy("keyword_norm").agg(F.count("user_id").alias("users"))
    lengths = F.sequence(F.lit(1), F.least(F.length("keyword_norm"), F.lit(longest)))
    prefixes = (users.where("keyword_norm != ''").withColumn("size", F.explode(lengths))
                .withColumn("prefix", F.expr("left(keyword_norm, size)")).where(~F.endswith("prefix", F.lit(" "))))
    rank = F.row_number().over(Window.partitionBy("prefix").orderBy(F.desc("users"), "keyword_norm"))
    return prefixes.withColumn("rank", rank).where(F.col("rank") <= n).select("prefix", "rank", "keyword_norm", "users")


def plays_of_searches(searches: DataFrame, plays: DataFrame, minutes: int = 30) -> DataFrame:
    """Each play with the same user's latest search before it, if that is at most ``minutes`` (up to 60) back.

    ``searches`` has ``user_id``, ``searched_at``, ``search_id`` and ``keyword_norm``; ``plays`` has ``user_id``, ``started_at`` and
    ``title_norm``. Of searches at the same time the largest ``search_id`` counts. A user's events are put in order hour
    by hour, so that no task holds all of a busy user's; the last search of an hour is also sent to the next one.
    Returns ``search_id``, ``keyword_norm`` and ``title_norm``.
    """
    hour = lambda at: (F.unix_date(F.to_date(at)) * 24 + F.hour(at)).alias("hour")
    search = F.struct("searched_at", "search_id", "keyword_norm").alias("search")
    asked = searches.select("user_id", hour("searched_at"), F.col("searched_at").alias("at"), search, F.lit(None).cast("string").alias("title_norm"))
    guests = (asked.groupBy("user_id", "hour").agg(F.max("search").alias("search"))
              .select("user_id", (F.col("hour") + 1).alias("hour"), F.col("search.searched_at").alias("at"), "search", F.lit(None).cast("string").alias("title_norm")))
    watched = plays.select("user_id", hour("started_at"), F.col("started_at").alias("at"), F.lit(None).cast(asked.schema["search"].dataType).alias("search"), "title_norm")
    # Searches come before plays of the same moment, in the order of their ids.
    order = Window.partitionBy("user_id", "hour").orderBy("at", F.col("title_norm").isNotNull(), "search.search_id")
    latest = F.last("search", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    joined = asked.unionByName(guests).unionByName(watched).withColumn("latest", latest).where("title_norm is not null")
    return (joined.where(F.col("at") <= F.col("latest.searched_at") + F.make_dt_interval(mins=F.lit(minutes)))
            .select("latest.search_id", "latest.keyword_norm", "title_norm"))


def search_outcomes(searches: DataFrame, followed: DataFrame) -> DataFrame:
    """Per searched keyword: its searches, those with a play, their plays and the title played most (ties: the smallest).

    ``followed`` comes from ``plays_of_searches``. Keywords after which nothing was played stay, with zeros and no title.
    """
    asked = searches.groupBy("keyword_norm").agg(F.count("*").alias("searches"))
    played = (followed.groupBy("keyword_norm", "search_id").agg(F.count("*").alias("plays"))
              .groupBy("keyword_norm").agg(F.count("*").alias("played"), F.sum("plays").alias("plays")))
    titles = (followed.groupBy("keyword_norm", "title_norm").agg(F.count("*").alias("n"))
              .groupBy("keyword_norm").agg(F.min(F.struct((-F.col("n")).alias("less"), "title_norm")).alias("top")))
    count = lambda c, name: F.coalesce(c, F.lit(0)).cast("bigint").alias(name)
    return (asked.join(played, "keyword_norm", "left").join(titles, "keyword_norm", "left").select(
        "keyword_norm", "searches", count(F.col("played"), "played"), count(F.col("plays"), "plays"),
        F.col("top.title_norm").alias("top_title"), count(-F.col("top.less"), "top_plays")))
