"""What users search next, as suggestions for the search box."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def search_steps(events: DataFrame, minutes: int = 30) -> DataFrame:
    """Each user's moves from one keyword to another within ``minutes``, at most 60.

    ``events`` has ``user_id``, ``searched_at``, ``search_id`` and ``keyword_norm``. A user's searches are
    put in order hour by hour, so that no task holds all searches of a busy user; the last search of an
    hour is also sent to the next one, where it comes first. Returns ``user_id``, ``keyword_norm``, ``next_norm``.
    """
    hour = F.unix_date(F.to_date("searched_at")) * 24 + F.hour("searched_at")
    search = F.struct("searched_at", "search_id", "keyword_norm")
    hourly = events.select("user_id", hour.alias("hour"), search.alias("search"), F.lit(False).alias("guest"))
    guests = (hourly.groupBy("user_id", "hour").agg(F.max("search").alias("search"))
              .select("user_id", (F.col("hour") + 1).alias("hour"), "search", F.lit(True).alias("guest")))
    before = F.lag("search").over(Window.partitionBy("user_id", "hour").orderBy("search"))
    steps = hourly.unionByName(guests).withColumn("before", before).where(~F.col("guest"))
    soon = F.col("search.searched_at") <= F.col("before.searched_at") + F.make_dt_interval(mins=F.lit(minutes))
    return (steps.where(soon & (F.col("before.keyword_norm") != F.col("search.keyword_norm")))
            .select("user_id", F.col("before.keyword_norm").alias("keyword_norm"), F.col("search.keyword_norm").alias("next_norm")))


def suggestions(steps: DataFrame, n: int = 10) -> DataFrame:
    """For each keyword the ``n`` that most often follow it; ties go to the smaller keyword."""
    pairs = (steps.groupBy("keyword_norm", "next_norm", "user_id").agg(F.count("*").alias("steps"))
             .groupBy("keyword_norm", "next_norm").agg(F.sum("steps").alias("steps"), F.count("*").alias("users")))
    rank = F.row_number().over(Window.partitionBy("keyword_norm").orderBy(F.desc("steps"), "next_norm"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= n).select("keyword_norm", "rank", "next_norm", "steps", "users")
