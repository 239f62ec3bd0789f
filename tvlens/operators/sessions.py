"""Search sessions: a user's searches split where more than a gap of silence separates them.

Sessions are cut in two levels so that one user with a large share of all searches is never
sorted whole in one task. First, a window per (user, time chunk) numbers local sessions inside
each chunk. Then local sessions (at most span/gap + chunks per user, however many searches
there are) are merged across chunk borders by a second window per user. Distinct keywords are
pre-aggregated per local session and counted per merged session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _local_sessions(events: DataFrame, gap, chunk: str, user_col: str, time_col: str,
                    keyword_col: str) -> DataFrame:
    ev = (events.where(F.col(user_col).isNotNull() & F.col(time_col).isNotNull())
          .select(F.col(user_col).alias("user_id"), F.col(time_col).alias("ts"),
                  F.col(keyword_col).alias("keyword"),
                  F.date_trunc(chunk, F.col(time_col)).alias("chunk")))
    w = Window.partitionBy("user_id", "chunk").orderBy("ts")
    prev = F.lag("ts").over(w)
    starts = F.when(prev.isNull() | ((F.col("ts") - prev) > gap), 1).otherwise(0)
    return ev.withColumn("ls", F.sum(starts).over(w.rowsBetween(Window.unboundedPreceding, 0)))


def _session_map(local: DataFrame, gap) -> DataFrame:
    """(user_id, chunk, ls) of every local session -> session_start of its merged session."""
    local_sessions = local.groupBy("user_id", "chunk", "ls").agg(
        F.min("ts").alias("start"), F.max("ts").alias("end"), F.count("*").alias("n"))
    wu = Window.partitionBy("user_id").orderBy("start", "chunk", "ls")
    prev_end = F.max("end").over(wu.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(prev_end.isNull() | ((F.col("start") - prev_end) > gap), 1).otherwise(0)
    numbered = local_sessions.withColumn("gs", F.sum(opens).over(wu.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.withColumn("session_start", F.min("start").over(Window.partitionBy("user_id", "gs")))


def assign_sessions(events: DataFrame, gap_minutes: int = 30, chunk: str = "hour",
                    user_col: str = "user_id", time_col: str = "searched_at",
                    keyword_col: str = "keyword") -> DataFrame:
    """Every search (with user and time) with its session: user_id, session_start, ts, keyword."""
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    local = _local_sessions(events, gap, chunk, user_col, time_col, keyword_col)
    mapping = _session_map(local, gap).select("user_id", "chunk", "ls", "session_start")
    return local.join(mapping, ["user_id", "chunk", "ls"]).select("user_id", "session_start", "ts", "keyword")


def search_sessions(events: DataFrame, gap_minutes: int = 30, chunk: str = "hour",
                    user_col: str = "user_id", time_col: str = "searched_at",
                    keyword_col: str = "keyword") -> DataFrame:
    """One row per session: user, session_start, session_end, searches, distinct keywords.

    ``events`` holds one row per search (de-duplicated); rows with a null user or time are
    ignored. A gap of exactly ``gap_minutes`` stays in the session.
    """
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    local = _local_sessions(events, gap, chunk, user_col, time_col, keyword_col)
    mapping = _session_map(local, gap)
    sessions = mapping.groupBy("user_id", "session_start").agg(
        F.max("end").alias("session_end"), F.sum("n").alias("searches"))
    kw = (local.where(F.col("keyword").isNotNull())
          .select("user_id", "chunk", "ls", "keyword").distinct()
          .join(mapping.select("user_id", "chunk", "ls", "session_start"), ["user_id", "chunk", "ls"])
          .groupBy("user_id", "session_start").agg(F.count_distinct("keyword").alias("keywords")))
    return (sessions.join(kw, ["user_id", "session_start"], "left")
            .select("user_id", "session_start", "session_end", "searches",
                    F.coalesce("keywords", F.lit(0)).cast("bigint").alias("keywords")))
