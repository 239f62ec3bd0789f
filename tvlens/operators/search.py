"""Search-log operators: keyword counts, each user's top keyword, the period comparison and the
vocabulary sent for classification.

Top-1 per group is an aggregate, not a window: the minimum of a (-count, keyword-is-null,
keyword) struct is the most searched keyword with ties to the smallest keyword, nulls last.
It aggregates partially before the shuffle, so one user holding a large share of all searches
never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tvlens.functions.text import fold_keyword


def search_frequency(searches: DataFrame, keys: Sequence[str] = ("period", "user_id", "keyword")
                     ) -> DataFrame:
    """Rows per group of raw values; nulls form their own groups."""
    return searches.groupBy(*keys).agg(F.count("*").alias("searches"))


def best_keyword(count: Column, keyword: Column) -> Column:
    """Aggregate: struct(neg, is_null, keyword) whose minimum is the top keyword."""
    return F.min(F.struct((-count).alias("neg"), keyword.isNull().alias("is_null"),
                          keyword.alias("keyword")))


def top_keyword(counts: DataFrame, group: Sequence[str] = ("period", "user_id"),
                keyword_col: str = "keyword", count_col: str = "searches") -> DataFrame:
    """Per group, the keyword with the highest count; ties to the smallest keyword, null last."""
    best = counts.groupBy(*group).agg(best_keyword(F.col(count_col), F.col(keyword_col)).alias("b"))
    return best.select(*group, F.col("b.keyword").alias(keyword_col),
                       (-F.col("b.neg")).alias(count_col))


def compare_periods(searches: DataFrame, periods: Sequence[str] = ("June", "July"),
                    suffix: str = "_Most_Search") -> DataFrame:
    """Each user's top raw keyword per period, side by side.

    One row per non-null user; rows of a null user id are one group per period and so give one
    row per period, with the other period null. Two aggregations in all: keyword counts, then
    the per-user top keyword of every period as conditional minima.
    """
    counts = search_frequency(searches)
    null_period = F.when(F.col("user_id").isNull(), F.col("period"))
    # Only rows of period p take part in p's minimum.
    aggs = [F.min(F.when(F.col("period") == p, F.struct(
        (-F.col("searches")).alias("neg"), F.col("keyword").isNull().alias("is_null"),
        F.col("keyword").alias("keyword")))).alias(p) for p in periods]
    best = counts.groupBy("user_id", null_period.alias("null_period")).agg(*aggs)
    return best.select("user_id", *[F.col(f"{p}.keyword").alias(p + suffix) for p in periods])


def vocabulary(comparison: DataFrame, columns: Sequence[str] = ("June_Most_Search", "July_Most_Search")
               ) -> DataFrame:
    """Distinct values of the top-keyword columns (null once if present anywhere)."""
    return (comparison.select(F.explode(F.array(*[F.col(c) for c in columns])).alias("keyword"))
            .distinct())


def with_norm(df: DataFrame, keyword_col: str = "keyword", out: str = "keyword_norm") -> DataFrame:
    """Add the folded keyword."""
    return df.withColumn(out, fold_keyword(F.col(keyword_col)))


def keyword_norms(searches: DataFrame, keyword_col: str = "keyword") -> DataFrame:
    """Distinct raw keywords with their folded form (the fold runs once per distinct keyword)."""
    distinct = searches.select(keyword_col).where(F.col(keyword_col).isNotNull()).distinct()
    return with_norm(distinct, keyword_col)


def normalized_top_keyword(searches: DataFrame) -> DataFrame:
    """Per (period, user), the most searched folded keyword; ties to the smallest.

    Searches are first counted per raw keyword, so the fold runs on the pre-aggregated rows.
    """
    counts = (searches.where(F.col("user_id").isNotNull() & F.col("keyword").isNotNull())
              .groupBy("period", "user_id", "keyword").agg(F.count("*").alias("n")))
    normed = with_norm(counts).where(F.col("keyword_norm") != "")
    per_norm = normed.groupBy("period", "user_id", "keyword_norm").agg(F.sum("n").alias("searches"))
    return top_keyword(per_norm, ("period", "user_id"), "keyword_norm", "searches")


def keyword_variant_groups(searches: DataFrame) -> DataFrame:
    """Per folded keyword: distinct raw spellings, searches, distinct users, top spelling."""
    per_kw_user = (searches.where(F.col("keyword").isNotNull())
                   .groupBy("keyword", "user_id").agg(F.count("*").alias("n")))
    normed = with_norm(per_kw_user).where(F.col("keyword_norm") != "")
    per_kw = normed.groupBy("keyword_norm", "keyword").agg(F.sum("n").alias("n"))
    spelling = per_kw.groupBy("keyword_norm").agg(
        F.count("*").alias("variants"), F.sum("n").alias("searches"),
        best_keyword(F.col("n"), F.col("keyword")).alias("b"))
    users = normed.groupBy("keyword_norm").agg(F.count_distinct("user_id").alias("users"))
    return (spelling.join(users, "keyword_norm")
            .select("keyword_norm", "variants", "searches", "users",
                    F.col("b.keyword").alias("top_spelling")))


def monthly_search_summary(searches: DataFrame) -> DataFrame:
    """Volume and quality counts per month folder prefix."""
    period = F.substring("folder", 1, 6)
    folder_day = F.to_date(F.col("folder"), "yyyyMMdd")
    blank = F.col("keyword").isNotNull() & (F.regexp_replace("keyword", r"(?U)\s", "") == "")
    late = F.col("searched_at").isNotNull() & (F.to_date("searched_at") < folder_day)
    return searches.groupBy(period.alias("period")).agg(
        F.count("*").alias("rows"),
        F.count_distinct("search_id").alias("distinct_events"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("keyword").alias("keywords"),
        F.count(F.when(F.col("keyword").isNull(), 1)).alias("null_keyword_rows"),
        F.count(F.when(blank, 1)).alias("blank_keyword_rows"),
        F.count(F.when(F.col("user_id").isNull(), 1)).alias("null_user_rows"),
        F.count(F.when(late, 1)).alias("late_rows"))


def distinct_events(searches: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per search_id, keeping only ``cols``.

    Copies of an event are identical rows, so a whole-row distinct is the same as one row per
    id, and it plans as a hash aggregate.
    """
    keep = ["search_id"] + [c for c in cols if c != "search_id"]
    return searches.select(*keep).distinct()


def top_keywords_per_month(events: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` folded keywords with most searches per period, ranked; ties by keyword.

    The top-n per period is a window over the per-(period, norm) aggregate, limited per group
    before the shuffle (the plan's partial group limit).
    """
    per_kw = (events.where(F.col("keyword").isNotNull())
              .groupBy("period", "keyword", "user_id").agg(F.count("*").alias("n")))
    normed = with_norm(per_kw).where(F.col("keyword_norm") != "")
    per_norm = normed.groupBy("period", "keyword_norm").agg(
        F.sum("n").alias("searches"), F.count_distinct("user_id").alias("users"))
    w = Window.partitionBy("period").orderBy(F.col("searches").desc(), F.col("keyword_norm").asc())
    ranked = per_norm.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("period", "rank", "keyword_norm", "searches", "users")


def keyword_trend(events: DataFrame, before: str = "June", after: str = "July") -> DataFrame:
    """Searches per folded keyword in two periods, their difference and ratio."""
    per_kw = (events.where(F.col("keyword").isNotNull())
              .groupBy("keyword").agg(
                  F.count(F.when(F.col("period") == before, 1)).alias("a"),
                  F.count(F.when(F.col("period") == after, 1)).alias("b")))
    normed = with_norm(per_kw).where(F.col("keyword_norm") != "")
    per_norm = normed.groupBy("keyword_norm").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    return per_norm.select(
        "keyword_norm", F.col("a").alias(before.lower()), F.col("b").alias(after.lower()),
        (F.col("b") - F.col("a")).alias("change"),
        F.when(F.col("a") != 0, F.col("b") / F.col("a")).cast("double").alias("growth"))


def user_search_activity(events: DataFrame) -> DataFrame:
    """Per (period, user): searches, distinct keywords, distinct days, first and last search."""
    return (events.where(F.col("user_id").isNotNull())
            .groupBy("period", "user_id").agg(
                F.count("*").alias("searches"),
                F.count_distinct("keyword").alias("keywords"),
                F.count_distinct(F.to_date("searched_at")).alias("days"),
                F.min("searched_at").alias("first_search"),
                F.max("searched_at").alias("last_search")))


def platform_search_mix(events: DataFrame) -> DataFrame:
    """Searches, searchers and share of the period's searches per client platform."""
    per = events.groupBy("period", "platform").agg(
        F.count("*").alias("searches"), F.count_distinct("user_id").alias("users"))
    w = Window.partitionBy("period")
    return per.withColumn("share", (F.col("searches") / F.sum("searches").over(w)).cast("double"))


def approx_distinct_per_month(searches: DataFrame, lg_k: int = 16) -> DataFrame:
    """Estimated distinct users, raw keywords and folded keywords per month folder prefix.

    HLL sketches per period; the folded keywords are sketched from the distinct
    (period, keyword) pairs so the fold runs once per pair.
    """
    period = F.substring("folder", 1, 6).alias("period")
    base = searches.select(period, "user_id", "keyword")
    users_kw = base.groupBy("period").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("double").alias("users_est"),
        F.hll_sketch_estimate(F.hll_sketch_agg("keyword", lg_k)).cast("double").alias("keywords_est"))
    pairs = base.where(F.col("keyword").isNotNull()).select("period", "keyword").distinct()
    normed = with_norm(pairs).where(F.col("keyword_norm") != "")
    norms = normed.groupBy("period").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("keyword_norm", lg_k)).cast("double").alias("norms_est"))
    return (users_kw.join(norms, "period", "left")
            .select("period", "users_est", "keywords_est",
                    F.coalesce("norms_est", F.lit(0.0)).alias("norms_est")))


def approx_keyword_reach(searches: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct users per folded keyword (HLL sketch merged across raw spellings)."""
    per_kw = (searches.where(F.col("user_id").isNotNull() & F.col("keyword").isNotNull())
              .groupBy("keyword").agg(F.hll_sketch_agg("user_id", lg_k).alias("sk")))
    normed = with_norm(per_kw).where(F.col("keyword_norm") != "")
    return normed.groupBy("keyword_norm").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sk")).cast("double").alias("users_est"))


def heavy_keywords(searches: DataFrame, share: float = 0.01) -> DataFrame:
    """Folded keywords making up at least ``share`` of all searches with a keyword.

    Counts are exact: searches are counted per raw keyword (partial aggregation), folded, and
    summed per folded keyword; the total comes from the same pre-aggregate.
    """
    per_kw = (searches.where(F.col("keyword").isNotNull())
              .groupBy("keyword").agg(F.count("*").alias("n")))
    total = per_kw.agg(F.sum("n")).first()[0] or 0
    normed = with_norm(per_kw).where(F.col("keyword_norm") != "")
    per_norm = normed.groupBy("keyword_norm").agg(F.sum("n").alias("n"))
    return (per_norm.where(F.col("n") >= F.lit(share * total))
            .select("keyword_norm", F.col("n").cast("double").alias("searches_est")))


def comparison_overlap(comparison: DataFrame, before: str = "June_Most_Search",
                       after: str = "July_Most_Search") -> DataFrame:
    """One row: users with a top keyword in both months, in only one, with the same keyword in
    both, and the rows of the null user."""
    a, b = F.col(before), F.col(after)
    known = F.col("user_id").isNotNull()
    # a month counts as present when its top keyword is not null
    return comparison.agg(
        F.count(F.when(known & a.isNotNull() & b.isNotNull(), 1)).alias("both"),
        F.count(F.when(known & a.isNotNull() & b.isNull(), 1)).alias("first_only"),
        F.count(F.when(known & a.isNull() & b.isNotNull(), 1)).alias("second_only"),
        F.count(F.when(known & (a == b), 1)).alias("same_keyword"),
        F.count(F.when(~known, 1)).alias("null_user_rows"))
