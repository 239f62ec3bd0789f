"""Jobs over the search log: top keywords, the June/July comparison and keyword statistics."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tvlens import presets
from tvlens.operators import search, search_box
from tvlens.operators.numbering import number_rows
from tvlens.operators.suggestions import search_steps, suggestions
from tvlens.session import cut_lineage, new_work_dir
from tvlens.sinks.files import write_csv, replace_partitions
from tvlens.sources.csv_files import read_csv
from tvlens.sources.search_folders import read_period_folders, select_periods
from tvlens.sources.tables import read_table

log = logging.getLogger(__name__)


def searches(spark: SparkSession, root: str) -> DataFrame:
    """The whole search log."""
    return read_table(spark, root, "search_log")


def period_searches(spark: SparkSession, root: str, check: bool = True) -> DataFrame:
    """Searches of the June and July folders with their ``period`` (every row, copies included)."""
    return select_periods(searches(spark, root), presets.SEARCH_PERIODS, check=check)


def period_events(spark: SparkSession, root: str, cols=("period", "folder", "searched_at", "user_id",
                                                       "keyword", "platform")) -> DataFrame:
    """June and July searches, one row per search_id."""
    return search.distinct_events(period_searches(spark, root, check=False), list(cols))


def search_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Searches per period, user and raw keyword."""
    return search.search_frequency(period_searches(spark, root))


def comparison_frame(spark: SparkSession, root: str) -> DataFrame:
    """The June/July comparison as a plan (not materialised)."""
    return search.compare_periods(period_searches(spark, root), list(presets.SEARCH_PERIODS))


def run_search_comparison(spark: SparkSession, root: str, out_dir: str | None = None,
                          newest_users_first: bool = False) -> tuple[DataFrame, DataFrame, str]:
    """Compute the comparison once, export it and its vocabulary as CSV, and log their sizes.

    The comparison is materialised in the checkpoint folder before anything else reads it, so
    the exported comparison, the vocabulary and every later job see the same rows. The row
    counts are observed while the CSV files are written, without another pass.
    ``newest_users_first`` sorts the exported comparison by user id, descending.
    Returns (comparison, vocabulary, output folder).
    """
    out_dir = out_dir or new_work_dir(spark, "search-comparison")
    comparison = cut_lineage(comparison_frame(spark, root))
    exported = comparison.orderBy(F.col("user_id").desc()) if newest_users_first else comparison
    seen = Observation("comparison")
    write_csv(exported.observe(seen, F.count(F.lit(1)).alias("rows")), f"{out_dir}/comparison")
    vocab = cut_lineage(search.vocabulary(comparison))
    seen_vocab = Observation("vocabulary")
    write_csv(vocab.observe(seen_vocab, F.count(F.lit(1)).alias("rows")), f"{out_dir}/vocabulary")
    log.info("search comparison: %s rows; vocabulary: %s keywords",
             seen.get["rows"], seen_vocab.get["rows"])
    return comparison, vocab, out_dir


def search_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Each user's top raw keyword in June and in July, side by side (also exported as CSV)."""
    return run_search_comparison(spark, root)[0]


def search_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Distinct top keywords of either month (also exported as CSV)."""
    return run_search_comparison(spark, root)[1]


def monthly_top_keyword(spark: SparkSession, root: str) -> DataFrame:
    """Each user's top raw keyword in every month folder prefix."""
    s = searches(spark, root).withColumn("period", F.substring("folder", 1, 6))
    return search.top_keyword(search.search_frequency(s))


def normalized_top_keyword(spark: SparkSession, root: str) -> DataFrame:
    """Each user's top folded keyword in June and July."""
    return search.normalized_top_keyword(period_searches(spark, root, check=False))


def keyword_variant_groups(spark: SparkSession, root: str) -> DataFrame:
    """Spellings, searches, users and top spelling per folded keyword."""
    return search.keyword_variant_groups(searches(spark, root))


def monthly_search_summary(spark: SparkSession, root: str) -> DataFrame:
    """Volume and quality counts per month folder prefix."""
    return search.monthly_search_summary(searches(spark, root))


def top_keywords_per_month(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most searched folded keywords of June and of July."""
    return search.top_keywords_per_month(period_events(spark, root, ("period", "keyword", "user_id")))


def keyword_trend(spark: SparkSession, root: str) -> DataFrame:
    """Change in searches per folded keyword from June to July."""
    return search.keyword_trend(period_events(spark, root, ("period", "keyword")))


def user_search_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per user and month: searches, keywords, days, first and last search."""
    return search.user_search_activity(
        period_events(spark, root, ("period", "user_id", "keyword", "searched_at")))


def platform_search_mix(spark: SparkSession, root: str) -> DataFrame:
    """Searches and searchers per platform and month."""
    return search.platform_search_mix(period_events(spark, root, ("period", "platform", "user_id")))


def approx_distinct_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct users, keywords and folded keywords per month folder prefix."""
    return search.approx_distinct_per_month(searches(spark, root))


def approx_keyword_reach(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct searchers per folded keyword in June and July."""
    return search.approx_keyword_reach(period_searches(spark, root, check=False))


def approx_heavy_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Folded keywords holding at least 1% of June and July searches."""
    return search.heavy_keywords(period_searches(spark, root, check=False), 0.01)


def search_log_ingest(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """Load the June and July folders into one table partitioned by period, one row per event.

    The table is written with dynamic partition overwrite (a rerun replaces the periods it
    loads) and read back.
    """
    table_dir = table_dir or new_work_dir(spark, "search-table")
    rows = search.distinct_events(
        period_searches(spark, root), ["period", "folder", "searched_at", "user_id", "keyword",
                                       "platform"])
    replace_partitions(rows, table_dir, ["period"])
    back = spark.read.parquet(table_dir)
    return back.select("search_id", "period", "folder", "searched_at", "user_id", "keyword", "platform")


def comparison_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How many users searched in both months, in one only, or kept the same top keyword."""
    return search.comparison_overlap(comparison_frame(spark, root))


def next_search_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """For each searched title, the ten titles that users most often search right after it."""
    known = searches(spark, root).where("user_id is not null and searched_at is not null and keyword is not null")
    events = search.with_norm(search.distinct_events(known, ["user_id", "searched_at", "keyword"]))
    return suggestions(search_steps(events.where(F.col("keyword_norm") != "")))


def search_autocomplete(spark: SparkSession, root: str) -> DataFrame:
    """The index behind the search box: for everything typed so far, the ten titles most users searched."""
    known = searches(spark, root).where("user_id is not null and keyword is not null").select("keyword", "user_id").distinct()
    return search_box.completions(search.with_norm(known).select("keyword_norm", "user_id"))


def search_to_play(spark: SparkSession, root: str) -> DataFrame:
    """Per searched title: how often something was watched within half an hour, and what."""
    known = searches(spark, root).where("user_id is not null and searched_at is not null and keyword is not null")
    asked = search.with_norm(search.distinct_events(known, ["user_id", "searched_at", "keyword"])).where("keyword_norm != ''")
    plays = read_table(spark, root, "play_log").where("user_id is not null and started_at is not null and title is not null")
    watched = search.with_norm(plays.select("play_id", "user_id", "started_at", "title").distinct(), "title", "title_norm").where("title_norm != ''")
    asked = cut_lineage(asked.select("search_id", "user_id", "searched_at", "keyword_norm"))
    return search_box.search_outcomes(asked, cut_lineage(search_box.plays_of_searches(asked, watched)))


def search_comparison_from_folders(spark: SparkSession, folders: str, out_dir: str | None = None) -> DataFrame:
    """The June and July comparison from the daily search folders, exported as CSV with the newest users first.

    Rows without a user come last, June's before July's. The files, by name, and the rows in them are in
    this order, which ``position`` also numbers. Returns the export read back.
    """
    out_dir = out_dir or f"{new_work_dir(spark, 'search-comparison')}/csv"
    june, july = (F.col(f"{p}_Most_Search") for p in presets.SEARCH_PERIODS)
    found = search.compare_periods(read_period_folders(spark, folders, presets.SEARCH_PERIODS), list(presets.SEARCH_PERIODS))
    numbered = number_rows(found, [F.col("user_id").desc_nulls_last(), june.isNull(), july.isNotNull()], "position")
    write_csv(numbered.select("position", *found.columns).orderBy("position"), out_dir)
    return read_csv(spark, out_dir, "position bigint, user_id bigint, June_Most_Search string, July_Most_Search string")
