"""Jobs that learn from the logs: a keyword genre classifier, genre propagation through search
sessions, keyword spelling repair, viewing segments and the risk that a contract falls silent."""

from __future__ import annotations

import datetime as dt
import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tvlens.operators import churn, models, propagation, recommendations, repair, search
from tvlens.operators import sessions as sessions_op
from tvlens.operators.profiles import active_days_agg
from tvlens.plans import labelling, searching, viewing
from tvlens.session import cut_lineage, new_work_dir
from tvlens.sources.tables import read_table

log = logging.getLogger(__name__)


def _genre_model(spark: SparkSession, root: str) -> tuple[DataFrame, dict]:
    vocab = labelling.vocabulary_frame(spark, root)
    keywords = vocab.where(F.col("keyword").isNotNull() & (F.trim("keyword") != ""))
    return models.genre_model(cut_lineage(keywords), cut_lineage(labelling.label_dictionary(spark, root)))


def keyword_genre_model(spark: SparkSession, root: str, report_dir: str | None = None) -> DataFrame:
    """Genre predictions for every non-blank vocabulary keyword, with a hold-out report.

    The report (hold-out accuracy next to the majority-genre baseline) is logged and written
    as JSON to the report folder.
    """
    preds, report = _genre_model(spark, root)
    report_dir = report_dir or new_work_dir(spark, "genre-model")
    spark.createDataFrame([(json.dumps(report),)], "report string").write.mode("overwrite").text(
        f"{report_dir}/holdout_report")
    log.info("keyword genre model hold-out: %s", report)
    return preds


def genre_model_holdout_report(spark: SparkSession, root: str) -> DataFrame:
    """One row: how many held-out keywords the classifier gets right, next to guessing the commonest genre."""
    return spark.createDataFrame([_genre_model(spark, root)[1]], "labelled bigint, holdout bigint, correct bigint, "
                                 "accuracy double, baseline_genre string, baseline double")


def genre_label_propagation(spark: SparkSession, root: str) -> DataFrame:
    """Model genres spread to unlabelled keywords through shared search sessions."""
    ev = search.distinct_events(searching.period_searches(spark, root, check=False),
                                ["user_id", "searched_at", "keyword"])
    assigned = sessions_op.assign_sessions(ev, 30)
    members = (assigned.where(F.col("keyword").isNotNull())
               .select(F.concat_ws("|", F.col("user_id").cast("string"),
                                   F.col("session_start").cast("string")).alias("session"),
                       F.trim("keyword").alias("node"))
               .where(F.col("node") != ""))
    dictionary = labelling.label_dictionary(spark, root)
    seeds = dictionary.where(F.col("in_taxonomy")).select(F.col("keyword").alias("node"), "category")
    nodes = (searching.period_searches(spark, root, check=False).select(F.trim("keyword").alias("node"))
             .where(F.col("node") != ""))
    out = propagation.propagate_labels(members, seeds, 30, nodes)
    return out.select(F.col("node").alias("keyword"), "category", "seed")


def keyword_repair(spark: SparkSession, root: str) -> DataFrame:
    """The intended spelling of every typed keyword: tone marks restored, typing errors and spacing mended."""
    s = read_table(spark, root, "search_log").where(F.col("keyword").isNotNull())
    per_kw = s.groupBy("keyword").agg(F.count("*").alias("n"))
    return repair.repair_spelling(cut_lineage(search.with_norm(per_kw).where(F.col("keyword_norm") != "")))


def keyword_repair_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """One row: how often the repaired spelling of a keyword is a title that people judged it to mean."""
    return repair.accuracy(keyword_repair(spark, root), read_table(spark, root, "search_log"), read_table(spark, root, "keyword_titles"))


def title_recommendations(spark: SparkSession, root: str, until: dt.datetime = dt.datetime(2022, 7, 16)) -> DataFrame:
    """Ten titles for every viewer that they hadn't watched before ``until``, and whether they did afterwards.

    The share of hits is logged next to that of recommending the most popular titles.
    """
    known = read_table(spark, root, "play_log").where("user_id is not null and started_at is not null and title is not null")
    plays = search.with_norm(known.select("user_id", "started_at", "title").distinct(), "title", "title_norm").where("title_norm != ''")
    found, shares = recommendations.recommend_and_compare(plays.select("user_id", "started_at", F.col("title_norm").alias("title")), until)
    log.info("title recommendations, share of hits: %s", shares)
    return found


def contract_churn_risk(spark: SparkSession, root: str) -> DataFrame:
    """Chance that a contract watching in the first three weeks of April stops for the rest of the month.

    The error over held-out contracts is logged next to that of giving all the average chance.
    """
    risks = cut_lineage(churn.silence_risk(viewing.valid_views(spark, root), viewing.MONTH_START, viewing.THIRD_WEEK_END))
    log.info("contract churn risk hold-out: %s", churn.holdout_errors(risks))
    return risks


def contract_segments(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """Viewing segments of contracts from their time shares per type and their activity."""
    valid = viewing.valid_views(spark, root)
    profile = viewing.profiles.viewing_profile(valid, viewing.MONTH_START, viewing.MONTH_END)
    days = valid.groupBy("Contract").agg(
        active_days_agg("file_date", viewing.MONTH_START, viewing.MONTH_END).alias("active_days"))
    return models.contract_segments(profile, days, k)


def contract_segment_profiles(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """Size, mean type shares and mean activity of each viewing segment, to name segments."""
    return models.segment_profiles(contract_segments(spark, root, k))
