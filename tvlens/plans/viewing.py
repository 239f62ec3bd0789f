"""Jobs over the viewing log: the monthly profile and its statistics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tvlens.operators import concurrency, history, profiles, returning, viewing_stats
from tvlens.session import new_work_dir
from tvlens.sinks.files import write_csv
from tvlens.sources.tables import read_table
from tvlens.sources.view_files import read_daily_json, select_view_days

# The month the profile covers.
MONTH_START = dt.date(2022, 4, 1)
MONTH_END = dt.date(2022, 4, 30)
WEEK_END = dt.date(2022, 4, 7)
THIRD_WEEK_END = dt.date(2022, 4, 21)
SECOND_HALF_START = dt.date(2022, 4, 16)
# First and last day of the month's weeks, the last one cut short.
WEEKS = [(MONTH_START + dt.timedelta(d), min(MONTH_START + dt.timedelta(d + 6), MONTH_END)) for d in range(0, 30, 7)]


def flat_views(spark: SparkSession, root: str) -> DataFrame:
    """The viewing log with the record body's fields as columns."""
    return profiles.flatten_views(read_table(spark, root, "view_log"))


def valid_views(spark: SparkSession, root: str, start: dt.date = MONTH_START,
                end: dt.date = MONTH_END, check_days: bool = True) -> DataFrame:
    """Valid typed viewing rows of the days start..end (every day must be present)."""
    views = read_table(spark, root, "view_log")
    if check_days:
        views = select_view_days(views, start, end)
    else:
        views = views.where(F.col("file_date").between(F.lit(start), F.lit(end)))
    return profiles.typed_views(profiles.flatten_views(views))


def viewing_profile_range(spark: SparkSession, root: str, start: dt.date, end: dt.date) -> DataFrame:
    """Viewing profile over the file days start..end."""
    return profiles.viewing_profile(valid_views(spark, root, start, end), start, end)


def viewing_profile(spark: SparkSession, root: str) -> DataFrame:
    """Monthly viewing profile per contract (April 2022)."""
    return viewing_profile_range(spark, root, MONTH_START, MONTH_END)


def viewing_profile_week(spark: SparkSession, root: str) -> DataFrame:
    """Viewing profile over the first seven file days of April 2022."""
    return viewing_profile_range(spark, root, MONTH_START, WEEK_END)


def active_days_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Contracts per number of active days in the month."""
    valid = valid_views(spark, root, check_days=False)
    return viewing_stats.active_days_histogram(valid, MONTH_START, MONTH_END)


def app_usage_daily(spark: SparkSession, root: str) -> DataFrame:
    """Usage per file day and raw app code."""
    views = read_table(spark, root, "view_log").where(F.col("_source").isNotNull())
    return viewing_stats.app_usage_daily(profiles.flatten_views(views))


def all_valid_views(spark: SparkSession, root: str) -> DataFrame:
    """Valid typed viewing rows of every file day."""
    return profiles.typed_views(flat_views(spark, root))


def approx_daily_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct contracts per file day."""
    return viewing_stats.approx_daily_contracts(all_valid_views(spark, root))


def approx_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate duration quantiles per content type."""
    return viewing_stats.approx_duration_quantiles(all_valid_views(spark, root))


def contract_daily_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Per contract and file day: time, records and types."""
    return viewing_stats.contract_daily_minutes(all_valid_views(spark, root))


def daily_active_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct contracts and boxes per file day."""
    return viewing_stats.daily_active_contracts(all_valid_views(spark, root))


def daily_type_totals(spark: SparkSession, root: str) -> DataFrame:
    """Time, records and contracts per file day and content type."""
    return viewing_stats.daily_type_totals(all_valid_views(spark, root))


def duplicate_view_records(spark: SparkSession, root: str) -> DataFrame:
    """Re-delivered records per file day."""
    return viewing_stats.duplicate_view_records(
        read_table(spark, root, "view_log").select("file_date", "log_id"))


def late_view_rows(spark: SparkSession, root: str) -> DataFrame:
    """Records filed after the day they were reported, per file day and lag."""
    return viewing_stats.late_view_rows(flat_views(spark, root))


def top_contracts_by_time(spark: SparkSession, root: str) -> DataFrame:
    """The twenty contracts with the most viewing time in the month."""
    valid = valid_views(spark, root, check_days=False)
    return viewing_stats.top_contracts_by_time(valid, MONTH_START, MONTH_END, 20)


def favourite_type_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Contracts per favourite type and activity level."""
    return viewing_stats.favourite_type_distribution(viewing_profile(spark, root))


def taste_combinations(spark: SparkSession, root: str) -> DataFrame:
    """Contracts per taste combination."""
    return viewing_stats.taste_combinations(viewing_profile(spark, root))


def type_share_per_contract(spark: SparkSession, root: str) -> DataFrame:
    """Share of each contract's time per content type."""
    return viewing_stats.type_share_per_contract(viewing_profile(spark, root))


def viewing_half_month_shift(spark: SparkSession, root: str) -> DataFrame:
    """Favourite type in each half of the month and whether it changed."""
    valid = valid_views(spark, root, check_days=False)
    return viewing_stats.half_month_shift(valid, SECOND_HALF_START)


def peak_concurrent_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The most sessions at once, per day and content type."""
    views = flat_views(spark, root).select("log_id", "received_at", "Contract", "AppName", "TotalDuration").distinct()
    return concurrency.peak_sessions(profiles.typed_views(views))


def viewing_profile_history(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """Every state of each contract's profile over April with its dates, written as a table and read back."""
    table_dir = table_dir or f"{new_work_dir(spark, 'profile-history')}/table"
    history.profile_history(valid_views(spark, root, check_days=False)).write.mode("overwrite").parquet(table_dir)
    return spark.read.parquet(table_dir)


def approx_returning_contracts(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """Estimated contracts that watch in either and in both of two weeks of April, from stored summaries of the days."""
    table_dir = table_dir or f"{new_work_dir(spark, 'daily-summaries')}/table"
    returning.daily_summaries(valid_views(spark, root, check_days=False)).write.mode("overwrite").parquet(table_dir)
    return returning.returning(spark.read.parquet(table_dir), WEEKS)


def viewing_profile_from_files(spark: SparkSession, json_root: str, start: dt.date = MONTH_START,
                               end: dt.date = MONTH_END, out_dir: str | None = None) -> DataFrame:
    """The viewing profile straight from the daily JSON files ``<json_root>/yyyyMMdd.json``.

    Every day of the range must have its file; with ``out_dir`` the profile is also exported
    as header CSV there, replacing the previous export.
    """
    flat = read_daily_json(spark, json_root, start, end)
    profile = profiles.viewing_profile(profiles.typed_views(flat), start, end)
    if out_dir is not None:
        write_csv(profile, out_dir)
    return profile
