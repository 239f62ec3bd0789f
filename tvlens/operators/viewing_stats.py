"""Operational statistics of the viewing log: per day, per app code, per contract."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tvlens import presets
from tvlens.functions.viewing import favourite_type
from tvlens.operators.profiles import active_days_agg


def _type_bit(type_col: str, types: Sequence[str]):
    expr = None
    for i, t in enumerate(types):
        expr = (F.when(F.col(type_col) == t, F.lit(1 << i).cast("long")) if expr is None
                else expr.when(F.col(type_col) == t, F.lit(1 << i).cast("long")))
    return expr


def active_days_histogram(valid: DataFrame, start: dt.date, end: dt.date,
                          threshold: int = presets.ACTIVE_DAYS_THRESHOLD) -> DataFrame:
    """Number of contracts per count of distinct active days, with the level that count gives."""
    per_contract = valid.groupBy("Contract").agg(
        active_days_agg("file_date", start, end).cast("int").alias("active_days"))
    return (per_contract.groupBy("active_days").agg(F.count("*").alias("contracts"))
            .withColumn("level", F.when(F.col("active_days") > threshold, "High").otherwise("Low")))


def app_usage_daily(flat: DataFrame, mapping: Mapping[str, str] = presets.APP_TYPES) -> DataFrame:
    """Usage per file day and raw app code, with whether the profile maps that code."""
    return (flat.groupBy("file_date", F.col("AppName").alias("app_name"))
            .agg(F.count("*").alias("records"),
                 F.count_distinct("Contract").alias("contracts"),
                 F.sum("TotalDuration").alias("duration"))
            .withColumn("mapped", F.coalesce(F.col("app_name").isin(list(mapping)), F.lit(False))))


def daily_type_totals(valid: DataFrame) -> DataFrame:
    """Viewing time, records and distinct contracts per file day and content type."""
    return valid.groupBy("file_date", "type").agg(
        F.sum("TotalDuration").alias("duration"),
        F.count("*").alias("records"),
        F.count_distinct("Contract").alias("contracts"))


def contract_daily_minutes(valid: DataFrame,
                           types: Sequence[str] = presets.TASTE_ORDER) -> DataFrame:
    """Per contract and day: time, records and number of distinct content types watched."""
    return valid.groupBy("Contract", "file_date").agg(
        F.sum("TotalDuration").alias("duration"),
        F.count("*").alias("records"),
        F.bit_count(F.bit_or(_type_bit("type", types))).cast("int").alias("types"))


def daily_active_contracts(valid: DataFrame) -> DataFrame:
    """Distinct contracts and distinct set-top boxes (case-insensitive Mac) per file day."""
    return valid.groupBy("file_date").agg(
        F.count_distinct("Contract").alias("contracts"),
        F.count_distinct(F.lower("Mac")).alias("boxes"))


def duplicate_view_records(views: DataFrame) -> DataFrame:
    """Re-delivered records per file day: rows, distinct log ids, extra copies, largest copy count."""
    copies = views.groupBy("file_date", "log_id").agg(F.count("*").alias("n"))
    return (copies.groupBy("file_date").agg(
        F.sum("n").alias("rows"), F.count("*").alias("distinct_records"),
        F.max("n").alias("max_copies"))
        .withColumn("repeated_rows", F.col("rows") - F.col("distinct_records"))
        .select("file_date", "rows", "distinct_records", "repeated_rows", "max_copies"))


def late_view_rows(flat: DataFrame) -> DataFrame:
    """Records filed one or more days after the day they were reported, per file day and lag.

    The lag is computed per row before de-duplication; copies of a record are identical, so
    only the few late rows are shuffled to drop copies.
    """
    lag = F.datediff(F.col("file_date"), F.to_date(F.col("received_at")))
    late = (flat.where(F.col("received_at").isNotNull())
            .select("log_id", "file_date", lag.alias("lag_days"), "TotalDuration")
            .where(F.col("lag_days") >= 1)
            .distinct())
    return late.groupBy("file_date", "lag_days").agg(
        F.count("*").alias("records"), F.sum("TotalDuration").alias("duration"))


def top_contracts_by_time(valid: DataFrame, start: dt.date, end: dt.date, n: int = 20) -> DataFrame:
    """The ``n`` contracts with the most viewing time, ranked; ties by contract."""
    per_contract = valid.groupBy("Contract").agg(
        F.coalesce(F.sum("TotalDuration"), F.lit(0)).alias("duration"),
        F.count("*").alias("records"),
        active_days_agg("file_date", start, end).cast("bigint").alias("days"))
    top = per_contract.orderBy(F.col("duration").desc(), F.col("Contract").asc()).limit(n)
    w = Window.orderBy(F.col("duration").desc(), F.col("Contract").asc())
    return top.select(F.row_number().over(w).alias("rank"), "Contract", "duration", "records", "days")


def favourite_type_distribution(profile: DataFrame) -> DataFrame:
    """Contracts per (favourite type, activity level)."""
    return profile.groupBy("MostWatch", "Active").agg(F.count("*").alias("contracts"))


def taste_combinations(profile: DataFrame) -> DataFrame:
    """Contracts per taste string, how many of them are highly active, and types in the taste."""
    types = F.when(F.col("Taste") == "", 0).otherwise(F.size(F.split("Taste", "-")))
    return profile.groupBy("Taste").agg(
        F.count("*").alias("contracts"),
        F.count(F.when(F.col("Active") == "High", 1)).alias("high"),
    ).withColumn("types", types.cast("int"))


def type_share_per_contract(profile: DataFrame,
                            types: Sequence[str] = presets.TASTE_ORDER) -> DataFrame:
    """Share of each contract's total time per content type (null where undefined)."""
    cols = [F.col(presets.total_column(t)) for t in types]
    any_total = F.greatest(*[c.isNotNull() for c in cols])
    total = F.when(any_total, sum((F.coalesce(c, F.lit(0)) for c in cols), F.lit(0)))
    out = profile.select("Contract", *cols, total.cast("bigint").alias("total"))
    shares = [
        F.when(F.col("total") != 0, F.col(presets.total_column(t)) / F.col("total"))
        .cast("double").alias(presets.share_column(t))
        for t in types
    ]
    return out.select("Contract", "total", *shares)


def half_month_shift(valid: DataFrame, split_day: dt.date,
                     types: Sequence[str] = presets.TASTE_ORDER,
                     tie_order: Sequence[str] = presets.FAVOURITE_TIE_ORDER) -> DataFrame:
    """Favourite type before ``split_day`` and from it on, and whether it changed.

    One aggregation: the totals of both halves are conditional sums of the same shuffle.
    """
    first = F.col("file_date") < F.lit(split_day)
    aggs = []
    for half, cond in (("a_", first), ("b_", ~first)):
        for t in types:
            aggs.append(F.sum(F.when(cond & (F.col("type") == t), F.col("TotalDuration")))
                        .alias(half + t))
    per = valid.groupBy("Contract").agg(*aggs)
    fa = favourite_type({t: F.col("a_" + t) for t in types}, tie_order)
    fb = favourite_type({t: F.col("b_" + t) for t in types}, tie_order)
    out = per.select("Contract", fa.alias("first_half"), fb.alias("second_half"))
    return out.withColumn("changed", F.when(
        F.col("first_half").isNotNull() & F.col("second_half").isNotNull(),
        F.col("first_half") != F.col("second_half")))


def approx_daily_contracts(valid: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct contracts per file day from mergeable HLL sketches (bounded memory)."""
    return valid.groupBy("file_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("Contract", lg_k)).cast("double").alias("contracts_est"))


def approx_duration_quantiles(valid: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of session time per content type.

    ``percentile_approx`` keeps a mergeable quantile summary per type: a value of rank within
    n/accuracy of the exact rank, whatever the share of rows a type holds.
    """
    q = F.percentile_approx("TotalDuration", [0.5, 0.9, 0.99], accuracy)
    per = (valid.where(F.col("TotalDuration").isNotNull())
           .groupBy("type").agg(F.count("*").alias("records"), q.alias("q")))
    return per.select("type", "records", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))
