"""Dated history of the viewing profile: one row for as long as a contract's profile stays the same."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tvlens import presets
from tvlens.functions.viewing import activity_level, favourite_type, taste
from tvlens.operators.profiles import type_totals

STATE = ["MostWatch", "Taste", "Active"]


def profile_history(valid: DataFrame, threshold: int = presets.ACTIVE_DAYS_THRESHOLD) -> DataFrame:
    """Each contract's runs of days with the same favourite type, taste and activity level.

    ``valid`` holds valid typed rows (``profiles.typed_views``); the profile of a day counts all rows from the first
    day on. ``valid_to`` is null for the state still in force. A contract's rows are totalled per day
    before they are put in order, so a contract with very many records has one row a day like any other.
    """
    types = presets.TASTE_ORDER
    daily = valid.groupBy("Contract", "file_date").agg(*type_totals(types))
    days = Window.partitionBy("Contract").orderBy("file_date")
    so_far = days.rowsBetween(Window.unboundedPreceding, 0)
    totals = daily.select("Contract", "file_date", F.row_number().over(days).alias("active_days"),
                          *[F.sum(presets.total_column(t)).over(so_far).alias(presets.total_column(t)) for t in types])
    cols = {t: F.col(presets.total_column(t)) for t in types}
    states = totals.select("Contract", "file_date", F.struct(
        favourite_type(cols).alias("MostWatch"), taste(cols, types).alias("Taste"),
        activity_level(F.col("active_days"), threshold).alias("Active")).alias("state"))
    changes = states.withColumn("before", F.lag("state").over(days)).where(~F.col("state").eqNullSafe(F.col("before")))
    return changes.select("Contract", F.col("file_date").alias("valid_from"),
                          F.date_sub(F.lead("file_date").over(days), 1).alias("valid_to"), *[f"state.{c}" for c in STATE])
