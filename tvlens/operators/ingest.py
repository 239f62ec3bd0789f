"""Loading raw viewing records into a typed, de-duplicated table, with a quarantine.

A record is usable when it has a body, a real contract and a non-negative duration. Unusable
records go to the quarantine with the first reason they fail. Copies of a record share its
log_id and are identical, so one row per log_id is kept on either side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tvlens import presets

INGEST_SCHEMA = ("log_id string, file_date date, received_at timestamp_ntz, contract string, mac string, "
                 "total_duration bigint, app_name string")
QUARANTINE_SCHEMA = "log_id string, file_date date, reason string"
INGEST_COLUMNS = ["log_id", "file_date", "received_at", "contract", "mac", "total_duration", "app_name"]


def rejection_reason(invalid_contract: str = presets.INVALID_CONTRACT) -> Column:
    """First failed check of a raw record: no_body, bad_contract, bad_duration; null if usable."""
    src = F.col("_source")
    dur = src["TotalDuration"]
    return (F.when(src.isNull(), "no_body")
            .when(src["Contract"].isNull() | (src["Contract"] == invalid_contract), "bad_contract")
            .when(dur.isNull() | (dur < 0), "bad_duration"))


def with_reason(views: DataFrame) -> DataFrame:
    """Raw records with their rejection reason, one row per log_id (copies are identical rows)."""
    return views.withColumn("reason", rejection_reason()).distinct()


def usable_records(checked: DataFrame) -> DataFrame:
    """Typed columns of the usable records."""
    return checked.where(F.col("reason").isNull()).select(
        "log_id", "file_date", "received_at",
        F.col("_source.Contract").alias("contract"), F.col("_source.Mac").alias("mac"),
        F.col("_source.TotalDuration").alias("total_duration"),
        F.col("_source.AppName").alias("app_name"))


def quarantined_records(checked: DataFrame) -> DataFrame:
    """Rejected records with their reason."""
    return checked.where(F.col("reason").isNotNull()).select("log_id", "file_date", "reason")
