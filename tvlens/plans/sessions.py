"""Jobs that link records: search sessions, shared devices, spelling clusters, raw-log loading."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tvlens.operators import clusters, ingest, search
from tvlens.operators import sessions as sessions_op
from tvlens.session import new_work_dir
from tvlens.sinks.files import replace_partitions
from tvlens.sources.tables import read_table


def search_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Search sessions per user, split by more than thirty minutes of silence."""
    ev = search.distinct_events(read_table(spark, root, "search_log"),
                                ["user_id", "searched_at", "keyword"])
    return sessions_op.search_sessions(ev, 30)


def shared_device_groups(spark: SparkSession, root: str) -> DataFrame:
    """Contracts linked, directly or through others, by a common set-top box."""
    views = read_table(spark, root, "view_log")
    recs = views.where(F.col("_source").isNotNull()).select(
        F.col("_source.Contract").alias("Contract"), F.col("_source.Mac").alias("Mac"))
    recs = recs.where(F.col("Contract") != "0")
    return clusters.shared_device_groups(recs)


def keyword_spelling_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Folded keywords joined into clusters of one title (spacing or one typing error apart)."""
    norms = (search.keyword_norms(read_table(spark, root, "search_log"))
             .select("keyword_norm").where(F.col("keyword_norm") != "").distinct())
    return clusters.spelling_clusters(norms)


def run_view_ingest(spark: SparkSession, root: str, table_dir: str | None = None
                    ) -> tuple[str, str]:
    """Load the viewing log into a table partitioned by file day, plus its quarantine table.

    Both tables are written with dynamic partition overwrite: rerunning the load, or resuming
    it after a stop, replaces the days it loads and never duplicates rows.
    Returns the folders of the table and of the quarantine.
    """
    table_dir = table_dir or new_work_dir(spark, "view-table")
    checked = ingest.with_reason(read_table(spark, root, "view_log")).persist(StorageLevel.DISK_ONLY)
    try:
        replace_partitions(ingest.usable_records(checked), f"{table_dir}/records", ["file_date"])
        replace_partitions(ingest.quarantined_records(checked), f"{table_dir}/quarantine", ["file_date"])
    finally:
        checked.unpersist()
    return f"{table_dir}/records", f"{table_dir}/quarantine"


def view_log_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The typed, de-duplicated viewing table, read back after the load."""
    records, _ = run_view_ingest(spark, root)
    return spark.read.schema(ingest.INGEST_SCHEMA).parquet(records).select(*ingest.INGEST_COLUMNS)


def view_log_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Viewing records rejected by the load, with the first reason, read back."""
    _, quarantine = run_view_ingest(spark, root)
    return spark.read.schema(ingest.QUARANTINE_SCHEMA).parquet(quarantine).select("log_id", "file_date", "reason")

