"""Search-log input by month.

Searches are stored in day folders ``yyyyMMdd/``. A period is chosen by a folder-name prefix
such as ``202206``, and the period of a search is its folder's, not its timestamp's: a late
write stays in the month of the folder that holds it. A prefix matching no folder is an error.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tvlens.sources.tables import SEARCH_LOG_SCHEMA


def _period_expr(folder, periods: Mapping[str, str]):
    expr = None
    for name, prefix in periods.items():
        cond = folder.startswith(prefix)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def select_periods(searches: DataFrame, periods: Mapping[str, str],
                   folder_col: str = "folder", check: bool = True) -> DataFrame:
    """Rows whose folder starts with one of the prefixes, with a ``period`` column (its name).

    ``periods`` maps a period name to its folder prefix. With ``check``, one aggregate over the
    folder column verifies that every prefix matches some folder.
    """
    folder = F.col(folder_col)
    if check:
        probe = searches.agg(*[
            F.max(folder.startswith(p).cast("int")).alias(f"p{i}")
            for i, p in enumerate(periods.values())
        ]).first()
        missing = [p for i, p in enumerate(periods.values()) if not probe[f"p{i}"]]
        if missing:
            raise FileNotFoundError(f"no search folder matches prefix(es) {', '.join(missing)}")
    period = _period_expr(folder, periods)
    any_prefix = None
    for prefix in periods.values():
        cond = folder.startswith(prefix)
        any_prefix = cond if any_prefix is None else (any_prefix | cond)
    # the plain OR of prefixes is pushed to the Parquet scan
    return searches.where(any_prefix).withColumn("period", period)


def read_period_folders(spark: SparkSession, root: str, periods: Mapping[str, str]) -> DataFrame:
    """Scan the files of the Parquet day folders ``<root>/<prefix>*/`` of each period.

    Adds ``folder`` (the day folder's name) and ``period``; plain files beside the folders are
    not matched by the glob.
    """
    data_cols = [f for f in SEARCH_LOG_SCHEMA.fieldNames() if f != "folder"]
    schema = SEARCH_LOG_SCHEMA.__class__(
        [f for f in SEARCH_LOG_SCHEMA.fields if f.name in data_cols]
    )
    frames = []
    for name, prefix in periods.items():
        try:
            df = spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{prefix}*/*")
            df.schema
        except AnalysisException as exc:
            raise FileNotFoundError(f"no search folder matches prefix {prefix} under {root}") from exc
        folder = F.regexp_extract(F.col("_metadata.file_path"), r"/([^/]+)/[^/]+$", 1)
        frames.append(df.select(*data_cols, folder.alias("folder"), F.lit(name).alias("period")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
