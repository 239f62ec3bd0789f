"""Viewing profile per contract.

A profile holds, per contract, the time spent on each content type, the favourite type, the
taste (every type watched) and the activity level (distinct active days against a threshold).
All of it comes from one scan and one aggregation keyed by contract: the per-type totals are
conditional sums and the active days a per-contract day bitmask, so the aggregate is partial
(map-side) and a contract holding a large share of all records does not skew the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tvlens import presets
from tvlens.functions.viewing import activity_level, content_type, favourite_type, taste

PROFILE_COLUMNS = (
    ["Contract"] + [presets.total_column(t) for t in presets.TASTE_ORDER]
    + ["MostWatch", "Taste", "Active"]
)

# Up to this many days, distinct days are counted with a 64-bit mask.
_MASK_DAYS = 63


def flatten_views(views: DataFrame) -> DataFrame:
    """Lift the fields of the ``_source`` envelope to columns (keeps log_id, file_date, received_at)."""
    keep = [c for c in ("log_id", "file_date", "received_at") if c in views.columns]
    return views.select(*keep, "_source.*")


def typed_views(flat: DataFrame, mapping: Mapping[str, str] = presets.APP_TYPES,
                invalid_contract: str = presets.INVALID_CONTRACT) -> DataFrame:
    """Valid viewing rows with their content ``type``.

    Valid: Contract not null and not the test-box value, and an app code of ``mapping``
    (exact, case-sensitive). Repeated rows are kept: every delivered row counts.
    """
    t = content_type(F.col("AppName"), mapping)
    return (flat.withColumn("type", t)
            .where(F.col("Contract").isNotNull() & (F.col("Contract") != invalid_contract)
                   & F.col("type").isNotNull()))


def day_offset_mask(date_col: Column, start: dt.date) -> Column:
    """A 64-bit mask with the bit of the day's offset from ``start`` set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.datediff(date_col, F.lit(start)))


def active_days_agg(date_col: str, start: dt.date | None, end: dt.date | None) -> Column:
    """Aggregate: number of distinct days. A bitmask when the range is short, else a set."""
    if start is not None and end is not None and (end - start).days < _MASK_DAYS:
        return F.bit_count(F.bit_or(day_offset_mask(F.col(date_col), start)))
    return F.size(F.collect_set(date_col))


def type_totals(types: Sequence[str] = presets.TASTE_ORDER, type_col: str = "type",
                value_col: str = "TotalDuration", prefix: str = "") -> list[Column]:
    """Aggregates: per type, the sum of non-null values of rows of that type (null if none)."""
    return [F.sum(F.when(F.col(type_col) == t, F.col(value_col))).alias(prefix + presets.total_column(t))
            for t in types]


def profile_from_totals(totals: DataFrame, active_col: str = "active_days",
                        types: Sequence[str] = presets.TASTE_ORDER,
                        tie_order: Sequence[str] = presets.FAVOURITE_TIE_ORDER,
                        threshold: int = presets.ACTIVE_DAYS_THRESHOLD, keep: Sequence[str] = ()) -> DataFrame:
    """Project favourite type, taste and activity level from per-contract totals (and the columns of ``keep``)."""
    cols = {t: F.col(presets.total_column(t)) for t in types}
    return totals.select(
        "Contract",
        *[cols[t].cast("bigint").alias(presets.total_column(t)) for t in types],
        favourite_type(cols, tie_order).alias("MostWatch"),
        taste(cols, types).alias("Taste"),
        activity_level(F.col(active_col), threshold).alias("Active"),
        *keep,
    )


def viewing_profile(valid: DataFrame, start: dt.date | None = None, end: dt.date | None = None,
                    types: Sequence[str] = presets.TASTE_ORDER,
                    tie_order: Sequence[str] = presets.FAVOURITE_TIE_ORDER,
                    threshold: int = presets.ACTIVE_DAYS_THRESHOLD) -> DataFrame:
    """Profile per contract from valid typed rows (``typed_views``) of the days start..end.

    Every declared type has its total column even when nobody watched it.
    """
    totals = valid.groupBy("Contract").agg(
        *type_totals(types),
        active_days_agg("file_date", start, end).alias("active_days"),
    )
    return profile_from_totals(totals, "active_days", types, tie_order, threshold)
