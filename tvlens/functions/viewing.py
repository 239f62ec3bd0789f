"""Viewing-profile expressions: content type, favourite type, taste and activity level."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tvlens import presets


def content_type(app: Column, mapping: Mapping[str, str] = presets.APP_TYPES) -> Column:
    """Content type of an app code (exact, case-sensitive match); null for any other code."""
    expr = None
    for code, type_name in mapping.items():
        expr = F.when(app == code, type_name) if expr is None else expr.when(app == code, type_name)
    return expr


def favourite_type(totals: Mapping[str, Column],
                   tie_order: Sequence[str] = presets.FAVOURITE_TIE_ORDER) -> Column:
    """Name of the type with the largest non-null total; ties follow ``tie_order``; all null -> null."""
    top = F.greatest(*[totals[t] for t in tie_order])
    return F.coalesce(*[F.when(totals[t] == top, F.lit(t)) for t in tie_order])


def taste(totals: Mapping[str, Column], order: Sequence[str] = presets.TASTE_ORDER,
          sep: str = "-") -> Column:
    """Names of the types with a non-null total (zero counts as watched), in ``order``; '' if none."""
    return F.concat_ws(sep, *[F.when(totals[t].isNotNull(), F.lit(t)) for t in order])


def activity_level(active_days: Column, threshold: int = presets.ACTIVE_DAYS_THRESHOLD) -> Column:
    """'High' when active on more than ``threshold`` days, else 'Low'."""
    return F.when(active_days > threshold, "High").otherwise("Low")
