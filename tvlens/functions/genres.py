"""Genre expressions: lexical rule labels and the taxonomy check."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tvlens import presets


def rule_genre(keyword: Column,
               rules: Sequence[tuple[str, Sequence[str]]] = presets.GENRE_RULES) -> Column:
    """Genre of the first rule with a word occurring in the lower-cased keyword; else null."""
    low = F.lower(keyword)
    expr = None
    for genre, words in rules:
        hit = None
        for w in words:
            cond = low.contains(w.lower())
            hit = cond if hit is None else (hit | cond)
        expr = F.when(hit, genre) if expr is None else expr.when(hit, genre)
    return expr


def in_taxonomy(category: Column, genres: Sequence[str] = presets.GENRES) -> Column:
    """True when the category is exactly one of the genres."""
    return F.coalesce(category.isin(list(genres)), F.lit(False))
