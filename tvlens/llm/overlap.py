"""Joining documents whose sets of word n-grams overlap, in tiles of sets of similar size.

Sets that can be alike have similar sizes, so documents meet in tiles by size. There the bits in which
two hashed bitmaps differ bound the overlap from above, and only pairs that may still reach the limit
have their sorted arrays intersected (``linking``). What meets in a tile shares one of ``BANDS`` keys,
each the least n-grams under ``ROWS`` random orders: two sets that are alike to 0.85 share none
with a probability below 1e-9, about that of a collision of hashes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tvlens.llm.linking import near_classes
from tvlens.llm.words import mix64, shingles

GRAM, LEAST = 4, 0.85
BANDS, ROWS = 29, 4
MULTIPLIERS = np.random.default_rng(31).integers(0, 2**64, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)


def least_keys(sets: list[np.ndarray]) -> np.ndarray:
    """``BANDS`` keys for each set of hashes; those of an empty set mean nothing."""
    sets = [s if len(s) else np.zeros(1, np.uint64) for s in sets]
    flat = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[None], len(sets), axis=0)
    for i, factor in enumerate(MULTIPLIERS):
        band = i // ROWS
        keys[:, band] = mix64(keys[:, band] * MULTIPLIERS[0] + np.minimum.reduceat(flat * factor, starts))
    return keys.view(np.int64)


def linked_documents(docs: DataFrame, gram: int = GRAM, least: float = LEAST) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links lead to, of every document.

    ``docs`` has ``doc_id``, unique, and ``text``. Its set holds the different runs of ``gram`` words, A-Z in
    lower case; a text with fewer words is one run. Documents are linked if their sets are alike to at
    least ``least`` (Jaccard, not below 0.85 for the keys to be sure). Null and texts without words have an
    empty set, which is linked with nothing.
    """
    found = near_classes(docs, lambda chunk: list(least_keys([_grams(h, gram) for h in chunk])), lambda h: _grams(h, gram), least,
                         fold=True, empty_alike=False)
    return found.select("doc_id", F.col("size").alias("n_shingles"), F.col("class_id").alias("component_id"))


def _grams(hashes: np.ndarray, gram: int) -> np.ndarray:
    return np.unique(shingles(hashes, gram))
