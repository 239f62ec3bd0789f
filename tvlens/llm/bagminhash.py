"""Near-duplicates by weighted Jaccard similarity of word shingles, with BagMinHash signatures.

A shingle that occurs ``w`` times has the weight ``w``. The idea (Ertl, "BagMinHash", KDD 2018) is
a Poisson process over the weights of each shingle: every point has a time, a weight and one of the
signature's registers, points above the shingle's weight don't count, and a register keeps its
earliest point. Two texts then agree in a register with a probability equal to their weighted
similarity. The weights are split into ranges that double in size, each with a process of its own,
so that heavy shingles cost little more than others, and a process ends as soon as its time passes
the latest register. All texts of a chunk are worked on at once in numpy.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from tvlens.llm.linking import near_classes
from tvlens.llm.words import mix64, shingles

BANDS, ROWS = 24, 5
SIMILARITY = 0.8
STEP = np.uint64(0x9E3779B97F4A7C15)
#: Points drawn at once, in all and for one process.
POINTS, MOST_POINTS = 1 << 16, 64


def signatures(bags: list[tuple[np.ndarray, np.ndarray]], size: int = BANDS * ROWS) -> np.ndarray:
    """Register times of bags given as distinct hashes and their counts; infinite for an empty bag."""
    counts = np.concatenate([np.empty(0, np.int64), *(c for _, c in bags)]).astype(np.int64)
    hashes = np.concatenate([np.empty(0, np.uint64), *(h for h, _ in bags)])
    bag = np.repeat(np.arange(len(bags)), [len(h) for h, _ in bags])
    # Range k holds the weights from 2^k to 2^(k+1) - 1 and has 2^k points per unit of time.
    parts = [(k, np.flatnonzero(counts >= 1 << k)) for k in range(int(counts.max(initial=0)).bit_length())]
    level = np.concatenate([np.empty(0, np.int64), *(np.full(len(i), k) for k, i in parts)]).astype(np.int64)
    of = np.concatenate([np.empty(0, np.int64), *(i for _, i in parts)]).astype(np.int64)
    state, bag, above = mix64(hashes[of] + (level + 1).astype(np.uint64) * STEP), bag[of], counts[of] - (1 << level) + 1
    time, rate = np.zeros(len(of)), np.exp2(level)
    registers = np.full((len(bags), size), np.inf)
    flat = registers.reshape(-1)
    while len(bag):
        # Few processes are left for short texts, which need many points: these are drawn together.
        n = min(MOST_POINTS, max(1, POINTS // len(bag)))
        draw = mix64(state[:, None] + np.arange(1, n + 1, dtype=np.uint64) * STEP)
        state = state + np.array([n], np.uint64) * STEP
        waits = -np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) / 2**53) / rate[:, None]
        waits[:, 0] += time
        times = np.cumsum(waits, axis=1)
        other = mix64(draw ^ STEP)
        weight = (other >> np.uint64(32)) & (rate.astype(np.uint64) - np.uint64(1))[:, None]
        at = bag[:, None] * size + ((other & np.uint64(0xFFFFFFFF)) % np.uint64(size)).astype(np.int64)
        counted = weight.astype(np.int64) < above[:, None]
        np.minimum.at(flat, at[counted], times[counted])
        time = times[:, -1]
        open_ = time < registers.max(axis=1)[bag]
        state, bag, above, time, rate = state[open_], bag[open_], above[open_], time[open_], rate[open_]
    return registers


def band_keys(registers: np.ndarray, rows: int = ROWS) -> np.ndarray:
    """One 64-bit key for each group of ``rows`` registers."""
    bits = registers.view(np.uint64).reshape(len(registers), -1, rows)
    keys = np.zeros(bits.shape[:2], np.uint64) + np.arange(bits.shape[1], dtype=np.uint64)
    for i in range(rows):
        keys = mix64(keys * STEP + bits[..., i])
    return keys.view(np.int64)


def bag(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of a text's word hashes, in order, and how often each occurs."""
    return np.unique(shingles(hashes), return_counts=True)


def occurrences(hashes: np.ndarray) -> np.ndarray:
    """A text's shingles as a set: the second, third and later occurrences of a shingle are elements of their own.

    The Jaccard similarity of two such sets is the weighted one of the bags.
    """
    found, counts = bag(hashes)
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.sort(mix64(np.repeat(found, counts) + nth.astype(np.uint64) * STEP))


def bag_bands(chunk: list[np.ndarray]) -> list[np.ndarray]:
    """Band keys of texts given as word hashes."""
    return list(band_keys(signatures([bag(h) for h in chunk])))


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id`` and ``class_id`` of every document, by weighted similarity of five-word shingles.

    A text with fewer than five words is one shingle. At a similarity of 0.8 a pair shares a band
    with a probability of 0.9999. See ``near_classes`` for nulls, empty texts and copies.
    """
    return near_classes(docs, bag_bands, occurrences, similarity).select("doc_id", "class_id")
