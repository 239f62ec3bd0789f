"""Stretches of a text that repeat themselves, found by catchers over power-of-two blocks of words.

A word sequence with period ``p`` over at least ``2 p`` words is a run of squares. As soon as a block of
``2^k`` words is complete, it becomes a catcher that watches the words after it for its own content at
distances from ``2^(k+1) - 1`` to ``2^(k+2) - 2``. A square with such a period holds a whole aligned block, so
one of its catchers meets it. From there suffix comparisons advance to both sides for as long
as words ``p`` apart are equal, which merges the squares found into one run of full length. A
text has at most two distances per word and level to watch. The catchers of a level advance
together in numpy, for all texts of a chunk; a mark between texts that equals nothing else ends every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tvlens.llm.words import find_words, joined, mix64, polynomials

#: Words that a run has at least, whatever its period.
LEAST = 12


def _catch(level: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of blocks of ``2^k`` words and the distances at which their content comes again.

    ``level`` has the hash of every run of ``2^k`` words. Of blocks next to each other that repeat at the same distance
    only the first counts.
    """
    low, high = (1 if k == 1 else 2 ** (k + 1) - 1), 2 ** (k + 2) - 2
    blocks = level[::2**k]
    after = np.concatenate([level, np.zeros(high + 1, np.uint64)])
    again = np.lib.stride_tricks.sliding_window_view(after[low:], high - low + 1)[:len(level):2**k] == blocks[:, None]
    again[1:] &= ~again[:-1].copy()
    block, distance = np.nonzero(again)
    return block << k, distance + low


def _advance(same: np.ndarray, hashes, at: np.ndarray, period: np.ndarray, longest: int, back: bool) -> np.ndarray:
    """Words from ``at`` on (or before it) that equal those ``period`` later."""
    count = np.zeros(len(at), np.int64)
    for step in (1 << np.arange(int(longest).bit_length())[::-1]):
        first = at - count - step if back else at + count
        fits = (first >= 0) & (first + step + period <= same)
        i, p = first[fits], period[fits]
        fits[fits] = hashes(i, i + step) == hashes(i + p, i + p + step)
        count[fits] += step
    return count


def find_runs(words: np.ndarray, longest: int, least: int = LEAST) -> np.ndarray:
    """Rows of start, length and smallest period of all runs of a sequence, in this order.

    A run has at least ``least`` words and twice its period, and no word next to it keeps the period. ``longest``
    bounds the length of a run. ``least`` is at least 12, for the shortest periods to be seen.
    """
    hashes, n, found = polynomials(words), len(words), [np.empty((0, 3), np.int64)]
    k = 1
    while k == 1 or 2 * (2 ** (k + 1) - 1) <= longest:
        starts = np.arange(n - 2**k + 1) if n >= 2**k else np.empty(0, np.int64)
        block, period = _catch(hashes(starts, starts + 2**k), k) if len(starts) else (starts, starts)
        first = block - _advance(n, hashes, block, period, longest, back=True)
        last = block + _advance(n, hashes, block, period, longest, back=False)
        length = last - first + period
        good = length >= np.maximum(least, 2 * period)
        found.append(np.stack([first, length, period], axis=1)[good])
        k += 1
    # The same stretch may also repeat at multiples of its period.
    rows = np.unique(np.concatenate(found), axis=0)
    return rows[np.concatenate([[True], (np.diff(rows[:, :2], axis=0) != 0).any(axis=1)])[:len(rows)]]


def collapse_runs(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """``doc_id``, the ``runs`` of each text (``start``, ``length``, ``period`` in words) and ``kept``.

    ``docs`` has ``doc_id`` and ``text``. ``kept`` holds the words, joined by one space, without those that a run
    has after its first period. Null and texts without words have no runs and keep an empty text;
    repeated rows stay.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    schema = pa.schema([("doc_id", pa.int64()), ("runs", pa.list_(run)), ("kept", pa.string())])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for data, text_ends in joined(batch["text"].to_pylist()):
                starts, ends, hashes = find_words(data)
                docs_at = np.concatenate([[0], np.searchsorted(starts, text_ends)])
                n = len(text_ends)
                # One mark after each text; word i of text d has the place i + d.
                marked = np.insert(hashes, docs_at[1:], mix64(np.arange(n, dtype=np.uint64) + np.uint64(1 << 40)))
                runs = find_runs(marked, int(np.diff(docs_at).max(initial=0)), least)
                doc = np.searchsorted(docs_at[1:] + np.arange(n), runs[:, 0], "right")
                change = np.zeros(len(hashes) + 1, np.int64)
                np.add.at(change, runs[:, 0] - doc + runs[:, 2], 1)
                np.add.at(change, runs[:, 0] - doc + runs[:, 1], -1)
                keep = np.cumsum(change)[:-1] == 0
                # The bytes of kept words and one space after each.
                edge = np.zeros(len(data) + 1, np.int8)
                edge[starts[keep]] += 1
                edge[ends[keep] + 1] -= 1
                byte = np.cumsum(edge[:-1], dtype=np.int8) > 0
                spaced = data.copy()
                spaced[ends] = 32
                out, cuts = spaced[byte].tobytes(), np.concatenate([[0], np.cumsum(byte)[text_ends - 1]])
                offsets = np.searchsorted(doc, np.arange(n + 1)).astype(np.int32)
                fields = [pa.array(c) for c in (runs[:, 0] - docs_at[doc] - doc, runs[:, 1], runs[:, 2])]
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(at, n), pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(fields, fields=list(run))),
                    pa.array([out[a:max(a, b - 1)] for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary()).cast(pa.string())], schema=schema)
                at += n

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        collapse, "doc_id long, runs array<struct<start: long, length: long, period: long>>, kept string")
