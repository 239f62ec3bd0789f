"""Document fingerprints with MinHash over word shingles.

A fingerprint holds, for each of many universal hash functions, the least value over the shingles
of a text (16 bits of it); the share of equal places estimates the Jaccard similarity of two texts.
Near-duplicates come from bands of the fingerprint that documents share, checked on the texts.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tvlens.llm.linking import near_classes
from tvlens.llm.words import chunks, hash_words, mix64, shingles

PERMUTATIONS, BANDS = 128, 25
SIMILARITY = 0.8
BLOCK = 2048
_DRAWS = np.random.default_rng(23).integers(0, 2**64, (2, PERMUTATIONS), dtype=np.uint64)
MULTIPLIERS, SHIFTS = _DRAWS[0] | np.uint64(1), _DRAWS[1]


def minhash(hashes: np.ndarray) -> np.ndarray:
    """Least value under each permutation of a text's shingles, given its word hashes; all ones without words."""
    least = np.full(PERMUTATIONS, 2**64 - 1, np.uint64)
    found = shingles(hashes)
    for at in range(0, len(found), BLOCK):
        values = found[at:at + BLOCK, None] * MULTIPLIERS
        values += SHIFTS
        np.minimum(least, values.min(axis=0), out=least)
    return least


def short(least: np.ndarray) -> np.ndarray:
    """16 well-mixed bits of each value, equal for equal values."""
    return (mix64(least) & np.uint64(0xFFFF)).astype("<u2")


def fingerprint(text: str) -> np.ndarray:
    """The fingerprint of one text as an array."""
    return short(minhash(hash_words(text)))


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal places of two fingerprints."""
    return float((a == b).mean())


def minhash_bands(chunk: list[np.ndarray]) -> list[np.ndarray]:
    """Band keys, five permutations each, of texts given as word hashes."""
    out = []
    for h in chunk:
        rows = minhash(h)[:BANDS * 5].reshape(BANDS, 5)
        key = np.arange(BANDS, dtype=np.uint64)
        for i in range(5):
            key = mix64(key * np.uint64(0x9E3779B97F4A7C15) + rows[:, i])
        out.append(key.view(np.int64))
    return out


def similar_documents(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id`` and ``class_id`` of every document, by Jaccard similarity of five-word shingles."""
    return near_classes(docs, minhash_bands, lambda h: np.unique(shingles(h)), similarity).select("doc_id", "class_id")


def with_next(docs: DataFrame, parts: int) -> DataFrame:
    """Rows of ``docs`` (``doc_id``, ``text``) dealt to stretches of ids, each followed by its successor.

    Order is descending ``doc_id``, and the first document follows the last. Each text is moved
    once: ``stretch`` says where to, and the first document of a stretch is also sent, marked
    ``guest``, to the stretch before it. Ids are cut at quantiles, of which the driver gets one
    number per stretch.
    """
    ids = docs.select("doc_id")
    cuts = ids.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)], 10_000)).first()[0]
    cuts = np.unique(np.array(cuts if cuts is not None else [], np.int64))

    def stretch(s: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, s.to_numpy(np.int64)).astype(np.int32))

    dealt = F.pandas_udf(stretch, "int")
    tops = ids.groupBy(dealt("doc_id").alias("stretch")).agg(F.max("doc_id").alias("top")).orderBy("stretch").collect()
    before = {r["top"]: tops[(i + 1) % len(tops)]["stretch"] for i, r in enumerate(tops)}
    names, targets = np.array(list(before), np.int64), np.array(list(before.values()), np.int32)

    def visits(s: pd.Series) -> pd.Series:
        """Stretch that a document visits as a guest, -1 for none."""
        values = s.to_numpy(np.int64)
        at = np.minimum(np.searchsorted(names, values), max(len(names) - 1, 0))
        return pd.Series(np.where(names[at] == values, targets[at], -1).astype(np.int32) if len(names) else values.astype(np.int32))

    return (docs.select("doc_id", "text", dealt("doc_id").alias("own"), F.pandas_udf(visits, "int")("doc_id").alias("visited"))
            .select("doc_id", "text", F.explode(F.array_compact(F.array(
                F.struct(F.col("own").alias("stretch"), F.lit(False).alias("guest")),
                F.when(F.col("visited") >= 0, F.struct(F.col("visited").alias("stretch"), F.lit(True).alias("guest")))))).alias("to"))
            .select("to.stretch", "to.guest", "doc_id", "text")
            .repartition(parts, "stretch").sortWithinPartitions("stretch", "guest", F.desc("doc_id")))


def edit_report(docs: DataFrame, parts: int) -> DataFrame:
    """Fingerprints of every text and of the text with its second half replaced by the next document's start.

    Null counts as empty. Returns ``doc_id``, ``n_chars``, ``edited_sha256``, both fingerprints (base64) and
    the likeness of the first to the second (``near_edited``) and to the next document's (``near_next``).
    Of rows with equal ids any may come first.
    """
    fields = [("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
              ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # stretch, id, text and fingerprint of the row before
        for batch in batches:
            rows = []
            for stretch, guest, doc_id, text in zip(*(batch.column(i) for i in range(4)), strict=True):
                stretch, guest, doc_id, text = stretch.as_py(), guest.as_py(), doc_id.as_py(), text.as_py() or ""
                mark = last[3] if last and last[2] == text else fingerprint(text)
                if last and last[0] == stretch and not last[4]:
                    _, name, own, print_, _ = last
                    half = len(own) // 2
                    edited = own[:len(own) - half] + text[:half]
                    changed = print_ if edited == own else fingerprint(edited)
                    rows.append((name, len(own), hashlib.sha256(edited.encode()).hexdigest(),
                                 base64.b64encode(print_.tobytes()).decode(), base64.b64encode(changed.tobytes()).decode(),
                                 likeness(print_, changed), likeness(print_, mark)))
                last = stretch, doc_id, text, mark, guest
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, (_, t) in enumerate(fields)],
                                             schema=pa.schema(fields))

    return with_next(docs, parts).mapInArrow(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double")
