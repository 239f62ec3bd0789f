"""Phrases whose words come together more often than by chance, counted as stripes.

A stripe is what follows a prefix: an associative array of next words and how often each comes.
Tasks build stripes of their texts in numpy and Spark merges them element by element, so that no
task holds the whole stripe of a frequent word. The merged stripes give all that scoring needs: the extensions of a
phrase, the total of a prefix, and the most frequent phrase that contains another one.

A phrase can only be frequent if its parts are. So words are counted first, then pairs of
frequent words, then triples of frequent pairs, then longer phrases of frequent triples. The tasks know frequent parts from a
bitmap of bounded size; what it lets through by mistake is counted, too, and goes with the other rare phrases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tvlens.llm.words import BASE, find_words, joined, mix64
from tvlens.session import cut_lineage

#: Words of the longest phrase, and how often a phrase must occur.
LONGEST, LEAST = 5, 100
UNKNOWN = "und"
#: Bits of the largest bitmap (16 MB), and different words or pairs that a task holds before it sends their counts.
MOST_BITS, HELD = 1 << 27, 1 << 20
#: Where a piece of text ends, beside the line ends.
MARKS = np.isin(np.arange(256), list(b".,;:!?"))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Language, bytes, and the start, end, hash and piece of every word, of the texts of each language in a batch."""
    for batch in batches:
        langs = batch["lang"].to_pylist()
        texts = batch["text"].to_pylist()
        for lang in sorted(set(langs)):
            for data, _ in joined([t for t, own in zip(texts, langs, strict=True) if own == lang], fold=True):
                data = np.where(MARKS[data], np.uint8(10), data)
                starts, ends, hashes = find_words(data)
                yield lang, data, starts, ends, hashes, np.cumsum((data >= 10) & (data <= 13))[starts]


def _follow(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hash of a phrase from those of its prefix and its last word."""
    return mix64(hashes * np.uint64(BASE) + words)


def _frequent(keys: DataFrame) -> np.ndarray:
    """Bitmap, as 64-bit words, of the column ``key``; at most ``MOST_BITS`` reach the driver, whatever the input."""
    size = min(MOST_BITS, max(1 << 16, 1 << (16 * keys.count()).bit_length()))
    at = F.col("key").bitwiseAND(F.lit(size - 1))
    rows = (keys.groupBy(F.shiftright(at, 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(key & 63 as int))")).alias("bits")).toPandas())
    out = np.zeros(size // 64, np.uint64)
    out[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).view(np.uint64)
    return out


def _known(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes & np.uint64(len(bitmap) * 64 - 1)
    return (bitmap[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1


def count_words(texts: DataFrame) -> DataFrame:
    """``lang``, ``word``, its ``key`` and how often it occurs (``n``)."""
    schema = pa.schema([("lang", pa.string()), ("word", pa.string()), ("key", pa.int64()), ("n", pa.int64())])

    def send(held: dict[tuple[str, int], list]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([
            pa.array([lang for lang, _ in held], pa.string()), pa.array([w for w, _ in held.values()], pa.binary()).cast(pa.string()),
            pa.array(np.array([key for _, key in held], np.uint64).view(np.int64)), pa.array([n for _, n in held.values()], pa.int64())], schema=schema)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {}
        for lang, data, starts, ends, hashes, _ in _pieces(batches):
            keys, first, counts = np.unique(hashes, return_index=True, return_counts=True)
            text = data.tobytes()
            for key, a, b, n in zip(keys.tolist(), starts[first].tolist(), ends[first].tolist(), counts.tolist(), strict=True):
                if known := held.get((lang, key)):
                    known[1] += n
                else:
                    held[lang, key] = [text[a:b], n]
            if len(held) > HELD // 4:
                yield send(held)
                held = {}
        yield send(held)

    rows = texts.mapInArrow(count, "lang string, word string, key long, n long")
    return rows.groupBy("lang", "word").agg(F.first("key").alias("key"), F.sum("n").alias("n"))


def count_pairs(texts: DataFrame, words: np.ndarray) -> DataFrame:
    """Merged stripes of single words: ``lang``, the hashes ``prefix`` and ``next``, and ``n``; of known words only."""
    schema = pa.schema([("lang", pa.string()), ("prefix", pa.int64()), ("next", pa.list_(pa.int64())), ("n", pa.list_(pa.int64()))])

    def merged(parts: list[tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        prefix, after, n = (np.concatenate(c) for c in zip(*parts, strict=True))
        _, first, code = np.unique(_follow(prefix, after), return_index=True, return_inverse=True)
        return prefix[first], after[first], np.bincount(code, n, len(first)).astype(np.int64)

    def send(lang: str, parts: list[tuple]) -> pa.RecordBatch:
        prefix, after, n = merged(parts)
        order = np.argsort(prefix, kind="stable")
        starts = np.flatnonzero(np.concatenate([[True], np.diff(prefix[order]) != 0])[:len(prefix)])
        offsets = pa.array(np.append(starts, len(prefix)).astype(np.int32))
        return pa.RecordBatch.from_arrays([
            pa.array([lang] * len(starts), pa.string()), pa.array(prefix[order][starts].view(np.int64)),
            pa.ListArray.from_arrays(offsets, pa.array(after[order].view(np.int64))), pa.ListArray.from_arrays(offsets, pa.array(n[order]))], schema=schema)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = {}, 0  # size: pairs since the last merge
        for lang, _, _, _, hashes, piece in _pieces(batches):
            known = _known(words, hashes)
            at = np.flatnonzero(known[:-1] & known[1:] & (piece[:-1] == piece[1:]))
            held.setdefault(lang, []).append((hashes[at], hashes[at + 1], np.ones(len(at), np.int64)))
            size += len(at)
            if size > HELD // 2:
                held, size = {own: [merged(parts)] for own, parts in held.items()}, 0
                if sum(len(p[0][0]) for p in held.values()) > HELD:
                    yield from (send(own, parts) for own, parts in held.items())
                    held = {}
        yield from (send(own, parts) for own, parts in held.items())

    stripes = texts.mapInArrow(count, "lang string, prefix long, next array<long>, n array<long>")
    return (stripes.select("lang", "prefix", F.inline(F.arrays_zip("next", "n"))).groupBy("lang", "prefix", "next").agg(F.sum("n").alias("n")))


def count_longer(texts: DataFrame, frequent: np.ndarray, size: int, longest: int) -> DataFrame:
    """Merged stripes of phrases: ``lang``, ``prefix``, ``next``, the ``key`` of the whole and ``n``.

    For phrases of up to ``longest`` words in which all phrases of ``size`` words are known to be frequent.
    """
    schema = pa.schema([("lang", pa.string()), ("prefix", pa.string()), ("next", pa.string()), ("key", pa.int64()), ("n", pa.int64())])

    def send(held: dict[tuple, list]) -> pa.RecordBatch:
        split = [p.rsplit(b" ", 1) for p, _ in held.values()]
        return pa.RecordBatch.from_arrays([pa.array([lang for lang, _ in held], pa.string()), *(
            pa.array([s[i] for s in split], pa.binary()).cast(pa.string()) for i in (0, 1)), pa.array(np.array([key for _, key in held], np.uint64).view(np.int64)), pa.array([n for _, n in held.values()], pa.int64())], schema=schema)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {}
        for lang, data, starts, ends, hashes, piece in _pieces(batches):
            phrase, text = hashes, data.tobytes()
            for words in range(2, size + 1):
                phrase = _follow(phrase[:-1], hashes[words - 1:])
            good = part = _known(frequent, phrase) & (piece[:1 - size] == piece[size - 1:])
            for words in range(size + 1, longest + 1):
                good = good[:-1] & part[words - size:]
                phrase = _follow(phrase[:-1], hashes[words - 1:])
                at = np.flatnonzero(good)
                keys, first, counts = np.unique(phrase[at], return_index=True, return_counts=True)
                for key, i, n in zip(keys.tolist(), at[first].tolist(), counts.tolist(), strict=True):
                    if known := held.get((lang, key)):
                        known[1] += n
                    else:
                        held[lang, key] = [b" ".join([text[starts[j]:ends[j]] for j in range(i, i + words)]), n]
            if len(held) > HELD // 4:
                yield send(held)
                held = {}
        yield send(held)

    rows = texts.mapInArrow(count, "lang string, prefix string, next string, key long, n long")
    return rows.groupBy("lang", "prefix", "next").agg(F.first("key").alias("key"), F.sum("n").alias("n"))


def _pair_keys(pairs: DataFrame) -> DataFrame:
    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            keys = _follow(b["prefix"].to_numpy().view(np.uint64), b["next"].to_numpy().view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64))], names=["key"])

    return pairs.select("prefix", "next").mapInArrow(follow, "key long")


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts would by chance.

    ``docs`` has ``text`` and ``lang`` (null: ``und``). A-Z is put in lower case. Phrases have 2 to ``longest`` words, stay within
    a piece of text between punctuation or line ends, and occur at least ``least`` times. A phrase cut in
    two has the score ``1000 * a * n / (l * r)``, rounded down, from its count, all words and the counts of both parts;
    its lowest cut counts. Phrases that never occur outside a longer one are left out. Returns ``lang``,
    ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``; ties go to the more frequent phrase, then by its bytes.
    """
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text").where("text is not null")
    words = cut_lineage(count_words(texts))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    words = cut_lineage(words.where(F.col("n") >= least))
    pairs = cut_lineage(count_pairs(texts, _frequent(words.select("key").distinct())).where(F.col("n") >= least))
    name = lambda column: words.select("lang", F.col("key").alias(column), F.col("word").alias(f"{column}_word"))
    named = (pairs.join(name("prefix"), ["lang", "prefix"]).join(name("next"), ["lang", "next"])
             .select("lang", F.col("prefix_word").alias("prefix"), F.col("next_word").alias("next"), "n"))
    triples = cut_lineage(count_longer(texts, _frequent(_pair_keys(pairs).distinct()), 2, min(3, longest)).where(F.col("n") >= least))
    longer = count_longer(texts, _frequent(triples.select("key").distinct()), 3, longest).where(F.col("n") >= least)
    stripes = cut_lineage(named.unionByName(triples.unionByName(longer).drop("key")).withColumn("phrase", F.concat_ws(" ", "prefix", "next")))
    counts = cut_lineage(words.select("lang", F.col("word").alias("phrase"), "n").unionByName(stripes.select("lang", "phrase", "n")))

    # A longer phrase with the same count leaves nothing to the one inside, and so does one with a single word more.
    rest = F.expr("substring(phrase, length(substring_index(phrase, ' ', 1)) + 2)")
    inside = (stripes.select("lang", F.col("prefix").alias("phrase"), "n").unionByName(stripes.select("lang", rest.alias("phrase"), "n"))
              .groupBy("lang", "phrase").agg(F.max("n").alias("most")))
    kept = stripes.join(inside, ["lang", "phrase"], "left").where("most is null or most < n").select("lang", "phrase", F.col("n").alias("a"))
    cuts = (kept.withColumn("k", F.explode(F.sequence(F.lit(1), F.size(F.split("phrase", " ")) - 1)))
            .withColumn("left", F.expr("substring_index(phrase, ' ', k)")).withColumn("right", F.expr("substring(phrase, length(left) + 2)")))
    part = lambda side, count: counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(count))
    scored = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).join(totals, "lang")
    wide = "cast({} as decimal(19, 0))".format
    score = F.expr(f"cast(1000 * {wide('a')} * {wide('n')} div ({wide('l')} * {wide('r')}) as bigint)")
    best = scored.withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
