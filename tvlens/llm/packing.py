"""Packing documents into training sequences along a space-filling curve.

A document's tokens are hashed into a vector, which a fixed random projection takes to three
dimensions; its place on a Hilbert curve through that space orders the corpus, so that documents
with similar words become neighbours. The ordered token stream is cut into sequences of full
length. Only short rows (place, id, length) are sorted: each task counts the tokens of its range,
the totals of the ranges give every document its place in the stream, and a document is then cut
wherever a sequence ends. Only the last sequence of a corpus needs padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tvlens.llm.words import find_words, joined, mix64
from tvlens.session import cut_lineage

DIMS, BITS, FEATURES = 3, 20, 4096
#: Units whose tokens a worker remembers, a bound on its memory (some 50 bytes for each), and how many new ones are tokenized at once.
MOST_UNITS, AT_ONCE = 2_000_000, 200
#: What the last token of a word ends with.
WORD_END = "</w>"
LETTERS, MARKS = np.isin(np.arange(256), list(range(97, 123))), np.isin(np.arange(256), list(b'.,;:!?()"-'))


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of points with integer coordinates below ``2 ** bits``.

    Skilling's transform (AIP Conference Proceedings 707, 2004), for all points at once.
    """
    x = points.astype(np.int64).T.copy()
    n = len(x)
    for b in range(bits - 1, 0, -1):
        q, low = 1 << b, (1 << b) - 1
        for i in range(n):
            swap = np.where(x[i] & q, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(x[i] & q, low, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> b & 1, (1 << b) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (x[i] >> b & 1)
    return key


def places(ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hilbert keys of documents whose token ids lie one after the other, each up to its end."""
    projection = np.random.default_rng(11).normal(size=(FEATURES, DIMS)).astype(np.float32)
    sums = np.concatenate([np.zeros((1, DIMS)), np.cumsum(
        projection[mix64(ids.astype(np.uint64)) % np.uint64(FEATURES)], axis=0, dtype=np.float64)])
    starts = np.concatenate([[0], ends[:-1]])
    means = (sums[ends] - sums[starts]) / np.maximum(ends - starts, 1)[:, None]
    return hilbert_key(np.clip((np.tanh(2 * means.round(9)) + 1) / 2 * (1 << BITS), 0, (1 << BITS) - 1))


def split_units(data: np.ndarray, text_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts in lower case with a space between letters and the punctuation next to them, and where they now end.

    More words are then the same. Only A-Z is folded; texts that may name a special token stay as they are.
    """
    if b"<|" in (raw := data.tobytes()):
        return data, text_ends
    data = np.frombuffer(raw.lower(), np.uint8)
    letter, mark = LETTERS[data], MARKS[data]
    cuts = np.flatnonzero((letter[:-1] & mark[1:]) | (mark[:-1] & letter[1:])) + 1
    return np.insert(data, cuts, 32), text_ends + np.searchsorted(cuts, text_ends)


class Numbering:
    """Numbers distinct 64-bit hashes from 0 in the order in which they are added, up to ``most`` of them.

    A table with open addressing in arrays, so that many hashes are looked up at once and each takes few bytes.
    """

    def __init__(self, most: int):
        self.most, self.size = most, 0
        self.hashes = np.empty(most, np.uint64)
        self.cells = np.full(1 << (2 * most).bit_length(), -1, np.int32)
        self.mask = np.uint64(len(self.cells) - 1)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash, -1 where it has none."""
        at = hashes & self.mask
        found = self.cells[at]
        left = np.flatnonzero(found >= 0)
        while len(left := left[self.hashes[found[left]] != hashes[left]]):
            at[left] = at[left] + np.uint64(1) & self.mask
            found[left] = self.cells[at[left]]
            left = left[found[left] >= 0]
        return found

    def add(self, hashes: np.ndarray) -> None:
        """Number distinct hashes that have no number yet."""
        numbers = np.arange(self.size, self.size + len(hashes), dtype=np.int32)
        self.hashes[numbers] = hashes
        self.size += len(hashes)
        at = hashes & self.mask
        while len(numbers):
            free = self.cells[at] < 0
            self.cells[at[free]] = numbers[free]
            left = self.cells[at] != numbers  # the cell is another's
            at, numbers = at[left] + np.uint64(1) & self.mask, numbers[left]


class CachedTokenizer:
    """Token ids of texts, tokenizing a unit (a word or the punctuation next to it) only when it is first met.

    Right for tokenizers that fold A-Z, drop white space, part letters from punctuation and never join words, as
    those do that end words with a mark; special tokens are added nowhere. What is known starts anew after ``MOST_UNITS``.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)  # tokens that end a word
        self.last[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        self.forget()

    def forget(self, room: int = 0) -> None:
        """Drop all units and make room for ``MOST_UNITS``, or for more if so many come at once."""
        self.units = Numbering(max(MOST_UNITS, room))
        self.ids, self.starts = np.empty(1 << 20, np.uint32), np.zeros(self.units.most + 1, np.int64)

    def _together(self, words: list[str]) -> tuple[list[int], np.ndarray]:
        """Ids of words of letters only, which are never split further, one after the other, and how many each has."""
        ids = self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids
        ends = np.flatnonzero(self.last[ids]) + 1
        return (ids, np.diff(ends, prepend=0)) if len(ends) == len(words) else self._apart(words)

    def _apart(self, units: list[str]) -> tuple[list[int], np.ndarray]:
        """The same for any units."""
        coded = [e.ids for e in self.tokenizer.encode_batch_fast(units, add_special_tokens=False)]
        return list(chain.from_iterable(coded)), np.array([len(c) for c in coded], np.int64)

    def learn(self, units: list[str], hashes: np.ndarray) -> None:
        """Tokenize units that are new."""
        plain = np.array([u.isalpha() and u.lower().isalpha() for u in units])
        order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
        units = [units[i] for i in order.tolist()]
        words, others = units[:plain.sum()], units[plain.sum():]
        coded = [self._together(words[i:i + AT_ONCE]) for i in range(0, len(words), AT_ONCE)] + [self._apart(others)]
        ids = np.fromiter(chain.from_iterable(ids for ids, _ in coded), np.uint32)
        first, start = self.units.size, self.starts[self.units.size]
        self.units.add(hashes[order])
        self.starts[first + 1:self.units.size + 1] = start + np.cumsum(np.concatenate([n for _, n in coded]))
        if start + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids[:start], np.empty(start + 2 * len(ids), np.uint32)])
        self.ids[start:start + len(ids)] = ids

    def encode(self, data: np.ndarray, text_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a chunk in one array, and where each text ends in it."""
        data, text_ends = split_units(data, text_ends)
        begins, ends, hashes = find_words(data)
        codes, distinct = pd.factorize(hashes)
        slots = self.units.find(distinct)
        if self.units.size + np.count_nonzero(slots < 0) > self.units.most:
            self.forget(len(distinct))
            slots = self.units.find(distinct)
        if len(new := np.flatnonzero(slots < 0)):
            first = np.empty(len(distinct), np.int64)
            first[codes[::-1]] = np.arange(len(codes))[::-1]
            raw, at = data.tobytes(), first[new]
            found = b" ".join([raw[a:b] for a, b in zip(begins[at].tolist(), ends[at].tolist(), strict=True)])
            self.learn(found.decode("utf-8", "replace").split(" "), distinct[new])
            slots = self.units.find(distinct)
        slots = slots[codes]
        starts = self.starts[slots]
        lengths = self.starts[slots + 1] - starts
        after = np.concatenate([[0], np.cumsum(lengths)])
        within = np.arange(after[-1]) - np.repeat(after[:-1] - starts, lengths)
        return self.ids[within], after[np.searchsorted(begins, text_ends)]


@cache
def tokenizer_at(path: str) -> CachedTokenizer:
    """The tokenizer of a file, kept for the next task of the same Python worker."""
    return CachedTokenizer(path)


def tokenized(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """``doc_id``, ``place`` on the curve, ``tokens`` and their ``ids`` (binary, 32 bits each), ended by ``end_id``."""
    out = pa.schema([("doc_id", pa.int64()), ("place", pa.int64()), ("tokens", pa.int64()), ("ids", pa.binary())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = tokenizer_at(tokenizer)
        for batch in batches:
            start = 0
            for text, text_ends in joined(batch["text"].to_pylist()):
                ids, ends = coder.encode(text, text_ends)
                marks = ends + np.arange(1, len(ends) + 1)
                data = np.insert(ids, ends, end_id).astype("<u4")
                cuts = np.concatenate([[0], marks])
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(start, len(ends)), pa.array(places(data, marks)), pa.array(np.diff(cuts)),
                    pa.array([data[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)])], schema=out)
                start += len(ends)

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        encode, "doc_id long, place long, tokens long, ids binary")


def stream_offsets(sized: DataFrame) -> DataFrame:
    """Adds ``at``, the tokens before each row in the order of ``place`` and ``row``; ``tokens`` counts its own."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = 0
        for b in batches:
            run = b["tokens"].cumsum()
            yield b.assign(within=run - b["tokens"] + before)
            before += int(run.iloc[-1]) if len(b) else 0

    ranged = sized.repartitionByRange("place", "row").sortWithinPartitions("place", "row")
    counted = cut_lineage(ranged.mapInPandas(count, "row long, tokens long, place long, within long")
                          .withColumn("range", F.spark_partition_id()))
    # One row per range, that is per task.
    totals = counted.groupBy("range").agg(F.sum("tokens").alias("n")).orderBy("range").toPandas()
    starts = counted.sparkSession.createDataFrame(
        pd.DataFrame({"range": totals["range"], "first": totals["n"].cumsum() - totals["n"]}), "range int, first long")
    return counted.join(F.broadcast(starts), "range").select("row", (F.col("first") + F.col("within")).alias("at"))


def pack(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces of documents in sequences of ``length`` tokens.

    ``docs`` has ``doc_id`` and ``text``; null is an empty text, which still has its end token.
    ``tokenizer`` is the path of a tokenizers file that every executor can read. Returns
    ``doc_id``, ``start`` (tokens of the document before the piece), ``length``, ``ids`` (binary, 32
    bits each, little-endian), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    Repeated rows are packed as often as they occur. Only the last sequence is shorter.
    """
    coded = cut_lineage(tokenized(docs, tokenizer, end_id).withColumn("row", F.monotonically_increasing_id()))
    placed = coded.join(stream_offsets(coded.select("row", "tokens", "place")), "row")
    first, last = F.floor(F.col("at") / length), F.floor((F.col("at") + F.col("tokens") - 1) / length)
    pieces = placed.withColumn("sequence_id", F.explode(F.sequence(first, last)))
    begin = F.greatest(F.col("at"), F.col("sequence_id") * length)
    size = F.least(F.col("at") + F.col("tokens"), (F.col("sequence_id") + 1) * length) - begin
    start = begin - F.col("at")
    return pieces.select("doc_id", start.alias("start"), size.alias("length"),
                         F.substring("ids", (start * 4 + 1).cast("int"), (size * 4).cast("int")).alias("ids"),
                         F.col("tokens").alias("doc_tokens"), "sequence_id",
                         (begin - F.col("sequence_id") * length).alias("offset"))
