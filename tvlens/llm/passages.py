"""Removing passages that an earlier document has too, by exact comparison of 50-word windows.

Every window has a minimiser: the least hash among its short word runs. Consecutive windows mostly
share it, and such a stretch, a super-k-mer, is treated as one. Equal windows have equal minimisers,
so only stretches whose minimiser occurs in two documents can hold a repeated window. Where all
stretches of a minimiser are equal, as inside a copied passage, the smallest document id settles
them. Only the others travel: each distinct stretch goes as one packed string of word hashes to the
bucket of its minimiser, where all windows are sorted to find the first document of each.

A bucket with very many distinct stretches (a passage that a large part of the corpus quotes in
different surroundings) is not gathered in one task: its windows are grouped by Spark, with partial
aggregation, to the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tvlens.llm.words import chunks, find_words, joined, mix64, rolling, run_polynomials
from tvlens.session import cut_lineage

WINDOW, RUN = 50, 11
#: Distinct stretches up to which a bucket is sorted in one task.
BUCKET = 2000


def least_of(values: np.ndarray, n: int) -> np.ndarray:
    """Minimum of every ``n`` consecutive values."""
    size = 1
    while size * 2 <= n:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - n + size], values[n - size:]) if n > size else values


def stretches(hashes: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Minimiser, content hash, first window and number of windows of each super-k-mer of a text."""
    run = min(RUN, window)
    if len(hashes) < window:
        return (np.empty(0, np.uint64), np.empty(0, np.uint64), *np.empty((2, 0), np.int64))
    least = least_of(rolling(hashes, run), window - run + 1)
    starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    counts = np.diff(np.append(starts, len(least)))
    content = run_polynomials(hashes, starts, starts + counts + window - 1)
    return least[starts], mix64(content ^ counts.astype(np.uint64)), starts, counts


def window_hashes(packed: list[np.ndarray], window: int) -> np.ndarray:
    """Hashes of all windows of packed strings, one after the other."""
    sizes = np.array([len(p) for p in packed])
    ends = np.cumsum(sizes)
    first = np.repeat(ends - sizes, sizes - window + 1)
    each = sizes - window + 1
    starts = first + np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
    return mix64(run_polynomials(np.concatenate(packed), starts, starts + window))


def _stretches(docs: DataFrame, window: int) -> DataFrame:
    schema = pa.schema([("doc_id", pa.int64()), ("mark", pa.int64()), ("content", pa.int64()), ("start", pa.int32()), ("windows", pa.int32())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, at = batch["doc_id"].to_numpy(zero_copy_only=False), 0
            for chunk in chunks(batch["text"].to_pylist()):
                found = [stretches(h, window) for h in chunk]
                mark, content, start, count = (np.concatenate(c) for c in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(ids[at:at + len(chunk)], [len(f[0]) for f in found])), pa.array(mark.view(np.int64)),
                    pa.array(content.view(np.int64)), pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32))], schema=schema)
                at += len(chunk)

    return docs.mapInArrow(cut, "doc_id long, mark long, content long, start int, windows int")


def _packed(docs: DataFrame, wanted: DataFrame, window: int) -> DataFrame:
    """Word hashes of the wanted stretches (``first``: document, start and windows) as binary strings."""
    fields = "mark long, content long, doc_id long, last long, distinct long, packed binary"
    schema = pa.schema([(f.split()[0], pa.binary() if "binary" in f else pa.int64()) for f in fields.split(", ")])
    lists = wanted.groupBy(F.col("first.doc_id").alias("doc_id")).agg(
        F.collect_list(F.struct("mark", "content", "last", "distinct", "first.start", "first.windows")).alias("wanted"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for chunk in chunks(batch["text"].to_pylist()):
                rows = []
                for i, hashes in enumerate(chunk, at):
                    name = batch["doc_id"][i].as_py()
                    for w in batch["wanted"][i].as_py():
                        words = hashes[w["start"]:w["start"] + w["windows"] + window - 1]
                        rows.append((w["mark"], w["content"], name, w["last"], w["distinct"], words.tobytes()))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)]
                                                 if rows else [pa.array([], t) for t in schema.types], schema=schema)
                at += len(chunk)

    return docs.join(lists, "doc_id").select("doc_id", "text", "wanted").mapInArrow(pack, fields)


def _sorted_buckets(packed: DataFrame, window: int) -> DataFrame:
    """First document of every window of the packed stretches, as an array per stretch."""
    schema = pa.schema([("mark", pa.int64()), ("content", pa.int64()), ("firsts", pa.list_(pa.int64()))])

    def settle(rows: pa.Table) -> pa.RecordBatch:
        strings = [np.frombuffer(p.as_py(), np.uint64) for p in rows["packed"]]
        each = np.array([len(s) - window + 1 for s in strings])
        marks = np.repeat(rows["mark"].to_numpy().view(np.uint64), each)
        doc = np.repeat(rows["doc_id"].to_numpy(), each)
        hashes = window_hashes(strings, window)
        order = np.lexsort((doc, hashes, marks))
        new = np.concatenate([[True], (np.diff(hashes[order]) != 0) | (np.diff(marks[order]) != 0)])
        firsts = np.empty(len(doc), np.int64)
        firsts[order] = doc[order][np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
        offsets = np.concatenate([[0], np.cumsum(each)]).astype(np.int32)
        return pa.RecordBatch.from_arrays([rows["mark"].combine_chunks(), rows["content"].combine_chunks(),
                                           pa.ListArray.from_arrays(offsets, pa.array(firsts))], schema=schema)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # rows of the last minimiser, which may go on in the next batch
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([held, rows]) if held is not None else rows
            marks = rows["mark"].to_numpy()
            whole = int(np.argmax(marks == marks[-1])) if len(marks) else 0
            if whole:
                yield settle(rows.slice(0, whole).combine_chunks())
            held = rows.slice(whole)
        if held is not None and len(held):
            yield settle(held.combine_chunks())

    return (packed.select("mark", "content", "doc_id", "packed").repartition("mark").sortWithinPartitions("mark")
            .mapInArrow(sort, "mark long, content long, firsts array<long>"))


def _grouped_windows(packed: DataFrame, window: int) -> DataFrame:
    """The same as ``_sorted_buckets`` for buckets of any size, by grouping single windows."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pa.array(window_hashes([np.frombuffer(p.as_py(), np.uint64)], window).view(np.int64)) for p in batch["packed"]]
            yield pa.RecordBatch.from_arrays([batch["mark"], batch["content"], batch["doc_id"], pa.array(found, pa.list_(pa.int64()))],
                                             names=["mark", "content", "doc_id", "hashes"])

    windows = (packed.select("mark", "content", "doc_id", "packed")
               .mapInArrow(split, "mark long, content long, doc_id long, hashes array<long>")
               .select("mark", "content", "doc_id", F.posexplode("hashes").alias("place", "hash")))
    first = cut_lineage(windows.groupBy("mark", "hash").agg(F.min("doc_id").alias("first")))
    return (windows.join(first, ["mark", "hash"]).groupBy("mark", "content")
            .agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "first"))), lambda s: s["first"]).alias("firsts")))


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Windows whose words also start in a document with a smaller id, as stretches of each document.

    Returns ``doc_id``, ``start`` and ``windows`` of a stretch and ``hits``, the places in it of the
    repeated windows; null ``hits`` mean all.
    """
    found = cut_lineage(_stretches(docs, window))
    marks = cut_lineage(found.groupBy("mark").agg(
        F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"), (F.min("content") == F.max("content")).alias("equal"))
        .where("first_doc < last_doc").drop("last_doc"))
    shared = cut_lineage(found.join(marks, "mark"))
    settled = (shared.where("equal and doc_id > first_doc")
               .select("doc_id", "start", "windows", F.lit(None).cast("array<int>").alias("hits")))
    mixed = shared.where("not equal")
    distinct = cut_lineage(mixed.groupBy("mark", "content").agg(
        F.min(F.struct("doc_id", "start", "windows")).alias("first"), F.max("doc_id").alias("last")))
    sizes = cut_lineage(distinct.groupBy("mark").agg(F.count("*").alias("distinct")))
    packed = cut_lineage(_packed(docs, distinct.join(sizes, "mark"), window))
    firsts = cut_lineage(_sorted_buckets(packed.where(F.col("distinct") <= BUCKET), window)
                         .unionByName(_grouped_windows(packed.where(F.col("distinct") > BUCKET), window)))
    hits = F.filter(F.sequence(F.lit(0), F.col("windows") - 1), lambda i: F.get("firsts", i) < F.col("doc_id"))
    compared = (mixed.join(firsts, ["mark", "content"]).select("doc_id", "start", "windows", hits.alias("hits"))
                .where(F.size("hits") > 0))
    return settled.unionByName(compared)


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every document without the words of windows that start in a document with a smaller id, too.

    ``docs`` has ``doc_id``, unique, and ``text``; null has no words. Returns ``doc_id``, ``n_words``,
    ``n_removed`` and ``kept``, the other words joined by one space. Windows are judged on the texts
    as given; a repetition within one document removes nothing.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    lists = repeated_windows(docs, window).groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows", "hits")).alias("found"))
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for data, text_ends in joined(batch["text"].to_pylist()):
                starts, ends, _ = find_words(data)
                cuts = np.concatenate([[0], np.searchsorted(starts, text_ends)])
                sizes, removed, kept = np.diff(cuts), [], []
                for i in range(len(text_ends)):
                    change = np.zeros(sizes[i] + 1, np.int64)
                    for f in batch["found"][at + i].as_py() or ():
                        first = f["start"] + np.array(range(f["windows"]) if f["hits"] is None else f["hits"])
                        np.add.at(change, first, 1)
                        np.add.at(change, first + window, -1)
                    keep = np.cumsum(change)[:-1] == 0
                    removed.append(len(keep) - int(keep.sum()))
                    words = zip(starts[cuts[i]:cuts[i + 1]][keep].tolist(), ends[cuts[i]:cuts[i + 1]][keep].tolist(), strict=True)
                    kept.append(b" ".join([data[a:b].tobytes() for a, b in words]))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(at, len(sizes)), pa.array(sizes), pa.array(removed, pa.int64()),
                                                  pa.array(kept, pa.binary()).cast(pa.string())], schema=schema)
                at += len(sizes)

    return docs.join(lists, "doc_id", "left").select("doc_id", "text", "found").mapInArrow(
        remove, "doc_id long, n_words long, n_removed long, kept string")
