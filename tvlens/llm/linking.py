"""Classes of documents whose sets of shingles are alike, without comparing all pairs.

Equal sets are put together first and only one document of each goes on. Documents that share a
key are gathered in tiles by the size of their sets, as sets of very different size can't be alike.
A tile compares bitmaps of the sets: the bits in which two differ bound their overlap from above. What this leaves
linked are regions, small groups of nearly alike documents. Only their texts are read again, once
each, and compared exactly. A comparison stops for documents as soon as they are in one class, and
a tile returns one link for each document that joins a class, never its pairs.

A group too large for one tile is dealt over several that have some members in common, which
joins most of it. Only who is then still outside its largest class meets all others, again in tiles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tvlens.llm.words import chunks
from tvlens.operators.graph import connected_components
from tvlens.session import cut_lineage

#: Bits of a set's bitmap, and how many are compared at once.
BITS, AT_ONCE = 1024, 1 << 16
#: Bitmaps, or elements of sets, that one tile compares.
MOST_BITMAPS, MOST_ELEMENTS = 4096, 1 << 20

#: From the word hashes of a text the distinct elements of its set, in order.
Elements = Callable[[np.ndarray], np.ndarray]


def bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """One row of 64-bit words per set; a bit tells whether an odd number of elements falls on it.

    Two bitmaps differ in at most as many bits as the sets have elements that only one of them holds.
    """
    out = np.empty((len(sets), BITS // 64), np.uint64)
    for at in range(0, len(sets), 512):
        some = sets[at:at + 512]
        bits = np.concatenate(some) % np.uint64(BITS) + np.repeat(np.arange(len(some), dtype=np.uint64) * np.uint64(BITS), [len(s) for s in some])
        odd = np.bincount(bits.astype(np.int64), minlength=len(some) * BITS) & 1
        out[at:at + 512] = np.packbits(odd.astype(np.uint8)).view(np.uint64).reshape(len(some), -1)
    return out


def may_link(sizes: np.ndarray, others: np.ndarray, bits: np.ndarray, other_bits: np.ndarray, least: float) -> np.ndarray:
    """Which of ``sizes`` and ``others`` (a matrix) can be alike to at least ``least`` by their sizes and bitmaps."""
    apart = np.bitwise_count(bits[:, None] ^ other_bits[None]).sum(axis=2, dtype=np.int64)
    total = sizes[:, None] + others
    overlap = np.minimum((total - apart) / 2, np.minimum(sizes[:, None], others))
    return overlap * (1 + least) >= least * total - 1e-6


def classes_within(sizes: np.ndarray, bits: np.ndarray, least: float, sets: list[np.ndarray] | None = None) -> np.ndarray:
    """Number of the class of each member of a tile; by bitmaps alone, or exactly if the sets are given."""
    found = np.arange(len(sizes))
    if sets is not None:
        codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
        codes = np.split(codes, np.cumsum([len(s) for s in sets])[:-1])
        mark = np.zeros(sum(map(len, sets)) + 1, bool)

    def alike(one: int, others: np.ndarray) -> np.ndarray:
        mark[codes[one]] = True
        shared = np.array([np.count_nonzero(mark[codes[o]]) for o in others])
        mark[codes[one]] = False
        return shared / (sizes[one] + sizes[others] - shared) >= least

    left = np.arange(len(sizes))
    while len(left) > 1:
        root, left = left[0], left[1:]
        front = np.array([root])
        while len(front) and len(left):
            step = max(1, AT_ONCE // len(left))
            now, front = front[:step], front[step:]
            close = may_link(sizes[now], sizes[left], bits[now], bits[left], least)
            hit = close.any(axis=0) if sets is None else np.zeros(len(left), bool)
            if sets is not None:
                for one, near in zip(now, close, strict=True):
                    near = np.flatnonzero(near & ~hit)
                    if len(near):
                        hit[near] = alike(one, left[near])
            found[left[hit]] = root
            front, left = np.concatenate([front, left[hit]]), left[~hit]
    return found


def _whole_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows of tiles, sorted by ``tile``, and where each tile starts; none is cut in two."""
    held = []
    for batch in batches:
        tiles = batch["tile"].to_numpy()
        starts = np.flatnonzero(np.diff(tiles)) + 1
        if len(tiles) and held and tiles[0] != held[-1]["tile"][-1].as_py():
            starts = np.concatenate([[0], starts])
        if len(starts):
            yield _tiled([*held, batch.slice(0, starts[-1])])
            held, batch = [], batch.slice(starts[-1])
        if len(batch):
            held.append(batch)
    if held:
        yield _tiled(held)


def _tiled(batches: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray]:
    rows = pa.Table.from_batches(batches).combine_chunks()
    return rows, np.concatenate([[0], np.flatnonzero(np.diff(rows["tile"].to_numpy())) + 1])


def _compare(tiles: DataFrame, least: float, elements: Elements | None, fold: bool) -> DataFrame:
    """``leader`` and ``id`` of all that are linked within their tile, by ``bits`` or exactly by ``text``."""
    schema = pa.schema([("leader", pa.int64()), ("id", pa.int64())])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts in _whole_tiles(batches):
            ids, sizes = rows["id"].to_numpy(), rows["size"].to_numpy()
            ends = np.append(starts[1:], len(ids))
            for first, last in zip(starts, ends, strict=True):
                if last - first < 2:
                    continue
                if elements is None:
                    sets, bits = None, np.frombuffer(b"".join(rows["bits"][first:last].to_pylist()), np.uint64).reshape(last - first, -1)
                else:
                    sets = [elements(h) for chunk in chunks(rows["text"][first:last].to_pylist(), fold) for h in chunk]
                    bits = bitmaps(sets)
                order = np.argsort(ids[first:last])
                own = ids[first:last][order]
                root = classes_within(sizes[first:last][order], bits[order], least, sets and [sets[i] for i in order])
                joined = root != np.arange(len(root))
                if joined.any():
                    yield pa.RecordBatch.from_arrays([pa.array(own[root[joined]]), pa.array(own[joined])], schema=schema)

    return (tiles.withColumn("tile", F.xxhash64("group", "band", "slot")).drop("group", "band", "slot")
            .repartition("tile").sortWithinPartitions("tile").mapInArrow(compare, "leader long, id long"))


def _links(members: DataFrame, contents: DataFrame, least: float, room: int, elements: Elements | None = None, fold: bool = False) -> DataFrame:
    """Links that join all members of each group that are alike, directly or through others.

    ``members`` has ``group``, ``id`` and the ``size`` of its set, ``contents`` the ``bits`` or ``text`` of an ``id``.
    """
    weight = F.col("size") if elements else F.lit(1)
    band = F.length(F.bin("size")) - 1  # sizes from 2^band; those just above are also with the smaller ones
    bands = F.when(F.col("size") * least < F.expr("shiftleft(1L, length(bin(size)) - 1)"), F.array(band, band - 1)).otherwise(F.array(band))
    members = cut_lineage(members.select("group", "id", "size", F.explode(bands).alias("band")))
    # Groups with the same members would give the same links.
    groups = (members.groupBy("group", "band").agg(
        F.count("*").alias("n"), F.sum(weight).alias("load"), F.bit_xor(F.xxhash64("id")).alias("one"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("two"))
        .where("n > 1").groupBy("n", "load", "one", "two").agg(F.min(F.struct("group", "band")).alias("is")))
    groups = cut_lineage(groups.select("is.*", "load", F.ceil(F.col("load") / room).alias("slots")))
    rows = members.join(groups, ["group", "band"])
    own, some = F.pmod(F.xxhash64("id"), "slots"), F.pmod(F.xxhash64("id", F.lit(2)), F.lit(1 << 30)) / (1 << 30) < room / 8 / F.col("load")
    every = F.sequence(F.lit(0).cast("bigint"), F.col("slots") - 1)
    dealt = rows.withColumn("slot", F.explode(F.when((F.col("slots") > 1) & some, every).otherwise(F.array(own))))
    # The tiles are written first: their size is then known, and where they are few, contents need not be shuffled to join them.
    tiled = lambda tiles: cut_lineage(_compare(cut_lineage(tiles.select("group", "band", "slot", "id", "size")).join(contents, "id"), least, elements, fold))
    found = tiled(dealt)
    if groups.where("slots > 1").isEmpty():
        return found
    rows = (rows.where("slots > 1").join(_components(found), "id", "left")
            .withColumn("class", F.coalesce("class", "id")).withColumn("weight", weight))
    rows = cut_lineage(rows)
    most = (rows.groupBy("group", "band", "class").agg(F.sum("weight").alias("load")).groupBy("group", "band")
            .agg(F.max_by("class", F.struct("load", "class")).alias("main"), (F.sum("load") - F.max("load")).alias("rest")).where("rest > 0"))
    rows = rows.join(most, ["group", "band"]).withColumn("others", F.ceil(F.col("rest") / room))
    # A tile for each part of those outside the largest class and each part of the group.
    turn = F.pmod(F.xxhash64("id", F.lit(3)), "others")
    met = F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("others") - 1), lambda i: i * F.col("slots") + own)
    meets = F.transform(every, lambda j: turn * F.col("slots") + j)
    again = rows.withColumn("slot", F.explode(F.when(F.col("class") != F.col("main"), F.array_union(met, meets)).otherwise(met)))
    return found.unionByName(tiled(again))


def _shared(keys: DataFrame) -> DataFrame:
    """The rows (``group``, ``id``) whose group has several members; the keys are shuffled once."""
    own = Window.partitionBy("group")
    ends = keys.withColumn("low", F.min("id").over(own)).withColumn("high", F.max("id").over(own))
    return ends.where("low < high").select("group", "id")


def _components(links: DataFrame) -> DataFrame:
    """``id`` and ``class``, its smallest id, of every linked document."""
    found = connected_components(links.select(F.col("leader").alias("u"), F.col("id").alias("v")))
    return cut_lineage(found.select(F.col("node").alias("id"), F.col("component").alias("class")))


def _signed(docs: DataFrame, band_keys: Callable[[list[np.ndarray]], list[np.ndarray]], elements: Elements, fold: bool) -> DataFrame:
    schema = pa.schema([("id", pa.int64()), ("copy", pa.binary()), ("size", pa.int64()), ("keys", pa.list_(pa.int64())), ("bits", pa.binary())])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for chunk in chunks(batch["text"].to_pylist(), fold):
                sets = [elements(h) for h in chunk]
                yield pa.RecordBatch.from_arrays([
                    batch["id"].slice(at, len(chunk)), pa.array([hashlib.blake2b(s, digest_size=16).digest() for s in sets]),
                    pa.array([len(s) for s in sets], pa.int64()), pa.array([k if len(s) else k[:0] for k, s in zip(band_keys(chunk), sets, strict=True)], pa.list_(pa.int64())),
                    pa.array([row.tobytes() for row in bitmaps(sets)], pa.binary())], schema=schema)
                at += len(chunk)

    return docs.mapInArrow(sign, "id long, copy binary, size long, keys array<long>, bits binary")


def near_classes(docs: DataFrame, band_keys: Callable[[list[np.ndarray]], list[np.ndarray]], elements: Elements, least: float,
                 fold: bool = False, empty_alike: bool = True) -> DataFrame:
    """Class of every document: ``doc_id``, ``size`` of its set and ``class_id``, the smallest id of its class.

    ``docs`` has ``doc_id``, unique, and ``text``; null counts as empty. Two documents are linked if the
    Jaccard similarity of their sets is at least ``least``, and a class holds all that links join. ``elements`` gives the
    set of a text from its word hashes, ``band_keys`` the keys of several texts, of which alike ones share at
    least one. ``fold`` puts A-Z in lower case. Empty sets are in one class, or alone if not ``empty_alike``.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("id"), "text")
    signed = cut_lineage(_signed(docs, band_keys, elements, fold))
    copies = signed if empty_alike else signed.withColumn("copy", F.when(F.col("size") > 0, F.col("copy")).otherwise(F.col("id").cast("string").cast("binary")))
    firsts = cut_lineage(copies.groupBy("copy").agg(F.min("id").alias("first")))
    signs = cut_lineage(signed.where("size > 0").select("id", "size", "keys").join(firsts.select(F.col("first").alias("id")), "id", "left_semi"))
    shared = cut_lineage(_shared(signs.select(F.explode("keys").alias("group"), "id")))
    close = _links(shared.join(signs.select("id", "size"), "id"), signed.select("id", "bits"), least, MOST_BITMAPS)
    regions = _components(close).withColumnRenamed("class", "group").join(signs.select("id", "size"), "id")
    alike = _links(regions, docs, least, MOST_ELEMENTS, elements, fold)
    classes = cut_lineage(firsts.join(_components(alike).withColumnRenamed("id", "first"), "first", "left")
                          .select("copy", F.coalesce("class", "first").alias("class_id")))
    return copies.select(F.col("id").alias("doc_id"), "size", "copy").join(classes, "copy").select("doc_id", "size", "class_id")
