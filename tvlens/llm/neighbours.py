"""Approximate nearest neighbours by cosine: NN-descent builds a graph, greedy search walks it.

The graph holds, for every distinct direction, its best neighbours so far. A round brings the
neighbours of each node together (those it lists and a sample of those that list it) and compares
them with each other, since neighbours of a neighbour are likely neighbours; better ones replace
worse ones until few change. The start comes from comparing vectors that lie next to each other
along random projections. A search begins at a node, compares the neighbours of its best candidates,
and goes on until no candidate on its list is unexplored.

Vectors travel as 8-bit numbers; all candidates of a search are scored from the original vectors in
double precision. Where the 8-bit numbers can't tell the last candidate from the nearest, as among very
many nearly equal vectors, all vectors that may be as near are compared exactly, in blocks. Equal vectors are one node, so a vector that a third of all rows share costs no more
than any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tvlens.session import cut_lineage

#: Neighbours kept per node, those that list it and join a round, and candidates that a search keeps.
DEGREE, REVERSE, BEAM = 40, 20, 128
PROJECTIONS, BLOCK = 4, 128
#: Vectors in a block of exact comparisons, and what single precision may add to an angle.
EXACT_BLOCK, ANGLE_SLACK = 2048, 1e-3
MAX_ROUNDS, SETTLED = 10, 0.03
PAIRS = "node long, other long, near float"
PAIR_SCHEMA = pa.schema([("node", pa.int64()), ("other", pa.int64()), ("near", pa.float32())])


def usable(vector: Column) -> Column:
    """Whether an array is a vector with a direction: finite numbers, not all 0."""
    numbers = vector.cast("array<double>")
    return F.coalesce((F.size(vector) > 0) & F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                      & F.exists(numbers, lambda x: x != 0), F.lit(False))


def shorten(vectors: np.ndarray) -> np.ndarray:
    """Directions of the rows as 8-bit numbers."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return np.rint(scaled * 127).astype(np.int8)


def directions(data: pa.Array | list[bytes]) -> np.ndarray:
    """Unit vectors, in single precision, of binary rows written by ``shorten``."""
    rows = np.stack([np.frombuffer(b, np.int8) for b in data]).astype(np.float32)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _axes(size: int) -> np.ndarray:
    """Random directions to project vectors of a length on, the same every time."""
    return np.random.default_rng(3).normal(size=(size, PROJECTIONS))


def _nodes(vectors: DataFrame) -> DataFrame:
    """``node``, 8-bit ``code``, its angle ``off`` the vector, and projections ``p0``... of distinct vectors."""
    names = [f"p{i}" for i in range(PROJECTIONS)]

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                rows = np.stack(b["vector"]).astype(np.float64)
                rows /= np.abs(rows).max(axis=1, keepdims=True)
                rows /= np.linalg.norm(rows, axis=1, keepdims=True)
                codes, along = shorten(rows), rows @ _axes(rows.shape[1])
                short = codes / np.linalg.norm(codes.astype(np.float64), axis=1, keepdims=True)
                off = 2 * np.arcsin(np.minimum(1, np.linalg.norm(rows - short, axis=1) / 2))
                yield pd.DataFrame({"node": b["node"], "code": [c.tobytes() for c in codes], "off": off} | dict(zip(names, along.T, strict=True)))

    return vectors.select("node", "vector").mapInPandas(encode, "node long, code binary, off double, " + ", ".join(f"{n} double" for n in names))


def _first_pairs(nodes: DataFrame) -> DataFrame:
    """Pairs among the nodes that stand together in blocks along each projection."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.slice(at, BLOCK)
                ids, unit = part["node"].to_numpy(), directions(part["code"].to_pylist())
                near = unit @ unit.T
                np.fill_diagonal(near, -2)
                best = np.argsort(-near, axis=1)[:, :min(DEGREE // 2, len(ids) - 1)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(ids, best.shape[1])), pa.array(ids[best].ravel()),
                    pa.array(np.take_along_axis(near, best, 1).ravel())], schema=PAIR_SCHEMA)

    out = None
    for i in range(PROJECTIONS):
        ordered = nodes.select(f"p{i}", "node", "code").repartitionByRange(f"p{i}", "node").sortWithinPartitions(f"p{i}", "node")
        pairs = ordered.select("node", "code").mapInArrow(compare, PAIRS)
        out = pairs if out is None else out.unionByName(pairs)
    return out


def _best(pairs: DataFrame, n: int) -> DataFrame:
    """The ``n`` nearest distinct others of each node; ``fresh`` if no pair without the mark says the same."""
    single = pairs.repartition("node").groupBy("node", "other").agg(F.max("near").alias("near"), F.min("fresh").alias("fresh"))
    place = F.row_number().over(W.partitionBy("node").orderBy(F.desc("near"), "other"))
    return single.withColumn("place", place).where(F.col("place") <= n)


def _meetings(graph: DataFrame, nodes: DataFrame) -> DataFrame:
    """Each node with its ``members``: the neighbours it lists and a sample of those that list it."""
    sampled = (graph.select(F.col("other").alias("node"), F.col("node").alias("other"), "fresh")
               .withColumn("turn", F.row_number().over(W.partitionBy("node").orderBy(F.xxhash64("node", "other"))))
               .where(F.col("turn") <= REVERSE).drop("turn"))
    # What a member needs to gain: the nearness of the last neighbour on its own full list.
    least = graph.groupBy("node").agg(F.when(F.count("*") >= DEGREE, F.min("near")).otherwise(F.lit(-2.0)).cast("float").alias("least"))
    coded = nodes.select("node", "code").join(least, "node").withColumnRenamed("node", "other")
    return (graph.select("node", "other", "fresh").unionByName(sampled).join(coded, "other").groupBy("node")
            .agg(F.collect_list(F.struct("other", "fresh", "least", "code")).alias("members"), F.max("fresh").alias("open"))
            .where("open").select("members"))


def _compare_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of members, at least one of them fresh, that one of both gains by; each pair once in a batch."""
    for batch in batches:
        members = batch["members"]
        flat, ends = members.flatten(), members.offsets.to_numpy()
        ids, fresh = flat.field("other").to_numpy(), flat.field("fresh").to_numpy(zero_copy_only=False)
        least, codes = flat.field("least").to_numpy(), flat.field("code")
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.float32))]
        for a, b in zip(ends[:-1] - ends[0], ends[1:] - ends[0], strict=True):
            unit, own, new = directions(codes.slice(a, b - a).to_pylist()), ids[a:b], np.flatnonzero(fresh[a:b])
            near = unit @ unit[new].T
            other = own[:, None] != own[new]
            row, column = np.nonzero(other & (near > least[a:b, None]))
            found.append((own[row], own[new][column], near[row, column]))
            row, column = np.nonzero(other & (near > least[a:b][new]))
            found.append((own[new][column], own[row], near[row, column]))
        node, gain, near = (np.concatenate(c) for c in zip(*found, strict=True))
        order = np.lexsort((-near, gain, node))
        keep = order[np.concatenate([[True], (np.diff(node[order]) != 0) | (np.diff(gain[order]) != 0)])[:len(order)]]
        yield pa.RecordBatch.from_arrays([pa.array(node[keep]), pa.array(gain[keep]), pa.array(near[keep])], schema=PAIR_SCHEMA)


def build_graph(nodes: DataFrame) -> DataFrame:
    """The ``DEGREE`` nearest neighbours found of each node: ``node``, ``other``, ``near``."""
    fresh = F.lit(True).alias("fresh")
    graph = cut_lineage(_best(_first_pairs(nodes).select("*", fresh), DEGREE))
    for _ in range(MAX_ROUNDS):
        gains = _meetings(graph, nodes).mapInArrow(_compare_members, PAIRS).select("*", fresh)
        known = graph.select("node", "other", "near", F.lit(False).alias("fresh"))
        graph = cut_lineage(_best(gains.unionByName(known), DEGREE))
        counts = graph.agg(F.count("*").alias("all"), F.count_if("fresh").alias("fresh")).first()
        if counts["fresh"] <= SETTLED * counts["all"]:
            break
    return graph.select("node", "other", "near")


def search_graph(graph: DataFrame, nodes: DataFrame, starts: DataFrame, beam: int = BEAM) -> DataFrame:
    """Greedy search from ``starts`` (``query``, ``code`` and the ``node`` to start at).

    Returns the nodes on each query's final list: ``query``, ``node``, ``near``.
    """
    coded = nodes.select(F.col("node").alias("other"), F.col("code").alias("other_code"))
    lists = cut_lineage(graph.select("node", "other").join(coded, "other").groupBy("node")
                        .agg(F.collect_list(F.struct("other", "other_code")).alias("others")))
    queries = starts.select("query", "code")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            others = batch["others"]
            flat, ends = others.flatten(), others.offsets.to_numpy() - others.offsets[0].as_py()
            ids, codes = flat.field("other").to_numpy(), flat.field("other_code")
            own = directions(batch["code"].to_pylist()) if len(batch) else []
            near = [directions(codes.slice(a, b - a).to_pylist()) @ q for a, b, q in zip(ends[:-1], ends[1:], own, strict=True)]
            frame = pd.DataFrame({"node": np.repeat(batch["query"].to_numpy(), np.diff(ends)), "other": ids,
                                  "near": np.concatenate([np.empty(0, np.float32), *near])}).drop_duplicates(["node", "other"])
            yield pa.RecordBatch.from_pandas(frame, PAIR_SCHEMA, preserve_index=False)

    # ``fresh`` marks candidates not yet explored; the start itself counts as nearest.
    found = cut_lineage(starts.select(F.col("query").alias("node"), F.col("node").alias("other"), F.lit(2.0).cast("float").alias("near"),
                                      F.lit(True).alias("fresh")))
    while not (todo := found.where("fresh")).isEmpty():
        steps = (todo.select(F.col("node").alias("query"), F.col("other").alias("node")).join(queries, "query").join(lists, "node")
                 .select("query", "code", "others"))
        known = found.select("node", "other", "near", F.lit(False).alias("fresh"))
        found = cut_lineage(_best(steps.mapInArrow(compare, PAIRS).select("*", F.lit(True).alias("fresh")).unionByName(known), beam))
    return found.select(F.col("node").alias("query"), F.col("other").alias("node"), "near")


def _blocks(rows: DataFrame, name: str) -> DataFrame:
    """Rows of ``node``, ``vector``, ``p0`` and ``reach`` in blocks along ``p0``, each with the range it reaches over."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), EXACT_BLOCK):
                b = batch.iloc[at:at + EXACT_BLOCK]
                yield pd.DataFrame({name: [int(b["node"].iloc[0])], f"{name}_low": [(b["p0"] - b["reach"]).min()], f"{name}_high": [(b["p0"] + b["reach"]).max()],
                                    f"{name}_ids": [b["node"].to_numpy()], f"{name}_rows": [np.stack(b["vector"]).astype(np.float64).tobytes()]})

    ordered = rows.select("node", "vector", "p0", "reach").repartitionByRange("p0", "node").sortWithinPartitions("p0", "node")
    return cut_lineage(ordered.mapInPandas(cut, f"{name} long, {name}_low double, {name}_high double, {name}_ids array<long>, {name}_rows binary"))


def _exact(asked: DataFrame, placed: DataFrame, n: int) -> DataFrame:
    """``query``, ``node`` and ``score`` of the ``n`` nearest in each block that may hold some within a query's reach."""
    own, others = _blocks(asked, "own"), _blocks(placed.withColumn("reach", F.lit(0.0)), "its")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples():
                x, y = (np.frombuffer(r).reshape(len(i), -1) for r, i in ((b.own_rows, b.own_ids), (b.its_rows, b.its_ids)))
                unit = y / np.linalg.norm(y, axis=1, keepdims=True)
                for query, a in zip(b.own_ids, x, strict=True):
                    near = unit @ (a / np.linalg.norm(a))
                    # Rounding may differ from the final score's, which decides between equals.
                    close = np.flatnonzero(near >= np.partition(near, -min(n, len(near)))[-min(n, len(near))] - 1e-12)
                    score = cosines(a[None], y[close])
                    best = np.lexsort((b.its_ids[close], -score))[:n]
                    yield pd.DataFrame({"query": query, "node": b.its_ids[close][best], "score": score[best]})

    ranges = F.broadcast(others.select("its", "its_low", "its_high"))
    meet = own.select("own", "own_low", "own_high").join(ranges, (F.col("own_low") <= F.col("its_high")) & (F.col("its_low") <= F.col("own_high")))
    return (meet.select("own", "its").join(own.select("own", "own_ids", "own_rows"), "own").join(others.select("its", "its_ids", "its_rows"), "its")
            .mapInPandas(compare, "query long, node long, score double"))


def nearest(vectors: DataFrame, queries: Column, n: int = 5) -> DataFrame:
    """The ``n`` nearest other rows of those rows that ``queries`` is true for.

    ``vectors`` has ``vec_id``, unique, and ``embedding``. Vectors that are null, 0, or hold null or
    non-finite numbers take no part, nor do those of another length than most. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``, the cosine; equal scores go by ``vec_id``. With fewer
    than ``n`` others a query has fewer rows, and an empty table gives an empty one.
    """
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").alias("vector")).where(usable(F.col("vector")))
    length = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.where(F.size("vector") == (length["size"] if length else 0)).withColumn("same", F.md5(F.to_json("vector")))
    # Of equal vectors, the smallest ids are all that a result can hold.
    place = F.row_number().over(W.partitionBy("same").orderBy("vec_id"))
    few = cut_lineage(rows.select("same", "vec_id").withColumn("place", place).where(F.col("place") <= n + 1))
    groups = few.groupBy("same").agg(F.min("vec_id").alias("node"), F.array_sort(F.collect_list("vec_id")).alias("ids"))
    distinct = cut_lineage(rows.join(few.where("place = 1").select("vec_id"), "vec_id").select(F.col("vec_id").alias("node"), "same", "vector"))
    nodes = cut_lineage(_nodes(distinct))
    asked = cut_lineage(rows.where(queries).select("vec_id", "same").join(groups.select(F.col("same"), "node"), "same").select("vec_id", "node"))
    starts = asked.select("node").distinct().join(nodes, "node").select(F.col("node").alias("query"), "node", "code")
    found = search_graph(build_graph(nodes), nodes, starts)
    close = found.select("query", "node", "near").unionByName(starts.select("query", "node", F.lit(2.0).cast("float").alias("near")))
    close = close.groupBy("query", "node").agg(F.min("near").alias("near"))
    one = distinct.select(F.col("node").alias("query"), F.col("vector").alias("a"))
    scored = cut_lineage(close.join(distinct, "node").join(one, "query").select("query", "node", "near", cosine(F.col("a"), F.col("vector")).alias("score")))
    # A list may lack nearer ones if its last is, but for the error of two codes, as near as the last of the result.
    # Short ones may too: in a large group of nearly equal vectors all nodes can list the same few.
    off = 2 * (nodes.agg(F.max("off")).first()[0] or 0.0) + ANGLE_SLACK
    angle = lambda c: F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), c.cast("double"))))
    last = scored.groupBy("query").agg(F.min("near").alias("near"),
                                        F.coalesce(F.get(F.sort_array(F.collect_list("score"), False), F.lit(n)), F.lit(-1.0)).alias("score"))
    # Vectors at a cosine differ by no more than their distance along an axis.
    width = float(np.linalg.norm(_axes(length["size"] if length else 1)[:, 0]))
    reach = width * (F.sqrt(F.greatest(F.lit(0.0), 2 - 2 * F.col("score"))) + 1e-6)
    unsure = cut_lineage(last.where(angle(F.col("near")) - off <= angle(F.col("score")))
                         .select(F.col("query").alias("node"), reach.alias("reach")))
    scored = scored.drop("near")
    if not unsure.isEmpty():
        placed = cut_lineage(distinct.join(nodes.select("node", "p0"), "node").select("node", "vector", "p0"))
        scored = scored.unionByName(_exact(placed.join(unsure, "node"), placed, n + 1)).groupBy("query", "node").agg(F.max("score").alias("score"))
    members = scored.join(groups.select("node", "ids"), "node").select("query", "score", F.explode("ids").alias("vec_id"))
    near = members.withColumn("place", F.row_number().over(W.partitionBy("query").orderBy(F.desc("score"), "vec_id"))).where(F.col("place") <= n + 1)
    lists = near.groupBy("query").agg(F.array_sort(F.collect_list(F.struct("place", "vec_id", "score"))).alias("near"))
    own = F.filter("near", lambda x: x["vec_id"] != F.col("query_id"))
    return (asked.select(F.col("vec_id").alias("query_id"), F.col("node").alias("query")).join(cut_lineage(lists), "query")
            .select("query_id", F.posexplode(F.slice(own, 1, n)).alias("at", "is"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "is.vec_id", "is.score"))


def cosines(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Cosine of each row of one array with that of the other."""
    return (x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))


def cosine(a: Column, b: Column) -> Column:
    """Cosine of two arrays in double precision."""

    def compared(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series(cosines(*(np.stack(s).astype(np.float64) if len(s) else np.empty((0, 1)) for s in (left, right))))

    return F.pandas_udf(compared, "double")(a, b)
