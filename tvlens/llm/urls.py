"""Blocking and allowing URLs by long rule lists, with a cascade of Bloom filters instead of joins.

A rule is a host and the start of a path. It fits the host and all its subdomains if the path of
the URL starts with the rule's; of several that fit, the longest decides. Each URL therefore gives
a few keys (endings of its host with starts of its path) that may be on the list.

The first filter holds the listed keys. The keys of the corpus that pass it though they aren't
listed go into a second filter, listed keys that pass the second into a third, and so on until no
key is left in error. For every key of that corpus the cascade is then exact, and judging URLs is a
scan with a broadcast of a few bits per rule. The filters grow with the rules and only
logarithmically with the corpus; ``MAX_FILTER_BYTES`` checks what is broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tvlens.llm.words import mix64
from tvlens.session import cut_lineage

MAX_FILTER_BYTES = 1 << 30
#: Error rate of the filters after the first, whose sets are small.
LATER_ERROR = 0.05


@dataclass
class Bloom:
    """Bits of one level; the level number salts its hashes."""

    words: np.ndarray
    n_hashes: int
    level: int

    def positions(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Bit positions of keys, one row for each, from two 64-bit hashes of every key."""
        salted = mix64(first ^ np.uint64(self.level * 0x632BE59BD9B4E019 % 2**64))
        steps = np.arange(self.n_hashes, dtype=np.uint64)
        return (salted[:, None] + steps * (second | np.uint64(1))[:, None]) % np.uint64(len(self.words) * 64)

    def holds(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether each key is in the filter, rightly or in error."""
        at = self.positions(first, second)
        return ((self.words[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1)).all(axis=1)


def in_cascade(levels: list[Bloom], first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Whether keys are listed: the first filter without a key decides, odd levels for, even ones against."""
    listed = np.zeros(len(first), bool)
    open_ = np.arange(len(first))
    for i, level in enumerate(levels):
        held = level.holds(first[open_], second[open_])
        listed[open_[~held]] = i % 2 == 1
        open_ = open_[held]
    listed[open_] = len(levels) % 2 == 1
    return listed


def _hashes(key: Column) -> list[Column]:
    return [F.xxhash64(key).alias("first"), F.xxhash64(key, F.lit(1)).alias("second")]


def _unsigned(s: pd.Series) -> np.ndarray:
    return s.to_numpy(np.int64).view(np.uint64)


def build_bloom(keys: DataFrame, n_keys: int, error: float, level: int) -> Bloom:
    """Filter over the column ``key``; tasks set the bits, and the driver gets only the filter's words."""
    n_words = max(1, int(np.ceil(-np.log(error) / np.log(2) ** 2 * n_keys / 64)))
    if n_words * 8 > MAX_FILTER_BYTES:
        raise ValueError(f"a filter of {n_keys} keys takes {n_words * 8} bytes, more than {MAX_FILTER_BYTES}")
    empty = Bloom(np.zeros(n_words, np.uint64), max(1, round(-np.log2(error))), level)
    shape = (n_words, empty.n_hashes, level)

    def bits(batches):
        size, n_hashes, at_level = shape
        plan = Bloom(np.broadcast_to(np.uint64(0), size), n_hashes, at_level)
        for b in batches:
            at = plan.positions(_unsigned(b["first"]), _unsigned(b["second"])).ravel()
            yield pd.DataFrame({"word": (at >> np.uint64(6)).astype(np.int64),
                                "bits": (np.uint64(1) << (at & np.uint64(63))).view(np.int64)})

    words = (keys.select(*_hashes(F.col("key"))).mapInPandas(bits, "word long, bits long")
             .groupBy("word").agg(F.bit_or("bits").alias("bits")).toPandas())
    empty.words[words["word"].to_numpy()] = _unsigned(words["bits"])
    return empty


def passing(keys: DataFrame, level: Bloom) -> DataFrame:
    """Rows of ``keys`` whose ``key`` the filter holds."""
    shared = keys.sparkSession.sparkContext.broadcast(level)

    @F.pandas_udf("boolean")
    def held(first: pd.Series, second: pd.Series) -> pd.Series:
        return pd.Series(shared.value.holds(_unsigned(first), _unsigned(second)))

    return keys.where(held(*_hashes(F.col("key"))))


def build_cascade(listed: DataFrame, others: DataFrame) -> list[Bloom]:
    """Filters that tell the keys of ``listed`` from all those of ``others`` (column ``key``).

    ``others`` may repeat keys and may hold listed ones. The first error rate makes about as many
    false positives as there are listed keys, however large the corpus.
    """
    inside = cut_lineage(listed.select("key").distinct())
    n_inside = inside.count()
    if not n_inside:
        return []
    n_others = others.agg(F.approx_count_distinct("key")).first()[0]
    error = min(0.5, max(1e-12, n_inside / max(1, n_others)))
    levels = [build_bloom(inside, n_inside, error, 0)]
    # The only join of the build: the few keys that pass the first filter against the list.
    outside = cut_lineage(passing(others.select("key"), levels[0]).distinct().join(inside, "key", "left_anti"))
    sets = [outside, inside]
    while (n := sets[0].count()):
        levels.append(build_bloom(sets[0], n, LATER_ERROR, len(levels)))
        sets = [cut_lineage(passing(sets[1], levels[-1])), sets[0]]
    return levels


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of a URL; both empty if it is null or has no ``://``."""
    mark = F.position(F.lit("://"), url)
    rest = F.coalesce(F.when(mark > 0, F.substr(url, mark + 3)), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def rule_keys(host: Column, path: Column, shapes: list[tuple[int, int]]) -> Column:
    """The keys of a URL that a rule could have, longest first (of equal ones that with the longer host).

    ``shapes`` lists the number of host labels and the path length of the rules in use.
    """
    labels = F.length(host) - F.length(F.replace(host, F.lit("."), F.lit(""))) + 1
    keys = []
    for n_labels, n_path in shapes:
        ending = F.substring_index(host, ".", -n_labels)
        key = F.concat(ending, F.substring(path, 1, n_path))
        keys.append(F.when((host != "") & (labels >= n_labels) & (F.length(path) >= n_path),
                           F.struct(F.length(key).alias("size"), F.length(ending).alias("host"), key.alias("key"))))
    ordered = F.sort_array(F.array_compact(F.array(*keys)), asc=False)
    return F.transform(ordered, lambda k: k["key"])


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to pages with a column ``url``.

    ``rules`` has ``host``, ``path`` (empty or starting with ``/``) and ``verdict``, ``allow`` or
    ``block``; a rule listed with both blocks. Where no rule fits, ``rule`` is null and the verdict
    is ``default``. Columns of ``pages`` with the names added are replaced.
    """
    usable = rules.where((F.col("host") != "") & ((F.col("path") == "") | F.col("path").startswith("/")))
    listed = usable.select(F.concat("host", "path").alias("key"), "verdict",
                           F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("n_path"))
    # At most the number of label counts times that of path lengths on the list.
    shapes = [tuple(r) for r in listed.select("labels", "n_path").distinct().collect()]
    host, path = split_url(F.col("url"))
    parsed = pages.withColumns({"host": host, "path": path})
    if not shapes:
        return parsed.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    keys = rule_keys(F.col("host"), F.col("path"), shapes)
    corpus = (pages.select("url").withColumns({"host": host, "path": path})
              .select(F.explode(keys).alias("key")))
    blocked = listed.where("verdict = 'block'")
    cascades = (build_cascade(listed, corpus), build_cascade(blocked, listed))
    shared = pages.sparkSession.sparkContext.broadcast(cascades)

    @F.pandas_udf("struct<place:int,blocks:boolean>")
    def longest(first: pd.Series, second: pd.Series) -> pd.DataFrame:
        """Place (from 1, 0 for none) of the first listed key of each row, and whether it blocks."""
        any_rule, blocks = shared.value
        sizes = first.map(len).to_numpy()
        a, b = (np.concatenate([np.empty(0, np.int64), *s]).astype(np.int64).view(np.uint64) for s in (first, second))
        row = np.repeat(np.arange(len(sizes)), sizes)
        hits = np.flatnonzero(in_cascade(any_rule, a, b))
        rows, at = np.unique(row[hits], return_index=True)
        hits = hits[at]
        place, blocking = np.zeros(len(sizes), np.int32), np.zeros(len(sizes), bool)
        place[rows] = hits - (np.cumsum(sizes) - sizes)[rows] + 1
        blocking[rows] = in_cascade(blocks, a[hits], b[hits])
        return pd.DataFrame({"place": place, "blocks": blocking})

    # Longer than every column of the pages, so they can't hide one.
    longer = "_" * max(map(len, parsed.columns))
    of_url, place = f"{longer}keys", f"{longer}fit"
    fit = longest(F.transform(of_url, lambda k: F.xxhash64(k)), F.transform(of_url, lambda k: F.xxhash64(k, F.lit(1))))
    found = F.col(f"{place}.place") > 0
    return (parsed.withColumn(of_url, keys).withColumn(place, fit)
            .withColumn("rule", F.when(found, F.expr(f"try_element_at({of_url}, nullif({place}.place, 0))")))
            .withColumn("verdict", F.when(found, F.when(F.col(f"{place}.blocks"), "block").otherwise("allow"))
                        .otherwise(default)).drop(of_url, place))
