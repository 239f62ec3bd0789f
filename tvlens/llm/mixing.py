"""Mixing the sources of a corpus to target weights, in DataFrame functions only.

Targets come from capped water-filling: sources share the total by weight, a source stops at
``max_epochs`` times its own size, and what it can't take is shared again among the others by
weight, until no source is above its cap. Sorting the sources by cap over weight gives the end of
that process in one pass.

The sample takes every document of a source as often as its target holds whole epochs. The rest
of the target is met by one further repetition of documents in a seeded random order; the last of
them gives only its first words, so that a source meets its target to the word even if its
documents are few or very long. The point in the order where a source stops is found from sums
over 1,024 stretches of the order and then within one stretch, so no task orders a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tvlens.session import cut_lineage

BLANKS = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"
STRETCH_BITS = 10


def count_words(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def target_sizes(sources: DataFrame, max_epochs: float) -> DataFrame:
    """Adds ``target`` to ``source``, ``source_size`` and ``weight``: its share of all sizes.

    One row per source; the windows below order sources, never documents. A source of size 0, or
    without weight, gets 0.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    ranked = (sources.withColumn("cap", F.when(F.col("weight") > 0, cap).otherwise(F.lit(0.0)))
              .withColumn("fill", F.when(F.col("weight") > 0, F.col("cap") / F.col("weight")).otherwise(F.lit(0.0))))
    order = W.orderBy("fill", F.col("source").asc_nulls_last())
    everything = W.partitionBy()
    before, onward = order.rowsBetween(W.unboundedPreceding, -1), order.rowsBetween(0, W.unboundedFollowing)
    # The level that the water reaches if this source and those after it take no more than their share.
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.nullif(F.sum("weight").over(onward), F.lit(0)))
    levelled = ranked.withColumn("level", level).withColumn("open", F.col("fill") > F.col("level"))
    final = F.min(F.when(F.col("open"), F.struct("fill", "level"))).over(everything)["level"]
    return (levelled.withColumn("target", F.when(F.col("open"), F.least(F.col("cap"), F.col("weight") * final))
                        .otherwise(F.col("cap")))
            .select("source", "source_size", "weight", "target"))


def cycled_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Gives sources, ordered by code point with null last, the weights in turn."""
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                                     (place % len(weights) + 1).cast("int")))


def plan_mix(sizes: DataFrame, weigh, max_epochs: float = 3, seed: int = 17) -> DataFrame:
    """What each source gives: its target, whole epochs, and where its last repetition stops.

    ``sizes`` has ``doc_id``, ``source`` and ``size``; ``weigh`` adds ``weight`` to a DataFrame of
    ``source`` and ``source_size``. Returns one row per source, null among them, with ``target``,
    ``whole`` (epochs), ``stop`` (place in the seeded order) and ``part`` (words that the document
    at that place gives; documents before it give all).
    """
    ordered = sizes.withColumn("place", F.xxhash64("doc_id", F.lit(seed))).withColumn(
        "stretch", F.shiftright("place", 64 - STRETCH_BITS))
    sums = cut_lineage(ordered.groupBy("source", "stretch").agg(F.sum("size").alias("size")))
    sources = weigh(sums.groupBy("source").agg(F.sum("size").alias("source_size")))
    whole = F.coalesce(F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0))
    quotas = (cut_lineage(target_sizes(sources, max_epochs)).withColumn("whole", whole)
              .withColumn("quota", F.round("target").cast("bigint") - F.col("whole") * F.col("source_size")))
    run = F.sum("size").over(W.partitionBy("source").orderBy("stretch"))
    reached = (sums.withColumn("run", run).alias("s")
               .join(quotas.alias("q"), F.col("s.source").eqNullSafe(F.col("q.source")))
               .where((F.col("quota") > 0) & (F.col("run") >= F.col("quota")) & (F.col("run") - F.col("size") < F.col("quota")))
               .select("q.source", "stretch", (F.col("quota") - F.col("run") + F.col("size")).alias("left")))
    inside = (ordered.alias("d").join(cut_lineage(reached).alias("r"), F.col("d.source").eqNullSafe(F.col("r.source"))
                                      & (F.col("d.stretch") == F.col("r.stretch")))
              .select("d.source", "place", "size", "left")
              .withColumn("run", F.sum("size").over(W.partitionBy("source").orderBy("place", "size")
                                                    .rowsBetween(W.unboundedPreceding, 0))))
    stops = (inside.where("run >= left").groupBy("source")
             .agg(F.min(F.struct("run", "place", (F.col("left") - F.col("run") + F.col("size")).alias("part"))).alias("at")))
    return cut_lineage(quotas.alias("q").join(stops.alias("s"), F.col("q.source").eqNullSafe(F.col("s.source")), "left")
                       .select("q.source", "source_size", "weight", "target", "whole",
                               F.col("at.place").alias("stop"), F.col("at.part").alias("part")))


def repetitions(docs: DataFrame, plan: DataFrame, seed: int = 17) -> DataFrame:
    """Adds the columns of ``plan`` and, as ``copies`` and ``extra_words``, what the mix takes of each row.

    ``copies`` counts whole repetitions; ``extra_words`` is above 0 for the one document of its
    source that is repeated in part. ``docs`` has ``doc_id`` and ``source``. The plan has a row per
    source and is read from a written table, so Spark broadcasts it if it is small and otherwise
    splits the partitions of frequent sources.
    """
    place = F.xxhash64("d.doc_id", F.lit(seed))
    return (docs.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
            .select("d.*", "source_size", "weight", "target",
                    (F.col("whole") + F.coalesce(place < F.col("stop"), F.lit(False)).cast("bigint")).alias("copies"),
                    F.when(place == F.col("stop"), F.col("part")).otherwise(0).alias("extra_words")))


def first_words(text: Column, n: Column) -> Column:
    """The start of a text up to and without the blanks after its ``n``-th word, white space kept."""
    leading = F.regexp_like(text, F.lit("^" + BLANKS)).cast("int")
    pieces = F.split(text, BLANKS + "+", (n + leading + 1).cast("int"))
    rest = F.when(F.size(pieces) > n + leading, F.length(F.element_at(pieces, -1))).otherwise(0)
    return F.rtrim(F.substring(text, F.lit(1), F.length(text) - rest), F.lit(" \t\n\x0b\f\r"))


def mix(docs: DataFrame, weigh, max_epochs: float = 3, seed: int = 17) -> DataFrame:
    """The mixed corpus: rows of ``docs`` (``doc_id``, ``text``, ``source`` and any others) repeated or left out.

    A document without words has size 0 and follows its source's epochs. ``n_chars``, if there is
    such a column, is that of the text returned. An empty table gives an empty one.
    """
    plan = plan_mix(cut_lineage(docs.select("doc_id", "source", count_words(F.col("text")).alias("size"))),
                    weigh, max_epochs, seed)
    row = docs.select("doc_id", "source", F.struct("*").alias("row"))
    taken = repetitions(row, plan, seed)
    lengths = F.concat(F.array_repeat(F.lit(None).cast("bigint"), F.col("copies").cast("int")),
                       F.when(F.col("extra_words") > 0, F.array("extra_words")).otherwise(F.array().cast("array<bigint>")))
    out = taken.select("row", F.explode(lengths).alias("words"))
    text = F.when(F.col("words").isNull(), F.col("row.text")).otherwise(first_words(F.col("row.text"), F.col("words")))
    changed = {"text": text, "n_chars": F.when(F.col("words").isNull(), F.col("row.n_chars")).otherwise(
        F.length(text).cast("bigint")) if "n_chars" in docs.columns else None}
    return out.select(*((changed[c] if c in changed else F.col("row")[c]).alias(c) for c in docs.columns))
