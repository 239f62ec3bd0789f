"""Intended spelling of typed keywords, from how often each spelling is searched.

Steps that never mix titles. Among spellings that differ only in case, tone marks or spacing at
the ends, one with tone marks is taken unless it is rare. Another title's spelling is taken only if
it is one typing error or a spacing difference from this very keyword, searched far more often, and
has the same digits, so that channel numbers never change. What is left is read word by word (see ``wording``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tvlens.functions.text import nfd
from tvlens.operators.clusters import MIN_TYPO_LENGTH, deletions
from tvlens.operators.numbering import number_rows
from tvlens.operators.wording import reword
from tvlens.session import cut_lineage

#: How many times rarer a spelling with tone marks may be than one without.
MARKS_WORTH = 10
#: How many times more searches a correction must have than what was typed.
CLEARLY_MORE = 10


def _corrections(norms: DataFrame) -> DataFrame:
    """``id`` and the ``other`` id of the most searched form near it; ``norms`` has ``id``, ``keyword_norm`` and ``n``.

    Ids follow the order of the forms. They stand for them, as a pasted text has a key for each of its letters.
    """
    # Forms with other digits are no corrections, so every key holds the digits.
    known = norms.withColumn("digits", F.regexp_replace("keyword_norm", "[^0-9]+", ""))
    key = lambda *parts: F.concat_ws(":", *parts, "digits").alias("key")
    dels = deletions(known, MIN_TYPO_LENGTH, ["id", "n", "digits"])
    spacing = known.select("id", "n", key(F.md5(F.regexp_replace("keyword_norm", " ", ""))))
    keyed = spacing.unionByName(dels.select("id", "n", key(F.col("pos").cast("string"), "deleted")))
    top = keyed.groupBy("key").agg(F.max(F.struct("n", "id")).alias("top"), F.count("*").alias("members")).where("members > 1")
    # There are many more keys than forms, so these joins never send one side to every task.
    same_key = keyed.join(top.hint("merge"), "key").select("id", "n", F.col("top.id").alias("other"), F.col("top.n").alias("more"))
    shorter = known.where(F.length("keyword_norm") >= MIN_TYPO_LENGTH).select(
        F.col("id").alias("other"), F.col("n").alias("more"), key(F.md5("keyword_norm")))
    inserted = dels.select("id", "n", key("deleted")).join(shorter.hint("merge"), "key").select("id", "n", "other", "more")
    turned = inserted.select(F.col("other").alias("id"), F.col("more").alias("n"), F.col("id").alias("other"), F.col("n").alias("more"))
    return (same_key.unionByName(inserted).unionByName(turned)
            .where((F.col("other") != F.col("id")) & (F.col("more") >= CLEARLY_MORE * F.col("n")))
            .groupBy("id").agg(F.max(F.struct("more", "other"))["other"].alias("other")))


def repair_spelling(keywords: DataFrame) -> DataFrame:
    """``keyword``, ``keyword_norm``, ``repaired`` and whether that is a change.

    ``keywords`` has distinct ``keyword``, its folded form ``keyword_norm`` and the searches ``n``.
    """
    clean = F.trim("keyword")
    plain = clean == F.translate(F.regexp_replace(nfd(clean), r"\p{M}+", ""), "đĐ", "dD")
    worth = F.col("n") * F.when(plain, 1).otherwise(MARKS_WORTH)
    spellings = keywords.select("keyword_norm", "n", (-worth).alias("less"), clean.alias("spelling"))
    norms = number_rows(spellings.groupBy("keyword_norm").agg(
        F.sum("n").alias("n"), F.min(F.struct("less", "spelling"))["spelling"].alias("spelling")), [F.col("keyword_norm")], "id")
    norms = cut_lineage(norms)
    fixed = cut_lineage(_corrections(norms.select("id", "keyword_norm", "n")))
    target = norms.join(fixed, "id", "left").join(
        norms.select(F.col("id").alias("other"), F.col("spelling").alias("better")).hint("merge"), "other", "left")
    # A keyword without a correction of its own is read word by word, and keeps its spelling if that changes nothing.
    plain = norms.select("id", "n", plain_form(F.col("spelling")).alias("spelling"))
    target = target.join(reword(plain, MARKS_WORTH, CLEARLY_MORE).hint("merge"), "id", "left")
    reworded = F.when(F.col("reworded") != plain_form(F.col("spelling")), F.col("reworded"))
    repaired = target.select("keyword_norm", F.coalesce("better", reworded, "spelling").alias("repaired"))
    return (keywords.join(repaired.hint("merge"), "keyword_norm")
            .select("keyword", "keyword_norm", "repaired", (F.col("repaired") != F.col("keyword")).alias("changed")))


def plain_form(text: Column) -> Column:
    """Text as compared with judged titles: composed, in lower case, white space as single spaces."""
    composed = F.call_function("reflect", F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False))
    return F.trim(F.regexp_replace(F.lower(F.when(text.isNotNull(), composed)), r"(?U)\s+", " "))


def accuracy(repairs: DataFrame, searches: DataFrame, titles: DataFrame) -> DataFrame:
    """One row that counts judged keywords, those typed right, repaired, repaired rightly and spoiled.

    ``repairs`` has ``keyword`` and ``repaired``; a keyword without a repair stays as it is. ``titles`` has
    ``keyword`` and ``title``: any of a keyword's titles counts as right. Only searched keywords count.
    """
    judged = (titles.select("keyword", plain_form(F.col("title")).alias("title")).where("title != ''")
              .groupBy("keyword").agg(F.collect_set("title").alias("titles"))
              .join(searches.select("keyword").distinct(), "keyword", "left_semi"))
    typed = judged.join(repairs.select("keyword", "repaired"), "keyword", "left").select(
        "titles", plain_form(F.col("keyword")).alias("typed"), plain_form(F.coalesce("repaired", "keyword")).alias("mended"))
    was, now = F.array_contains("titles", F.col("typed")), F.array_contains("titles", F.col("mended"))
    changed = F.col("typed") != F.col("mended")
    counts = typed.agg(F.count("*").alias("labelled"), F.count_if(was).alias("typed_right"), F.count_if(changed).alias("repaired"),
                       F.count_if(changed & now).alias("repaired_right"), F.count_if(changed & was & ~now).alias("spoiled"))
    return counts.withColumn("accuracy", F.col("repaired_right") / F.nullif(F.col("repaired"), F.lit(0)))
