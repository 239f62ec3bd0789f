"""Spellings that nobody typed rightly, put together word by word.

A keyword can be mistyped in a way that no other search shows the right form of. Its words can still be known from
other keywords. So each typed word gets readings: the same letters with tone marks, several
words run together, or a word one letter away. The best sequence of readings is found by dynamic
programming over how often words, and pairs of words, are searched. As with whole keywords, a word only gives way to
words searched far more often, and words with digits stay as they are.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tvlens.functions.text import fold_keyword
from tvlens.operators.clusters import deletions
from tvlens.session import cut_lineage

#: Tone forms tried for the same letters, letters of the shortest and longest piece of run-together words, and of the shortest typo.
FORMS, PIECE, LONGEST_PIECE, TYPO = 3, 2, 10, 3
#: Natural logarithms of how unlikely a missing space, a wrong letter and a word that no other keyword holds are.
NO_SPACE, WRONG_LETTER, ALONE = 2.0, 5.0, 15.0
#: A word's place in a keyword is its number times this, plus the letters before it in the word.
PLACE = 1 << 32


def _readings(words: DataFrame, marks_worth: int, clearly_more: int) -> DataFrame:
    """``word``, ``start`` and ``end`` of a part of it, the ``form`` it may stand for, that form's ``count`` and a ``penalty``.

    ``words`` has ``word``, ``plain`` without marks, its searches ``n`` and the number of ``keywords`` that hold it.
    """
    marked = F.col("word") != F.col("plain")
    weight = F.col("n") * F.when(marked, marks_worth).otherwise(1)
    rank = F.row_number().over(Window.partitionBy("plain").orderBy(F.desc("weight"), "word"))
    forms = (words.withColumn("weight", weight).withColumn("rank", rank).where(F.col("rank") <= FORMS)
             .select(F.col("plain").alias("part"), F.col("word").alias("form"), F.col("weight").alias("count")))
    letters = words.where(F.col("plain").rlike(r"^\p{L}+$"))
    size = F.length("plain")
    itself = words.select("word", F.lit(0).alias("start"), size.alias("end"), F.col("word").alias("form"), weight.alias("count"),
                          F.when(F.col("keywords") == 1, ALONE).otherwise(0.0).alias("penalty"))
    toned = (letters.where(~marked).select("word", F.col("plain").alias("part"), size.alias("end")).join(forms, "part").where("form != word")
             .select("word", F.lit(0).alias("start"), "end", "form", "count", F.lit(0.0).alias("penalty")))
    pieces = (letters.where(size >= 2 * PIECE).withColumn("start", F.explode(F.sequence(F.lit(0), size - PIECE)))
              .withColumn("end", F.explode(F.sequence(F.col("start") + PIECE, F.least(size, F.col("start") + LONGEST_PIECE))))
              .where((F.col("end") - F.col("start") < size)).withColumn("part", F.expr("substring(plain, start + 1, end - start)"))
              .join(forms.hint("merge"), "part").where(F.col("count") >= clearly_more * F.col("n"))
              .select("word", "start", "end", "form", "count", F.when(F.col("start") > 0, NO_SPACE).otherwise(0.0).alias("penalty")))
    # One letter missing, one too many, or another one in the same place.
    plains = letters.where(size >= TYPO).select(F.col("plain").alias("keyword_norm")).distinct()
    dels = deletions(plains, TYPO)
    whole = plains.select(F.md5("keyword_norm").alias("deleted"), F.col("keyword_norm").alias("other"))
    missing = dels.join(whole.hint("merge"), "deleted").select(F.col("other").alias("plain"), F.col("keyword_norm").alias("part"))
    likely = forms.groupBy("part").agg(F.max("count").alias("most"))
    holes = dels.select("keyword_norm", F.concat_ws(":", F.col("pos").cast("string"), "deleted").alias("hole"))
    best = (holes.join(likely.hint("merge"), holes["keyword_norm"] == likely["part"]).groupBy("hole")
            .agg(F.max(F.struct("most", "part"))["part"].alias("part")))
    swapped = holes.join(best.hint("merge"), "hole").select(F.col("keyword_norm").alias("plain"), "part")
    near = missing.unionByName(missing.select(F.col("part").alias("plain"), F.col("plain").alias("part"))).unionByName(swapped)
    typos = (letters.join(near.where("plain != part").distinct().hint("merge"), "plain").join(forms, "part").where(F.col("count") >= clearly_more * weight)
             .select("word", F.lit(0).alias("start"), size.alias("end"), "form", "count", F.lit(WRONG_LETTER).alias("penalty")))
    return itself.unionByName(toned).unionByName(pieces).unionByName(typos)


def best_reading(steps: list, pairs: dict[tuple[str, str], int], total: int) -> str:
    """The likeliest sequence of forms from the first place to the last.

    A step has ``at``, ``to``, ``form``, ``count`` and ``penalty``; ``pairs`` counts neighbouring forms.
    """
    best = {0: {"": (0.0, 0, None)}}
    for step in sorted(steps, key=lambda s: (s["at"], s["to"], s["form"])):
        alone = step["count"] / total
        for before, (cost, count, _) in best.get(step["at"], {}).items():
            follows = pairs.get((before, step["form"]), 0) / count if count else 0
            new = cost + step["penalty"] - math.log(min(1.0, 0.5 * alone + 0.5 * follows))
            reached = best.setdefault(step["to"], {})
            if step["form"] not in reached or new < reached[step["form"]][0]:
                reached[step["form"]] = (new, step["count"], (step["at"], before))
    at = max(best)
    form = min(best[at], key=lambda f: (best[at][f][0], f))
    out = []
    while at:
        out.append(form)
        at, form = best[at][form][2]
    return " ".join(reversed(out))


def reword(keywords: DataFrame, marks_worth: int, clearly_more: int) -> DataFrame:
    """``id`` and its ``reworded`` spelling, for keywords in which another reading is likelier than what was typed.

    ``keywords`` has distinct ``id``, the ``spelling`` in lower case with single spaces, and the searches ``n``.
    Stored tables of readings are many times larger in memory, so joins with them never send one side to every task.
    """
    typed = cut_lineage(keywords.select("id", "n", F.posexplode(F.split("spelling", " ")).alias("i", "word")).where("word != ''"))
    words = cut_lineage(typed.groupBy("word").agg(F.sum("n").alias("n"), F.count("*").alias("keywords")).withColumn("plain", fold_keyword("word")))
    total = words.agg(F.sum("n")).first()[0] or 1
    readings = cut_lineage(_readings(words, marks_worth, clearly_more))
    open_words = readings.groupBy("word").agg(F.count("*").alias("readings")).where("readings > 1")
    open_keywords = typed.join(open_words, "word").select("id").distinct()
    lengths = words.select("word", F.length("plain").alias("size"))
    place = F.col("i").cast("bigint") * PLACE
    steps = cut_lineage(typed.join(open_keywords.hint("merge"), "id").join(lengths, "word").join(readings.hint("merge"), "word").select(
        "id", (place + F.col("start")).alias("at"),
        F.when(F.col("end") == F.col("size"), place + PLACE).otherwise(place + F.col("end")).alias("to"), "form", "count", "penalty"))
    following = F.lead("word").over(Window.partitionBy("id").orderBy("i"))
    pairs = (typed.withColumn("next", following).where("next is not null").groupBy(F.col("word").alias("form"), "next")
             .agg(F.sum("n").alias("pairs")))
    after = steps.select("id", F.col("at").alias("to"), F.col("form").alias("next"))
    known = (steps.select("id", "to", "form").join(after.hint("merge"), ["id", "to"]).select("id", "form", "next").distinct()
             .join(pairs.hint("merge"), ["form", "next"]).groupBy("id").agg(F.collect_list(F.struct("form", "next", "pairs")).alias("pairs")))

    @F.pandas_udf("string")
    def read(steps: pd.Series, pairs: pd.Series) -> pd.Series:
        count = lambda found: {} if found is None else {(p["form"], p["next"]): p["pairs"] for p in found}
        return pd.Series([best_reading(list(s), count(p), total) for s, p in zip(steps, pairs, strict=True)], dtype=object)

    gathered = steps.groupBy("id").agg(F.collect_list(F.struct("at", "to", "form", "count", "penalty")).alias("steps"))
    return gathered.join(known.hint("merge"), "id", "left").select("id", read("steps", "pairs").alias("reworded"))
