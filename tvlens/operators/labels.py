"""Model replies to a keyword-genre dictionary, and genre lookups.

A reply is free text of ``keyword ### genre`` lines. Parsing runs as higher-order array
expressions on each reply row (split into lines, drop blanks and batch headers, split at the
separator, trim spaces, reject incomplete lines), so a reply never leaves its row until the
dictionary aggregation, which keeps per keyword the smallest genre in code point order. The
minimum is idempotent and order-free: repeated or replayed replies change nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tvlens import presets
from tvlens.functions.genres import in_taxonomy

# Java regex: a line break, with the carriage return before it.
_LINE_BREAK = "\r?\n"
# Java regex: white space at either end of a line.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def reply_line_array(reply: Column) -> Column:
    """The reply's lines: split at '\\n', a '\\r' before it removed."""
    return F.split(reply, _LINE_BREAK, -1)


def is_meaningful(line: Column) -> Column:
    """False for a blank line or a '# batch' header (any case), judged on the stripped line."""
    stripped = F.regexp_replace(line, _EDGE_SPACE, "")
    return (stripped != "") & ~F.lower(stripped).startswith("# batch")


def parse_line(line: Column, sep: str = presets.REPLY_SEPARATOR) -> Column:
    """struct(keyword, category) of a reply line, or null when the line is not a usable label."""
    parts = F.split(line, sep, -1)
    kw = F.trim(F.get(parts, 0))
    cat = F.trim(F.get(parts, 1))
    ok = is_meaningful(line) & (F.size(parts) >= 2) & (kw != "") & (cat != "")
    return F.when(ok, F.struct(kw.alias("keyword"), cat.alias("category")))


def accepted_labels(reply: Column, sep: str = presets.REPLY_SEPARATOR) -> Column:
    """Array of struct(keyword, category) of the reply's usable lines."""
    parsed = F.transform(reply_line_array(reply), lambda ln: parse_line(ln, sep))
    return F.filter(parsed, lambda x: x.isNotNull())


def reply_lines(replies: DataFrame) -> DataFrame:
    """Meaningful lines of each answered request (copies of a request counted once).

    ``line_no`` is the line's 1-based position in its reply, counting dropped lines.
    """
    answered = replies.where(F.col("reply").isNotNull()).distinct()
    lines = answered.select("request_id", "batch_no", "attempt",
                            F.posexplode(reply_line_array(F.col("reply"))).alias("pos", "line"))
    return (lines.where(is_meaningful(F.col("line")))
            .select("request_id", (F.col("pos") + 1).cast("int").alias("line_no"),
                    "batch_no", "attempt", "line"))


def label_pairs(replies: DataFrame) -> DataFrame:
    """(keyword, category) of every usable line of every answered attempt."""
    return (replies.where(F.col("reply").isNotNull())
            .select(F.explode(accepted_labels(F.col("reply"))).alias("p"))
            .select("p.keyword", "p.category"))


def resolve_labels(pairs: DataFrame, genres: Sequence[str] = presets.GENRES) -> DataFrame:
    """One genre per keyword: the smallest in code point order, flagged against the taxonomy."""
    return (pairs.groupBy("keyword").agg(F.min("category").alias("category"))
            .withColumn("in_taxonomy", in_taxonomy(F.col("category"), genres)))


def label_dictionary(replies: DataFrame, genres: Sequence[str] = presets.GENRES) -> DataFrame:
    """The keyword-genre dictionary of all answered attempts."""
    return resolve_labels(label_pairs(replies), genres)


def off_taxonomy_labels(dictionary: DataFrame) -> DataFrame:
    """Genres outside the taxonomy with the number of keywords carrying each."""
    return (dictionary.where(~F.col("in_taxonomy"))
            .groupBy("category").agg(F.count("*").alias("keywords")))


def reply_coverage(replies: DataFrame) -> DataFrame:
    """Per answered request: keywords sent, answered with a usable label, missing, and unknown.

    Exact text comparison after trimming spaces; computed with array set operations per row.
    """
    answered = replies.where(F.col("reply").isNotNull()).distinct()
    sent = F.array_distinct(F.filter(F.transform("keywords", lambda k: F.trim(k)),
                                     lambda k: k.isNotNull()))
    got = F.array_distinct(F.transform(accepted_labels(F.col("reply")), lambda p: p["keyword"]))
    per = answered.select("request_id", "batch_no", "attempt", sent.alias("sent_set"),
                          got.alias("got_set"))
    answered_n = F.size(F.array_intersect("sent_set", "got_set")).cast("bigint")
    return per.select(
        "request_id", "batch_no", "attempt",
        F.size("sent_set").cast("bigint").alias("sent"),
        answered_n.alias("answered"),
        (F.size("sent_set") - answered_n).cast("bigint").alias("missing"),
        F.size(F.array_except("got_set", "sent_set")).cast("bigint").alias("unknown"))


def lookup(df: DataFrame, key: Column, dictionary: DataFrame, out_col: str,
           dict_key: str = "keyword", value_col: str = "category",
           broadcast_rows: int = 2_000_000, broadcast_bytes: int = 64 << 20) -> DataFrame:
    """Left lookup of ``value_col`` by ``key``; a miss or a null key gives null; rows preserved.

    The dictionary is broadcast only when its row count and its text size, both measured here
    in one aggregate, are at most ``broadcast_rows`` and ``broadcast_bytes``. Otherwise rows
    with a null key skip the shuffle join, so they cannot pile up in the one partition that
    null hashes to.
    """
    dim = dictionary.select(F.col(dict_key).alias("_lk"), F.col(value_col).alias(out_col))
    keyed = df.withColumn("_lk", key)
    size = dim.agg(F.count("*").alias("rows"), F.coalesce(F.sum(
        F.coalesce(F.octet_length("_lk"), F.lit(0)) + F.coalesce(F.octet_length(out_col), F.lit(0))),
        F.lit(0)).alias("bytes")).first()
    if size["rows"] <= broadcast_rows and size["bytes"] <= broadcast_bytes:
        return keyed.join(F.broadcast(dim), "_lk", "left").drop("_lk")
    hit = keyed.where(F.col("_lk").isNotNull()).join(dim, "_lk", "left")
    miss = keyed.where(F.col("_lk").isNull()).withColumn(out_col, F.lit(None).cast("string"))
    return hit.unionByName(miss).drop("_lk")


def attach_genres(comparison: DataFrame, dictionary: DataFrame,
                  columns: Sequence[tuple[str, str]] = (("June_Most_Search", "June_Category"),
                                                        ("July_Most_Search", "July_Category")),
                  broadcast_rows: int = 2_000_000) -> DataFrame:
    """The comparison with space-trimmed keywords and each keyword's dictionary genre."""
    out = comparison
    for kw_col, _ in columns:
        out = out.withColumn(kw_col, F.trim(F.col(kw_col)))
    for kw_col, cat_col in columns:
        out = lookup(out, F.col(kw_col), dictionary, cat_col, broadcast_rows=broadcast_rows)
    return out.select(*comparison.columns, *[c for _, c in columns])


def genre_change(enriched: DataFrame) -> DataFrame:
    """Per user, whether the genre of the top keyword changed between the two months."""
    return (enriched.where(F.col("user_id").isNotNull())
            .select("user_id", "June_Category", "July_Category",
                    F.when(F.col("June_Category").isNotNull() & F.col("July_Category").isNotNull(),
                           F.col("June_Category") != F.col("July_Category")).alias("changed")))


def genre_popularity(enriched: DataFrame, periods: Sequence[str] = ("June", "July")) -> DataFrame:
    """Users whose top keyword has each genre, per month, with the share of the month's users."""
    from pyspark.sql import Window
    rows = enriched.where(F.col("user_id").isNotNull())
    stacked = rows.select(F.explode(F.array(*[
        F.when(F.col(f"{p}_Most_Search").isNotNull(),
               F.struct(F.lit(p).alias("period"), F.col(f"{p}_Category").alias("category")))
        for p in periods])).alias("s")).where(F.col("s").isNotNull()).select("s.*")
    per = stacked.groupBy("period", "category").agg(F.count("*").alias("users"))
    w = Window.partitionBy("period")
    return per.withColumn("share", (F.col("users") / F.sum("users").over(w)).cast("double"))


def genre_transitions(enriched: DataFrame) -> DataFrame:
    """Users per (June genre, July genre) pair, both known."""
    return (enriched.where(F.col("user_id").isNotNull() & F.col("June_Category").isNotNull()
                           & F.col("July_Category").isNotNull())
            .groupBy("June_Category", "July_Category").agg(F.count("*").alias("users")))


def pending_keywords(vocab: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Vocabulary keywords (non-blank after trimming spaces) whose trimmed form has no label."""
    cand = vocab.where(F.col("keyword").isNotNull() & (F.trim("keyword") != ""))
    labelled = dictionary.select(F.col("keyword").alias("_lk"))
    return (cand.join(labelled, F.trim(cand["keyword"]) == labelled["_lk"], "left_anti")
            .select("keyword"))
