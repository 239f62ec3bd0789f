"""Jobs over the model replies: the keyword-genre dictionary, enrichment and classification runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tvlens import presets
from tvlens.operators import classify, genres, labels, search
from tvlens.plans import searching
from tvlens.session import cut_lineage, local_path, new_work_dir
from tvlens.sinks.files import write_csv
from tvlens.sinks.jdbc import replace_table
from tvlens.sinks.tables import path_exists
from tvlens.sources.tables import read_table

ENRICHED_TABLE = "customer_most_searched_categories"
#: Characters that a text column of the database table has at least, and at most; longer ones get the database's own long type.
LEAST_WIDTH, MOST_WIDTH = 255, 4000


def replies(spark: SparkSession, root: str) -> DataFrame:
    """The raw model reply log."""
    return read_table(spark, root, "model_replies")


def reply_lines(spark: SparkSession, root: str) -> DataFrame:
    """Meaningful reply lines with their position."""
    return labels.reply_lines(replies(spark, root))


def label_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """One genre per keyword from all replies, flagged against the taxonomy."""
    return labels.label_dictionary(replies(spark, root))


def off_taxonomy_labels(spark: SparkSession, root: str) -> DataFrame:
    """Genres outside the taxonomy and how many keywords carry each."""
    return labels.off_taxonomy_labels(label_dictionary(spark, root))


def reply_coverage_check(spark: SparkSession, root: str) -> DataFrame:
    """Per answered request: sent, answered, missing and unknown keywords."""
    return labels.reply_coverage(replies(spark, root))


def enrichment_frame(spark: SparkSession, root: str) -> DataFrame:
    """The comparison with dictionary genres, computed from a once-materialised comparison."""
    comparison = cut_lineage(searching.comparison_frame(spark, root))
    dictionary = cut_lineage(label_dictionary(spark, root))
    return labels.attach_genres(comparison, dictionary)


def column_types(table: DataFrame) -> str:
    """Types of a database table whose text columns hold the longest value of each."""
    texts = [c for c, t in table.dtypes if t == "string"]
    longest = table.agg(*[F.max(F.length(c)).alias(c) for c in texts]).first()
    widths = {c: max(LEAST_WIDTH, longest[c] or 0) for c in texts}
    return ", ".join(["user_id INT"] + [f"{c} VARCHAR({w})" for c, w in widths.items() if w <= MOST_WIDTH])


def run_genre_enrichment(spark: SparkSession, root: str, out_dir: str | None = None,
                         jdbc_url: str | None = None, jdbc_properties: dict | None = None) -> DataFrame:
    """Attach genres, export CSV and replace the database table; returns the published rows.

    Without ``jdbc_url`` the table goes to an embedded Derby database in the work folder.
    """
    out_dir = out_dir or new_work_dir(spark, "genre-enrichment")
    enriched = cut_lineage(enrichment_frame(spark, root))
    write_csv(enriched, f"{out_dir}/enriched")
    url = jdbc_url or f"jdbc:derby:{local_path(out_dir)}/db;create=true"
    table = enriched.withColumn("user_id", F.col("user_id").cast("int"))
    # Spark binds a null string as CLOB for Derby, which a VARCHAR column rejects: there the
    # text columns keep Derby's default type.
    types = "user_id INT" if url.startswith("jdbc:derby:") else column_types(table)
    replace_table(table, url, ENRICHED_TABLE, jdbc_properties, column_types=types)
    return enriched


def genre_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """The June/July comparison with the dictionary genre of each top keyword (published)."""
    return run_genre_enrichment(spark, root)


def genre_change(spark: SparkSession, root: str) -> DataFrame:
    """Whether each user's genre changed from June to July."""
    return labels.genre_change(enrichment_frame(spark, root))


def genre_popularity_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Users per genre of their top keyword, per month."""
    return labels.genre_popularity(enrichment_frame(spark, root))


def genre_transition_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Users per (June genre, July genre)."""
    return labels.genre_transitions(enrichment_frame(spark, root))


def daily_genre_searches(spark: SparkSession, root: str) -> DataFrame:
    """Searches and searchers per day folder and dictionary genre.

    Searches are de-duplicated, pre-aggregated per (folder, trimmed keyword, user) and only then
    looked up in the dictionary, so the lookup handles distinct keys, not every search.
    """
    ev = searching.period_events(spark, root, ("folder", "keyword", "user_id"))
    per = (ev.where(F.col("keyword").isNotNull())
           .groupBy("folder", F.trim("keyword").alias("kw"), "user_id").agg(F.count("*").alias("n")))
    dictionary = cut_lineage(label_dictionary(spark, root))
    with_cat = labels.lookup(per, F.col("kw"), dictionary, "category")
    return with_cat.groupBy("folder", "category").agg(
        F.sum("n").alias("searches"), F.count_distinct("user_id").alias("users"))


def vocabulary_frame(spark: SparkSession, root: str) -> DataFrame:
    """The vocabulary of a once-materialised comparison."""
    return search.vocabulary(cut_lineage(searching.comparison_frame(spark, root)))


def pending_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Vocabulary keywords whose trimmed form has no parsed label yet."""
    vocab = cut_lineage(vocabulary_frame(spark, root))
    return labels.pending_keywords(vocab, label_dictionary(spark, root))


def next_batch_number(spark: SparkSession, root: str) -> int:
    """First unused batch number of the reply log."""
    top = replies(spark, root).agg(F.max("batch_no")).first()[0]
    return int(top or 0) + 1


def keyword_batches(spark: SparkSession, root: str) -> DataFrame:
    """Pending keywords cut into batches of at most 100, numbered after the logged batches."""
    return classify.batch_keywords(pending_keywords(spark, root), presets.BATCH_SIZE,
                                   next_batch_number(spark, root))


def model_requests(spark: SparkSession, root: str) -> DataFrame:
    """One classification request per batch of pending keywords."""
    return classify.build_requests(keyword_batches(spark, root))


def keyword_sample(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """A seeded sample of 10,000 non-blank vocabulary keywords for a trial run."""
    vocab = vocabulary_frame(spark, root)
    cand = vocab.where(F.col("keyword").isNotNull() & (F.trim("keyword") != ""))
    return classify.sample_keywords(cand, 10_000, seed)


def rule_genre_labels(spark: SparkSession, root: str) -> DataFrame:
    """Rule genres of the vocabulary keywords."""
    return genres.rule_labels(vocabulary_frame(spark, root))


def rule_genre_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """The comparison with rule genres."""
    return genres.rule_enrichment(cut_lineage(searching.comparison_frame(spark, root)))


def rule_model_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Agreement of the rule genres with the model's dictionary, per rule genre."""
    return genres.rule_model_agreement(rule_genre_labels(spark, root), label_dictionary(spark, root))


def run_counts(spark: SparkSession, root: str) -> DataFrame:
    """One row of the counts the search and classification jobs report."""
    comparison = cut_lineage(searching.comparison_frame(spark, root))
    vocab = cut_lineage(search.vocabulary(comparison))
    dictionary = cut_lineage(label_dictionary(spark, root))
    pending = labels.pending_keywords(vocab, dictionary)
    to_classify = vocab.where(F.col("keyword").isNotNull() & (F.trim("keyword") != ""))

    def one(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count("*").alias("value")).select(F.lit(name).alias("name"), "value")

    parts = [one(comparison, "comparison_rows"), one(vocab, "vocabulary_rows"),
             one(to_classify, "to_classify"), one(dictionary, "labels"), one(pending, "pending")]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    names = ["comparison_rows", "vocabulary_rows", "to_classify", "labels", "pending"]
    row = stacked.groupBy().pivot("name", names).agg(F.first("value"))
    batches = F.ceil(F.col("to_classify") / F.lit(presets.BATCH_SIZE)).cast("bigint")
    return row.select("comparison_rows", "vocabulary_rows", "to_classify", batches.alias("batches"),
                      "labels", "pending")


def run_classification(spark: SparkSession, root: str, client_factory, model: str,
                       reply_log: str | None = None, concurrency: int = 2, continues: int | None = None) -> DataFrame:
    """Classify the pending keywords and append every reply to the reply log as it arrives.

    The reply log starts as a copy of the given replies in the work folder (or is the Parquet
    folder ``reply_log``). A job that stops loses only the requests under way. The next one sends the keywords
    still without a label; if it ``continues`` a run, given by its first batch number, it leaves out all
    that the run got a reply for, labelled or not. Returns the replies of this run.
    """
    reply_log = reply_log or f"{new_work_dir(spark, 'reply-log')}/replies"
    if not path_exists(spark, reply_log):
        replies(spark, root).write.mode("overwrite").parquet(reply_log)
    logged = spark.read.schema(classify.REPLY_SCHEMA).parquet(reply_log)
    vocab = cut_lineage(vocabulary_frame(spark, root))
    pending = labels.pending_keywords(vocab, labels.label_dictionary(logged))
    if continues is not None:
        answered = logged.where((F.col("batch_no") >= continues) & F.col("reply").isNotNull())
        pending = pending.join(answered.select(F.explode("keywords").alias("keyword")).distinct(), "keyword", "left_anti")
    first = int(logged.agg(F.max("batch_no")).first()[0] or 0) + 1
    requests = cut_lineage(classify.build_requests(classify.batch_keywords(pending, presets.BATCH_SIZE, first)))
    classify.infer(requests, client_factory, model, concurrency, log=reply_log).write.format("noop").mode("overwrite").save()
    return spark.read.schema(classify.REPLY_SCHEMA).parquet(reply_log).where(F.col("batch_no") >= first)


def model_keyword_classification(spark: SparkSession, root: str) -> DataFrame:
    """Send pending vocabulary keywords in batches of 100 to the (offline) model; log replies."""
    return run_classification(spark, root, classify.RuleClient, "lexical-rules")


def user_top_genre(spark: SparkSession, root: str) -> DataFrame:
    """The genre each user searched most in June and in July, over all searches; one row per user."""
    period = F.when(F.col("folder").startswith("202206"), "June").when(F.col("folder").startswith("202207"), "July")
    searched = (read_table(spark, root, "search_log").withColumn("period", period)
                .where(F.col("period").isNotNull() & F.col("user_id").isNotNull())
                .groupBy("user_id", "period", F.trim("keyword").alias("keyword")).agg(F.count("*").alias("n")))
    genres = label_dictionary(spark, root).select("keyword", "category")
    counts = (searched.join(genres, "keyword", "left").groupBy("user_id", "period", "category").agg(F.sum("n").alias("n")))
    best = lambda p: F.min(F.when((F.col("period") == p) & F.col("category").isNotNull(), F.struct((-F.col("n")).alias("less"), "category")))
    top = counts.groupBy("user_id").agg(best("June").alias("june"), best("July").alias("july"))
    return top.select("user_id", F.col("june.category").alias("June_Category"), F.coalesce(-F.col("june.less"), F.lit(0)).alias("June_Searches"),
                      F.col("july.category").alias("July_Category"), F.coalesce(-F.col("july.less"), F.lit(0)).alias("July_Searches"))
