"""Corpus jobs over a folder of tables: functions of (spark, folder) that return a result table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tvlens.llm import bagminhash, fingerprints, language, mixing, neighbours, overlap, packing, passages, periodic, phrases, pii, urls, warc
from tvlens.session import cut_lineage, new_work_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page as a WARC record and list the records as read back from the archives."""
    path = f"{new_work_dir(spark, 'warc')}/pages"
    warc.write_warc(_table(spark, root, "pages"), path, key="page_id", uri="url", payload="html")
    records = warc.read_warc(spark, path)
    key = lambda c: F.regexp_extract(c, r"^<urn:capture:(-?\d+)>$", 1)
    number = lambda c: F.when(key(c) != "", key(c).cast("bigint"))
    has_body = F.col("payload").isNotNull()
    return records.select(
        number(F.col("record_id")).alias("page_id"),
        F.when(has_body, F.length("payload")).otherwise(F.col("payload_bytes")).cast("bigint").alias("payload_bytes"),
        F.when(has_body, warc.base32_sha1(F.col("payload"))).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", number(F.col("refers_to")).alias("refers_to"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 1, 2, 3 in turn, at most three times each."""
    sizes = cut_lineage(_table(spark, root, "documents").select(
        "doc_id", "source", mixing.count_words(F.col("text")).alias("size")))
    plan = mixing.plan_mix(sizes, lambda s: mixing.cycled_weights(s, (1, 2, 3)), max_epochs=3)
    return mixing.repetitions(sizes, plan).select(
        "doc_id", "size", "source_size", "target",
        (F.col("copies") * F.col("size") + F.least("extra_words", "size")).alias("taken"))


#: Host, path and verdict of the URL rules that pages are judged by.
URL_RULES = (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by the longest rule that fits its address."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge_urls(_table(spark, root, "pages").select("page_id", "url"), rules).drop("url")


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds personal data: counts by kind and the list of spans."""
    found = _table(spark, root, "documents").select("doc_id", pii.personal_data(F.col("text")).alias("found"))
    base = F.filter("found", lambda s: s["kind"].isin(*pii.BASE_KINDS))
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, pii.BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, from a network that never sees a quarter of the labels."""
    docs = _table(spark, root, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    network = language.train_on(docs.where(~held_out).select("text", "lang"))
    named = docs.select("doc_id", held_out.alias("held_out"), language.language_of(F.col("text"), network).alias("is"))
    return named.select("doc_id", "held_out", F.col("is.lang").alias("lang_pred"), "is.score")


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Pack every document into sequences of 2,048 tokens and list the pieces with a checksum of their ids.

    The tokenizer is ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack(_table(spark, root, "documents").select("doc_id", "text"), tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of near-equal texts that each document belongs to, named by its smallest id."""
    return bagminhash.near_duplicates(_table(spark, root, "documents").select("doc_id", "text"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """How far the fingerprint of each document moves when half of its text is replaced."""
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    return fingerprints.edit_report(_table(spark, root, "documents").select("doc_id", "text"), parts)


def ngram_linked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of documents that each one is linked with by common four-word runs."""
    return overlap.linked_documents(_table(spark, root, "documents").select("doc_id", "text"))


def unrepeated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document repeat a 50-word passage of an earlier one, and a digest of the rest."""
    kept = passages.without_repeats(_table(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return neighbours.nearest(_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def repetition_report(docs: DataFrame) -> DataFrame:
    """How many stretches of each document repeat themselves, the longest one, and digests of all and of the rest."""
    found = periodic.collapse_runs(docs)
    line = lambda r: F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string"))
    # The greatest is the longest, then the first, then the one with the shortest period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    return (found.withColumn("best", longest).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("best.start")).alias("start"), F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"), F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("kept", 256).alias("collapsed_sha256")))


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.collocations(_table(spark, root, "documents").select("lang", "text"))
