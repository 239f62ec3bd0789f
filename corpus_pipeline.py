"""From raw documents to packed training sequences, in stages that each read what the one before wrote.

``STAGES`` lists them as (name, function). A function takes (spark, docs, folder of tables) and
returns the documents that go on, with the columns it got; the last returns pieces of sequences.
Columns that a stage doesn't know are carried along, whatever their names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tvlens.llm import bagminhash, language, mixing, packing, pii
from tvlens.session import cut_lineage

#: A document goes if the best language of each window reaches less than this on average.
LEAST_CLEAR = 0.5
#: Weights of the sources in order of name, in turn, and how often one may be repeated.
WEIGHTS, EPOCHS = (1, 2, 3), 3


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop texts without a letter, and those whose parts are in no clear language, whatever their label.

    Texts in several languages stay, and so do texts with a label that are too short to tell. A missing label
    is filled in. Without any labels only texts without letters go.
    """
    network = language.train_on(docs.select("text", "lang"))
    named = docs.select(F.struct("*").alias("row"), language.language_of(F.col("row.text"), network).alias("is"))
    clear = F.regexp_like("row.text", F.lit(r"\p{L}"))
    if network.languages:
        short = F.octet_length(F.regexp_replace("row.text", r"\P{L}+", "")) < language.LEAST_LETTERS
        clear &= (F.col("is.clear") >= LEAST_CLEAR) | F.col("row.lang").isNotNull() & short
    label = F.coalesce("row.lang", F.nullif("is.lang", F.lit(language.UNKNOWN)))
    return named.where(clear).select(*((label if c == "lang" else F.col("row")[c]).alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep of each class of near-equal texts the document with the smallest id.

    A document without an id is known by its text, and rows that repeat an id are one document.
    """
    key = F.coalesce("doc_id", F.xxhash64("text"))
    classes = bagminhash.near_duplicates(docs.select(key.alias("doc_id"), "text"))
    others = cut_lineage(classes.where("doc_id != class_id").select(F.col("doc_id").alias("key")))
    rows = docs.select(key.alias("key"), F.struct("*").alias("row"))
    return rows.join(others, "key", "left_anti").dropDuplicates(["key"]).select("row.*")


def hide_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put the kind of personal data, such as ``[EMAIL]``, in its place; no document goes."""
    hidden = docs.withColumn("text", pii.without_personal_data(F.col("text")))
    return hidden.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else hidden


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat and thin out documents until each source has its share of all words."""
    return mixing.mix(docs, lambda sources: mixing.cycled_weights(sources, WEIGHTS), EPOCHS)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut the documents, similar ones next to each other, into sequences of 2,048 tokens."""
    return packing.pack(docs.select("doc_id", "text"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", hide_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder; the pieces of the packed sequences."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, root))
    return docs
