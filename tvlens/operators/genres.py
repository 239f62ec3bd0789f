"""Offline genre labels from lexical rules, and their agreement with the model's dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tvlens.functions.genres import rule_genre


def rule_labels(vocab: DataFrame) -> DataFrame:
    """Rule genre of every non-null vocabulary keyword (null when no rule matches)."""
    return (vocab.where(F.col("keyword").isNotNull())
            .select("keyword", rule_genre(F.col("keyword")).alias("category")))


def rule_enrichment(comparison: DataFrame) -> DataFrame:
    """The comparison with space-trimmed keywords and their rule genres."""
    june, july = F.trim("June_Most_Search"), F.trim("July_Most_Search")
    return comparison.select(
        "user_id", june.alias("June_Most_Search"), july.alias("July_Most_Search"),
        rule_genre(june).alias("June_Category"), rule_genre(july).alias("July_Category"))


def rule_model_agreement(rules: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Per rule genre: keywords with a dictionary label, how many agree, and the rate."""
    ruled = rules.where(F.col("category").isNotNull()).select(
        F.trim("keyword").alias("_k"), F.col("category").alias("rule_category"))
    dic = dictionary.select(F.col("keyword").alias("_k"), F.col("category").alias("model_category"))
    both = ruled.join(dic, "_k")
    return (both.groupBy("rule_category").agg(
        F.count("*").alias("keywords"),
        F.count(F.when(F.col("rule_category") == F.col("model_category"), 1)).alias("agree"))
        .withColumn("agreement", (F.col("agree") / F.col("keywords")).cast("double")))
