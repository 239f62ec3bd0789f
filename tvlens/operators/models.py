"""Learned keyword genres and viewing segments with Spark ML.

The genre classifier is multinomial naive Bayes over hashed word and character-trigram
features of the folded keyword: training is one aggregation pass, prediction is a map, and
both scale with the data. Viewing segments are k-means clusters of the per-type time shares
and activity of each contract.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tvlens import presets
from tvlens.functions.text import fold_keyword


def keyword_tokens(keyword) -> F.Column:
    """Words and character trigrams (with edge markers) of the folded keyword."""
    s = F.concat(F.lit(" "), fold_keyword(keyword), F.lit(" "))
    grams = F.transform(F.sequence(F.lit(1), F.greatest(F.length(s) - 2, F.lit(1))),
                        lambda i: F.substring(s, i, 3))
    words = F.filter(F.split(F.trim(s), " "), lambda w: w != "")
    return F.concat(words, grams)


def holdout_flag(text) -> F.Column:
    """Deterministic ~20% hold-out from the text alone."""
    return F.pmod(F.xxhash64(text), F.lit(5)) == 0


def holdout_report(preds: DataFrame, n_train: int, majority: str | None) -> dict:
    """Right predictions among the held-out keywords, next to always guessing ``majority``."""
    hold = preds.where(F.col("split") == "holdout").agg(
        F.count("*").alias("n"), F.count_if(F.col("category") == F.col("truth")).alias("right"),
        F.count_if(F.col("truth") == F.lit(majority)).alias("guessed")).first()
    share = lambda n: n / hold["n"] if hold["n"] else None
    return {"labelled": n_train + hold["n"], "holdout": hold["n"], "correct": hold["right"],
            "accuracy": share(hold["right"]), "baseline_genre": majority, "baseline": share(hold["guessed"])}


def genre_model(keywords: DataFrame, dictionary: DataFrame, genres: Sequence[str] = presets.GENRES,
                features: int = 1 << 18) -> tuple[DataFrame, dict]:
    """Predict a genre for every keyword; returns (predictions, hold-out report).

    ``keywords``: column keyword (non-blank after trimming spaces). ``dictionary``: keyword,
    category, in_taxonomy. Labels are the in-taxonomy dictionary genres matched on the
    space-trimmed keyword.
    """
    labels = dictionary.where(F.col("in_taxonomy")).select(F.col("keyword").alias("_k"), "category")
    data = (keywords.withColumn("_k", F.trim("keyword")).join(labels, "_k", "left")
            .withColumn("split", F.when(F.col("category").isNull(), "unlabelled")
                        .when(holdout_flag(F.col("_k")), "holdout").otherwise("train"))
            .withColumn("tokens", keyword_tokens(F.col("_k"))))
    train = data.where(F.col("split") == "train")
    n_train = train.count()
    if n_train == 0:
        preds = data.select("keyword", "split", F.lit(genres[0]).alias("category"),
                            F.lit(0.0).alias("confidence"), F.col("category").alias("truth"))
        return preds.drop("truth"), holdout_report(preds, 0, None)
    indexer = StringIndexer(inputCol="category", outputCol="label", handleInvalid="keep")
    tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=features)
    nb = NaiveBayes(smoothing=1.0, modelType="multinomial", featuresCol="features", labelCol="label")
    model = Pipeline(stages=[indexer, tf, nb]).fit(train)
    classes = model.stages[0].labels
    to_name = IndexToString(inputCol="prediction", outputCol="predicted", labels=classes)
    scored = to_name.transform(model.transform(data.withColumn("truth", F.col("category"))))
    preds = scored.select(
        "keyword", "split", F.col("predicted").alias("category"),
        F.array_max(vector_to_array("probability")).cast("double").alias("confidence"), "truth")
    majority = (train.groupBy("category").count()
                .orderBy(F.col("count").desc(), F.col("category")).first()["category"])
    return preds.drop("truth"), holdout_report(preds, n_train, majority)


def contract_segments(profile: DataFrame, active_days: DataFrame, k: int = 4, seed: int = 7, days: int = 30,
                      types: Sequence[str] = presets.TASTE_ORDER) -> DataFrame:
    """k-means segment of each contract from its time shares per type and its activity.

    Shares are each type's total over the contract's total (0 where undefined); activity is
    active days over the ``days`` of the month.
    """
    cols = [F.col(presets.total_column(t)) for t in types]
    total = sum((F.coalesce(c, F.lit(0)) for c in cols), F.lit(0))
    shares = [F.when(total > 0, F.greatest(F.coalesce(c, F.lit(0)), F.lit(0)) / total).otherwise(0.0)
              .cast("double").alias(presets.share_column(t)) for c, t in zip(cols, types)]
    feats = (profile.select("Contract", *shares)
             .join(active_days, "Contract")
             .withColumn("activity", (F.col("active_days") / days).cast("double")))
    names = [presets.share_column(t) for t in types] + ["activity"]
    assembled = VectorAssembler(inputCols=names, outputCol="features").transform(feats)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment").fit(assembled)
    out = model.transform(assembled)
    return out.select("Contract", F.col("segment").cast("int").alias("segment"), *names)


def segment_profiles(segments: DataFrame) -> DataFrame:
    """Per segment: contracts, mean share of each type and mean activity."""
    feats = [c for c in segments.columns if c not in ("Contract", "segment")]
    return segments.groupBy("segment").agg(
        F.count("*").alias("contracts"), *[F.avg(c).alias("mean_" + c) for c in feats])
