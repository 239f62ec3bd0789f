"""Declared schemas of the logs and of the judged titles and a reader for a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VIEW_SOURCE_SCHEMA = T.StructType([
    T.StructField("Contract", T.StringType()),
    T.StructField("Mac", T.StringType()),
    T.StructField("TotalDuration", T.LongType()),
    T.StructField("AppName", T.StringType()),
])

# One viewing record: an envelope around the record body ``_source``.
VIEW_LOG_SCHEMA = T.StructType([
    T.StructField("log_id", T.StringType()),
    T.StructField("file_date", T.DateType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("_source", VIEW_SOURCE_SCHEMA),
])

# One search event; ``folder`` is the yyyyMMdd day folder that held it.
SEARCH_LOG_SCHEMA = T.StructType([
    T.StructField("search_id", T.StringType()),
    T.StructField("folder", T.StringType()),
    T.StructField("searched_at", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("platform", T.StringType()),
])

# One attempt of one classification request and the model's raw reply.
MODEL_REPLIES_SCHEMA = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("batch_no", T.LongType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("keywords", T.ArrayType(T.StringType())),
    T.StructField("reply", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("model", T.StringType()),
])

# The title that someone judged a typed keyword to mean.
KEYWORD_TITLES_SCHEMA = T.StructType([
    T.StructField("label_id", T.LongType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("annotator", T.StringType()),
])

# One playback of a title by a user of the search box.
PLAY_LOG_SCHEMA = T.StructType([
    T.StructField("play_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("title", T.StringType()),
    T.StructField("seconds", T.LongType()),
])

SCHEMAS = {
    "view_log": VIEW_LOG_SCHEMA,
    "search_log": SEARCH_LOG_SCHEMA,
    "model_replies": MODEL_REPLIES_SCHEMA,
    "keyword_titles": KEYWORD_TITLES_SCHEMA,
    "play_log": PLAY_LOG_SCHEMA,
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``root`` (``<root>/<name>.parquet``)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")
