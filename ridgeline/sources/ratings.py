"""Rating events: typed rows, and a quarantine for ratings that are missing or out of range."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.sources.tables import read_table

RAW_COLUMNS = ["user_id", "item_id", "rating", "ts"]


def raw_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "film_ratings", RAW_COLUMNS)


def is_valid_rating(rating) -> F.Column:
    return rating.isNotNull() & rating.between(1, 5)


def rating_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rating rows (integer rating 1-5), repeats and late rows kept as they are."""
    raw = raw_ratings(spark, tables_dir)
    return (raw.filter(is_valid_rating(F.col("rating")))
            .select("user_id", "item_id", F.col("rating").cast("double").alias("rating"), "ts"))


def with_event_time(df: DataFrame) -> DataFrame:
    return df.withColumn("event_time", F.timestamp_seconds(F.col("ts")))


def quarantined_ratings(raw: DataFrame) -> DataFrame:
    """Rows whose rating is NULL ('missing') or outside 1-5 ('out_of_range')."""
    reason = F.when(F.col("rating").isNull(), "missing").otherwise("out_of_range")
    return raw.filter(~is_valid_rating(F.col("rating")) | F.col("rating").isNull()).withColumn("reason", reason)


def rating_counts(raw: DataFrame) -> dict:
    """Input, kept and quarantined row counts from one pass."""
    row = raw.agg(
        F.count(F.lit(1)).alias("input"),
        F.count_if(is_valid_rating(F.col("rating"))).alias("kept"),
        F.count_if(F.col("rating").isNull()).alias("missing"),
        F.count_if(F.col("rating").isNotNull() & ~F.col("rating").between(1, 5)).alias("out_of_range"),
    ).first()
    return row.asDict()
