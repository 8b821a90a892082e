"""Raw text files to typed tables, with a profile of every field as it was read."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.session import Workspace
from ridgeline.sources.folders import read_folder
from ridgeline.sources.pages import FEATURES
from ridgeline.sources.ratings import is_valid_rating
from ridgeline.sources.records import read_records

RATINGS = "user_id long, item_id long, rating int, ts long"
FILMS = ", ".join(f"{c} {t}" for c, t in [("item_id", "long"), ("title", "string"), ("release_date", "string"),
                                           ("video_release_date", "string"), ("url", "string"), ("genre_flags", "string")])
PAGES = ", ".join(f"{c} string" for c in ["url", "urlid", "boilerplate", "category", *FEATURES, "label"])
LONG_VALUE = 64
"""Values with more characters are told apart by their SHA-256 digest, to keep them out of the shuffle."""


def profile_fields(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: records, NULLs, different values, and the shortest and longest value in characters.

    Equal values are counted where they are read first, so one shuffle of different values serves all columns.
    """
    def fields(name: str, df: DataFrame) -> DataFrame:
        pairs = F.array(*(F.struct(F.lit(c).alias("field"), F.col(f"`{c}`").cast("string").alias("value")) for c in df.columns))
        return df.select(F.lit(name).alias("source"), F.inline(pairs))

    chars = F.length("value")
    value = F.when(chars > LONG_VALUE, F.concat(chars.cast("string"), F.lit(" characters "), F.sha2("value", 256))).otherwise(F.col("value"))
    values = (reduce(DataFrame.union, (fields(n, df) for n, df in tables.items()))
              .groupBy("source", "field", value.alias("value"), chars.alias("chars")).agg(F.count(F.lit(1)).alias("n")))
    found = values.groupBy("source", "field").agg(
        F.sum("n").alias("n"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("missing"),
        F.count("value").alias("distinct_values"), F.min("chars").alias("min_chars"), F.max("chars").alias("max_chars"))
    spark = found.sparkSession
    every = spark.createDataFrame([(n, c) for n, df in tables.items() for c in df.columns], "source string, field string")
    return every.join(found, ["source", "field"], "left").fillna(0, ["n", "missing", "distinct_values"])


def import_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load 'ratings', 'films', 'pages' and the files under 'articles' into typed tables, and profile all fields.

    Ratings without a value from 1 to 5 go to a quarantine of their own, but count in the profile.
    """
    ws = Workspace(spark, "raw_file_import")
    records = read_records(spark, f"{folder}/ratings", RATINGS)
    valid = F.coalesce(is_valid_rating(F.col("rating")), F.lit(False))
    records.withColumn("valid", valid).write.partitionBy("valid").parquet(ws.path("rating_records"))
    ratings = spark.read.schema(f"{RATINGS}, valid boolean").parquet(ws.path("rating_records"))
    articles = read_folder(spark, f"{folder}/articles").select("path", F.decode("content", "UTF-8").alias("text"))
    return profile_fields({
        "ratings": ratings.drop("valid"),
        "films": ws.checkpoint(read_records(spark, f"{folder}/films", FILMS, "|"), "films"),
        "pages": ws.checkpoint(read_records(spark, f"{folder}/pages", PAGES), "site_pages"),
        "articles": ws.checkpoint(articles, "news_posts")})
