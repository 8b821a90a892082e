"""Newsgroup articles with their split and topic taken from the file path."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.text import label_from_path
from ridgeline.sources.tables import read_table


def split_from_path(path: Column) -> Column:
    """'train' or 'test': the second folder of an article's path."""
    return F.try_element_at(F.filter(F.split(path, "/"), lambda s: s != ""), F.lit(2))


def news_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id (the path), split ('train'/'test'), topic (parent folder) and the untouched text."""
    posts = read_table(spark, tables_dir, "news_posts", ["path", "text"])
    return posts.select(
        F.col("path").alias("doc_id"),
        split_from_path(F.col("path")).alias("split"),
        label_from_path(F.col("path")).alias("topic"),
        "text",
    )
