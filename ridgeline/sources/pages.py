"""Labelled web pages: raw quoted text fields to numeric examples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.sources.tables import read_table

# The numeric page fields, in table order from category_score to spelling_error_ratio.
FEATURES = [
    "category_score", "avg_link_size", "common_link_ratio_1", "common_link_ratio_2",
    "compression_ratio", "embed_ratio", "frame_based", "frame_tag_ratio", "has_domain_link",
    "html_ratio", "image_ratio", "is_news", "link_word_score", "news_front_page", "alnum_chars",
    "link_count", "url_word_count", "param_link_ratio", "spelling_error_ratio",
]
MISSING = "?"


def unquote(col) -> F.Column:
    """Remove every double-quote character, inner ones included."""
    return F.translate(col, '"', "")


def fill_marker(col, marker: str = MISSING, value: float = 0.0) -> F.Column:
    """The missing marker becomes `value`; everything else is read as a double."""
    return F.when(col == F.lit(marker), F.lit(value)).otherwise(col.try_cast("double"))


def labeled_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """urlid, category, the 19 features and the label; repeats stay separate rows."""
    raw = read_table(spark, tables_dir, "site_pages", ["urlid", "category", *FEATURES, "label"])
    return raw.select(
        unquote(F.col("urlid")).alias("urlid"),
        unquote(F.col("category")).alias("category"),
        F.array(*[fill_marker(unquote(F.col(c))) for c in FEATURES]).alias("features"),
        unquote(F.col("label")).try_cast("double").alias("label"),
    )
