"""Readers for raw text files: delimited records, rating logs, labelled TSV, one document
per file, and plain file listings.  All are Spark's own file sources with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridgeline.functions.text import label_from_path
from ridgeline.sources.folders import read_folder
from ridgeline.sources.pages import fill_marker, unquote


def read_delimited(spark: SparkSession, path: str, sep: str, schema: StructType | str,
                   encoding: str = "UTF-8") -> DataFrame:
    """Headerless delimited lines as typed rows; blank lines are skipped."""
    return (spark.read.schema(schema).option("sep", sep).option("header", False).option("encoding", encoding)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("mode", "PERMISSIVE").csv(path))


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated rating log: the first three fields as user, item and rating."""
    raw = read_delimited(spark, path, "\t", "user_id long, item_id long, rating double, ts long")
    return raw.select("user_id", "item_id", "rating")


def read_labeled_tsv(spark: SparkSession, path: str, n_fields: int, first_feature: int = 4,
                     header: bool = True, marker: str = "?") -> DataFrame:
    """Quoted TSV pages: label is the last field, features are the fields from 0-based
    position `first_feature` up to it; quotes are stripped and the marker becomes 0.0."""
    names = [f"f{i}" for i in range(n_fields)]
    raw = (spark.read.option("sep", "\t").option("header", header).option("quote", "")
           .schema(", ".join(f"{n} string" for n in names)).csv(path))
    feats = [fill_marker(unquote(F.col(n)), marker) for n in names[first_feature:-1]]
    return raw.select(unquote(F.col(names[first_feature - 1])).alias("category") if first_feature > 0
                      else F.lit(None).cast("string").alias("category"),
                      F.array(*feats).alias("features"),
                      unquote(F.col(names[-1])).try_cast("double").alias("label"))


def read_corpus(spark: SparkSession, root: str, encoding: str = "UTF-8") -> DataFrame:
    """One row per file below `root`, empty ones included: its path, parent-folder label and whole text."""
    files = read_folder(spark, root)
    return files.select("path", label_from_path(F.col("path")).alias("label"), F.decode("content", encoding).alias("text"))


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Paths (from `root` on) and sizes of all files below `root`, without reading them."""
    return read_folder(spark, root, content=False).select("path", "bytes")
