"""Sparse 'label index:value' lines to labelled sparse examples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.sources.tables import read_table


def example_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw line and its trimmed text, for lines that are not blank or '#' comments."""
    lines = read_table(spark, tables_dir, "svm_lines", ["line"])
    text = F.trim(F.col("line"))
    return (lines.select("line", text.alias("text"))
            .filter((F.col("text") != "") & ~F.col("text").startswith("#")))


def parse_examples(lines: DataFrame) -> DataFrame:
    """label, 0-based ascending indices and values of each line (no size yet), after its other columns."""
    fields = F.filter(F.split(F.col("text"), r"\s+"), lambda f: f != "")
    entries = F.transform(F.slice(fields, 2, F.size(fields)),
                          lambda e: F.struct(
                              (F.split(e, ":").getItem(0).cast("int") - F.lit(1)).alias("index"),
                              F.split(e, ":").getItem(1).cast("double").alias("value")))
    sorted_entries = F.array_sort(entries)
    return lines.select(
        *[c for c in lines.columns if c != "text"],
        F.get(fields, 0).cast("double").alias("label"),
        F.transform(sorted_entries, lambda s: s["index"]).alias("indices"),
        F.transform(sorted_entries, lambda s: s["value"]).alias("values"),
    )


def with_size(examples: DataFrame) -> DataFrame:
    """Attach the largest 1-based index of the whole table as every row's size."""
    size = examples.agg(F.max(F.array_max("indices")).alias("m")).first()["m"]
    size = 0 if size is None else int(size) + 1
    return examples.withColumn("size", F.lit(size).cast("int"))


def libsvm_text(examples: DataFrame) -> DataFrame:
    """Examples back in the 1-based text form Spark's libsvm reader takes."""
    pairs = F.transform(F.arrays_zip("indices", "values"),
                        lambda p: F.concat((p["indices"] + 1).cast("string"), F.lit(":"),
                                           p["values"].cast("string")))
    return examples.select(F.concat_ws(" ", F.col("label").cast("string"), F.array_join(pairs, " ")).alias("value"))
