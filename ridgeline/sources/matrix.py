"""Small dense matrices as headerless comma-separated text, one matrix row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.operators.ranking import with_row_index


def write_matrix(df: DataFrame, order_col: str, value_cols: list[str], path: str) -> str:
    """Write `value_cols` of each row, ordered by `order_col`, as one line per row.

    Meant for model-sized matrices (components, singular values): the rows are range-sorted
    and coalesced so the single output file keeps matrix row order.
    """
    line = F.concat_ws(",", *[F.col(c).cast("string") for c in value_cols])
    df.orderBy(order_col).select(line.alias("value")).coalesce(1).write.mode("overwrite").text(path)
    return path


def read_matrix(spark: SparkSession, path: str) -> DataFrame:
    """row (0-based line number), values array<double> of a headerless text matrix."""
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
                                         F.monotonically_increasing_id().alias("line"))
    return with_row_index(spark, lines, ["file", "start", "line"], "row").select(
        "row", F.transform(F.split("value", ","), lambda v: v.cast("double")).alias("values"))
