"""Top-k, per-group top-k and dense 0-based indexes without a single-partition window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.session import ensure_checkpoint_dir


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows by `order` with their 1-based rank.

    `orderBy(...).limit(k)` plans as TakeOrderedAndProject: each partition keeps its own k
    and only those reach the final sort.  The rank is then numbered over at most k rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def with_titles(best: DataFrame, films: DataFrame) -> DataFrame:
    """Titles for a short list of films: the list goes to the catalogue, which stays where it is."""
    wanted = films.join(F.broadcast(best.select("item_id")), "item_id", "left_semi")
    return best.join(wanted, "item_id", "left")


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The best k rows of each group; Spark prunes each partition to k rows per group first."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).filter(F.col(rank_col) <= k)


def dense_index(spark: SparkSession, df: DataFrame, col: str, index_col: str = "index") -> DataFrame:
    """Number the distinct values of `col` 0..K-1 in ascending order, fully distributed.

    The distinct values are range-partitioned and sorted; each partition's rows are numbered
    locally and shifted by the number of values in earlier partitions.  Only one count per
    partition reaches the driver.
    """
    values = df.select(col).distinct()
    ordered = values.repartitionByRange(col).sortWithinPartitions(col)
    local = ordered.select(col, F.spark_partition_id().alias("_part"),
                           F.monotonically_increasing_id().alias("_mid"))
    local = local.withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), 33))
    # Materialise once in the checkpoint folder so the counts and the numbering see the
    # same partition layout, even if an executor is lost in between.
    ensure_checkpoint_dir(spark)
    local = local.checkpoint(eager=True)
    sizes = sorted((r["_part"], r["n"]) for r in local.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, total = [], 0
    for part, n in sizes:
        offsets.append((part, total))
        total += n
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_part int, _offset long")
    return (local.join(F.broadcast(offset_df), "_part")
            .select(col, (F.col("_offset") + F.col("_pos")).cast("int").alias(index_col)))


def with_row_index(spark: SparkSession, df: DataFrame, order: list[str], index_col: str = "row_index") -> DataFrame:
    """Contiguous 0-based index of every row in `order` (ties keep no particular order),
    numbered per range partition plus the sizes of earlier partitions."""
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    local = ordered.withColumn("_part", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    local = local.withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), 33))
    ensure_checkpoint_dir(spark)
    local = local.checkpoint(eager=True)
    sizes = sorted((r["_part"], r["n"]) for r in local.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, total = [], 0
    for part, n in sizes:
        offsets.append((part, total))
        total += n
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_part int, _offset long")
    return (local.join(F.broadcast(offset_df), "_part")
            .withColumn(index_col, F.col("_offset") + F.col("_pos")).drop("_part", "_mid", "_pos", "_offset"))
