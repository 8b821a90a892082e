"""Profiles, counts and histograms: single-pass aggregates, partially combined on executors."""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.session import Workspace

MIDDLE_VALUES = 10_000
"""Different values around the middle that may be sorted in one place."""
RANGES = 500


def value_counts(df: DataFrame, col: str, name: str = "n") -> DataFrame:
    """Rows per value, most common first, ties by value."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(name)).orderBy(F.col(name).desc(), F.col(col).asc())


def value_shares(df: DataFrame, col: str) -> DataFrame:
    """Rows per value and each value's share of all rows.

    The total comes from the grouped table (one row per value), so the window below never
    sees more rows than there are distinct values.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.withColumn("share", F.col("n") / total)


def exact_median(df: DataFrame, column: Column) -> float | None:
    """The exact median of any number of values (the mean of the two middle ones), or None without values.

    Different values are counted first.  While many are left, they are cut into ranges with about as many
    values each, and only the range that holds the middle goes on; at most MIDDLE_VALUES reach the driver.
    """
    values = df.select(column.cast("double").alias("value")).dropna().groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    values = Workspace(df.sparkSession, "median").checkpoint(values, "values")
    total, distinct = values.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    first, last, below = (total - 1) // 2, total // 2, 0
    while distinct > MIDDLE_VALUES:
        cuts = values.agg(F.percentile_approx("value", [i / RANGES for i in range(1, RANGES)], 20 * RANGES)).first()[0]
        splits = [float("-inf"), *sorted(set(cuts) - {float("-inf"), float("inf")}), float("inf")]
        values = Bucketizer(splits=splits, inputCol="value", outputCol="range", handleInvalid="keep").transform(values.drop("range"))
        start, wanted = below, []
        for r in sorted(values.groupBy("range").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("values")).collect()):
            if start <= last and start + r["n"] > first:
                wanted.append(r)
                below = start if len(wanted) == 1 else below
            start += r["n"]
        values = values.filter(F.col("range").between(wanted[0]["range"], wanted[-1]["range"]))
        distinct = sum(r["values"] for r in wanted)
    middle = []
    for value, n in sorted(values.select("value", "n").collect(), key=lambda r: (math.isnan(r["value"]), r["value"])):
        middle += [value for rank in (first, last) if below <= rank < below + n]
        below += n
    return sum(middle) / 2 if total else None


def numeric_summary(df: DataFrame, col: str) -> DataFrame:
    """n, min, max, mean, exact median and population standard deviation."""
    c = F.col(col)
    return df.agg(
        F.count(c).alias("n"), F.min(c).cast("double").alias("min"), F.max(c).cast("double").alias("max"),
        F.avg(c).alias("mean"), F.lit(exact_median(df, c)).cast("double").alias("median"), F.stddev_pop(c).alias("stddev"))


def histograms(spark: SparkSession, df: DataFrame, values: dict[str, Column], bins: int,
               count_name: str = "n") -> DataFrame:
    """Equal-width histograms of several value expressions, empty bins kept.

    For each named expression: bin i holds [lo + i w, lo + (i + 1) w), w = (hi - lo) / bins,
    the last bin also holds hi, and density = n / (N w).  When lo = hi every value is in
    bin 0, both edges are lo and density is NULL.  Two passes over `df`: one aggregate for
    all bounds (scalars to the driver), one grouped count of (name, bin).
    """
    names = list(values)
    aggs = []
    for i, name in enumerate(names):
        v = values[name].cast("double")
        aggs += [F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}"), F.count(v).alias(f"n{i}")]
    b = df.agg(*aggs).first()
    bin_exprs, frames = [], []
    for i, name in enumerate(names):
        lo, hi, total = b[f"lo{i}"], b[f"hi{i}"], b[f"n{i}"]
        if lo is None:
            continue
        w = (hi - lo) / bins
        v = values[name].cast("double")
        if hi == lo:
            bin_col = F.lit(0)
        else:
            near = F.least(F.floor((v - F.lit(lo)) / F.lit(w)).cast("int"), F.lit(bins - 1))
            # the quotient can round across an edge; the printed edges decide
            bin_col = (F.when(v < F.lit(lo) + near * F.lit(w), near - 1)
                       .when((near < bins - 1) & (v >= F.lit(lo) + (near + 1) * F.lit(w)), near + 1).otherwise(near))
        bin_exprs.append(F.when(v.isNotNull(), F.struct(F.lit(name).alias("name"), bin_col.alias("bin"))))
        k = F.col("id").cast("double")
        same = hi == lo
        frames.append(spark.range(bins).select(
            F.lit(name).alias("name"), F.col("id").cast("int").alias("bin"),
            (F.lit(float(lo)) if same else F.lit(lo) + k * F.lit(w)).alias("lower"),
            (F.lit(float(lo)) if same else F.lit(lo) + (k + F.lit(1.0)) * F.lit(w)).alias("upper"),
            F.lit(int(total)).cast("bigint").alias("total"),
            (F.lit(None).cast("double") if same else F.lit(w)).alias("width")))
    if frames:
        frame = frames[0]
        for f in frames[1:]:
            frame = frame.unionByName(f)
    else:
        frame = spark.createDataFrame([], "name string, bin int, lower double, upper double, total bigint, width double")
    if not bin_exprs:
        return frame.select("name", "bin", "lower", "upper", F.lit(0).cast("bigint").alias(count_name),
                            F.lit(None).cast("double").alias("density"))
    cells = df.select(F.explode(F.filter(F.array(*bin_exprs), lambda s: s.isNotNull())).alias("c"))
    counts = cells.groupBy(F.col("c.name").alias("name"), F.col("c.bin").alias("bin")).agg(
        F.count(F.lit(1)).alias(count_name))
    n = F.coalesce(F.col(count_name), F.lit(0)).cast("bigint")
    return frame.join(counts, ["name", "bin"], "left").select(
        "name", "bin", "lower", "upper", n.alias(count_name),
        F.when(F.col("width").isNotNull(), n / (F.col("total") * F.col("width"))).alias("density"))


def histogram(spark: SparkSession, df: DataFrame, col: str, bins: int, count_name: str = "n") -> DataFrame:
    """Equal-width histogram of one column; see `histograms`."""
    out = histograms(spark, df, {col: F.col(col)}, bins, count_name)
    return out.drop("name").orderBy("bin")
