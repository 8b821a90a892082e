"""Feature scaling and encoding over array<double> feature columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column_moments(df: DataFrame, features: str, d: int) -> tuple[list[float], list[float]]:
    """Per-dimension mean and sample standard deviation, one aggregate."""
    aggs = []
    for j in range(d):
        x = F.col(features)[j]
        aggs += [F.avg(x).alias(f"m{j}"), F.stddev_samp(x).alias(f"s{j}")]
    row = df.agg(*aggs).first()
    means = [row[f"m{j}"] if row[f"m{j}"] is not None else 0.0 for j in range(d)]
    stds = [row[f"s{j}"] if row[f"s{j}"] is not None else 0.0 for j in range(d)]
    return means, stds


def standardize(features: Column, means: list[float], stds: list[float]) -> Column:
    """(x - mean) / std per dimension; a dimension with zero (or undefined) std becomes 0.0."""
    m = F.array(*[F.lit(float(v)) for v in means])
    s = F.array(*[F.lit(float(v)) for v in stds])
    return F.transform(features, lambda x, i: F.when(F.get(s, i) > 0, (x - F.get(m, i)) / F.get(s, i))
                       .otherwise(F.lit(0.0)))


def l2_normalize(features: Column) -> Column:
    """Each vector divided by its Euclidean norm; an all-zero vector stays all zeros."""
    norm = F.sqrt(F.aggregate(features, F.lit(0.0), lambda acc, x: acc + x * x))
    return F.transform(features, lambda x: F.when(norm > 0, x / norm).otherwise(F.lit(0.0)))


def sorted_levels(df: DataFrame, col: str) -> list:
    """Ascending distinct values of a categorical column (partially aggregated on the executors)."""
    levels = df.agg(F.sort_array(F.collect_set(col)).alias("v")).first()["v"] or []
    return list(levels)


def one_hot(col: Column, levels: list) -> Column:
    """Indicator array over `levels`; an unseen value gives all zeros."""
    if not levels:
        return F.array().cast("array<double>")
    idx = F.array_position(F.array(*[F.lit(v) for v in levels]), col) - F.lit(1)
    return F.transform(F.sequence(F.lit(0), F.lit(len(levels) - 1)),
                       lambda i: F.when(i == idx, F.lit(1.0)).otherwise(F.lit(0.0)))
