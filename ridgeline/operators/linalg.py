"""Model-sized sums over a whole table, computed per partition with NumPy.

Each partition reduces its rows to a fixed-width vector of partial sums (a Gram matrix,
gradient sums, error sums); Spark adds the partials with a JVM aggregate, so only one
vector per partition is shuffled and only the final vector reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stack_arrays(series: pd.Series, width: int | None = None) -> np.ndarray:
    """An (n, d) float64 matrix from a pandas column of equal-length arrays."""
    if len(series) == 0:
        return np.zeros((0, width or 0))
    return np.vstack([np.asarray(v, dtype=np.float64) for v in series])


ROWS_AT_ONCE = 512
"""Rows of a batch that become one matrix of wide vectors."""


def sliced(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows in pieces, so that memory doesn't grow with the size of Spark's batches."""
    for batch in batches:
        for at in range(0, len(batch), ROWS_AT_ONCE):
            yield batch[at:at + ROWS_AT_ONCE]


def partition_sums(df: DataFrame, width: int, fn: Callable[[pd.DataFrame], np.ndarray]) -> np.ndarray:
    """Element-wise sum over all rows of fn(batch), a vector of length `width` per batch."""
    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = np.zeros(width)
        seen = False
        for batch in batches:
            if len(batch):
                acc += fn(batch)
                seen = True
        if seen:
            yield pd.DataFrame({"s": [acc.tolist()]})

    parts = df.mapInPandas(partials, "s array<double>")
    row = parts.select(array_to_vector("s").alias("v")).agg(Summarizer.sum(F.col("v")).alias("t")).first()
    if row is None or row["t"] is None:
        return np.zeros(width)
    return np.asarray(row["t"].toArray(), dtype=np.float64)


def gram_statistics(df: DataFrame, features: str, label: str, d: int, transform_label=None) -> dict:
    """X^T X with a leading constant column, X^T y, sum y^2 and n for least squares.

    With the constant column first, index 0 of everything belongs to the intercept, and the
    no-intercept statistics are the same arrays without row and column 0.
    """
    k = d + 1

    def fn(batch: pd.DataFrame) -> np.ndarray:
        x = stack_arrays(batch[features], d)
        x = np.hstack([np.ones((x.shape[0], 1)), x])
        y = batch[label].to_numpy(dtype=np.float64)
        if transform_label is not None:
            y = transform_label(y)
        return np.concatenate([(x.T @ x).ravel(), x.T @ y, [y @ y, float(len(y))]])

    total = partition_sums(df.select(features, label), k * k + k + 2, fn)
    return {"gram": total[:k * k].reshape(k, k), "xty": total[k * k:k * k + k],
            "yy": total[-2], "n": total[-1]}
