"""Principal components and singular values of a tall, fixed-width vector table.

The centred rows are reduced by a tree of small QR factorisations: every partition keeps a triangular factor
of at most d x d, and factors are stacked and factorised again, a few at a time, until few enough are left for
the driver.  The last factor has the singular values and right vectors of the whole table, small ones included,
as nothing is squared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.operators.linalg import partition_sums, sliced, stack_arrays
from ridgeline.session import Workspace


FACTORS = 4
"""Triangular factors that are stacked at a time."""


def column_means(df: DataFrame, col: str, d: int) -> tuple[np.ndarray, int]:
    def fn(batch: pd.DataFrame) -> np.ndarray:
        return np.append(sum(stack_arrays(part[col], d).sum(0) for part in sliced([batch])), float(len(batch)))

    tot = partition_sums(df.select(col), d + 1, fn)
    n = int(round(tot[-1]))
    return (tot[:d] / n if n else np.zeros(d)), n


def _triangle(rows: np.ndarray) -> np.ndarray:
    """Rows with the same singular values and right vectors, at most as many as there are columns."""
    return np.linalg.qr(rows, mode="r") if len(rows) > rows.shape[1] else rows


def triangular_factor(df: DataFrame, col: str, d: int, mean: np.ndarray) -> np.ndarray:
    """R of the centred rows, X - mean = Q R, with at most d rows."""
    def reduce_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, n = [np.zeros((0, d))], 0
        for batch in sliced(batches):
            held.append(stack_arrays(batch[col], d) - mean)
            n += len(batch)
            if n > d:
                held, n = [_triangle(np.concatenate(held))], 0
        factor = _triangle(np.concatenate(held))
        if len(factor):
            yield pd.DataFrame({"part": [TaskContext.get().partitionId()], "factor": [factor.astype("<f8").tobytes()]})

    def stack(group: pd.DataFrame) -> pd.DataFrame:
        rows = np.concatenate([np.frombuffer(f, "<f8").reshape(-1, d) for f in group["factor"]])
        return pd.DataFrame({"part": [int(group["part"].min()) // FACTORS], "factor": [_triangle(rows).astype("<f8").tobytes()]})

    ws = Workspace(df.sparkSession, "triangular_factor")
    factors, level = ws.checkpoint(df.select(col).mapInPandas(reduce_rows, "part long, factor binary"), "level_0"), 0
    while factors.count() > FACTORS:
        level += 1
        grouped = factors.groupBy(F.floor(F.col("part") / FACTORS).alias("group")).applyInPandas(stack, "part long, factor binary")
        factors = ws.checkpoint(grouped, f"level_{level}")
    last = [np.frombuffer(r["factor"], "<f8").reshape(-1, d) for r in factors.orderBy("part").select("factor").collect()]
    return _triangle(np.concatenate([np.zeros((0, d)), *last]))


def singular_decomposition(factor: np.ndarray, at_least: int) -> tuple[np.ndarray, np.ndarray]:
    """Singular values, descending, and unit right vectors as columns; `at_least` so many, the last ones 0 if rows are few."""
    missing = max(0, min(at_least, factor.shape[1]) - len(factor))
    _, s, vt = np.linalg.svd(np.vstack([factor, np.zeros((missing, factor.shape[1]))]), full_matrices=False)
    return s, vt.T


def centred_gram(df: DataFrame, col: str, d: int, mean: np.ndarray) -> np.ndarray:
    """(X - mean)^T (X - mean) as a dense d x d array on the driver."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = np.zeros((d, d))
        seen = False
        for batch in sliced(batches):
            x = stack_arrays(batch[col], d) - mean
            acc += x.T @ x
            seen = True
        if seen:
            yield pd.DataFrame({"i": np.arange(d), "r": [acc[i].tolist() for i in range(d)]})

    parts = df.select(col).mapInPandas(rows, "i int, r array<double>")
    summed = parts.select("i", array_to_vector("r").alias("v")).groupBy("i").agg(
        Summarizer.sum(F.col("v")).alias("s"))
    gram = np.zeros((d, d))
    for r in summed.collect():
        gram[r["i"]] = r["s"].toArray()
    return gram


def sign_fixed(vectors: np.ndarray) -> np.ndarray:
    """Flip each column so that its entry of largest magnitude is positive."""
    out = vectors.copy()
    for j in range(out.shape[1]):
        i = int(np.argmax(np.abs(out[:, j])))
        if out[i, j] < 0:
            out[:, j] = -out[:, j]
    return out


def eigen_decomposition(gram: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues of the sample covariance, descending; unit eigenvectors as columns)."""
    cov = gram / max(n - 1, 1)
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    return np.maximum(values[order], 0.0), vectors[:, order]


def project(df: DataFrame, col: str, d: int, mean: np.ndarray, matrix: np.ndarray, key: str,
            out: str = "projection", scale: np.ndarray | None = None) -> DataFrame:
    """(key, (x - mean) @ matrix [/ scale]) for every row, computed per Arrow batch."""
    def fn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in sliced(batches):
            p = (stack_arrays(batch[col], d) - mean) @ matrix
            if scale is not None:
                p = p / scale
            yield pd.DataFrame({key: batch[key], out: [row.tolist() for row in p]})

    schema = f"{key} {df.schema[key].dataType.simpleString()}, {out} array<double>"
    return df.select(key, col).mapInPandas(fn, schema)
