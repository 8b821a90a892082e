"""Dense vector expressions over array<double> / array<float> columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_array(v) -> Column:
    if isinstance(v, Column):
        return v
    return F.array(*[F.lit(float(x)) for x in v])


def dot(a, b) -> Column:
    """Sum of element products, in double precision."""
    a, b = _as_array(a), _as_array(b)
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
                       F.lit(0.0), lambda acc, x: acc + x)


def l2_norm(a) -> Column:
    return F.sqrt(dot(a, a))


def cosine(a, b) -> Column:
    """dot / (|a| |b|); NULL when either vector is all zeros."""
    denom = l2_norm(a) * l2_norm(b)
    return F.when(denom > 0, dot(a, b) / denom)


def squared_distance(a, b) -> Column:
    """Sum of squared differences, without a square root."""
    a, b = _as_array(a), _as_array(b)
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.pow(x.cast("double") - y.cast("double"), 2)),
                       F.lit(0.0), lambda acc, x: acc + x)


def approx_equal(a, b, tol: float = 1e-6) -> Column:
    """Same length and every pair of entries within `tol` in absolute value."""
    a, b = _as_array(a), _as_array(b)
    return (F.size(a) == F.size(b)) & F.forall(
        F.zip_with(a, b, lambda x, y: F.abs(x - y) <= F.lit(tol)), lambda ok: ok)


def linear_combination(columns: Sequence[Column], weights: Sequence[float], bias: float = 0.0) -> Column:
    """bias + sum_j weights[j] * columns[j] as plain arithmetic, which stays in generated code."""
    expr = F.lit(float(bias))
    for c, w in zip(columns, weights):
        if w != 0.0:
            expr = expr + c * F.lit(float(w))
    return expr
