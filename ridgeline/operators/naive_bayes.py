"""Multinomial naive Bayes for binary labels from per-class feature sums.

Training is one grouped aggregate (one row per class); scoring is a linear expression with
the log-probabilities inlined, so neither side leaves generated code.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.functions.vectors import linear_combination

CLASSES = (0.0, 1.0)


def class_sums(xy: DataFrame, xs: list[Column]) -> dict[float, tuple[int, list[float]]]:
    """Rows and per-feature sums of each class."""
    rows = xy.groupBy("y").agg(F.count(F.lit(1)).alias("n"),
                               *[F.sum(x).alias(f"s{j}") for j, x in enumerate(xs)]).collect()
    d = len(xs)
    out = {c: (0, [0.0] * d) for c in CLASSES}
    for r in rows:
        out[float(r["y"])] = (int(r["n"]), [float(r[f"s{j}"] or 0.0) for j in range(d)])
    return out


def fit(sums: dict[float, tuple[int, list[float]]], smoothing: float) -> dict[float, tuple[float, list[float]]]:
    """prior_c = ln(n_c + l) - ln(n + C l); theta_cj = ln(S_cj + l) - ln(S_c + d l)."""
    n = sum(v[0] for v in sums.values())
    n_classes = len(sums)
    model = {}
    for c, (n_c, s) in sums.items():
        d = len(s)
        total = sum(s)
        prior = math.log(n_c + smoothing) - math.log(n + n_classes * smoothing)
        theta = [math.log(s_j + smoothing) - math.log(total + d * smoothing) for s_j in s]
        model[c] = (prior, theta)
    return model


def margin(model: dict[float, tuple[float, list[float]]], xs: list[Column]) -> Column:
    """Score of class 1 minus score of class 0."""
    (prior0, theta0), (prior1, theta1) = model[0.0], model[1.0]
    return linear_combination(xs, theta1, bias=prior1) - linear_combination(xs, theta0, bias=prior0)


def predict(model: dict[float, tuple[float, list[float]]], xs: list[Column]) -> Column:
    """1.0 when class 1 scores strictly higher than class 0, else 0.0."""
    s0 = linear_combination(xs, model[0.0][1], bias=model[0.0][0])
    s1 = linear_combination(xs, model[1.0][1], bias=model[1.0][0])
    return F.when(s1 > s0, F.lit(1.0)).otherwise(F.lit(0.0))
