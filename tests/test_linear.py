"""Gradient descent against a brute-force per-row NumPy loop on small made-up rows."""

import math

import numpy as np
import pytest

from ridgeline.operators.linear import Descent, descend_by_passes, descend_least_squares, expand_features
from ridgeline.operators.linalg import gram_statistics


def brute_force(x, y, s: Descent):
    d = x.shape[1]
    w = np.zeros(d + (1 if s.intercept else 0))
    if s.intercept:
        w[0] = 1.0
        x = np.hstack([np.ones((len(x), 1)), x])
    for t in range(1, s.iters + 1):
        g = np.zeros_like(w)
        for xi, yi in zip(x, y):
            m = xi @ w
            if s.loss == "logistic":
                g += (1 / (1 + math.exp(-m)) - yi) * xi
            elif s.loss == "hinge":
                sgn = 2 * yi - 1
                g += -sgn * xi if sgn * m < 1 else 0
            else:
                g += (m - yi) * xi
        g /= len(y)
        eta = s.step / math.sqrt(t)
        w = w * (1 - eta * s.l2) - eta * g if s.l2 else w - eta * g
        if s.l1:
            w = np.sign(w) * np.maximum(np.abs(w) - eta * s.l1, 0)
    return w


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(7)
    x = rng.normal(size=(60, 4))
    x[5] = 0.0  # an all-zero row
    y_cls = (x[:, 0] - x[:, 1] > 0).astype(float)
    y_reg = x @ np.array([1.5, -2.0, 0.5, 0.0]) + 3 + rng.normal(scale=0.1, size=60)
    return x, y_cls, y_reg


def frame(spark, x, y):
    return spark.createDataFrame([(list(map(float, r)), float(v)) for r, v in zip(x, y)], "features array<double>, label double")


@pytest.mark.parametrize("setting", [
    Descent("logistic", iters=10, step=1.0),
    Descent("logistic", iters=5, step=0.5, l2=0.1),
    Descent("hinge", iters=10, step=1.0, l2=0.01),
    Descent("logistic", iters=4, step=1.0, intercept=True, l1=0.05),
])
def test_passes_match_brute_force(spark, rows, setting):
    x, y, _ = rows
    xy, xs = expand_features(frame(spark, x, y), "features", 4)
    got = descend_by_passes(xy, xs, [setting])[setting][setting.iters]
    np.testing.assert_allclose(got, brute_force(x, y, setting), rtol=1e-10, atol=1e-12)


@pytest.mark.parametrize("setting", [
    Descent("squared", iters=10, step=0.1),
    Descent("squared", iters=10, step=0.1, l2=1.0, intercept=True),
    Descent("squared", iters=10, step=0.1, l1=0.5),
])
def test_gram_descent_matches_brute_force(spark, rows, setting):
    x, _, y = rows
    stats = gram_statistics(frame(spark, x, y), "features", "label", 4)
    got = descend_least_squares(stats, [setting])[setting][setting.iters]
    np.testing.assert_allclose(got, brute_force(x, y, setting), rtol=1e-9, atol=1e-10)


def test_sweep_reads_shorter_runs_off_the_longest(spark, rows):
    x, y, _ = rows
    xy, xs = expand_features(frame(spark, x, y), "features", 4)
    long_run = Descent("logistic", iters=6, step=1.0, record=(2,))
    short_run = Descent("logistic", iters=2, step=1.0)
    out = descend_by_passes(xy, xs, [long_run, short_run])
    np.testing.assert_allclose(out[long_run][2], out[short_run][2])


def test_divergent_setting_is_reported_non_finite(spark, rows):
    x, _, y = rows
    stats = gram_statistics(frame(spark, x * 1e3, y), "features", "label", 4)
    s = Descent("squared", iters=50, step=10.0)
    assert not np.all(np.isfinite(descend_least_squares(stats, [s])[s][50]))
