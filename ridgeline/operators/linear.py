"""Linear models trained by deterministic full-batch gradient descent.

At iteration t = 1, 2, ... the step is eta = step / sqrt(t) and g is the mean gradient over
all rows.  Logistic: (sigmoid(w.x) - y) x.  Hinge, with s = 2y - 1: -s x when s (w.x) < 1,
else 0.  Squared: (w.x - y) x.  L2: w <- w (1 - eta l2) - eta g.  L1: w <- w - eta g, then
every weight moves towards 0 by eta l1, stopping at 0.  Weights start at 0; an intercept is
a leading constant feature whose weight starts at 1.0 and is penalised like the others.

Logistic and hinge need one pass per iteration: each pass advances every requested setting
at once (per-partition NumPy partial sums added by one JVM aggregate), and only d numbers
per setting reach the driver.
Squared loss has sufficient statistics: one pass builds X^T X and X^T y, after which every
iteration of every setting is a d x d product on the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.operators.linalg import gram_statistics, partition_sums


@dataclass(frozen=True)
class Descent:
    """One training setting; `record` lists iteration counts whose weights are wanted."""

    loss: str
    iters: int = 10
    step: float = 1.0
    l2: float = 0.0
    l1: float = 0.0
    intercept: bool = False
    record: tuple[int, ...] = field(default=())

    def chain(self) -> tuple:
        return (self.loss, self.step, self.l2, self.l1, self.intercept)

    def wanted(self) -> tuple[int, ...]:
        return tuple(sorted(set(self.record) | {self.iters}))


def expand_features(df: DataFrame, features: str, d: int, label: str = "label") -> tuple[DataFrame, list[Column]]:
    """Features as d scalar columns x0..x{d-1}, so linear forms compile to plain arithmetic."""
    cols = [F.col(features)[j].cast("double").alias(f"x{j}") for j in range(d)]
    out = df.select(*cols, F.col(label).cast("double").alias("y"))
    return out, [F.col(f"x{j}") for j in range(d)]


def _update(w: np.ndarray, g: np.ndarray, eta: float, l2: float, l1: float) -> np.ndarray:
    if l2:
        w = w * (1.0 - eta * l2) - eta * g
    else:
        w = w - eta * g
    if l1:
        w = np.sign(w) * np.maximum(np.abs(w) - eta * l1, 0.0)
    return w


def _start(d: int, intercept: bool) -> np.ndarray:
    w = np.zeros(d + (1 if intercept else 0))
    if intercept:
        w[0] = 1.0
    return w


def _gradients(x: np.ndarray, y: np.ndarray, keys: list[tuple], weights: list[np.ndarray]) -> np.ndarray:
    """Summed gradients of every active chain over one batch, concatenated."""
    out = []
    ones = np.ones((x.shape[0], 1))
    for key, w in zip(keys, weights):
        xb = np.hstack([ones, x]) if key[4] else x
        margin = xb @ w
        if key[0] == "logistic":
            mult = 1.0 / (1.0 + np.exp(-margin)) - y
        elif key[0] == "hinge":
            s = 2.0 * y - 1.0
            mult = np.where(s * margin < 1.0, -s, 0.0)
        elif key[0] == "squared":
            mult = margin - y
        else:
            raise ValueError(f"unknown loss {key[0]}")
        out.append(xb.T @ mult)
    return np.concatenate(out) if out else np.zeros(0)


def descend_by_passes(xy: DataFrame, xs: list[Column], settings: list[Descent]) -> dict[Descent, dict[int, np.ndarray]]:
    """Run every setting; one pass over `xy` per iteration advances all of them.

    `xy` holds the feature columns named by `xs` and the label `y`.  Each pass sums the
    gradients of all active settings per partition with NumPy and adds the partials in one
    JVM aggregate; the weights travel in the task closure, so no code is regenerated per
    iteration.  Returns, per setting, the weights after each iteration count it asked for.
    A chain whose weights stop being finite is frozen there and reported as non-finite.
    """
    d = len(xs)
    names = [f"x{j}" for j in range(d)]
    data = xy.select(*[c.alias(n) for c, n in zip(xs, names)], F.col("y").cast("double").alias("y"))
    chains: dict[tuple, list[Descent]] = {}
    for s in settings:
        chains.setdefault(s.chain(), []).append(s)
    state = {key: _start(d, key[4]) for key in chains}
    wanted = {key: {i for s in group for i in s.wanted()} for key, group in chains.items()}
    need = {key: max(w) for key, w in wanted.items()}
    recorded: dict[tuple, dict[int, np.ndarray]] = {key: ({0: state[key].copy()} if 0 in wanted[key] else {})
                                                     for key in chains}
    n_rows = None
    for t in range(1, max(need.values(), default=0) + 1):
        active = [key for key in chains if need[key] >= t and np.all(np.isfinite(state[key]))]
        if not active:
            break
        weights = [state[key] for key in active]
        width = sum(d + (1 if key[4] else 0) for key in active) + 1

        def fn(batch, keys=tuple(active), ws=tuple(weights)):
            x = batch[names].to_numpy(dtype=np.float64)
            y = batch["y"].to_numpy(dtype=np.float64)
            with np.errstate(all="ignore"):
                return np.concatenate([_gradients(x, y, list(keys), list(ws)), [float(len(y))]])

        total = partition_sums(data, width, fn)
        n_rows = total[-1]
        pos = 0
        for key in active:
            k = d + (1 if key[4] else 0)
            g = total[pos:pos + k] / n_rows if n_rows else np.full(k, np.nan)
            pos += k
            with np.errstate(all="ignore"):
                state[key] = _update(state[key], g, key[1] / math.sqrt(t), key[2], key[3])
        for key in chains:
            if need[key] >= t and t in wanted[key]:
                recorded[key][t] = state[key].copy()
    out = {}
    for key, group in chains.items():
        for s in group:
            out[s] = {i: recorded[key].get(i, np.full(d + (1 if key[4] else 0), np.nan)) for i in s.wanted()}
    return out


def descend_least_squares(stats: dict, settings: list[Descent]) -> dict[Descent, dict[int, np.ndarray]]:
    """Squared-loss descent from Gram statistics: g = (X^T X w - X^T y) / n, no data pass."""
    gram, xty, n = stats["gram"], stats["xty"], stats["n"]
    out = {}
    for s in settings:
        if s.loss != "squared":
            raise ValueError("least-squares statistics only drive squared loss")
        sl = slice(0, None) if s.intercept else slice(1, None)
        a, b = gram[sl, sl], xty[sl]
        w = _start(a.shape[0] - (1 if s.intercept else 0), s.intercept)
        wanted = set(s.wanted())
        rec = {0: w.copy()} if 0 in wanted else {}
        with np.errstate(all="ignore"):
            for t in range(1, max(wanted) + 1):
                if np.all(np.isfinite(w)):
                    g = (a @ w - b) / n if n else np.full_like(w, np.nan)
                    w = _update(w, g, s.step / math.sqrt(t), s.l2, s.l1)
                if t in wanted:
                    rec[t] = w.copy()
        out[s] = rec
    return out


def least_squares_statistics(df: DataFrame, features: str, label: str, d: int, log_label: bool = False) -> dict:
    return gram_statistics(df, features, label, d, transform_label=np.log if log_label else None)


def finite(w: np.ndarray) -> bool:
    return bool(np.all(np.isfinite(w)))
