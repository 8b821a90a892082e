"""Evaluation metrics, each computed by one aggregate over the scored rows."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.operators.linalg import partition_sums, stack_arrays
from ridgeline.session import Workspace


def confusion_counts(df: DataFrame, predictions: dict[str, Column], label: Column) -> dict[str, dict]:
    """tp, fp, tn, fn of several 0/1 prediction expressions in one pass."""
    aggs = []
    for i, pred in enumerate(predictions.values()):
        p1, y1 = pred == F.lit(1.0), label == F.lit(1.0)
        aggs += [F.count_if(p1 & y1).alias(f"tp{i}"), F.count_if(p1 & ~y1).alias(f"fp{i}"),
                 F.count_if(~p1 & ~y1).alias(f"tn{i}"), F.count_if(~p1 & y1).alias(f"fn{i}")]
    row = df.agg(*aggs).first()
    return {name: {k: int(row[f"{k}{i}"]) for k in ("tp", "fp", "tn", "fn")}
            for i, name in enumerate(predictions)}


def binary_metrics(c: dict) -> dict:
    """Accuracy and curve areas of hard 0/1 predictions used as scores.

    ROC area = (TPR + TNR) / 2.  PR area is the trapezoid through (0, P), (R, P) and (1, pi),
    with P the precision (1 when nothing is predicted positive), R the recall and pi the
    share of positive labels.
    """
    tp, fp, tn, fn = c["tp"], c["fp"], c["tn"], c["fn"]
    n = tp + fp + tn + fn
    pos, neg = tp + fn, tn + fp
    accuracy = (tp + tn) / n if n else None
    tpr = tp / pos if pos else None
    tnr = tn / neg if neg else None
    auc_roc = (tpr + tnr) / 2 if tpr is not None and tnr is not None else None
    precision = tp / (tp + fp) if tp + fp else 1.0
    pi = pos / n if n else None
    if tpr is None or pi is None:
        auc_pr = None
    else:
        auc_pr = tpr * precision + (1 - tpr) * (precision + pi) / 2
    return {"accuracy": accuracy, "auc_roc": auc_roc, "auc_pr": auc_pr}


def score_areas(space: Workspace, scored: DataFrame, keys: list[str]) -> DataFrame:
    """ROC and precision-recall area of real-valued scores, one row per combination of `keys`.

    `scored` holds the keys, `score` and the 0/1 label `y`.  Equal scores count half in the ROC area and are one point
    of the precision-recall curve, whose points are joined by straight lines from recall 0 on.  Both areas are NULL
    when only one label occurs.  Running counts are built within ranges of scores and shifted by the totals of the
    ranges before, so no task sees all scores of a classifier.
    """
    points = scored.filter("score IS NOT NULL").groupBy(*keys, "score").agg(
        F.count_if(F.col("y") == 1).alias("pos"), F.count_if(F.col("y") == 0).alias("neg"))
    ranges = points.repartitionByRange(*keys, F.desc("score")).withColumn("part", F.spark_partition_id())
    points = space.checkpoint(ranges, "score_counts")
    whole = Window.partitionBy(*keys)
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = points.groupBy(*keys, "part").agg(F.sum("pos").alias("p"), F.sum("neg").alias("n")).select(
        *keys, "part", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in "pn"],
        *[F.sum(c).over(whole).alias(f"{c}_all") for c in "pn"])
    within = Window.partitionBy(*keys, "part").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, 0)
    curve = points.join(totals, [*keys, "part"]).select(
        *keys, "pos", "neg", "p_all", "n_all",
        (F.col("p_before") + F.sum("pos").over(within)).alias("tp"), (F.col("n_before") + F.sum("neg").over(within)).alias("fp"))
    precision = F.try_divide("tp", F.col("tp") + F.col("fp"))
    tp, fp = F.col("tp") - F.col("pos"), F.col("fp") - F.col("neg")
    last_precision = F.coalesce(F.try_divide(tp, tp + fp), precision)
    return curve.groupBy(*keys).agg(
        F.try_divide(F.sum(F.col("neg") * (tp + F.col("pos") / 2)), F.first("p_all") * F.first("n_all")).alias("auc_roc"),
        F.when(F.first("n_all") > 0, F.try_divide(F.sum(F.col("pos") * (precision + last_precision) / 2), F.first("p_all"))).alias("auc_pr"))


def regression_metrics(df: DataFrame, prediction: Column, label: Column) -> dict:
    """mse, mae, rmsle and the number of rows with prediction <= -1 (rmsle is NULL then)."""
    p, y = prediction.cast("double"), label.cast("double")
    bad = p <= F.lit(-1.0)
    row = df.agg(
        F.avg(F.pow(p - y, 2)).alias("mse"), F.avg(F.abs(p - y)).alias("mae"),
        F.avg(F.when(~bad, F.pow(F.log1p(p) - F.log1p(y), 2))).alias("msle"),
        F.count_if(bad).alias("bad_rows"), F.count(F.lit(1)).alias("n")).first()
    bad_rows = int(row["bad_rows"])
    msle = row["msle"]
    return {"mse": row["mse"], "mae": row["mae"],
            "rmsle": math.sqrt(msle) if bad_rows == 0 and msle is not None else None,
            "bad_rows": bad_rows, "n": int(row["n"])}


def linear_regression_metrics(df: DataFrame, features: str, label: str, d: int,
                              weights: list[np.ndarray], intercepts: list[bool],
                              exp_output: list[bool] | None = None) -> list[dict]:
    """Regression metrics of several weight vectors in one pass over the rows.

    Prediction p = w.x (with a leading 1 when the setting has an intercept), or exp(w.x) for a
    model trained on the log of the label.  Settings with non-finite weights give NULLs.
    """
    k = len(weights)
    exp_output = exp_output or [False] * k
    ok = [bool(np.all(np.isfinite(w))) for w in weights]
    mat = np.zeros((d + 1, k))
    for i, (w, icpt) in enumerate(zip(weights, intercepts)):
        if ok[i]:
            if icpt:
                mat[:, i] = w
            else:
                mat[1:, i] = w

    def fn(batch: pd.DataFrame) -> np.ndarray:
        x = stack_arrays(batch[features], d)
        x = np.hstack([np.ones((x.shape[0], 1)), x])
        y = batch[label].to_numpy(dtype=np.float64)[:, None]
        with np.errstate(all="ignore"):
            p = x @ mat
            p = np.where(np.array(exp_output)[None, :], np.exp(p), p)
            bad = p <= -1.0
            sq_log = np.where(bad, 0.0, (np.log1p(np.where(bad, 0.0, p)) - np.log1p(y)) ** 2)
            return np.concatenate([((p - y) ** 2).sum(0), np.abs(p - y).sum(0), sq_log.sum(0),
                                   bad.sum(0).astype(np.float64), [float(len(y))]])

    tot = partition_sums(df.select(features, label), 4 * k + 1, fn)
    n = tot[-1]
    out = []
    for i in range(k):
        if not ok[i] or n == 0:
            out.append({"mse": None, "mae": None, "rmsle": None, "bad_rows": None, "n": int(n)})
            continue
        mse, mae, msle, bad = tot[i] / n, tot[k + i] / n, tot[2 * k + i] / n, int(round(tot[3 * k + i]))
        def fin(v):
            return float(v) if np.isfinite(v) else None
        out.append({"mse": fin(mse), "mae": fin(mae),
                    "rmsle": fin(math.sqrt(msle)) if bad == 0 and np.isfinite(msle) else None,
                    "bad_rows": bad, "n": int(n)})
    return out


def multiclass_summary(df: DataFrame, label: str, prediction: str) -> dict:
    """Accuracy and F1 per true class weighted by its share (0 where undefined).

    Confusion counts are grouped by (label, prediction): at most classes^2 rows.
    """
    cells = df.groupBy(label, prediction).agg(F.count(F.lit(1)).alias("n")).collect()
    total = sum(r["n"] for r in cells)
    if total == 0:
        return {"accuracy": None, "weighted_f1": None, "n": 0}
    actual, predicted, correct = {}, {}, {}
    for r in cells:
        a, p, n = r[label], r[prediction], r["n"]
        actual[a] = actual.get(a, 0) + n
        predicted[p] = predicted.get(p, 0) + n
        if a == p:
            correct[a] = correct.get(a, 0) + n
    weighted = 0.0
    for cls, n_true in actual.items():
        tp = correct.get(cls, 0)
        prec = tp / predicted[cls] if predicted.get(cls) else 0.0
        rec = tp / n_true if n_true else 0.0
        f1 = 2 * prec * rec / (prec + rec) if prec + rec > 0 else 0.0
        weighted += f1 * n_true / total
    return {"accuracy": sum(correct.values()) / total, "weighted_f1": weighted, "n": total}
