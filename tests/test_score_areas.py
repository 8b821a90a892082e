"""Curve areas of real-valued scores against a count over all pairs and thresholds."""

import random

import pytest

from ridgeline.operators.metrics import score_areas
from ridgeline.plans import pages
from ridgeline.session import Workspace


def brute_force(rows):
    pos, neg = [s for s, y in rows if y == 1], [s for s, y in rows if y == 0]
    if not pos or not neg:
        return None, None
    roc = sum((p > n) + (p == n) / 2 for p in pos for n in neg) / len(pos) / len(neg)
    curve = []
    for cut in sorted({s for s, _ in rows}, reverse=True):
        tp, fp = sum(p >= cut for p in pos), sum(n >= cut for n in neg)
        curve.append((tp / len(pos), tp / (tp + fp)))
    curve.insert(0, (0.0, curve[0][1]))
    return roc, sum((r2 - r1) * (p1 + p2) / 2 for (r1, p1), (r2, p2) in zip(curve, curve[1:]))


def test_areas_equal_brute_force(spark):
    rng = random.Random(4)
    groups = {"ties": [(float(rng.randint(0, 9)), rng.randint(0, 1)) for _ in range(200)],
              "spread": [(rng.gauss(y, 1.0), y) for y in (rng.randint(0, 1) for _ in range(300))],
              "one label": [(rng.random(), 1) for _ in range(20)], "no positives": [(rng.random(), 0) for _ in range(20)]}
    scored = spark.createDataFrame([(k, s, float(y)) for k, rows in groups.items() for s, y in rows], "model string, score double, y double")
    found = {r.model: (r.auc_roc, r.auc_pr) for r in score_areas(Workspace(spark, "areas"), scored, ["model"]).collect()}
    assert found.keys() == groups.keys()
    for name, rows in groups.items():
        assert found[name] == pytest.approx(brute_force(rows)) if brute_force(rows)[0] is not None else found[name] == (None, None)


def test_page_classifiers(spark, small_dir):
    found = {(r.model, r.feature_set): r for r in pages.page_score_areas(spark, small_dir).collect()}
    assert len(found) == 6 and all(0 <= r.auc_roc <= 1 and 0 <= r.auc_pr <= 1 for r in found.values())
    hard = {r.feature_set: r.auc_roc for r in pages.page_feature_set_comparison(spark, small_dir).collect()}
    assert found["naive_bayes", "category"].auc_roc >= hard["category"] - 1e-9
