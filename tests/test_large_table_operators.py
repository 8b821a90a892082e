"""Medians, singular values and word vectors that never meet in one task, against plain computations."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridgeline.operators import decomposition, stats
from ridgeline.operators.word_vectors import nearest_words, neighbour_counts, word_vectors
from ridgeline.session import Workspace


@pytest.mark.parametrize("n", [0, 1, 2, 4999, 5000])
def test_median_equals_sorted_middle(spark, monkeypatch, n):
    monkeypatch.setattr(stats, "MIDDLE_VALUES", 20)
    monkeypatch.setattr(stats, "RANGES", 8)
    rng = np.random.default_rng(n)
    values = np.concatenate([rng.normal(size=n // 2) * 10.0 ** rng.integers(-9, 9, n // 2), rng.integers(0, 40, n - n // 2)])
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "v double").repartition(3)
    assert stats.exact_median(df, F.col("v")) == (np.median(values) if n else None)


def test_small_singular_values_survive(spark, monkeypatch):
    rng = np.random.default_rng(1)
    sizes = 10.0 ** -np.arange(0, 12, 2)
    rows = np.linalg.qr(rng.normal(size=(500, 6)))[0] * sizes @ np.linalg.qr(rng.normal(size=(6, 6)))[0]
    df = spark.createDataFrame([(r.tolist(),) for r in rows], "v array<double>").repartition(11)
    factor = decomposition.triangular_factor(df, "v", 6, np.zeros(6))
    s, v = decomposition.singular_decomposition(factor, 6)
    assert factor.shape == (6, 6) and np.allclose(s, sizes, rtol=1e-4)
    assert np.allclose(v.T @ v, np.eye(6)) and np.allclose(np.linalg.norm(rows @ v, axis=0), s, rtol=1e-4)
    s, v = decomposition.singular_decomposition(rows[:2], 4)
    assert s.shape == (4,) and np.allclose(s[2:], 0) and np.allclose(v.T @ v, np.eye(4))


def test_words_used_alike_are_neighbours(spark):
    rng = random.Random(6)
    # Made-up phrases of a thing and what it does; things of one kind do the same, and never stand together.
    kinds = {"animal": ["cat", "dog", "horse"], "tool": ["saw", "drill", "hammer"]}
    deeds = {"animal": ["eats", "sleeps", "runs", "jumps"], "tool": ["cuts", "breaks", "hums", "rusts"]}
    texts = [[rng.choice(kinds[k]), rng.choice(deeds[k])] for k in kinds for _ in range(600)] + [[], ["once"]]
    tokens = spark.createDataFrame([(t,) for t in texts], "tokens array<string>").repartition(2)
    vectors = word_vectors(Workspace(spark, "test"), tokens, size=8)
    assert vectors.count() == 14
    found = {}
    for r in nearest_words(vectors, vectors.filter(F.col("word").isin("cat", "drill")), 2).collect():
        found.setdefault(r.word, set()).add(r.synonym)
    assert found == {"cat": {"dog", "horse"}, "drill": {"saw", "hammer"}}


def test_neighbour_counts(spark):
    tokens = spark.createDataFrame([(["a", "b", "a", "c"],), (["a"],), ([],)], "tokens array<string>")
    got = {(r.word, r.context): r.n for r in neighbour_counts(tokens, 2).collect()}
    assert got == {("a", "b"): 2, ("b", "a"): 2, ("a", "a"): 2, ("b", "c"): 1, ("c", "b"): 1, ("a", "c"): 1, ("c", "a"): 1}


def test_pairs_of_words_are_shuffled_once(spark):
    tokens = spark.createDataFrame([(["a", "b", "a", "c"],)], "tokens array<string>")
    plan = neighbour_counts(tokens, 2)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
