"""Laws that learned results must satisfy whatever the fitted values are."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridgeline.functions.hashing import uniform_hash
from ridgeline.plans import bikes, faces, news, pages, sparse


def test_page_tree_laws(spark, small_dir):
    row = pages.page_tree_classifier(spark, small_dir).first()
    labels = [r.label for r in pages.labeled_pages(spark, small_dir).collect()]
    majority = max(labels.count(0.0), labels.count(1.0)) / len(labels)
    assert row.depth <= 5 and row.nodes >= 1
    assert row.accuracy >= majority - 1e-12
    assert 0.0 <= row.auc_roc <= 1.0 and 0.0 <= row.auc_pr <= 1.0


def test_bike_tree_laws(spark, small_dir):
    row = bikes.bike_tree_regression(spark, small_dir).first()
    cnt = np.array([r.cnt for r in spark.read.parquet(f"{small_dir}/bike_hours.parquet").dropna().collect()], float)
    assert row.depth <= 5
    assert row.mse <= cnt.var() + 1e-9


def test_svm_tree_models_split(spark, small_dir):
    rows = {r.model: r for r in sparse.svm_tree_models(spark, small_dir).collect()}
    lines = spark.read.parquet(f"{small_dir}/svm_lines.parquet")
    kept = lines.filter((F.trim("line") != "") & ~F.trim("line").startswith("#"))
    n_test = kept.filter(uniform_hash(F.col("line"), 42) >= 0.7).count()
    assert set(rows) == {"tree", "forest", "boosted"}
    for r in rows.values():
        assert 0.0 <= r.test_error <= 1.0 and r.n_test == n_test


def test_spectrum_and_projection_laws(spark, small_dir):
    spec = faces.face_singular_spectrum(spark, small_dir).orderBy("rank").collect()
    values = [r.value for r in spec]
    assert all(v >= 0 for v in values) and all(a >= b - 1e-9 for a, b in zip(values, values[1:]))
    assert spec[-1].cumulative == pytest.approx(sum(values))
    svd_s = sorted((r.component, r.value) for r in faces.face_svd(spark, small_dir).filter("kind = 's'").collect())
    assert [v for _, v in svd_s] == pytest.approx(values[:len(svd_s)], rel=1e-9)
    comps = faces.face_pca_components(spark, small_dir)
    variances = {r.component: r.variance for r in comps.select("component", "variance").distinct().collect()}
    proj = np.array([r.projection for r in faces.face_projections(spark, small_dir).collect()])
    assert (proj ** 2).sum() / (len(proj) - 1) == pytest.approx(sum(variances.values()), rel=1e-8)
    w = np.array([[r.weight for r in sorted(g, key=lambda r: r.dim)] for _, g in
                  sorted({c: [x for x in comps.collect() if x.component == c] for c in variances}.items())])
    np.testing.assert_allclose(w @ w.T, np.eye(len(w)), atol=1e-9)


def test_word_vectors(spark, small_dir):
    rows = news.news_word2vec_synonyms(spark, small_dir).collect()
    words = {r.word for r in rows}
    assert words and all(r.synonym != r.word for r in rows)
    for w in words:
        ranks = sorted(r.rank for r in rows if r.word == w)
        assert ranks == list(range(1, len(ranks) + 1)) and len(ranks) <= 20
    assert all(-1.0 - 1e-6 <= r.similarity <= 1.0 + 1e-6 for r in rows)
