"""Nearest neighbours against a full search, with ties, equal vectors, small cells and a single row."""

import numpy as np
import pytest

from ridgeline.operators import nearest
from ridgeline.plans import faces


def brute_force(ids, vectors):
    far = nearest.distances(vectors, vectors)
    np.fill_diagonal(far, np.inf)
    return {i: (min(ids[j] for j in np.flatnonzero(row <= row.min() + nearest.TIE)), row.min()) for i, row in zip(ids, far)}


@pytest.mark.parametrize("cell_rows", [20, 4096])
def test_nearest_equals_full_search(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(nearest, "CELL_ROWS", cell_rows)
    rng = np.random.default_rng(2)
    vectors = np.concatenate([rng.normal(size=(200, 3)) * 50, np.ones((90, 3)), np.ones((5, 3)) + 4e-7, rng.integers(0, 3, (60, 3))])
    ids = [f"p{i}é" for i in rng.permutation(len(vectors))]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in zip(ids, vectors)], "id string, vector array<double>").repartition(3)
    found = {r.id: (r.match_id, r.distance) for r in nearest.nearest_others(spark, df, 3).collect()}
    expected = brute_force(ids, vectors)
    assert {i: m for i, (m, _) in found.items()} == {i: m for i, (m, _) in expected.items()}
    assert all(abs(found[i][1] - d) < 1e-12 for i, (_, d) in expected.items())
    assert nearest.nearest_others(spark, df.limit(1), 3).count() == 0


def test_faces_are_named_by_their_nearest_photo(spark, tiny_dir):
    found = {r.path: r for r in faces.face_recognition(spark, tiny_dir).collect()}
    projections = {r.path: r.projection for r in faces.face_projections(spark, tiny_dir).collect()}
    expected = brute_force(list(projections), np.array(list(projections.values())))
    assert set(found) == set(projections)
    for path, (match, distance) in expected.items():
        row = found[path]
        assert (row.match_path, row.match_person, row.correct) == (match, match.split("/")[-2], match.split("/")[-2] == path.split("/")[-2])
        assert abs(row.distance - distance) < 1e-6
