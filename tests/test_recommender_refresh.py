"""Both kinds of recommendation list and the parameter sweep, recomputed from what the jobs wrote."""

import numpy as np

from ridgeline.operators import recommend as operators
from ridgeline.plans import recommend
from ridgeline.session import Workspace


def written(spark, df, job, name):
    root = next(f for f in df.inputFiles() if f"/{job}/" in f).split(f"/{job}/")
    return spark.read.parquet(f"{root[0]}/{job}/{root[1].split('/')[0]}/{name}")


def best(ids, scores, skip, k):
    order = [i for i in np.lexsort((ids, -scores)) if ids[i] not in skip]
    return [(int(ids[i]), scores[i]) for i in order[:k]]


def test_search_by_length_equals_full_search(spark, monkeypatch):
    monkeypatch.setattr(operators, "SHELL_ROWS", 16)
    rng = np.random.default_rng(4)
    items = rng.normal(size=(300, 4)) * rng.pareto(1.0, (300, 1))
    items[7], items[9] = items[8], 0
    users = np.vstack([rng.normal(size=(40, 4)), np.zeros((1, 4)), -items[:1]])
    seen = [[int(i) for i in rng.integers(0, 300, n % 9)] for n in range(len(users))]
    queries = spark.createDataFrame([(i, u.tolist(), s or None) for i, (u, s) in enumerate(zip(users, seen))], "id long, features array<double>, seen array<long>")
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(items)], "id long, features array<double>")
    found, pairs = operators.top_products_by_length(Workspace(spark, "test"), queries, table, 5)
    got = {}
    for r in sorted(found.collect(), key=lambda r: (r.user_id, -r.score, r.item_id)):
        got.setdefault(r.user_id, []).append((r.item_id, r.score))
    scores = operators.sequential_scores(users, items)
    assert got == {i: best(np.arange(300), scores[i], seen[i], 5) for i in range(len(users))}
    assert pairs < 0.8 * users.shape[0] * 300


def test_refresh_lists_follow_from_the_written_factors(spark, small_dir):
    df = recommend.recommender_refresh(spark, small_dir)
    rows = df.collect()
    users, items = ({r.id: np.array(r.features, np.float32).astype(float) for r in written(spark, df, "recommender_refresh", n).collect()}
                    for n in ("user_factors", "item_factors"))
    seen = {}
    for r in spark.read.parquet(f"{small_dir}/film_ratings.parquet").filter("rating BETWEEN 1 AND 5").collect():
        seen.setdefault(r.user_id, set()).add(r.item_id)
    titles = {r.item_id: r.title for r in spark.read.parquet(f"{small_dir}/films.parquet").collect()}
    got = {}
    for r in sorted(rows, key=lambda r: r["rank"]):
        got.setdefault((r.kind, r.id), []).append((r.item_id, r.score))
        assert r["rank"] == len(got[r.kind, r.id]) and r.title == titles.get(r.item_id)
    ids, vectors = np.array(list(items)), np.vstack(list(items.values()))
    scores = operators.sequential_scores(np.vstack(list(users.values())), vectors)
    for user, row in zip(users, scores):
        assert got.pop(("user", user), []) == best(ids, row, seen[user], 10)
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    for film, row in zip(items, operators.sequential_scores(units, units)):
        expected = best(ids, row, {film}, 10)
        found = got.pop(("film", film))
        assert [i for i, _ in found] == [i for i, _ in expected]
        assert np.allclose([s for _, s in found], [s for _, s in expected], rtol=0, atol=1e-12)
    assert not got


def test_sweep_errors_follow_from_the_written_predictions(spark, small_dir):
    df = recommend.als_param_sweep(spark, small_dir)
    rows = df.collect()
    assert [(r["rank"], r.reg) for r in rows] == [(10, 0.01), (10, 0.1), (50, 0.01), (50, 0.1)]
    assert len({(r.n_test, r.mean_rmse) for r in rows}) == 1
    for r in rows:
        predictions = written(spark, df, "als_param_sweep", f"predictions_{r['rank']}_{r.reg}").toPandas()
        assert len(predictions) == r.n_test
        assert abs(np.sqrt(((predictions.rating - predictions.score) ** 2).mean()) - r.rmse) < 1e-9
