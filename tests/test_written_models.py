"""Learned jobs, recomputed from the factors, centres and components that they wrote."""

import glob
import os

import numpy as np
import pytest

from ridgeline.operators.recommend import sequential_scores
from ridgeline.plans import bikes, faces, pages, recommend, sparse
from ridgeline.session import shared_dir
from ridgeline.streaming import time_of_day


def written(spark, job, name):
    """A table that the latest run of a job left in the shared folder."""
    folder = shared_dir(spark).removeprefix("file:")
    return spark.read.parquet(max(glob.glob(f"{folder}/ridgeline/{job}/*/{name}"), key=os.path.getmtime))


def factors(spark, job, side):
    rows = written(spark, job, f"{side}_factors").orderBy("id").collect()
    return np.array([r.id for r in rows]), np.array([r.features for r in rows], np.float32).astype(float)


def nearest(vectors, centres):
    distance = ((vectors[:, None, :] - centres[None]) ** 2).sum(axis=2)
    return distance.argmin(axis=1), distance.min(axis=1)


def centres(spark, job, side):
    return np.array([r.centre for r in written(spark, job, "centres").filter(f"side = '{side}'").orderBy("cluster").collect()])


def table(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet")


def test_factors_cover_all_rated_ids(spark, tiny_dir):
    rows = recommend.als_factors(spark, tiny_dir).collect()
    rated = table(spark, tiny_dir, "film_ratings").filter("rating BETWEEN 1 AND 5")
    for side, column in (("user", "user_id"), ("item", "item_id")):
        assert {r.id for r in rows if r.side == side} == {r[0] for r in rated.select(column).distinct().collect()}
    assert all(len(r.factors) == 50 and np.isfinite(r.factors).all() for r in rows)


def test_lists_for_one_user_and_one_film(spark, tiny_dir):
    films = {r.item_id: r.title for r in table(spark, tiny_dir, "films").collect()}
    user = table(spark, tiny_dir, "film_ratings").filter("rating = 5").first().user_id
    found = recommend.recommend_for_user(spark, tiny_dir, user).collect()
    (users, u), (items, v) = (factors(spark, "recommend_for_user", side) for side in ("user", "item"))
    score = sequential_scores(u[users == user], v)[0]
    order = np.lexsort((items, -score))[:10]
    assert [(r["rank"], r.item_id, r.score, r.title) for r in found] == [
        (i + 1, items[j], score[j], films.get(items[j])) for i, j in enumerate(order)]
    assert recommend.recommend_for_user(spark, tiny_dir, -1).count() == 0

    film = int(items[3])
    found = recommend.similar_films(spark, tiny_dir, film).collect()
    items, v = factors(spark, "similar_films", "item")
    v /= np.linalg.norm(v, axis=1)[:, None]
    cosine = np.where(items == film, -np.inf, v @ v[items == film][0])
    assert [r.item_id for r in found] == items[np.lexsort((items, -cosine))[:10]].tolist()
    assert np.allclose([r.cosine for r in found], np.sort(cosine)[::-1][:10])
    assert recommend.similar_films(spark, tiny_dir, film, include_self=True).first().item_id == film


def test_mean_average_precision(spark, tiny_dir):
    row = recommend.mean_average_precision(spark, tiny_dir).first()
    (users, u), (items, v) = (factors(spark, "mean_average_precision", side) for side in ("user", "item"))
    liked = {}
    for r in table(spark, tiny_dir, "film_ratings").filter("rating BETWEEN 1 AND 5").collect():
        liked.setdefault(r.user_id, set()).add(r.item_id)
    precision = []
    for user, score in zip(users, sequential_scores(u, v)):
        ranks = np.flatnonzero([i in liked[user] for i in items[np.lexsort((items, -score))]]) + 1
        precision.append((np.arange(1, len(ranks) + 1) / ranks).sum() / len(liked[user]))
    assert row.n_users == len(users) and row.map == pytest.approx(np.mean(precision), abs=1e-12)


def test_face_jobs(spark, tiny_dir):
    vectors = faces.face_pixel_vectors(spark, tiny_dir).collect()
    dropped = written(spark, "face_pixel_vectors", "dropped").first().unreadable_files
    assert len(vectors) + dropped == table(spark, tiny_dir, "face_images").count()
    assert all(len(r.pixels) == 2500 and 0 <= min(r.pixels) and max(r.pixels) <= 255 for r in vectors)
    agreement = faces.pca_svd_agreement(spark, tiny_dir).first()
    assert agreement.components_agree and agreement.rows_agree == agreement.n_faces == len(vectors)
    pixels = faces.eigenface_pixels(spark, tiny_dir).toPandas()
    assert len(pixels) == 25_000 and len(pixels.drop_duplicates(["component", "y", "x"])) == 25_000
    assert (pixels[["y", "x"]].max() == 49).all() and np.allclose((pixels.weight ** 2).groupby(pixels.component).sum(), 1)
    trip = faces.component_matrix_round_trip(spark, tiny_dir).first()
    assert (trip.rows, trip.cols) == (2500, 10) and trip.max_abs_diff <= 1e-12


def test_page_and_rental_trees(spark, tiny_dir):
    rows = {r.model: tuple(r)[1:] for r in pages.page_model_comparison(spark, tiny_dir).collect()}
    for model, job in (("logistic", pages.page_logistic_sgd), ("svm", pages.page_svm_sgd), ("naive_bayes", pages.page_naive_bayes)):
        row = job(spark, tiny_dir).first()
        assert rows[model] == pytest.approx((row.accuracy, row.auc_pr, row.auc_roc))
    assert set(rows) == {"logistic", "svm", "naive_bayes", "tree"}

    sweep = {(r.impurity, r.depth): r.auc_roc for r in pages.tree_depth_sweep(spark, tiny_dir).collect()}
    assert set(sweep) == {(i, d) for i in ("entropy", "gini") for d in (1, 2, 3, 4, 5, 10, 20)} and all(0 <= a <= 1 for a in sweep.values())
    assert sweep["gini", 20] >= sweep["gini", 1]

    logs = {(r.model, r.target): r for r in bikes.bike_log_target(spark, tiny_dir).collect()}
    assert set(logs) == {(m, t) for m in ("linear", "tree") for t in ("raw", "log")}
    assert logs["linear", "raw"].mse == pytest.approx(bikes.bike_linear_sgd(spark, tiny_dir).first().mse)
    assert logs["tree", "log"].rmsle <= logs["tree", "raw"].rmsle

    errors = {(r.param, r.value): r.rmsle for r in bikes.bike_tree_sweep(spark, tiny_dir).collect()}
    assert set(errors) == {("depth", d) for d in (1, 2, 3, 4, 5, 10, 20)} | {("bins", b) for b in (2, 4, 8, 16, 32, 64, 100)}
    assert errors["depth", 5] == pytest.approx(errors["bins", 32])


def test_tree_structure_is_whole(spark, tiny_dir):
    trees = {}
    for r in sparse.tree_structure(spark, tiny_dir).collect():
        trees.setdefault((r.model, r.tree), {})[r.node] = r
    for nodes in trees.values():
        reached = [0] + [child for r in nodes.values() if not r.is_leaf for child in (r.left_node, r.right_node)]
        assert sorted(reached) == sorted(nodes) and len(nodes) == nodes[0].tree_nodes
        assert max(r.depth for r in nodes.values()) == nodes[0].tree_depth
    assert {nodes[0].tree_weight for (model, _), nodes in trees.items() if model == "svm_boosted"} == {1.0, 0.1}


def test_hourly_stream_over_the_table(spark, tiny_dir):
    hours = [r.ts % 86400 // 3600 for r in table(spark, tiny_dir, "film_ratings").filter("rating BETWEEN 1 AND 5").collect()]
    assert {r.hour: r.n for r in time_of_day.rating_time_of_day_stream(spark, tiny_dir).collect()} == {h: hours.count(h) for h in set(hours)}
