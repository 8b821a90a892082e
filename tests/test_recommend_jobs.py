"""Recommendation jobs on the small tables: laws that hold for any learned factors."""

import hashlib

import numpy as np
import pytest

from ridgeline.operators import recommend as operators
from ridgeline.plans import recommend


def test_unseen_recommendations_skip_rated_films(spark, small_dir):
    user = 789
    rated = {r.item_id for r in spark.read.parquet(f"{small_dir}/film_ratings.parquet")
             .filter(f"user_id = {user} AND rating BETWEEN 1 AND 5").collect()}
    rows = recommend.recommend_unseen_for_user(spark, small_dir, user).collect()
    assert rows and not ({r.item_id for r in rows} & rated)
    scores = [r.score for r in rows]
    assert scores == sorted(scores, reverse=True)
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))


def test_prediction_error_below_rating_variance(spark, small_dir):
    row = recommend.rating_prediction_error(spark, small_dir).first()
    ratings = np.array([r.rating for r in spark.read.parquet(f"{small_dir}/film_ratings.parquet")
                        .filter("rating BETWEEN 1 AND 5").select("rating").collect()], dtype=float)
    assert row.mse < ratings.var()
    assert abs(row.rmse ** 2 - row.mse) < 1e-9


def _written_factors(spark, df):
    """The factor tables written next to a job's result table."""
    root = df.inputFiles()[0].rsplit("/", 2)[0]
    users = {r.id: np.asarray(r.features, dtype=np.float32).astype(np.float64)
             for r in spark.read.parquet(f"{root}/user_factors").collect()}
    items = {r.id: np.asarray(r.features, dtype=np.float32).astype(np.float64)
             for r in spark.read.parquet(f"{root}/item_factors").collect()}
    return users, items


def _full_rankings(users, items):
    from ridgeline.operators.recommend import sequential_scores
    uids, iids = sorted(users), np.array(sorted(items))
    scores = sequential_scores(np.vstack([users[u] for u in uids]), np.vstack([items[i] for i in iids]))
    return {u: (iids[np.lexsort((iids, -scores[r]))], scores[r]) for r, u in enumerate(uids)}, iids


def test_all_user_lists_equal_brute_force_over_written_factors(spark, small_dir):
    df = recommend.recommend_all_users(spark, small_dir)
    users, items = _written_factors(spark, df)
    ranking, iids = _full_rankings(users, items)
    pos = {i: n for n, i in enumerate(iids)}
    got = {}
    for r in df.collect():
        got.setdefault(r.user_id, []).append((r.rank, r.item_id, r.score))
    assert set(got) == set(users)
    for u, rows in got.items():
        order, scores = ranking[u]
        assert [i for _, i, _ in sorted(rows)] == order[:10].tolist()
        assert [s for _, _, s in sorted(rows)] == [scores[pos[i]] for i in order[:10]]


def test_map_at_k_equals_brute_force_over_written_factors(spark, small_dir):
    df = recommend.map_at_k(spark, small_dir)
    got = {r.k: (r.map, r.n_users) for r in df.collect()}
    ranks_df = spark.read.parquet(df.inputFiles()[0].rsplit("/", 2)[0] + "/truth_ranks")
    users, items = _written_factors(spark, ranks_df)
    ranking, _ = _full_rankings(users, items)
    truth = {}
    for r in spark.read.parquet(f"{small_dir}/film_ratings.parquet").filter("rating BETWEEN 1 AND 5").collect():
        truth.setdefault(r.user_id, set()).add(r.item_id)
    for k in (10, 2000):
        aps = []
        for u, (order, _) in ranking.items():
            rated = truth.get(u, set())
            hits, total = 0, 0.0
            for rank, i in enumerate(order[:k].tolist(), start=1):
                if i in rated:
                    hits += 1
                    total += hits / rank
            aps.append(total / min(len(rated), k) if rated else 1.0)
        assert got[k][1] == len(ranking)
        assert got[k][0] == pytest.approx(float(np.mean(aps)), abs=1e-12)


def test_holdout_precision_equals_brute_force_over_written_factors(spark, small_dir):
    df = recommend.recommend_holdout_precision(spark, small_dir)
    got, root = df.first(), df.inputFiles()[0].rsplit("/", 2)[0]
    held, seen = {}, {}
    for r in spark.read.parquet(f"{small_dir}/film_ratings.parquet").filter("rating BETWEEN 1 AND 5").collect():
        u = int(hashlib.md5(f"42:{r.user_id}:{r.item_id}".encode()).hexdigest()[:8], 16) / 2 ** 32
        (held if u < 0.2 else seen).setdefault(r.user_id, set()).add(r.item_id)
    users, items = ({r.id: np.asarray(r.features, dtype=np.float32).astype(np.float64)
                     for r in spark.read.parquet(f"{root}/{side}_factors").collect()} for side in ("user", "item"))
    ranking, _ = _full_rankings(users, items)
    both = held.keys() & seen.keys()
    hits = [len(held[u] & set([i for i in ranking[u][0].tolist() if i not in seen[u]][:10])) for u in both]
    assert (got.k, got.n_users, got.n_held_out) == (10, len(both), sum(map(len, held.values())))
    assert got.precision == pytest.approx(sum(hits) / 10 / len(both), abs=1e-12)


def test_tiles_give_the_same_lists_as_whole_blocks(spark, monkeypatch):
    rng = np.random.default_rng(3)
    users, items = (spark.createDataFrame([(i, rng.integers(-2, 3, 4).astype(float).tolist()) for i in range(n)],
                                          "id long, features array<float>") for n in (50, 70))  # small numbers, so many ties
    truth = spark.createDataFrame([(u, (u * 7 + j) % 70) for u in range(50) for j in range(5)], "user_id long, item_id long")

    def results():
        lists = operators.recommend_all(users, items, 10, seen=truth).collect()
        cells = operators.rankings(users, items, truth, 10)
        return [sorted(map(tuple, rows)) for rows in (
            lists, operators.top_lists_from(cells, 10).collect(), operators.ranks_from(cells).collect(),
            operators.truth_ranks(users, items, truth).collect())]

    whole = results()
    monkeypatch.setattr(operators, "TILE_ROWS", 16)
    monkeypatch.setattr(operators, "BLOCK_ROWS", 40)
    assert results() == whole and len(whole[0]) == 500 and whole[2] == whole[3]


def test_training_longer_keeps_no_more_shuffles(spark):
    ratings = spark.createDataFrame([(u, i, float(1 + (u * i) % 5)) for u in range(20) for i in range(8)], "u int, i int, rating double")

    def shuffles(iterations: int) -> list[int]:
        return [side.rdd.toDebugString().decode().count("CoGroupedRDD") for side in operators.fit_numbered(ratings, 3, iterations)]

    assert shuffles(7) == shuffles(2)


def test_training_reads_numbered_ratings_without_shuffles(spark, monkeypatch):
    ratings = spark.createDataFrame([(u, i, float(1 + (u * i) % 5)) for u in range(20) for i in range(8)], "user_id long, item_id long, rating double")
    shuffles, fit = [], operators.fit_numbered

    def watched(train, *settings):
        shuffles.append(train.rdd.toDebugString().decode().count("ShuffledRowRDD"))
        return fit(train, *settings)

    monkeypatch.setattr(operators, "fit_numbered", watched)
    users, items = operators.fit_als(spark, ratings, 3, 2)
    assert (users.count(), items.count()) == (20, 8) and shuffles == [0]
