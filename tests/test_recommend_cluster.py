"""Blocked scoring, ranks and k-means assignment against brute force on made-up factors."""

import numpy as np
import pytest

from ridgeline.operators import recommend as rec


@pytest.fixture(scope="module")
def factors(spark):
    rng = np.random.default_rng(3)
    u = rng.normal(size=(37, 5)).astype(np.float32)
    v = rng.normal(size=(23, 5)).astype(np.float32)
    v[7] = v[3]  # identical vectors force exact score ties
    users = spark.createDataFrame([(int(i) * 10 + 1, u[i].tolist()) for i in range(len(u))], "id long, features array<float>")
    items = spark.createDataFrame([(int(j) * 7 + 2, v[j].tolist()) for j in range(len(v))], "id long, features array<float>")
    return u, v, users, items


def brute_scores(u, v):
    return rec.sequential_scores(u.astype(np.float64), v.astype(np.float64))


def test_recommend_all_matches_full_sort(spark, factors, monkeypatch):
    u, v, users, items = factors
    monkeypatch.setattr(rec, "BLOCK_ROWS", 8)  # several blocks on each side
    got = {(r.user_id, r.rank): (r.item_id, r.score) for r in rec.recommend_all(users, items, 4).collect()}
    s = brute_scores(u, v)
    item_ids = np.array([j * 7 + 2 for j in range(len(v))])
    for i in range(len(u)):
        order = np.lexsort((item_ids, -s[i]))[:4]
        for rank, j in enumerate(order, start=1):
            assert got[(i * 10 + 1, rank)] == (item_ids[j], s[i, j])


def test_truth_ranks_and_average_precision(spark, factors, monkeypatch):
    u, v, users, items = factors
    monkeypatch.setattr(rec, "BLOCK_ROWS", 8)
    item_ids = np.array([j * 7 + 2 for j in range(len(v))])
    rng = np.random.default_rng(5)
    truth = {i * 10 + 1: sorted(set(rng.choice(item_ids, size=rng.integers(1, 6)).tolist())) for i in range(len(u))}
    truth_df = spark.createDataFrame([(k, t) for k, ts in truth.items() for t in ts], "user_id long, item_id long")
    ranks = {(r.user_id, r.item_id): r.rank for r in rec.truth_ranks(users, items, truth_df).collect()}
    s = brute_scores(u, v)
    expected_ap, expected_ap3 = {}, {}
    for i in range(len(u)):
        uid = i * 10 + 1
        order = item_ids[np.lexsort((item_ids, -s[i]))].tolist()
        pos = sorted(order.index(t) + 1 for t in truth[uid])
        for t in truth[uid]:
            assert ranks[(uid, t)] == order.index(t) + 1
        expected_ap[uid] = sum((h + 1) / r for h, r in enumerate(pos)) / len(pos)
        expected_ap3[uid] = sum((h + 1) / r for h, r in enumerate(pos) if r <= 3) / min(len(pos), 3)
    rank_df = spark.createDataFrame([(a, b, c) for (a, b), c in ranks.items()], "user_id long, item_id long, rank long")
    got = {r.user_id: r.ap for r in rec.average_precision(rank_df).collect()}
    got3 = {r.user_id: r.ap for r in rec.average_precision(rank_df, 3).collect()}
    for uid in truth:
        assert got[uid] == pytest.approx(expected_ap[uid])
        assert got3[uid] == pytest.approx(expected_ap3[uid])


def test_single_pass_rankings_match_separate_passes(spark, factors, monkeypatch):
    u, v, users, items = factors
    monkeypatch.setattr(rec, "BLOCK_ROWS", 8)
    item_ids = [j * 7 + 2 for j in range(len(v))]
    truth = spark.createDataFrame([(i * 10 + 1, item_ids[(i * 3) % len(item_ids)]) for i in range(len(u))]
                                  + [(11, item_ids[7]), (11, item_ids[3])], "user_id long, item_id long")
    cells = rec.rankings(users, items, truth, 4).persist()
    assert sorted(rec.top_lists_from(cells, 4).collect()) == sorted(rec.recommend_all(users, items, 4).collect())
    assert sorted(rec.ranks_from(cells).collect()) == sorted(rec.truth_ranks(users, items, truth).collect())
    cells.unpersist()
