"""Audience overlap, page text and live film scores against SQL; a stopped stream goes on where it was."""

import os
import tempfile

import pandas as pd
import pytest
from conftest import assert_same_rows

from ridgeline.plans import audiences, page_text
from ridgeline.sources.matrix import read_matrix
from ridgeline.streaming import film_scores

CASES = [(audiences.films_rated_together, audiences.FILMS_RATED_TOGETHER_SQL), (page_text.page_text_classifier, page_text.PAGE_TEXT_CLASSIFIER_SQL),
         (film_scores.live_film_scores, film_scores.LIVE_FILM_SCORES_SQL)]


@pytest.mark.parametrize("job, sql", CASES, ids=lambda c: getattr(c, "__name__", "sql"))
def test_against_sql(spark, small_dir, odd_dir, job, sql):
    for folder in (small_dir, odd_dir):
        assert_same_rows(job(spark, folder), folder, sql)


def test_users_with_many_films_are_taken_in_parts(spark, tiny_dir, monkeypatch):
    monkeypatch.setattr(audiences, "PAIRS_HELD", 7)
    assert_same_rows(audiences.films_rated_together(spark, tiny_dir), tiny_dir, audiences.FILMS_RATED_TOGETHER_SQL)


def test_only_the_best_matches_of_a_film_leave_its_task(spark, small_dir, monkeypatch):
    rows, rank = [], audiences.top_k_per_group

    def ranked(found, *args):
        rows.append(found.groupBy("film").count().agg({"count": "max"}).first()[0])
        return rank(found, *args)

    monkeypatch.setattr(audiences, "top_k_per_group", ranked)
    audiences.films_rated_together(spark, small_dir, 3)
    assert rows == [3]


def test_scores_survive_restart_repeats_and_late_rows(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, *places = (os.path.join(root, p) for p in ("events", "checkpoint", "results"))
    os.makedirs(source)

    def arrive(name, rows):
        frame = pd.DataFrame(rows, columns=["user_id", "item_id", "rating", "ts"]).astype({"rating": "Int32"})
        frame.to_parquet(os.path.join(source, name))
        film_scores.run_film_scores(spark, source, *places)
        film_scores.run_film_scores(spark, source, *places)
        return {r.item_id: (r.n_votes, r.mean_rating) for r in spark.read.parquet(f"{places[1]}/scores").collect()}

    # Made-up rating events.
    first = [(1, 5, 2, 10), (1, 5, 4, 20), (2, 5, 1, 0), (2, 6, None, 50), (3, 6, 9, 1)]
    assert arrive("a.parquet", first) == {5: (2, 2.5)}
    assert arrive("b.parquet", [(1, 5, 5, 15), (2, 5, 3, 0), (2, 5, 0, 99), (4, 6, 2, 1)]) == {5: (2, 3.5), 6: (1, 2.0)}
    assert arrive("c.parquet", first) == {5: (2, 3.5), 6: (1, 2.0)}


def test_matrix_rows_keep_their_order(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "matrix.csv")
    with open(path, "w") as f:
        f.writelines(f"{i},{i / 7!r}\n" for i in range(5000))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        assert sorted((r.row, r["values"]) for r in read_matrix(spark, path).collect()) == [(i, [float(i), i / 7]) for i in range(5000)]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
