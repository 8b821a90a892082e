"""Values that are easy to round, cut or count wrongly, and jobs on a session with default settings."""

import numpy as np
from conftest import assert_same_rows
from pyspark.sql import functions as F

from ridgeline.functions.hashing import poisson_copies
from ridgeline.functions.text import clean_title
from ridgeline.plans import catalog, faces, ratings
from ridgeline.sources.faces import grey_resized


def test_genre_taste(spark, tiny_dir, odd_dir):
    for folder in (tiny_dir, odd_dir):
        assert_same_rows(catalog.genre_taste_by_occupation(spark, folder), folder, catalog.GENRE_TASTE_BY_OCCUPATION_SQL)


def test_histogram_values_lie_inside_their_edges(spark, tiny_dir):
    counts = [r.n for r in ratings.rating_rows(spark, tiny_dir).groupBy("user_id").agg(F.count("*").alias("n")).collect()]
    bins = ratings.member_activity_histogram(spark, tiny_dir).collect()
    for i, b in enumerate(bins):
        last = i == len(bins) - 1
        assert b.n_users == sum(b.lower <= n and (n < b.upper or last) for n in counts)


def test_title_with_emoji_is_cut_at_the_bracket(spark):
    row = spark.createDataFrame([("\U0001F3AC Film (1994)",), ("Plain",)], "t string").select(clean_title(F.col("t")).alias("t"))
    assert [r.t for r in row.collect()] == ["\U0001F3AC Film", "Plain"]


def test_luma_halves_round_up():
    assert set(grey_resized(np.tile(np.array([0, 36, 12], np.uint8), (4, 4, 1)))) == {23.0}


def test_large_fractions_draw_about_their_mean(spark):
    copies = spark.range(1).select(poisson_copies(F.lit(0.5), 1000.0).alias("c")).first().c
    assert 990 <= copies <= 1010


def test_svd_runs_without_arrow(spark, tiny_dir):
    assert spark.conf.get("spark.sql.execution.arrow.pyspark.enabled") != "true"
    kinds = {r.kind for r in faces.face_svd(spark, tiny_dir).select("kind").distinct().collect()}
    assert kinds == {"s", "v", "u"}
