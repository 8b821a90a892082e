"""Recommendation from explicit ratings: factors, per-user and all-user top lists, similar
films, rating error and ranking quality."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.hashing import uniform_hash
from ridgeline.functions.vectors import cosine, dot
from ridgeline.operators.ranking import top_k, top_k_per_group, with_titles
from ridgeline.operators.recommend import (
    average_precision, fit_als, fit_numbered, number_ratings, predict_pairs, rankings, ranks_from, recommend_all, top_lists_from,
    top_products, top_products_by_length, truth_ranks)
from ridgeline.session import Workspace
from ridgeline.sources.ratings import rating_rows
from ridgeline.sources.tables import read_table

RANK = 50
ITERS = 10
REG = 0.01
DEFAULT_USER = 789
DEFAULT_FILM = 567
K = 10
HOLDOUT_SEED = 42
HOLDOUT_SHARE = 0.2


def learned_factors(spark: SparkSession, tables_dir: str, ws: Workspace, reg: float = REG):
    """Fit ALS on all rating rows and continue from the written factor tables."""
    return written_factors(spark, rating_rows(spark, tables_dir).select("user_id", "item_id", "rating"), ws, reg)


def written_factors(spark: SparkSession, ratings: DataFrame, ws: Workspace, reg: float = REG):
    """Fit ALS on the given rating rows, write both factor tables and read them back."""
    users, items = fit_als(spark, ratings, rank=RANK, iters=ITERS, reg=reg)
    ws.write(users, "user_factors")
    ws.write(items, "item_factors")
    return ws.read("user_factors"), ws.read("item_factors")


def als_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank-50 user and film factors (side, id, factors) learned from all rating rows."""
    ws = Workspace(spark, "als_factors")
    users, items = learned_factors(spark, tables_dir, ws)
    return (users.select(F.lit("user").alias("side"), "id", F.col("features").alias("factors"))
            .unionByName(items.select(F.lit("item").alias("side"), "id", F.col("features").alias("factors"))))


def _vector_of(factors: DataFrame, key: int) -> list[float] | None:
    """The factor vector of one id (a single model row), or None."""
    row = factors.filter(F.col("id") == F.lit(key)).select("features").first()
    return None if row is None else [float(x) for x in row["features"]]


def recommend_for_user(spark: SparkSession, tables_dir: str, user: int = DEFAULT_USER, k: int = K) -> DataFrame:
    """The user's top k films by unclipped predicted rating, with titles; rated films kept."""
    ws = Workspace(spark, "recommend_for_user")
    users, items = learned_factors(spark, tables_dir, ws)
    films = read_table(spark, tables_dir, "films", ["item_id", "title"])
    schema = "rank int, item_id bigint, score double, title string"
    vec = _vector_of(users, user)
    if vec is None:
        return spark.createDataFrame([], schema)
    scored = items.select(F.col("id").alias("item_id"), dot(F.col("features"), vec).alias("score"))
    best = top_k(scored, [F.col("score").desc(), F.col("item_id").asc()], k)
    return with_titles(best, films).select("rank", "item_id", "score", "title").orderBy("rank")


def recommend_unseen_for_user(spark: SparkSession, tables_dir: str, user: int = DEFAULT_USER,
                              k: int = K) -> DataFrame:
    """The user's top k films by predicted rating among films the user has not rated yet."""
    ws = Workspace(spark, "recommend_unseen_for_user")
    users, items = learned_factors(spark, tables_dir, ws)
    films = read_table(spark, tables_dir, "films", ["item_id", "title"])
    schema = "rank int, item_id bigint, score double, title string"
    vec = _vector_of(users, user)
    if vec is None:
        return spark.createDataFrame([], schema)
    seen = rating_rows(spark, tables_dir).filter(F.col("user_id") == F.lit(user)).select("item_id")
    scored = items.select(F.col("id").alias("item_id"), dot(F.col("features"), vec).alias("score")) \
        .join(seen, "item_id", "left_anti")
    best = top_k(scored, [F.col("score").desc(), F.col("item_id").asc()], k)
    return with_titles(best, films).select("rank", "item_id", "score", "title").orderBy("rank")


def similar_films(spark: SparkSession, tables_dir: str, film: int = DEFAULT_FILM, k: int = K,
                  include_self: bool = False) -> DataFrame:
    """The k films whose factor vectors have the highest cosine with the given film's."""
    ws = Workspace(spark, "similar_films")
    _, items = learned_factors(spark, tables_dir, ws)
    films = read_table(spark, tables_dir, "films", ["item_id", "title"])
    schema = "rank int, item_id bigint, cosine double, title string"
    vec = _vector_of(items, film)
    if vec is None:
        return spark.createDataFrame([], schema)
    scored = items.select(F.col("id").alias("item_id"), cosine(F.col("features"), vec).alias("cosine")) \
        .filter(F.col("cosine").isNotNull())
    if not include_self:
        scored = scored.filter(F.col("item_id") != F.lit(film))
    best = top_k(scored, [F.col("cosine").desc(), F.col("item_id").asc()], k)
    return with_titles(best, films).select("rank", "item_id", "cosine", "title").orderBy("rank")


def rating_prediction_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n, mse and rmse of u.v against every rating row whose user and film have factors."""
    ws = Workspace(spark, "rating_prediction_error")
    users, items = learned_factors(spark, tables_dir, ws)
    pred = predict_pairs(rating_rows(spark, tables_dir).select("user_id", "item_id", "rating"), users, items)
    agg = pred.agg(F.count(F.lit(1)).alias("n"), F.avg(F.pow(F.col("rating") - F.col("score"), 2)).alias("mse"))
    return agg.select("n", "mse", F.sqrt("mse").alias("rmse"))


def recommend_all_users(spark: SparkSession, tables_dir: str, k: int = K) -> DataFrame:
    """Every user's top k films by score, ties by smaller item id, from blocked scoring."""
    ws = Workspace(spark, "recommend_all_users")
    users, items = learned_factors(spark, tables_dir, ws)
    ws.write(recommend_all(users, items, k), "top_lists")
    return ws.read("top_lists")


def _truth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_rows(spark, tables_dir).select("user_id", "item_id").distinct()


def map_at_k(spark: SparkSession, tables_dir: str, ks=(10, 2000)) -> DataFrame:
    """Mean AP@k over users with factors, for each k, from the ranks of their rated films.

    The rank of every rated film in its user's full ranking fixes AP@k for every k at once,
    so no list longer than k = 10 is ever materialised; the top-10 lists and the ranks are
    written.
    """
    ws = Workspace(spark, "map_at_k")
    users, items = learned_factors(spark, tables_dir, ws)
    cells = ws.checkpoint(rankings(users, items, _truth(spark, tables_dir), K), "ranking_cells")
    ws.write(top_lists_from(cells, K), "top_lists")
    ws.write(ranks_from(cells), "truth_ranks")
    ranks = ws.read("truth_ranks")
    out = None
    for k in ks:
        ap = average_precision(ranks, k).agg(F.avg("ap").alias("map"), F.count(F.lit(1)).alias("n_users"))
        ap = ap.select(F.lit(k).cast("int").alias("k"), "map", "n_users")
        out = ap if out is None else out.unionByName(ap)
    return out


def mean_average_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean AP over every user's full ranking of all films with factors."""
    ws = Workspace(spark, "mean_average_precision")
    users, items = learned_factors(spark, tables_dir, ws)
    ws.write(truth_ranks(users, items, _truth(spark, tables_dir)), "truth_ranks")
    ap = average_precision(ws.read("truth_ranks"), None)
    return ap.agg(F.avg("ap").alias("map"), F.count(F.lit(1)).alias("n_users"))


def _held_out() -> Column:
    """Whether a rating's user and film are among the fifth of all pairs that is held out."""
    return uniform_hash(F.concat_ws(":", "user_id", "item_id"), HOLDOUT_SEED) < F.lit(HOLDOUT_SHARE)


def recommend_holdout_precision(spark: SparkSession, tables_dir: str, k: int = K) -> DataFrame:
    """Share of held-out films among the k films recommended to each user, averaged over users.

    A fifth of the (user, film) pairs is held out by a hash of both ids, with all their rating rows.
    Factors come from the other pairs, and a list leaves out the films that its user has there.
    """
    ws = Workspace(spark, "recommend_holdout_precision")
    ratings = rating_rows(spark, tables_dir).select("user_id", "item_id", "rating")
    held = _held_out()
    held_out = ws.checkpoint(ratings.filter(held).select("user_id", "item_id").distinct(), "held_out")
    train = ws.checkpoint(ratings.filter(~held), "train")
    users, items = written_factors(spark, train, ws)
    users = users.join(held_out.select(F.col("user_id").alias("id")).distinct(), "id", "left_semi")
    lists = ws.checkpoint(recommend_all(users, items, k, seen=train), "lists")
    n_users, n_held_out = users.count(), held_out.count()
    return lists.join(held_out, ["user_id", "item_id"], "left_semi").agg(F.count(F.lit(1)).alias("hits")).select(
        F.lit(k).alias("k"), F.try_divide(F.col("hits"), F.lit(k * n_users)).alias("precision"),
        F.lit(n_users).cast("long").alias("n_users"), F.lit(n_held_out).cast("long").alias("n_held_out"))


def recommender_refresh(spark: SparkSession, tables_dir: str, k: int = K) -> DataFrame:
    """Each user's best unrated films and each film's most similar films, from one training.

    Users' lists are searched by vector length.  Similar films have the highest cosine; a film whose factors
    are all zero has none and is in no such list.  The error on the rating rows and the share of
    user-film pairs that were scored are written beside the factors.
    """
    ws = Workspace(spark, "recommender_refresh")
    ratings = ws.checkpoint(rating_rows(spark, tables_dir).select("user_id", "item_id", "rating"), "ratings")
    users, items = written_factors(spark, ratings, ws)
    error = F.avg(F.pow(F.col("rating") - F.col("score"), 2))
    ws.write(predict_pairs(ratings, users, items).agg(F.count(F.lit(1)).alias("n"), error.alias("mse")), "rating_error")

    seen = ratings.groupBy(F.col("user_id").alias("id")).agg(F.collect_set("item_id").alias("seen"))
    for_users, scored = top_products_by_length(ws, users.join(seen, "id", "left"), items, k)
    ws.write_rows([{"pairs_scored": scored, "pairs": users.count() * items.count()}], "work", "pairs_scored long, pairs long")

    length = F.sqrt(dot(F.col("features"), F.col("features")))
    unit = items.withColumn("length", length).filter("length > 0").select(
        "id", F.transform("features", lambda x: x.cast("double") / F.col("length")).alias("features"))
    for_films = top_products(unit.withColumn("seen", F.array("id")), unit, k)

    lists = for_users.select(F.lit("user").alias("kind"), "*").union(for_films.select(F.lit("film"), "*"))
    ranked = top_k_per_group(lists, ["kind", "user_id"], [F.col("score").desc(), F.col("item_id").asc()], k)
    films = read_table(spark, tables_dir, "films", ["item_id", "title"])
    return ws.checkpoint(ranked, "lists").join(films, "item_id", "left").select(
        "kind", F.col("user_id").alias("id"), "rank", "item_id", "score", "title")


SWEEP_RANKS = (10, 50)
SWEEP_REGS = (0.01, 0.1)
FITS_AT_ONCE = 2


def als_param_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error on held-out ratings by rank and regularisation, beside that of the training mean.

    All models learn from one numbered table, two at a time, and their predictions are written.
    """
    ws = Workspace(spark, "als_param_sweep")
    ratings = rating_rows(spark, tables_dir).select("user_id", "item_id", "rating")
    ratings = ws.checkpoint(ratings.withColumn("held", _held_out()), "ratings")
    train, user_map, item_map = number_ratings(spark, ratings.filter("not held"))
    train = ws.checkpoint(train, "train")
    test = ws.checkpoint(ratings.filter("held").join(user_map, "user_id").join(item_map, "item_id")
                         .select("user_id", "item_id", "rating", "u", "i"), "test")
    mean = train.agg(F.avg("rating")).first()[0]

    def fit(setting: tuple[int, float]) -> DataFrame:
        rank, reg = setting
        if mean is None:
            predicted = test.withColumn("score", F.lit(None).cast("double"))
        else:
            users, items = fit_numbered(train, rank, ITERS, reg)
            pairs = test.select(F.col("u").alias("user_id"), F.col("i").alias("item_id"), "rating", F.struct("user_id", "item_id").alias("pair"))
            predicted = predict_pairs(pairs, users, items).select("pair.user_id", "pair.item_id", "rating", "score")
        return ws.checkpoint(predicted.select(F.lit(rank).alias("rank"), F.lit(reg).alias("reg"), "user_id", "item_id", "rating", "score"),
                             f"predictions_{rank}_{reg}")

    def rmse(guess) -> Column:
        return F.sqrt(F.avg(F.pow(F.col("rating") - guess, 2)))

    settings = [(rank, reg) for rank in SWEEP_RANKS for reg in SWEEP_REGS]
    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        predictions = list(pool.map(inheritable_thread_target(spark)(fit), settings))
    rows = [p.agg(rmse(F.col("score")).alias("rmse"), rmse(F.lit(mean).cast("double")).alias("mean_rmse"), F.count(F.lit(1)).alias("n_test"))
            .select(F.lit(rank).alias("rank"), F.lit(reg).alias("reg"), "*") for (rank, reg), p in zip(settings, predictions)]
    return reduce(DataFrame.union, rows)
