"""Matrix factorisation with pyspark.ml ALS and exact scoring of its factors.

Scores are dot products of the float factors taken in double precision, summed in
dimension order.  Spark expressions and the NumPy block kernels below use that same
sequence of operations, so a score computed by a join and the same score computed inside a
block are bit-identical, and ties are broken by item id consistently everywhere.

Scoring every user against every item uses blocks: users and items are hashed into blocks,
each user block meets each item block in one cogroup cell, which scores them tile by tile and keeps only what the
caller needs (the top k of each user, or counts of items ranked above each rated item).
No factor table passes through the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.vectors import dot
from ridgeline.operators.ranking import dense_index, top_k_per_group, with_row_index
from ridgeline.session import Workspace, ensure_checkpoint_dir

BLOCK_ROWS = 65_536
"""Rows of a block in the shuffle; every row is copied once for each block of the other side."""
TILE_ROWS = 2048
"""Rows of a block that are scored at a time."""
SHELL_ROWS = 1024
"""Items in the first shell of a search by vector length."""


def sequential_scores(u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """(m, n) dot products of rows of u and v, accumulated dimension by dimension."""
    out = np.zeros((u.shape[0], v.shape[0]))
    term = np.empty_like(out)
    for k in range(u.shape[1]):
        np.multiply(u[:, k:k + 1], v[None, :, k], out=term)
        out += term
    return out


def number_ratings(spark: SparkSession, ratings: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(u, i, rating) rows with dense 32-bit ids, as ALS needs them, and the two tables that map ids back."""
    user_map = dense_index(spark, ratings, "user_id", "u")
    item_map = dense_index(spark, ratings, "item_id", "i")
    return ratings.join(user_map, "user_id").join(item_map, "item_id").select("u", "i", "rating"), user_map, item_map


def fit_numbered(train: DataFrame, rank: int = 50, iters: int = 10, reg: float = 0.01, seed: int = 42,
                 implicit: bool = False) -> tuple[DataFrame, DataFrame]:
    """ALS on numbered ratings; returns the factors (id, features) of both sides.

    With `implicit`, ratings say how sure it is that a pair belongs together, and absent pairs count as 0.
    """
    # One factor block per core of the cluster (Spark's default of 10 leaves a large cluster idle).
    blocks = max(2, train.sparkSession.sparkContext.defaultParallelism)
    # Every iteration shuffles both factor tables.  ALS drops those files only where it checkpoints, so it does each time.
    ensure_checkpoint_dir(train.sparkSession)
    als = ALS(rank=rank, maxIter=iters, regParam=reg, seed=seed, userCol="u", itemCol="i", ratingCol="rating",
              implicitPrefs=implicit, nonnegative=False, coldStartStrategy="drop",
              numUserBlocks=blocks, numItemBlocks=blocks, checkpointInterval=1)
    model = als.fit(train)
    return model.userFactors, model.itemFactors


def fit_als(spark: SparkSession, ratings: DataFrame, rank: int = 50, iters: int = 10, reg: float = 0.01,
            seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Explicit-feedback ALS on (user_id, item_id, rating); returns (user, item) factor tables."""
    train, user_map, item_map = number_ratings(spark, ratings)
    # Training holds on to the plan of its input; a written table has no shuffle files that would stay for as long.
    users, items = fit_numbered(Workspace(spark, "fit_als").checkpoint(train, "numbered"), rank, iters, reg, seed)
    return (users.withColumnRenamed("id", "u").join(user_map, "u").select(F.col("user_id").alias("id"), "features"),
            items.withColumnRenamed("id", "i").join(item_map, "i").select(F.col("item_id").alias("id"), "features"))


def predict_pairs(pairs: DataFrame, users: DataFrame, items: DataFrame, rank: int = 50) -> DataFrame:
    """Attach the score u.v to (user_id, item_id) pairs; pairs with an unknown id drop out.

    Rating pairs are skewed towards popular films; adaptive execution splits a hot film's rows
    or broadcasts the film side where it is small.
    """
    u = users.select(F.col("id").alias("user_id"), F.col("features").alias("uf"))
    v = items.select(F.col("id").alias("item_id"), F.col("features").alias("vf"))
    return pairs.join(u, "user_id").join(v, "item_id").withColumn("score", dot(F.col("uf"), F.col("vf"))) \
        .drop("uf", "vf")


def tiled(cell: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
          merge: Callable[[pd.DataFrame], pd.DataFrame]) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Run `cell` on tiles of two blocks; `merge` joins what the item tiles give for one tile of users."""
    def run(us: pd.DataFrame, vs: pd.DataFrame) -> pd.DataFrame:
        if us.empty or vs.empty:
            return cell(us, vs)
        return pd.concat([
            merge(pd.concat([cell(us[a:a + TILE_ROWS], vs[b:b + TILE_ROWS]) for b in range(0, len(vs), TILE_ROWS)]))
            for a in range(0, len(us), TILE_ROWS)])
    return run


def _best(rows: pd.DataFrame, k: int) -> pd.DataFrame:
    rows = rows.sort_values(["user_id", "score", "item_id"], ascending=[True, False, True])
    return rows[rows.groupby("user_id").cumcount() < k]


def _total_ahead(rows: pd.DataFrame) -> pd.DataFrame:
    return rows.groupby(["user_id", "item_id"], as_index=False)["ahead"].sum()


def blocked_cells(users: DataFrame, items: DataFrame, n_users: int, n_items: int,
                  cell: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Run `cell(user_rows, item_rows)` once per (user block, item block) pair.

    Each user row is replicated once per item block and each item row once per user block,
    then the two sides are cogrouped on the block pair.  Users are cut finer than the block size
    asks for while that gives every core some tiles of its own.
    """
    cores = users.sparkSession.sparkContext.defaultParallelism
    bu = max(1, math.ceil(n_users / BLOCK_ROWS), min(4 * cores, math.ceil(n_users / TILE_ROWS)))
    bi = max(1, math.ceil(n_items / BLOCK_ROWS))
    # Both block keys are ints on both sides: int and long values hash differently, so a type
    # mismatch would send matching keys to different partitions.
    u = users.withColumn("ub", F.pmod(F.xxhash64("id"), F.lit(bu)).cast("int")) \
        .withColumn("ib", F.explode(F.sequence(F.lit(0), F.lit(bi - 1)).cast("array<int>")))
    v = items.withColumn("ib", F.pmod(F.xxhash64("id"), F.lit(bi)).cast("int")) \
        .withColumn("ub", F.explode(F.sequence(F.lit(0), F.lit(bu - 1)).cast("array<int>")))
    # Cells are compute-heavy but few bytes, so adaptive execution would pack them into a
    # handful of tasks; more partitions than cells keep them spread out.
    parts = 2 * bu * bi
    u = u.repartition(parts, "ub", "ib")
    v = v.repartition(parts, "ub", "ib")
    return u.groupBy("ub", "ib").cogroup(v.groupBy("ub", "ib")).applyInPandas(cell, schema)


def _matrix(series: pd.Series) -> np.ndarray:
    return np.vstack([np.asarray(x, dtype=np.float32).astype(np.float64) for x in series])


def exact_pair_scores(u: np.ndarray, v: np.ndarray, rows: np.ndarray, cols: np.ndarray) -> np.ndarray:
    """Scores of (u[rows[i]], v[cols[i]]) pairs, summed dimension by dimension (bit-exact)."""
    acc = np.zeros(len(rows))
    for k in range(u.shape[1]):
        acc += u[rows, k] * v[cols, k]
    return acc


def _fast_scores(u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """BLAS scores and a per-user bound on their distance from the exact sequential sums.

    Two summation orders of d products differ by at most 2 d 2^-53 sum|u_k v_k|, which is
    at most 2 d 2^-53 |u| |v|; the bound used is twice that, taken over the whole block.
    """
    fast = u @ v.T
    bound = 4.0 * u.shape[1] * 2.0 ** -53 * np.linalg.norm(u, axis=1) * np.linalg.norm(v, axis=1).max(initial=0.0)
    return fast, bound + 1e-300


def _places(lists: pd.Series, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of every listed item id that is among `ids`."""
    lists = [np.asarray([] if x is None else x, dtype=np.int64) for x in lists]
    rows, listed, order = np.repeat(np.arange(len(lists)), [len(x) for x in lists]), np.concatenate(lists), np.argsort(ids)
    cols = order[np.minimum(np.searchsorted(ids, listed, sorter=order), len(ids) - 1)]
    there = ids[cols] == listed
    return rows[there], cols[there]


def _top_rows(us: pd.DataFrame, ids: np.ndarray, u: np.ndarray, v: np.ndarray, k: int) -> pd.DataFrame:
    """Each user's k best items of one block (exact score desc, item id asc), without those in its `seen` list if any.

    Items whose fast score is within twice the bound of the k-th best fast score are the only
    ones that can belong to the exact top k; they are re-scored exactly and sorted.
    """
    fast, bound = _fast_scores(u, v)
    if "seen" in us:
        fast[_places(us["seen"], ids)] = -np.inf
    m, n = fast.shape
    keep = min(k, n)
    if keep < n:
        cut = np.partition(fast, n - keep, axis=1)[:, n - keep]
        rows, cols = np.nonzero((fast >= (cut - 2.0 * bound)[:, None]) & (fast > -np.inf))
    else:
        rows, cols = np.nonzero(fast > -np.inf)
    exact = exact_pair_scores(u, v, rows, cols)
    order = np.lexsort((ids[cols], -exact, rows))
    rows, cols, exact = rows[order], cols[order], exact[order]
    position = np.arange(len(rows)) - np.searchsorted(rows, np.arange(m))[rows]
    pick = position < keep
    users = us["id"].to_numpy(dtype=np.int64)
    return pd.DataFrame({"user_id": users[rows[pick]], "item_id": ids[cols[pick]], "score": exact[pick]})


def top_k_cell(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Cell kernel keeping each user's k best items of the block (score desc, item id asc)."""
    def cell(us: pd.DataFrame, vs: pd.DataFrame) -> pd.DataFrame:
        if us.empty or vs.empty:
            return pd.DataFrame({"user_id": [], "item_id": [], "score": []})
        return _top_rows(us, vs["id"].to_numpy(dtype=np.int64), _matrix(us["features"]), _matrix(vs["features"]), k)
    return cell


def recommend_all(users: DataFrame, items: DataFrame, k: int, seen: DataFrame | None = None) -> DataFrame:
    """(user_id, rank, item_id, score): every user's top k items over all items but its `seen` (user_id, item_id) pairs."""
    n_users, n_items = users.count(), items.count()
    if seen is not None:
        users = users.join(seen.groupBy(F.col("user_id").alias("id")).agg(F.collect_set("item_id").alias("seen")), "id", "left")
    cells = blocked_cells(users, items, n_users, n_items, tiled(top_k_cell(k), lambda rows: _best(rows, k)),
                          "user_id long, item_id long, score double")
    from pyspark.sql import Window
    w = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("item_id").asc())
    ranked = cells.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.select("user_id", "rank", "item_id", "score")


def top_products(queries: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """(user_id, item_id, score): each query's k largest dot products, items in its `seen` list left out.

    Features may be doubles.  Both sides meet in blocks, as for `recommend_all`.
    """
    def cell(us: pd.DataFrame, vs: pd.DataFrame) -> pd.DataFrame:
        if us.empty or vs.empty:
            return pd.DataFrame({"user_id": [], "item_id": [], "score": []})
        u, v = (np.vstack(side["features"].to_numpy()).astype(np.float64) for side in (us, vs))
        return _top_rows(us, vs["id"].to_numpy(dtype=np.int64), u, v, k)

    queries = queries.toDF(*queries.columns)  # new columns, as both sides may come from one table
    found = blocked_cells(queries, items, queries.count(), items.count(), tiled(cell, lambda rows: _best(rows, k)),
                          "user_id long, item_id long, score double")
    return top_k_per_group(found, ["user_id"], [F.col("score").desc(), F.col("item_id").asc()], k).drop("rank")


def top_products_by_length(ws: Workspace, queries: DataFrame, items: DataFrame, k: int) -> tuple[DataFrame, int]:
    """The same lists as `top_products`, and the number of pairs it took to find them.

    Items are searched from the longest vector down, in shells that double in size.  No product exceeds the
    product of the lengths, so a query is done once the longest vector of the next shell can't reach its k-th score.
    """
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    ordered = with_row_index(ws.spark, items.withColumn("shorter", -length), ["shorter"], "at")
    shells = ws.checkpoint(ordered.withColumn("shell", F.floor(F.log2(F.col("at") / SHELL_ROWS + 1))), "shells")
    sizes = sorted(map(tuple, shells.groupBy("shell").agg(-F.min("shorter"), F.count(F.lit(1))).collect()))
    active = queries.withColumn("length", length)
    best, pairs = None, 0
    for shell, _, size in sizes:
        pairs += size * active.count()
        found = top_products(active.drop("length"), shells.filter(F.col("shell") == shell).select("id", "features"), k)
        if best is not None:
            found = top_k_per_group(best.union(found), ["user_id"], [F.col("score").desc(), F.col("item_id").asc()], k).drop("rank")
        best = ws.checkpoint(found, f"best_{shell}")
        longest = next((top for later, top, _ in sizes if later > shell), None)
        if longest is not None:
            reached = best.groupBy(F.col("user_id").alias("id")).agg(F.min("score").alias("kth"), F.count(F.lit(1)).alias("n")).filter(F.col("n") == k)
            hope = F.col("length") * longest * (1 + 1e-9) >= F.coalesce("kth", F.lit(float("-inf")))
            active = ws.checkpoint(queries.withColumn("length", length).join(reached, "id", "left").filter(hope).drop("kth", "n"), f"active_{shell}")
    return best, pairs


def _ahead_rows(us: pd.DataFrame, ids: np.ndarray, u: np.ndarray, v: np.ndarray) -> pd.DataFrame:
    """Per (user, rated item): items of this block ranked above it (higher exact score, or
    equal score and smaller id).  Fast scores settle every item farther than the bound from
    the rated item's exact score; only the items inside the bound are re-scored exactly."""
    fast, bound = _fast_scores(u, v)
    n = fast.shape[1]
    order = np.argsort(fast, axis=1, kind="stable")
    ordered = np.take_along_axis(fast, order, axis=1)
    p_user, p_item, p_score, p_ahead = [], [], [], []
    band_pair, band_row, band_col = [], [], []
    users, base = us["id"].to_numpy(dtype=np.int64), 0
    for r, (tids, tsc) in enumerate(zip(us["truth_items"], us["truth_scores"])):
        tids = np.asarray(tids, dtype=np.int64)
        tsc = np.asarray(tsc, dtype=np.float64)
        lo = np.searchsorted(ordered[r], tsc - bound[r], side="left")
        hi = np.searchsorted(ordered[r], tsc + bound[r], side="right")
        for j in np.nonzero(hi > lo)[0]:
            cols = order[r, lo[j]:hi[j]]
            band_pair.append(np.full(len(cols), base + j))
            band_row.append(np.full(len(cols), r))
            band_col.append(cols)
        p_user.append(np.full(len(tids), users[r]))
        p_item.append(tids)
        p_score.append(tsc)
        p_ahead.append(n - hi)
        base += len(tids)
    if not p_user:
        return pd.DataFrame({"user_id": [], "item_id": [], "ahead": []})
    items, scores = np.concatenate(p_item), np.concatenate(p_score)
    ahead = np.concatenate(p_ahead).astype(np.int64)
    if band_pair:
        pairs, rows, cols = np.concatenate(band_pair), np.concatenate(band_row), np.concatenate(band_col)
        exact = exact_pair_scores(u, v, rows, cols)
        above = (exact > scores[pairs]) | ((exact == scores[pairs]) & (ids[cols] < items[pairs]))
        np.add.at(ahead, pairs, above.astype(np.int64))
    return pd.DataFrame({"user_id": np.concatenate(p_user), "item_id": items, "ahead": ahead})


def _ahead_cell(us: pd.DataFrame, vs: pd.DataFrame) -> pd.DataFrame:
    if us.empty or vs.empty:
        return pd.DataFrame({"user_id": [], "item_id": [], "ahead": []})
    return _ahead_rows(us, vs["id"].to_numpy(dtype=np.int64), _matrix(us["features"]), _matrix(vs["features"]))


def _ranking_cell(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Both outputs from one score matrix: top-k candidates (kind 0, with score) and counts
    of items ranked above each rated item (kind 1, with ahead)."""
    def cell(us: pd.DataFrame, vs: pd.DataFrame) -> pd.DataFrame:
        cols = {"kind": [], "user_id": [], "item_id": [], "score": [], "ahead": []}
        if us.empty or vs.empty:
            return pd.DataFrame(cols)
        u, v = _matrix(us["features"]), _matrix(vs["features"])
        ids = vs["id"].to_numpy(dtype=np.int64)
        top = _top_rows(us, ids, u, v, k).assign(kind=0, ahead=-1)
        ahead = _ahead_rows(us, ids, u, v).assign(kind=1, score=np.nan)
        return pd.concat([top, ahead], ignore_index=True)[list(cols)]
    return cell


def _with_truth(users: DataFrame, items: DataFrame, truth: DataFrame) -> DataFrame:
    """User factor rows carrying their rated items and those items' scores."""
    scored = predict_pairs(truth.select("user_id", "item_id").distinct(), users, items)
    lists = scored.groupBy("user_id").agg(F.collect_list(F.struct("item_id", "score")).alias("t"))
    return users.join(lists.withColumnRenamed("user_id", "id"), "id").select(
        "id", "features", F.col("t.item_id").alias("truth_items"), F.col("t.score").alias("truth_scores"))


def rankings(users: DataFrame, items: DataFrame, truth: DataFrame, k: int) -> DataFrame:
    """One blocked pass giving (kind, user_id, item_id, score, ahead) rows: kind 0 are top-k
    candidates per block, kind 1 are per-block counts of items ranked above a rated item.
    `top_lists_from` and `ranks_from` finish the two results; materialise this first."""
    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([_best(rows[rows["kind"] == 0], k),
                          _total_ahead(rows[rows["kind"] == 1]).assign(kind=1, score=np.nan)])

    return blocked_cells(_with_truth(users, items, truth), items, users.count(), items.count(), tiled(_ranking_cell(k), merge),
                         "kind int, user_id long, item_id long, score double, ahead long")


def top_lists_from(cells: DataFrame, k: int) -> DataFrame:
    from pyspark.sql import Window
    cand = cells.filter(F.col("kind") == 0)
    w = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("item_id").asc())
    return (cand.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
            .select("user_id", "rank", "item_id", "score"))


def ranks_from(cells: DataFrame) -> DataFrame:
    return (cells.filter(F.col("kind") == 1).groupBy("user_id", "item_id")
            .agg((F.sum("ahead") + 1).alias("rank")))


def truth_ranks(users: DataFrame, items: DataFrame, truth: DataFrame) -> DataFrame:
    """(user_id, item_id, rank): the 1-based position of each rated item in the user's full
    ranking of all items with factors, without materialising any full ranking."""
    cells = blocked_cells(_with_truth(users, items, truth), items, users.count(), items.count(), tiled(_ahead_cell, _total_ahead),
                          "user_id long, item_id long, ahead long")
    return cells.groupBy("user_id", "item_id").agg((F.sum("ahead") + 1).alias("rank"))


def average_precision(ranks: DataFrame, k: int | None = None) -> DataFrame:
    """(user_id, ap): sum over rated items at rank r <= k of (rated items up to r) / r,
    divided by min(|rated|, k), or by |rated| without a cut-off."""
    from pyspark.sql import Window
    w = Window.partitionBy("user_id").orderBy("rank")
    hits = ranks.withColumn("hit", F.row_number().over(w))
    term = F.col("hit") / F.col("rank")
    if k is not None:
        term = F.when(F.col("rank") <= k, term).otherwise(F.lit(0.0))
    per_user = hits.groupBy("user_id").agg(F.sum(term).alias("s"), F.count(F.lit(1)).alias("n_truth"))
    denom = F.least(F.col("n_truth"), F.lit(k)) if k is not None else F.col("n_truth")
    return per_user.select("user_id", (F.col("s") / denom).alias("ap"))
