"""Films with much the same audience, straight from the ratings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.operators.ranking import dense_index, top_k_per_group
from ridgeline.session import Workspace
from ridgeline.sources.ratings import rating_rows
from ridgeline.sources.tables import read_table

BLOCKS_PER_CORE = 4
"""Blocks of films; more of them make shorter tasks, but send a user's list more often."""
PAIRS_HELD = 4_000_000
"""Pairs of films with a common user that a task counts at a time."""


def _gathered(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices of `values` one after the other."""
    before = np.cumsum(lengths) - lengths
    return values[np.repeat(starts - before, lengths) + np.arange(lengths.sum())]


def _best_matches(a: np.ndarray, b: np.ndarray, n: np.ndarray, users: np.ndarray, k: int) -> pa.Table:
    """The k films b of largest overlap for each film a; pairs come ordered by a and b."""
    other = a != b
    a, b, n = a[other], b[other], n[other]
    overlap = n / (users[a] + users[b] - n)
    order = np.lexsort((-overlap, a))
    a, b, n, overlap = a[order], b[order], n[order], overlap[order]
    best = np.arange(len(a)) - np.searchsorted(a, a) < k
    return pa.table({"film": a[best].astype(np.int32), "match": b[best].astype(np.int32), "n_shared": n[best].astype(np.int64), "overlap": overlap[best]})


def _matches_of_block(lists: pa.Table, audience: pa.Table, blocks: int, k: int) -> pa.Table:
    """The best matches of one block's films, from the whole lists of all users who rated any of them."""
    none = np.zeros(0, np.int64)
    found = [_best_matches(none, none, none, none, k)]
    if lists.num_rows and audience.num_rows:
        film = audience.column("film").to_numpy()
        users = np.zeros(film.max() + 1, np.int64)
        users[film] = audience.column("users").to_numpy()
        column = lists.column("films").combine_chunks()
        films, starts = column.flatten().to_numpy(), column.offsets.to_numpy().astype(np.int64)
        starts -= starts[0]
        block = lists.column("block")[0].as_py()
        places = np.concatenate([at + np.flatnonzero(films[at:at + PAIRS_HELD] % blocks == block) for at in range(0, len(films), PAIRS_HELD)])
        places = places[np.argsort(films[places], kind="stable")]
        own, user = films[places].astype(np.int64), np.searchsorted(starts, places, side="right") - 1
        starts, lengths = starts[user], np.diff(starts)[user]
        heads = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
        edges, pairs = np.append(heads, len(own)), np.append(0, np.cumsum(lengths))
        at = 0
        while at < len(heads):
            end = max(at + 1, int(np.searchsorted(pairs[edges], pairs[edges[at]] + PAIRS_HELD, side="right")) - 1)
            first, last = edges[at], edges[end]
            if pairs[last] - pairs[first] <= PAIRS_HELD:
                code = np.repeat(own[first:last], lengths[first:last]) << 32 | _gathered(films, starts[first:last], lengths[first:last])
                code, n = np.unique(code, return_counts=True)
                found.append(_best_matches(code >> 32, code & 0xFFFFFFFF, n, users, k))
            else:  # one film with very many pairs: its users are taken in parts
                total = np.zeros(len(users), np.int64)
                while first < last:
                    part = max(first + 1, min(last, int(np.searchsorted(pairs, pairs[first] + PAIRS_HELD, side="right")) - 1))
                    total += np.bincount(_gathered(films, starts[first:part], lengths[first:part]), minlength=len(users))
                    first = part
                match = np.flatnonzero(total)
                found.append(_best_matches(np.full(len(match), own[edges[at]]), match, total[match], users, k))
            at = end
    return pa.concat_tables(found)


def films_rated_together(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For every film, the k films with the largest share of common users among the users of either.

    Films are dealt into blocks, and a user's list of films goes once to each block that has any of them.  So a
    film's pairs are counted and ranked in one task, and the shuffle carries lists of films instead of pairs.
    """
    ws = Workspace(spark, "films_rated_together")
    votes = rating_rows(spark, tables_dir).select("user_id", "item_id")
    codes = ws.checkpoint(dense_index(spark, votes, "item_id", "film"), "film_codes")
    votes = ws.checkpoint(votes.distinct().join(codes, "item_id").select("user_id", "film"), "votes")
    blocks = BLOCKS_PER_CORE * spark.sparkContext.defaultParallelism
    audience = (votes.groupBy("film").agg(F.count(F.lit(1)).alias("users"))
                .select("film", "users", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")))
    lists = (votes.groupBy("user_id").agg(F.collect_list("film").alias("films")).filter(F.size("films") > 1)
             .select("films", F.explode(F.array_distinct(F.transform("films", lambda film: film % blocks))).alias("block")))
    # more partitions than blocks, so that few blocks share a task
    lists, audience = (side.repartition(2 * blocks, "block").groupBy("block") for side in (lists, audience))
    found = lists.cogroup(audience).applyInArrow(lambda one, other: _matches_of_block(one, other, blocks, k),
                                                 "film int, match int, n_shared long, overlap double")
    # film codes follow item ids, so ties go to the smaller id
    best = ws.checkpoint(top_k_per_group(found, ["film"], [F.col("overlap").desc(), F.col("match").asc()], k), "best")
    titles = read_table(spark, tables_dir, "films", ["item_id", "title"]).toDF("match_id", "match_title")
    return (best.join(codes, "film").join(codes.toDF("match_id", "match"), "match").join(titles, "match_id", "left")
            .select("item_id", "rank", "match_id", "n_shared", "overlap", "match_title"))


FILMS_RATED_TOGETHER_SQL = """
WITH v AS (SELECT DISTINCT user_id, item_id FROM film_ratings WHERE rating BETWEEN 1 AND 5),
s AS (SELECT item_id, count(*) AS n FROM v GROUP BY item_id),
p AS (SELECT a.item_id, b.item_id AS match_id, count(*) AS n_shared FROM v a JOIN v b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY 1, 2),
o AS (SELECT p.*, n_shared / (x.n + y.n - n_shared) AS overlap FROM p JOIN s x ON x.item_id = p.item_id JOIN s y ON y.item_id = p.match_id),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY item_id ORDER BY overlap DESC, match_id) AS INTEGER) AS rank FROM o)
SELECT r.item_id, rank, match_id, n_shared, overlap, f.title AS match_title FROM r LEFT JOIN films f ON f.item_id = match_id WHERE rank <= 10
"""
