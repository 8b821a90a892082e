"""Rating events: cleaning, lookups, profiles and time-of-day counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.dates import hour_of_day, time_of_day
from ridgeline.operators.ranking import top_k, with_titles
from ridgeline.operators.stats import histogram, numeric_summary, value_shares
from ridgeline.session import Workspace
from ridgeline.sources.ratings import (
    quarantined_ratings, rating_counts, rating_rows, raw_ratings, with_event_time)
from ridgeline.sources.tables import read_table

DEFAULT_USER = 789

VALID_RATINGS_SQL = "SELECT * FROM film_ratings WHERE rating BETWEEN 1 AND 5"


def clean_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rating rows, written with a quarantine of missing and out-of-range ratings.

    Checks that kept plus quarantined rows equal the input and fails loudly otherwise.
    """
    ws = Workspace(spark, "clean_ratings")
    raw = raw_ratings(spark, tables_dir)
    ws.write(quarantined_ratings(raw), "quarantine")
    ws.write(with_event_time(rating_rows(spark, tables_dir)), "ratings")
    counts = rating_counts(raw)
    written = ws.read("ratings").count() + ws.read("quarantine").count()
    if written != counts["input"]:
        raise AssertionError(f"{written} rows written of {counts['input']}")
    ws.write_rows([counts], "counts")
    return ws.read("ratings")


CLEAN_RATINGS_SQL = """
SELECT user_id, item_id, CAST(rating AS DOUBLE) AS rating, ts, make_timestamp(ts * 1000000) AS event_time
FROM film_ratings WHERE rating BETWEEN 1 AND 5
"""


def member_ratings(spark: SparkSession, tables_dir: str, user: int = DEFAULT_USER) -> DataFrame:
    """Every valid rating one user gave; the user filter reaches the Parquet scan."""
    return rating_rows(spark, tables_dir).filter(F.col("user_id") == F.lit(user))


MEMBER_RATINGS_SQL = f"""
SELECT user_id, item_id, CAST(rating AS DOUBLE) AS rating, ts
FROM film_ratings WHERE rating BETWEEN 1 AND 5 AND user_id = {DEFAULT_USER}
"""


def rating_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's distinct rated films, ascending.  The set is built partially on every
    executor, so repeats are dropped before the single shuffle by user."""
    pairs = rating_rows(spark, tables_dir).select("user_id", "item_id")
    return pairs.groupBy("user_id").agg(F.sort_array(F.collect_set("item_id")).alias("items"))


RATING_LISTS_SQL = """
SELECT user_id, list_sort(list(DISTINCT item_id)) AS items
FROM film_ratings WHERE rating BETWEEN 1 AND 5 GROUP BY user_id
"""


def user_top_rated_titles(spark: SparkSession, tables_dir: str, user: int = DEFAULT_USER, k: int = 10) -> DataFrame:
    """A user's own k highest-rated films (best rating per film), with titles."""
    best = (rating_rows(spark, tables_dir).filter(F.col("user_id") == F.lit(user))
            .groupBy("item_id").agg(F.max("rating").alias("rating")))
    ranked = top_k(best, [F.col("rating").desc(), F.col("item_id").asc()], k)
    films = read_table(spark, tables_dir, "films", ["item_id", "title"])
    return with_titles(ranked, films).select("rank", "item_id", "rating", "title").orderBy("rank")


USER_TOP_RATED_TITLES_SQL = f"""
WITH best AS (
  SELECT item_id, max(CAST(rating AS DOUBLE)) AS rating FROM film_ratings
  WHERE rating BETWEEN 1 AND 5 AND user_id = {DEFAULT_USER} GROUP BY item_id),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY rating DESC, item_id) AS INTEGER) AS rank, item_id, rating FROM best)
SELECT r.rank, r.item_id, r.rating, f.title FROM ranked r LEFT JOIN films f USING (item_id)
WHERE r.rank <= 10
"""


def rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, range, mean, exact median and population deviation of all valid ratings."""
    return numeric_summary(rating_rows(spark, tables_dir), "rating")


RATING_SUMMARY_SQL = """
SELECT count(*) AS n, min(rating)::DOUBLE AS min, max(rating)::DOUBLE AS max, avg(rating) AS mean,
       median(rating::DOUBLE) AS median, stddev_pop(rating) AS stddev
FROM film_ratings WHERE rating BETWEEN 1 AND 5
"""


def rating_value_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid = rating_rows(spark, tables_dir).select(F.col("rating").cast("int").alias("rating"))
    return value_shares(valid, "rating").orderBy("rating")


RATING_VALUE_SHARES_SQL = """
SELECT rating, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM film_ratings WHERE rating BETWEEN 1 AND 5 GROUP BY rating
"""


def ratings_per_member(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_rows(spark, tables_dir).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))


RATINGS_PER_MEMBER_SQL = """
SELECT user_id, count(*) AS n FROM film_ratings WHERE rating BETWEEN 1 AND 5 GROUP BY user_id
"""


def member_activity_histogram(spark: SparkSession, tables_dir: str, bins: int = 200) -> DataFrame:
    """Equal-width histogram of ratings per user."""
    per_user = ratings_per_member(spark, tables_dir)
    return histogram(spark, per_user, "n", bins, count_name="n_users")


def interaction_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings per rating user and per rated film, by true division."""
    agg = rating_rows(spark, tables_dir).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("item_id").alias("n_items"))
    return agg.select("*", F.try_divide("n_ratings", "n_users").cast("double").alias("ratings_per_user"),
                      F.try_divide("n_ratings", "n_items").cast("double").alias("ratings_per_item"))


INTERACTION_DENSITY_SQL = """
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
       count(*) / count(DISTINCT user_id) AS ratings_per_user, count(*) / count(DISTINCT item_id) AS ratings_per_item
FROM film_ratings WHERE rating BETWEEN 1 AND 5
"""


def rating_time_of_day_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid ratings per UTC hour of day, with the hour's part of the day."""
    hours = rating_rows(spark, tables_dir).select(hour_of_day(F.col("ts")).alias("hour"))
    counts = hours.groupBy("hour").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("hour", time_of_day(F.col("hour")).alias("period"), "n").orderBy("hour")


RATING_TIME_OF_DAY_COUNTS_SQL = """
WITH h AS (SELECT CAST(floor(((ts % 86400 + 86400) % 86400) / 3600) AS INTEGER) AS hour
           FROM film_ratings WHERE rating BETWEEN 1 AND 5)
SELECT hour, CASE WHEN hour BETWEEN 7 AND 11 THEN 'morning' WHEN hour BETWEEN 12 AND 13 THEN 'lunch'
                  WHEN hour BETWEEN 14 AND 17 THEN 'afternoon' WHEN hour BETWEEN 18 AND 22 THEN 'evening'
                  ELSE 'night' END AS period, count(*) AS n
FROM h GROUP BY hour
"""


def histogram_sql(values_sql: str, bins: int, count_name: str = "n") -> str:
    """DuckDB statement of an equal-width histogram over the `v` column of `values_sql`."""
    return f"""
WITH vals AS ({values_sql}),
b AS (SELECT min(v)::DOUBLE AS lo, max(v)::DOUBLE AS hi, count(*) AS total FROM vals WHERE v IS NOT NULL),
w AS (SELECT lo, hi, total, (hi - lo) / {bins} AS width FROM b WHERE lo IS NOT NULL),
binned AS (SELECT CASE WHEN w.hi = w.lo THEN 0
                       ELSE CAST((SELECT max(i) FROM range({bins}) e(i) WHERE i = 0 OR v >= w.lo + i * w.width) AS INTEGER) END AS bin
           FROM vals, w WHERE v IS NOT NULL),
counts AS (SELECT bin, count(*) AS c FROM binned GROUP BY bin)
SELECT CAST(g.i AS INTEGER) AS bin,
       CASE WHEN w.hi = w.lo THEN w.lo ELSE w.lo + g.i * w.width END AS lower,
       CASE WHEN w.hi = w.lo THEN w.lo ELSE w.lo + (g.i + 1) * w.width END AS upper,
       coalesce(c.c, 0) AS {count_name},
       CASE WHEN w.hi > w.lo THEN coalesce(c.c, 0) / (w.total * w.width) END AS density
FROM w, range({bins}) g(i) LEFT JOIN counts c ON c.bin = g.i
"""


MEMBER_ACTIVITY_HISTOGRAM_SQL = histogram_sql(
    "SELECT count(*) AS v FROM film_ratings WHERE rating BETWEEN 1 AND 5 GROUP BY user_id", 200, "n_users")
