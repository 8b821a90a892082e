"""Members and films: profiles, histograms, codes and cleaned catalogue fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.dates import extract_year
from ridgeline.operators.ranking import dense_index
from ridgeline.operators.stats import exact_median, histogram, value_counts
from ridgeline.plans.ratings import histogram_sql
from ridgeline.session import Workspace
from ridgeline.sources.films import film_catalog as build_film_catalog
from ridgeline.sources.ratings import rating_rows
from ridgeline.sources.tables import read_table

AGE_BASE_YEAR = 1998


def members(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    return read_table(spark, tables_dir, "members", columns)


def member_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member count and exact distinct counts of raw gender, occupation and zip values."""
    return members(spark, tables_dir, ["gender", "occupation", "zip"]).agg(
        F.count(F.lit(1)).alias("n_members"), F.count_distinct("gender").alias("n_genders"),
        F.count_distinct("occupation").alias("n_occupations"), F.count_distinct("zip").alias("n_zips"))


MEMBER_PROFILE_SQL = """
SELECT count(*) AS n_members, count(DISTINCT gender) AS n_genders,
       count(DISTINCT occupation) AS n_occupations, count(DISTINCT zip) AS n_zips FROM members
"""


def member_age_histogram(spark: SparkSession, tables_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of every non-NULL age, implausible ones included."""
    return histogram(spark, members(spark, tables_dir, ["age"]), "age", bins)


MEMBER_AGE_HISTOGRAM_SQL = histogram_sql("SELECT age AS v FROM members", 20)


def occupation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return value_counts(members(spark, tables_dir, ["occupation"]), "occupation")


OCCUPATION_COUNTS_SQL = """
SELECT occupation, count(*) AS n FROM members GROUP BY occupation ORDER BY n DESC, occupation
"""


def occupation_one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occupation codes in code-point order and a K-wide one-hot vector per member."""
    rows = members(spark, tables_dir, ["user_id", "occupation"])
    codes = dense_index(spark, rows, "occupation", "occupation_index")
    k = codes.count()
    one_hot = F.transform(F.sequence(F.lit(0), F.lit(max(k - 1, 0))),
                          lambda i: F.when(i == F.col("occupation_index"), F.lit(1.0)).otherwise(F.lit(0.0)))
    if k == 0:
        one_hot = F.array().cast("array<double>")
    return rows.join(codes, "occupation", "left").select("user_id", "occupation_index", one_hot.alias("one_hot"))


OCCUPATION_ONE_HOT_SQL = """
WITH codes AS (SELECT occupation, CAST(row_number() OVER (ORDER BY occupation COLLATE "C") - 1 AS INTEGER) AS idx
               FROM (SELECT DISTINCT occupation FROM members)),
k AS (SELECT count(*) AS k FROM codes)
SELECT m.user_id, c.idx AS occupation_index,
       list_transform(range(k.k), lambda i: CASE WHEN i = c.idx THEN 1.0 ELSE 0.0 END::DOUBLE) AS one_hot
FROM members m JOIN codes c USING (occupation), k
"""


def film_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean title, release year and genre names of every film; written as a table."""
    ws = Workspace(spark, "film_catalog")
    ws.write(build_film_catalog(spark, tables_dir), "films")
    return ws.read("films")


TITLE_CLEAN_SQL = """
CASE WHEN regexp_matches(title, '\\([A-Za-z0-9_]+\\)')
     THEN trim(substr(title, 1, strpos(title, regexp_extract(title, '\\([A-Za-z0-9_]+\\)')) - 1), ' ')
     ELSE title END"""

YEAR_SQL = "TRY_CAST(right(release_date, 4) AS INTEGER)"

FILM_CATALOG_SQL = f"""
WITH g AS (SELECT position, name FROM genres WHERE position IS NOT NULL AND name IS NOT NULL AND name <> ''),
flags AS (SELECT item_id, unnest(string_split(genre_flags, '|')) AS flag,
                 generate_subscripts(string_split(genre_flags, '|'), 1) - 1 AS position FROM films),
named AS (SELECT f.item_id, list(g.name ORDER BY f.position) AS genres
          FROM flags f JOIN g ON g.position = f.position WHERE f.flag = '1' GROUP BY f.item_id)
SELECT films.item_id, {TITLE_CLEAN_SQL} AS title_clean, {YEAR_SQL} AS year,
       coalesce(named.genres, []::VARCHAR[]) AS genres
FROM films LEFT JOIN named USING (item_id)
"""


def genre_taste_by_occupation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often and how highly each occupation rates each genre, with the genre's share of its ratings.

    Ratings are summed by occupation and film before they meet the genres, so a much-rated film
    brings one row for each occupation to that join.  Unknown members and films without a named genre are
    groups of their own (null).
    """
    jobs = members(spark, tables_dir, ["user_id", "occupation"]).select(
        "user_id", F.lower(F.trim("occupation")).alias("occupation"))
    rated = (rating_rows(spark, tables_dir).select("user_id", "item_id", "rating").join(jobs, "user_id", "left")
             .groupBy("occupation", "item_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")))
    genres = build_film_catalog(spark, tables_dir).select("item_id", "genres")
    taste = (rated.join(genres, "item_id", "left").select("occupation", F.explode_outer("genres").alias("genre"), "n", "total")
             .groupBy("occupation", "genre").agg(F.sum("n").alias("n"), F.sum("total").alias("total")))
    totals = rated.groupBy(F.col("occupation").alias("_occupation")).agg(F.sum("n").alias("all"))
    return taste.join(totals, F.col("occupation").eqNullSafe(F.col("_occupation"))).select(
        "occupation", "genre", "n", (F.col("total") / F.col("n")).alias("mean_rating"), (F.col("n") / F.col("all")).alias("share"))


GENRE_TASTE_BY_OCCUPATION_SQL = f"""
WITH films_genres AS ({FILM_CATALOG_SQL}),
rated AS (SELECT lower(trim(m.occupation, ' ')) AS occupation, r.rating,
                 CASE WHEN len(f.genres) > 0 THEN f.genres ELSE [NULL]::VARCHAR[] END AS genres
          FROM film_ratings r LEFT JOIN members m USING (user_id) LEFT JOIN films_genres f USING (item_id)
          WHERE r.rating BETWEEN 1 AND 5),
totals AS (SELECT occupation, count(*) AS n FROM rated GROUP BY occupation),
pairs AS (SELECT occupation, unnest(genres) AS genre, rating FROM rated)
SELECT p.occupation, p.genre, count(*) AS n, avg(p.rating) AS mean_rating, count(*) / any_value(t.n) AS share
FROM pairs p JOIN totals t ON p.occupation IS NOT DISTINCT FROM t.occupation GROUP BY p.occupation, p.genre
"""


def readable_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    films = read_table(spark, tables_dir, "films", ["item_id", "release_date"])
    return films.select("item_id", extract_year(F.col("release_date")).alias("year"))


def film_age_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films per age in years counted from 1998, unreadable years left out."""
    years = readable_years(spark, tables_dir).filter(F.col("year").isNotNull())
    ages = years.select((F.lit(AGE_BASE_YEAR) - F.col("year")).cast("int").alias("age"))
    return ages.groupBy("age").agg(F.count(F.lit(1)).alias("n")).orderBy("age")


FILM_AGE_DISTRIBUTION_SQL = f"""
SELECT CAST({AGE_BASE_YEAR} - {YEAR_SQL} AS INTEGER) AS age, count(*) AS n
FROM films WHERE {YEAR_SQL} IS NOT NULL GROUP BY 1
"""


def release_year_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unreadable release years filled with the exact median of the readable ones.

    The mean and median are written as the job's report.
    """
    ws = Workspace(spark, "release_year_imputation")
    years = readable_years(spark, tables_dir)
    median = exact_median(years, F.col("year"))
    stats = years.agg(F.avg("year").alias("mean"), F.lit(median).cast("double").alias("median"),
                      F.count("year").alias("readable"), F.count(F.lit(1)).alias("films")).first()
    ws.write_rows([stats.asDict()], "year_stats", "mean double, median double, readable long, films long")
    fill = F.lit(median).cast("double") if median is not None else F.lit(None).cast("double")
    return years.select("item_id", F.coalesce(F.col("year").cast("double"), fill).alias("year"),
                        (F.col("year").isNull() & F.lit(median is not None)).alias("imputed"))


RELEASE_YEAR_IMPUTATION_SQL = f"""
WITH y AS (SELECT item_id, {YEAR_SQL} AS year FROM films),
m AS (SELECT median(year::DOUBLE) AS med FROM y WHERE year IS NOT NULL)
SELECT item_id, coalesce(year::DOUBLE, m.med) AS year, (year IS NULL AND m.med IS NOT NULL) AS imputed FROM y, m
"""


def title_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(item_id, term) for each single-space-separated word of each clean title, repeats kept."""
    catalog = build_film_catalog(spark, tables_dir)
    return catalog.select("item_id", F.explode(F.split(F.col("title_clean"), " ", -1)).alias("term"))


def title_term_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct title terms numbered 0..K-1 in code-point order (distributed numbering)."""
    return dense_index(spark, title_terms(spark, tables_dir), "term", "term_index")


TITLE_TERMS_SQL = f"""
SELECT item_id, unnest(string_split({TITLE_CLEAN_SQL}, ' ')) AS term FROM films
"""

TITLE_TERM_DICTIONARY_SQL = f"""
SELECT term, CAST(row_number() OVER (ORDER BY term COLLATE "C") - 1 AS INTEGER) AS term_index
FROM (SELECT DISTINCT term FROM ({TITLE_TERMS_SQL}))
"""


def title_term_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit-length binary vector of each title's distinct terms over the dictionary."""
    terms = title_terms(spark, tables_dir)
    dictionary = dense_index(spark, terms, "term", "term_index")
    size = dictionary.count()
    indexed = terms.join(dictionary, "term").select("item_id", "term_index").distinct()
    grouped = indexed.groupBy("item_id").agg(F.sort_array(F.collect_list("term_index")).alias("indices"))
    return grouped.select("item_id", F.lit(size).cast("int").alias("size"), "indices",
                          F.transform("indices", lambda _: F.lit(1.0) / F.sqrt(F.size("indices").cast("double")))
                          .alias("values"))


TITLE_TERM_VECTORS_SQL = f"""
WITH t AS ({TITLE_TERMS_SQL}),
d AS ({TITLE_TERM_DICTIONARY_SQL}),
k AS (SELECT count(*) AS k FROM d),
x AS (SELECT DISTINCT t.item_id, d.term_index FROM t JOIN d USING (term)),
g AS (SELECT item_id, list_sort(list(term_index)) AS indices FROM x GROUP BY item_id)
SELECT g.item_id, CAST(k.k AS INTEGER) AS size, g.indices,
       list_transform(g.indices, lambda i: 1.0 / sqrt(len(g.indices))) AS values
FROM g, k
"""
