"""Rating, member and film jobs against their expected-result SQL, on regular and odd rows."""

import pytest

from conftest import assert_same_rows
from ridgeline.plans import catalog, ratings

CASES = [
    (ratings.clean_ratings, ratings.CLEAN_RATINGS_SQL),
    (ratings.member_ratings, ratings.MEMBER_RATINGS_SQL),
    (ratings.rating_lists, ratings.RATING_LISTS_SQL),
    (ratings.user_top_rated_titles, ratings.USER_TOP_RATED_TITLES_SQL),
    (ratings.rating_summary, ratings.RATING_SUMMARY_SQL),
    (ratings.rating_value_shares, ratings.RATING_VALUE_SHARES_SQL),
    (ratings.ratings_per_member, ratings.RATINGS_PER_MEMBER_SQL),
    (ratings.member_activity_histogram, ratings.MEMBER_ACTIVITY_HISTOGRAM_SQL),
    (ratings.interaction_density, ratings.INTERACTION_DENSITY_SQL),
    (ratings.rating_time_of_day_counts, ratings.RATING_TIME_OF_DAY_COUNTS_SQL),
    (catalog.member_profile, catalog.MEMBER_PROFILE_SQL),
    (catalog.member_age_histogram, catalog.MEMBER_AGE_HISTOGRAM_SQL),
    (catalog.occupation_counts, catalog.OCCUPATION_COUNTS_SQL),
    (catalog.occupation_one_hot, catalog.OCCUPATION_ONE_HOT_SQL),
    (catalog.film_catalog, catalog.FILM_CATALOG_SQL),
    (catalog.film_age_distribution, catalog.FILM_AGE_DISTRIBUTION_SQL),
    (catalog.release_year_imputation, catalog.RELEASE_YEAR_IMPUTATION_SQL),
    (catalog.title_term_dictionary, catalog.TITLE_TERM_DICTIONARY_SQL),
    (catalog.title_term_vectors, catalog.TITLE_TERM_VECTORS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql_small(spark, small_dir, job, sql):
    assert_same_rows(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql_odd(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)
