"""Page, bike and sparse-sample jobs whose results SQL can state, against DuckDB."""

import pytest

from conftest import assert_same_rows
from ridgeline.plans import bikes, pages, sparse

CASES = [
    (pages.labeled_pages, pages.LABELED_PAGES_SQL),
    (pages.page_feature_summary, pages.PAGE_FEATURE_SUMMARY_SQL),
    (pages.page_standardized_features, pages.PAGE_STANDARDIZED_FEATURES_SQL),
    (pages.page_normalized_features, pages.PAGE_NORMALIZED_FEATURES_SQL),
    (pages.page_random_split, pages.PAGE_RANDOM_SPLIT_SQL),
    (pages.page_naive_bayes, pages.PAGE_NAIVE_BAYES_SQL),
    (pages.page_logistic_sgd, pages.PAGE_LOGISTIC_SGD_SQL),
    (pages.page_svm_sgd, pages.PAGE_SVM_SGD_SQL),
    (pages.page_feature_set_comparison, pages.PAGE_FEATURE_SET_COMPARISON_SQL),
    (pages.logistic_param_sweep, pages.LOGISTIC_PARAM_SWEEP_SQL),
    (pages.logistic_reg_validation, pages.LOGISTIC_REG_VALIDATION_SQL),
    (bikes.bike_linear_sgd, bikes.BIKE_LINEAR_SGD_SQL),
    (bikes.bike_linear_sweep, bikes.BIKE_LINEAR_SWEEP_SQL),
    (bikes.bike_penalty_sweep, bikes.BIKE_PENALTY_SWEEP_SQL),
    (bikes.bike_intercept_sweep, bikes.BIKE_INTERCEPT_SWEEP_SQL),
    (bikes.bike_l1_sparsity, bikes.BIKE_L1_SPARSITY_SQL),
    (bikes.bike_target_histograms, bikes.BIKE_TARGET_HISTOGRAMS_SQL),
    (pages.naive_bayes_smoothing_sweep, pages.NAIVE_BAYES_SMOOTHING_SWEEP_SQL),
    (pages.page_naive_bayes_category_sweep, pages.PAGE_NAIVE_BAYES_CATEGORY_SWEEP_SQL),
    (bikes.bike_examples, bikes.BIKE_EXAMPLES_SQL),
    (bikes.bike_holdout_split, bikes.BIKE_HOLDOUT_SPLIT_SQL),
    (sparse.libsvm_examples, sparse.LIBSVM_EXAMPLES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql_small(spark, small_dir, job, sql):
    assert_same_rows(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql_odd(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)
