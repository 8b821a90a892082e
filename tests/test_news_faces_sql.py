"""Newsgroup and face-file jobs whose results SQL can state, against DuckDB."""

import pytest

from conftest import assert_same_rows
from ridgeline.plans import faces, news

CASES = [
    (faces.face_file_paths, faces.FACE_FILE_PATHS_SQL),
    (news.news_corpus, news.NEWS_CORPUS_SQL),
    (news.news_topic_counts, news.NEWS_TOPIC_COUNTS_SQL),
    (news.news_tokens, news.NEWS_TOKENS_SQL),
    (news.news_vocabulary_funnel, news.NEWS_VOCABULARY_FUNNEL_SQL),
    (news.news_token_extremes, news.NEWS_TOKEN_EXTREMES_SQL),
    (news.news_tfidf, news.NEWS_TFIDF_SQL),
    (news.news_tfidf_weight_range, news.NEWS_TFIDF_WEIGHT_RANGE_SQL),
    (news.news_term_weight_probe, news.NEWS_TERM_WEIGHT_PROBE_SQL),
    (news.news_topic_similarity, news.NEWS_TOPIC_SIMILARITY_SQL),
    (news.news_document_sample, news.NEWS_DOCUMENT_SAMPLE_SQL),
    (news.news_topic_classifier, news.NEWS_TOPIC_CLASSIFIER_SQL),
    (news.news_tokenizer_comparison, news.NEWS_TOKENIZER_COMPARISON_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql_small(spark, small_dir, job, sql):
    assert_same_rows(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql_odd(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)
