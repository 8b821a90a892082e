"""Tokenising and naive Bayes topics against brute force on made-up documents."""

import math
from collections import Counter

import pytest

from ridgeline.operators import text as tx
from ridgeline.plans import news
from ridgeline.session import Workspace


def test_clean_tokens_order_repeats_and_rare_words(spark):
    # Made-up articles for the test.
    docs = spark.createDataFrame([
        ("d1", "train", "t", "The café sells 2 coffees, coffees and tea_2 to the Crowd"),
        ("d2", "train", "t", "crowd crowd tea"),
        ("d3", "test", "u", "unseen words stay; tea"),
        ("d4", "test", "u", "42 a an"),
    ], "doc_id string, split string, topic string, text string")
    cleaned, rare = tx.clean_tokens(docs, docs["split"] == "train")
    got = {r.doc_id: r.tokens for r in cleaned.collect()}
    assert got["d1"] == ["coffees", "coffees", "crowd"]
    # "tea" occurs once among digit-free training tokens ("tea_2" has a digit): rare everywhere.
    assert got["d2"] == ["crowd", "crowd"]
    assert got["d3"] == ["unseen", "words", "stay"]
    assert got["d4"] == []
    assert {"caf", "sells", "tea"} <= {r.token for r in rare.collect()}


def brute_nb(train, test, lam, vocab):
    classes = sorted({t for _, t, _ in train})
    n = len(train)
    wct, wc = Counter(), Counter()
    for _, topic, weights in train:
        for term, w in weights.items():
            wct[(topic, term)] += w
            wc[topic] += w
    nc = Counter(t for _, t, _ in train)
    out = {}
    for doc, _, weights in test:
        best, best_score = None, None
        for c in classes:
            score = math.log(nc[c] + lam) - math.log(n + len(classes) * lam)
            for term, w in weights.items():
                score += w * (math.log(wct[(c, term)] + lam) - math.log(wc[c] + vocab * lam))
            if best_score is None or score > best_score + 1e-12:
                best, best_score = c, score
        out[doc] = best
    return out


def test_naive_bayes_topics_match_brute_force(spark):
    train = [("a", "x", {"red": 2.0, "blue": 1.0}), ("b", "x", {"red": 1.0}), ("c", "y", {"green": 3.0, "blue": 0.5}),
             ("e", "y", {}), ("f", "z", {"blue": 2.0})]
    test = [("p", "x", {"red": 1.0}), ("q", "y", {"green": 1.0, "red": 0.2}), ("r", "z", {"unseen": 4.0}), ("s", "x", {})]

    def frames(rows):
        w = spark.createDataFrame([(d, t, float(v)) for d, _, ws in rows for t, v in ws.items()] or [("none", "none", 0.0)],
                                  "doc_id string, term string, weight double")
        docs = spark.createDataFrame([(d, t) for d, t, _ in rows], "doc_id string, topic string")
        return w, docs

    tw, td = frames(train)
    sw, sd = frames(test)
    got = {r.doc_id: r.predicted for r in tx.naive_bayes_topics(tw, td, sw, sd, 0.1, 16).collect()}
    assert got == brute_nb(train, test, 0.1, 16)


def test_topic_scores_leave_the_term_join_as_one_row_a_document(spark):
    weights = spark.createDataFrame([("a", "red", 2.0), ("b", "blue", 1.0)], "doc_id string, term string, weight double")
    docs = spark.createDataFrame([("a", "x"), ("b", "y")], "doc_id string, topic string")
    scored = tx.naive_bayes_topics(weights, docs, weights, docs, 0.1, 16)
    assert {r.doc_id: r.predicted for r in scored.collect()} == {"a": "x", "b": "y"}
    # rows of one class each would be gathered again behind the shuffle
    assert "collect_list" not in scored._jdf.queryExecution().optimizedPlan().toString()


def test_document_frequencies_need_no_join(spark):
    tf = spark.createDataFrame([("a", "red", 2), ("b", "red", 1), ("b", "blue", 1)], "doc_id string, term string, tf long")
    idf, n = tx.inverse_document_frequency(tf, tf.select("doc_id").distinct())
    assert n == 2
    assert {r.term: r.idf for r in idf.collect()} == pytest.approx({"red": 0.0, "blue": math.log(1.5)})
    assert "Join" not in idf._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("text,expected", [("a  b\nc ", ["a", "b\nc"]), ("", [])])
def test_space_tokens_keep_newlines(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(tx.space_tokens(df["t"]).alias("x")).first()["x"] == expected


def test_hashed_counts_sum_to_token_count(spark):
    docs = spark.createDataFrame([(["a", "b", "a"],), ([],), (["c"] * 5,)], "tokens array<string>")
    rows = tx.hashed_term_frequencies(docs, dim=16).collect()
    assert [sum(r.tf.values) for r in rows] == [3.0, 0.0, 5.0]
    assert all(r.tf.size == 16 for r in rows)


def test_hour_of_day_in_other_zones(spark):
    from pyspark.sql import functions as F

    from ridgeline.functions.dates import hour_of_day
    df = spark.createDataFrame([(0,), (3600 * 23 + 59,), (-1,)], "ts long")
    utc = [r.h for r in df.select(hour_of_day(F.col("ts")).alias("h")).collect()]
    tokyo = [r.h for r in df.select(hour_of_day(F.col("ts"), "Asia/Tokyo").alias("h")).collect()]
    assert utc == [0, 23, 23]
    assert tokyo == [9, 8, 8]


def test_tokenizer_comparison_counts_raw_terms_once(spark, tmp_path, monkeypatch):
    # Made-up articles for the test.
    posts = [(f"/news/{split}/{topic}/{i}", f"{topic} talk about {topic} again") for split in ("train", "test") for topic in ("ships", "trees") for i in range(3)]
    spark.createDataFrame(posts, "path string, text string").write.parquet(str(tmp_path / "news_posts.parquet"))
    written, write = {}, Workspace.write
    monkeypatch.setattr(Workspace, "write", lambda self, df, name, *rest: written.setdefault(name, write(self, df, name, *rest)))
    rows = news.news_tokenizer_comparison(spark, str(tmp_path)).collect()
    assert [(r.method, r.accuracy, r.n_test) for r in rows] == [("tfidf", 1.0, 6), ("baseline", 1.0, 6)]
    # both the training and the test side read these counts
    assert spark.read.parquet(written["space_counts"]).count() == 12 * 4
