"""Newsgroup articles: corpus, cleaning funnel, tf-idf, similarity, topic classifiers, word vectors."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.hashing import poisson_cdf, poisson_copies, uniform_hash
from ridgeline.operators import text as tx
from ridgeline.operators.metrics import multiclass_summary
from ridgeline.operators.ranking import top_k, top_k_per_group
from ridgeline.operators.word_vectors import nearest_words, word_vectors
from ridgeline.session import Workspace
from ridgeline.sources.news import news_corpus as read_corpus
from ridgeline.sources.news import split_from_path

SMOOTHING = 0.1
VOCABULARY = 2 ** 18
PROBE_WORDS = [("you", "common"), ("do", "common"), ("we", "common"),
               ("telescope", "rare"), ("legislation", "rare"), ("investment", "rare")]


def is_train() -> F.Column:
    return F.col("split") == "train"


def of_train() -> F.Column:
    """`is_train` for rows that only have the article's doc_id: its path names the split, so no join is needed."""
    return split_from_path(F.col("doc_id")) == "train"


def news_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id (path), split, topic and the untouched text of every article."""
    return read_corpus(spark, tables_dir)


NEWS_CORPUS_SQL = """
SELECT path AS doc_id, list_filter(string_split(path, '/'), lambda s: s <> '')[2] AS split,
       string_split(path, '/')[-2] AS topic, text FROM news_posts
"""


def news_topic_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    train = read_corpus(spark, tables_dir).filter(is_train())
    return train.groupBy("topic").agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc(), "topic")


NEWS_TOPIC_COUNTS_SQL = f"""
SELECT topic, count(*) AS n FROM ({NEWS_CORPUS_SQL}) WHERE split = 'train' GROUP BY topic ORDER BY n DESC, topic
"""


def _tokens(spark: SparkSession, tables_dir: str):
    return tx.clean_tokens(read_corpus(spark, tables_dir), is_train())


def news_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned token list of every article; the rare-token list is written."""
    ws = Workspace(spark, "news_tokens")
    cleaned, rare = _tokens(spark, tables_dir)
    ws.write(rare, "rare_tokens")
    return cleaned.select("doc_id", "split", "topic", "tokens")


_STOP_SQL = ", ".join(f"'{w}'" for w in tx.STOP_WORDS)
WORD_TOKENS_SQL = f"""
SELECT c.doc_id, c.split, c.topic, t.pos, t.token FROM ({NEWS_CORPUS_SQL}) c,
LATERAL (SELECT generate_subscripts(w, 1) AS pos, unnest(w) AS token
         FROM (SELECT list_transform(list_filter(regexp_split_to_array(c.text, '[^A-Za-z0-9_]+'),
                                                 lambda s: s <> ''), lambda s: lower(s)) AS w)) t
"""
RARE_SQL = f"""
SELECT token FROM ({WORD_TOKENS_SQL}) WHERE split = 'train' AND NOT regexp_matches(token, '[0-9]')
GROUP BY token HAVING count(*) = 1
"""
NEWS_TOKENS_SQL = f"""
WITH w AS ({WORD_TOKENS_SQL}), r AS ({RARE_SQL}),
k AS (SELECT doc_id, list(token ORDER BY pos) AS tokens FROM w
      WHERE NOT regexp_matches(token, '[0-9]') AND token NOT IN ({_STOP_SQL}) AND length(token) >= 2
        AND token NOT IN (SELECT token FROM r) GROUP BY doc_id)
SELECT c.doc_id, c.split, c.topic, coalesce(k.tokens, []::VARCHAR[]) AS tokens
FROM ({NEWS_CORPUS_SQL}) c LEFT JOIN k USING (doc_id)
"""


def _train_frequencies(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    train = read_corpus(spark, tables_dir).filter(is_train())
    words = train.select(F.explode(tx.word_tokens(F.col("text"))).alias("token"))
    spaces = train.select(F.explode(tx.space_tokens(F.col("text"))).alias("token"))
    return tx.token_frequencies(words), spaces


def stages() -> dict[str, F.Column]:
    """Which grouped tokens survive each cleaning stage (no_rare: seen more than once)."""
    return {
        "no_digit": ~F.col("digit"),
        "no_stop": ~F.col("digit") & ~F.col("stop"),
        "no_short": ~F.col("digit") & ~F.col("stop") & ~F.col("short"),
        "no_rare": ~F.col("digit") & ~F.col("stop") & ~F.col("short") & (F.col("n") > 1),
    }


def news_vocabulary_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct training tokens after each cleaning stage, from one grouped token table."""
    freq, spaces = _train_frequencies(spark, tables_dir)
    counts = freq.agg(F.count(F.lit(1)).alias("word"),
                      *[F.count_if(cond).alias(name) for name, cond in stages().items()]).first()
    space = spaces.agg(F.count_distinct("token")).first()[0]
    rows = [("space", space), ("word", counts["word"])] + [(name, counts[name]) for name in stages()]
    return spark.createDataFrame(rows, "stage string, distinct bigint")


_FREQ_SQL = f"""
SELECT token, count(*) AS n, regexp_matches(token, '[0-9]') AS digit, token IN ({_STOP_SQL}) AS stop,
       length(token) < 2 AS short FROM ({WORD_TOKENS_SQL}) WHERE split = 'train' GROUP BY token
"""
_STAGE_SQL = {
    "no_digit": "NOT digit", "no_stop": "NOT digit AND NOT stop", "no_short": "NOT digit AND NOT stop AND NOT short",
    "no_rare": "NOT digit AND NOT stop AND NOT short AND n > 1",
}
NEWS_VOCABULARY_FUNNEL_SQL = f"""
WITH f AS ({_FREQ_SQL}),
s AS (SELECT count(DISTINCT t) AS d FROM (
        SELECT unnest(list_filter(list_transform(string_split(text, ' '), lambda x: lower(x)), lambda x: x <> '')) AS t
        FROM ({NEWS_CORPUS_SQL}) WHERE split = 'train'))
SELECT 'space' AS stage, d AS "distinct" FROM s
UNION ALL SELECT 'word', count(*) FROM f
""" + "".join(f"UNION ALL SELECT '{k}', count(*) FILTER (WHERE {v}) FROM f\n" for k, v in _STAGE_SQL.items())

EXTREMES = [("no_digit", "most"), ("no_stop", "most"), ("no_short", "most"), ("no_short", "least"),
            ("no_rare", "least")]


def news_token_extremes(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k most and least frequent training tokens at several stages (ties by token)."""
    freq, _ = _train_frequencies(spark, tables_dir)
    freq = freq.persist()
    out = None
    try:
        for stage, end in EXTREMES:
            order = [F.col("n").desc() if end == "most" else F.col("n").asc(), F.col("token").asc()]
            part = top_k(freq.filter(stages()[stage]), order, k).select(
                F.lit(stage).alias("stage"), F.lit(end).alias("end"), "rank", "token", "n")
            out = part if out is None else out.unionByName(part)
        rows = out.collect()
    finally:
        freq.unpersist()
    return spark.createDataFrame(rows, "stage string, end string, rank int, token string, n bigint")


NEWS_TOKEN_EXTREMES_SQL = f"WITH f AS ({_FREQ_SQL})\n" + "\nUNION ALL\n".join(
    f"""SELECT '{stage}' AS stage, '{end}' AS "end", rank, token, n FROM (
  SELECT CAST(row_number() OVER (ORDER BY n {'DESC' if end == 'most' else 'ASC'}, token COLLATE "C") AS INTEGER) AS rank,
         token, n FROM f WHERE {_STAGE_SQL[stage]}) WHERE rank <= 20"""
    for stage, end in EXTREMES)


def _tfidf(spark: SparkSession, tables_dir: str, ws: Workspace):
    """Tokens, term counts and training idf.  Tokens and term counts are written once and
    read back, so later joins reuse them instead of re-tokenising."""
    cleaned, rare = _tokens(spark, tables_dir)
    cleaned = ws.checkpoint(cleaned, "tokens")
    tf = ws.checkpoint(tx.term_counts(cleaned), "term_counts")
    train_docs = cleaned.filter(is_train()).select("doc_id", "topic")
    idf, n_train = tx.inverse_document_frequency(tf.filter(of_train()), train_docs)
    return cleaned, tf, idf, n_train, train_docs, rare


def news_tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """tf x idf of every article and term, with document frequencies from training articles."""
    _, tf, idf, n_train, _, _ = _tfidf(spark, tables_dir, Workspace(spark, "news_tfidf"))
    return tx.tfidf(tf, idf, n_train)


NEWS_TFIDF_SQL = f"""
WITH c AS ({NEWS_TOKENS_SQL}),
tf AS (SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, unnest(tokens) AS term FROM c) GROUP BY doc_id, term),
n AS (SELECT count(*) AS n FROM c WHERE split = 'train'),
df AS (SELECT term, count(*) AS df FROM tf WHERE doc_id IN (SELECT doc_id FROM c WHERE split = 'train') GROUP BY term)
SELECT tf.doc_id, tf.term, tf.tf, coalesce(ln((n.n + 1) / (df.df + 1)), ln(n.n + 1)) AS idf,
       tf.tf * coalesce(ln((n.n + 1) / (df.df + 1)), ln(n.n + 1)) AS weight
FROM tf LEFT JOIN df USING (term), n
"""


def news_tfidf_weight_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest and largest stored weight per training article, plus a whole-corpus row."""
    _, tf, idf, n_train, _, _ = _tfidf(spark, tables_dir, Workspace(spark, "news_tfidf_weight_range"))
    weights = tx.tfidf(tf.filter(of_train()), idf, n_train)
    return weights.rollup("doc_id").agg(F.min("weight").alias("min_weight"), F.max("weight").alias("max_weight"))


NEWS_TFIDF_WEIGHT_RANGE_SQL = f"""
WITH w AS ({NEWS_TFIDF_SQL}), t AS (SELECT w.* FROM w JOIN ({NEWS_CORPUS_SQL}) c USING (doc_id) WHERE c.split = 'train')
SELECT doc_id, min(weight) AS min_weight, max(weight) AS max_weight FROM t GROUP BY ROLLUP (doc_id)
"""


def news_term_weight_probe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training idf of a few common and rare words, each scored as a one-word document."""
    _, _, idf, n_train, _, _ = _tfidf(spark, tables_dir, Workspace(spark, "news_term_weight_probe"))
    words = spark.createDataFrame(PROBE_WORDS, "word string, group string")
    return words.join(idf.withColumnRenamed("term", "word"), "word", "left").select(
        "word", "group", F.coalesce(F.col("idf"), F.lit(math.log(n_train + 1))).alias("weight"))


NEWS_TERM_WEIGHT_PROBE_SQL = f"""
WITH w AS ({NEWS_TFIDF_SQL}), c AS ({NEWS_CORPUS_SQL}),
n AS (SELECT count(*) AS n FROM c WHERE split = 'train'),
i AS (SELECT DISTINCT term, idf FROM w JOIN c USING (doc_id) WHERE c.split = 'train'),
p AS (SELECT * FROM (VALUES {", ".join(f"('{w}', '{g}')" for w, g in PROBE_WORDS)}) t(word, "group"))
SELECT p.word, p."group", coalesce(i.idf, ln(n.n + 1)) AS weight FROM p LEFT JOIN i ON i.term = p.word, n
"""


def news_topic_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cosine of tf-idf vectors: first vs second article of each topic, and first articles of
    every pair of topics.  Only the articles named by the pairs are joined."""
    ws = Workspace(spark, "news_topic_similarity")
    cleaned, tf, idf, n_train, train_docs, _ = _tfidf(spark, tables_dir, ws)
    weights = ws.checkpoint(tx.tfidf(tf.filter(of_train()), idf, n_train)
                            .select("doc_id", "term", "weight"), "train_weights")
    with_terms = train_docs.join(weights.select("doc_id").distinct(), "doc_id", "left_semi")
    firsts = tx.first_docs_per_topic(with_terms, 2)
    one = firsts.filter(F.col("ord") == 1).select("topic", "doc_id")
    two = firsts.filter(F.col("ord") == 2).select("topic", "doc_id")
    same = one.alias("a").join(two.alias("b"), "topic").select(
        F.lit("same").alias("kind"), F.col("topic").alias("topic_a"), F.col("topic").alias("topic_b"),
        F.col("a.doc_id").alias("doc_a"), F.col("b.doc_id").alias("doc_b"))
    # One row per topic on each side: the pair table is bounded by the number of topics squared.
    cross = one.alias("a").join(one.alias("b"), F.col("a.topic") < F.col("b.topic")).select(
        F.lit("cross").alias("kind"), F.col("a.topic").alias("topic_a"), F.col("b.topic").alias("topic_b"),
        F.col("a.doc_id").alias("doc_a"), F.col("b.doc_id").alias("doc_b"))
    pairs = same.unionByName(cross)
    involved = pairs.select(F.col("doc_a").alias("doc_id")).union(pairs.select(F.col("doc_b").alias("doc_id"))).distinct()
    vec = weights.join(involved, "doc_id", "left_semi").persist()
    norms = vec.groupBy("doc_id").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))
    a = vec.select(F.col("doc_id").alias("doc_a"), "term", F.col("weight").alias("wa"))
    b = vec.select(F.col("doc_id").alias("doc_b"), "term", F.col("weight").alias("wb"))
    dots = pairs.join(a, "doc_a").join(b, ["doc_b", "term"]).groupBy("kind", "topic_a", "topic_b").agg(
        F.sum(F.col("wa") * F.col("wb")).alias("dot"))
    out = (pairs.join(dots, ["kind", "topic_a", "topic_b"], "left")
           .join(norms.select(F.col("doc_id").alias("doc_a"), F.col("norm").alias("na")), "doc_a")
           .join(norms.select(F.col("doc_id").alias("doc_b"), F.col("norm").alias("nb")), "doc_b"))
    return out.select("kind", "topic_a", "topic_b", "doc_a", "doc_b",
                      F.when((F.col("na") > 0) & (F.col("nb") > 0),
                             F.coalesce(F.col("dot"), F.lit(0.0)) / (F.col("na") * F.col("nb"))).alias("cosine"))


NEWS_TOPIC_SIMILARITY_SQL = f"""
WITH w AS ({NEWS_TFIDF_SQL}), c AS ({NEWS_CORPUS_SQL}),
tw AS (SELECT w.doc_id, w.term, w.weight FROM w JOIN c USING (doc_id) WHERE c.split = 'train'),
d AS (SELECT c.topic, c.doc_id, row_number() OVER (PARTITION BY c.topic ORDER BY c.doc_id COLLATE "C") AS ord
      FROM c WHERE c.split = 'train' AND c.doc_id IN (SELECT doc_id FROM tw)),
pairs AS (SELECT 'same' AS kind, a.topic AS topic_a, a.topic AS topic_b, a.doc_id AS doc_a, b.doc_id AS doc_b
          FROM d a JOIN d b ON a.topic = b.topic AND a.ord = 1 AND b.ord = 2
          UNION ALL
          SELECT 'cross', a.topic, b.topic, a.doc_id, b.doc_id FROM d a JOIN d b
          ON a.ord = 1 AND b.ord = 1 AND a.topic COLLATE "C" < b.topic COLLATE "C"),
nr AS (SELECT doc_id, sqrt(sum(weight * weight)) AS nrm FROM tw GROUP BY doc_id),
dt AS (SELECT p.kind, p.topic_a, p.topic_b, sum(x.weight * y.weight) AS dot FROM pairs p
       JOIN tw x ON x.doc_id = p.doc_a JOIN tw y ON y.doc_id = p.doc_b AND y.term = x.term
       GROUP BY p.kind, p.topic_a, p.topic_b)
SELECT p.kind, p.topic_a, p.topic_b, p.doc_a, p.doc_b,
       CASE WHEN na.nrm > 0 AND nb.nrm > 0 THEN coalesce(dt.dot, 0) / (na.nrm * nb.nrm) END AS cosine
FROM pairs p LEFT JOIN dt USING (kind, topic_a, topic_b) JOIN nr na ON na.doc_id = p.doc_a
JOIN nr nb ON nb.doc_id = p.doc_b
"""


def _classify(ws: Workspace, weights: DataFrame, docs: DataFrame, name: str) -> dict:
    """Learn topics from the training articles' term weights and score the test articles."""
    train_docs, test_docs = (docs.filter(side).select("doc_id", "topic") for side in (is_train(), ~is_train()))
    preds = tx.naive_bayes_topics(weights.filter(of_train()), train_docs, weights.filter(~of_train()), test_docs, SMOOTHING, VOCABULARY)
    ws.write(preds, f"{name}_predictions")
    return multiclass_summary(ws.read(f"{name}_predictions"), "topic", "predicted")


def _tfidf_classifier(spark: SparkSession, tables_dir: str, ws: Workspace) -> dict:
    cleaned, tf, idf, n_train, _, _ = _tfidf(spark, tables_dir, ws)
    weights = ws.checkpoint(tx.tfidf(tf, idf, n_train).select("doc_id", "term", "weight"), "weights")
    return _classify(ws, weights, cleaned, "tfidf")


def news_topic_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Naive Bayes (smoothing 0.1, V = 2^18) on training tf-idf; accuracy and weighted F1 on test."""
    ws = Workspace(spark, "news_topic_classifier")
    m = _tfidf_classifier(spark, tables_dir, ws)
    return spark.createDataFrame([(m["accuracy"], m["weighted_f1"], m["n"])],
                                 "accuracy double, weighted_f1 double, n_test bigint")


def news_tokenizer_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tf-idf classifier against raw space-split counts (case kept, no idf, no cleaning)."""
    ws = Workspace(spark, "news_tokenizer_comparison")
    tfidf_m = _tfidf_classifier(spark, tables_dir, ws)
    corpus = read_corpus(spark, tables_dir)
    raw = corpus.select("doc_id", "split", "topic", tx.space_tokens(F.col("text"), lower=False).alias("tokens"))
    counts = ws.checkpoint(tx.term_counts(raw).select("doc_id", "term", F.col("tf").cast("double").alias("weight")), "space_counts")
    base_m = _classify(ws, counts, raw, "baseline")
    rows = [("tfidf", tfidf_m["accuracy"], tfidf_m["weighted_f1"], tfidf_m["n"]),
            ("baseline", base_m["accuracy"], base_m["weighted_f1"], base_m["n"])]
    return spark.createDataFrame(rows, "method string, accuracy double, weighted_f1 double, n_test bigint")


def news_word2vec_synonyms(spark: SparkSession, tables_dir: str, words: tuple[str, ...] = (), k: int = 20) -> DataFrame:
    """Word vectors (size 50, window 5, min count 5) of the cleaned training tokens, and the k nearest words to each query word.

    Words missing from the vocabulary have no rows; without `words`, the two most frequent are asked for.
    """
    ws = Workspace(spark, "news_word2vec_synonyms")
    cleaned, _ = _tokens(spark, tables_dir)
    vectors = word_vectors(ws, ws.checkpoint(cleaned.filter(is_train()).select("tokens"), "tokens"))
    asked = vectors.filter(F.col("word").isin(list(words))) if words else vectors.orderBy(F.col("n").desc(), "word").limit(2)
    ranked = top_k_per_group(nearest_words(vectors, asked, k), ["word"], [F.col("similarity").desc(), F.col("synonym").asc()], k)
    return ranked.select("word", "rank", "synonym", "similarity")


SAMPLE_SEED = 42
SAMPLE_FRACTION = 0.1


def news_document_sample(spark: SparkSession, tables_dir: str, fraction: float = SAMPLE_FRACTION,
                         seed: int = SAMPLE_SEED) -> DataFrame:
    """With-replacement sample: each article appears Poisson(fraction) times, the count drawn
    from a hash of its doc_id, so the sample does not depend on partitioning."""
    docs = read_corpus(spark, tables_dir).select("doc_id", "topic")
    copies = poisson_copies(uniform_hash(F.col("doc_id"), seed), fraction)
    return docs.withColumn("copies", copies).filter(F.col("copies") > 0)


def _sample_sql(fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> str:
    cdf = poisson_cdf(fraction)
    u = f"(('0x' || substr(md5(concat('{seed}:', doc_id)), 1, 8))::BIGINT / 4294967296.0)"
    cases = " ".join(f"WHEN {u} <= {v!r} THEN {c}" for c, v in enumerate(cdf))
    return f"""
SELECT doc_id, topic, copies FROM (
  SELECT doc_id, topic, CAST(CASE {cases} ELSE {len(cdf)} END AS INTEGER) AS copies FROM ({NEWS_CORPUS_SQL}))
WHERE copies > 0
"""


NEWS_DOCUMENT_SAMPLE_SQL = _sample_sql()



def _nb_topics_sql(weights_sql: str, docs_sql: str) -> str:
    """Accuracy, weighted F1 and test count of naive Bayes topics over (doc_id, term, weight)
    rows and (doc_id, split, topic) documents."""
    lam, v = SMOOTHING, VOCABULARY
    return f"""
WITH w AS ({weights_sql}), d AS ({docs_sql}),
tr AS (SELECT doc_id, topic FROM d WHERE split = 'train'), te AS (SELECT doc_id, topic FROM d WHERE split <> 'train'),
cls AS (SELECT topic AS c, row_number() OVER (ORDER BY topic COLLATE "C") AS ci FROM (SELECT DISTINCT topic FROM tr)),
n AS (SELECT count(*) AS n, (SELECT count(*) FROM cls) AS k FROM tr),
nc AS (SELECT topic AS c, count(*) AS n_c FROM tr GROUP BY topic),
wct AS (SELECT tr.topic AS c, w.term, sum(w.weight) AS wct FROM w JOIN tr USING (doc_id) GROUP BY tr.topic, w.term),
wc AS (SELECT cls.c, coalesce(sum(wct.wct), 0) AS wc FROM cls LEFT JOIN wct ON wct.c = cls.c GROUP BY cls.c),
prior AS (SELECT cls.c, cls.ci, ln(coalesce(nc.n_c, 0) + {lam}) - ln(n.n + n.k * {lam}) AS p FROM cls
          LEFT JOIN nc ON nc.c = cls.c, n),
tw AS (SELECT w.doc_id, w.term, w.weight FROM w JOIN te USING (doc_id)),
sc AS (SELECT te.doc_id, prior.c, prior.ci,
              prior.p + coalesce(sum(tw.weight * (ln(coalesce(wct.wct, 0) + {lam}) - ln(wc.wc + {v} * {lam}))), 0) AS s
       FROM te CROSS JOIN prior JOIN wc ON wc.c = prior.c LEFT JOIN tw ON tw.doc_id = te.doc_id
       LEFT JOIN wct ON wct.c = prior.c AND wct.term = tw.term
       GROUP BY te.doc_id, prior.c, prior.ci, prior.p),
pred AS (SELECT te.doc_id, te.topic, b.c AS predicted FROM te LEFT JOIN (
           SELECT doc_id, c, row_number() OVER (PARTITION BY doc_id ORDER BY s DESC, ci) AS rk FROM sc) b
         ON b.doc_id = te.doc_id AND b.rk = 1),
tot AS (SELECT count(*) AS n FROM pred),
per AS (SELECT a.topic, count(*) AS n_true,
               (SELECT count(*) FROM pred p2 WHERE p2.predicted = a.topic) AS n_pred,
               count(*) FILTER (WHERE a.predicted = a.topic) AS tp FROM pred a GROUP BY a.topic),
f AS (SELECT n_true, CASE WHEN tp = 0 THEN 0.0
                          ELSE 2.0 * (tp / n_pred) * (tp / n_true) / ((tp / n_pred) + (tp / n_true)) END AS f1 FROM per)
SELECT (SELECT count(*) FILTER (WHERE predicted = topic) FROM pred) / NULLIF(tot.n, 0) AS accuracy,
       (SELECT sum(f1 * n_true) FROM f) / NULLIF(tot.n, 0) AS weighted_f1, tot.n AS n_test
FROM tot
"""


_TFIDF_WEIGHTS_SQL = f"SELECT doc_id, term, weight FROM ({NEWS_TFIDF_SQL})"
_RAW_COUNTS_SQL = f"""
SELECT doc_id, term, count(*)::DOUBLE AS weight FROM (
  SELECT doc_id, unnest(list_filter(string_split(text, ' '), lambda x: x <> '')) AS term FROM ({NEWS_CORPUS_SQL}))
GROUP BY doc_id, term
"""
_DOCS_SQL = f"SELECT doc_id, split, topic FROM ({NEWS_CORPUS_SQL})"
NEWS_TOPIC_CLASSIFIER_SQL = _nb_topics_sql(_TFIDF_WEIGHTS_SQL, _DOCS_SQL)
NEWS_TOKENIZER_COMPARISON_SQL = (
    f"SELECT 'tfidf' AS method, * FROM ({NEWS_TOPIC_CLASSIFIER_SQL})\nUNION ALL\n"
    f"SELECT 'baseline' AS method, * FROM ({_nb_topics_sql(_RAW_COUNTS_SQL, _DOCS_SQL)})")
