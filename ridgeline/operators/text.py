"""Tokenising, term statistics and naive Bayes over long-form (document, term, weight) rows.

Token lists are exploded with their positions; corpus-wide decisions (rare words, document
frequencies, class weights) are grouped aggregates joined back by term, never sets held on
the driver, since vocabularies grow with the corpus.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.session import ensure_checkpoint_dir

# The stop words removed from article tokens, as a fixed list.
STOP_WORDS = ["the", "a", "an", "of", "or", "in", "for", "by", "on", "but", "is", "not", "with", "as", "was",
              "if", "they", "are", "this", "and", "it", "have", "from", "at", "my", "be", "that", "to"]
# Runs of characters other than ASCII letters, digits and underscore separate word tokens.
NON_WORD = r"[^A-Za-z0-9_]+"
MIN_LENGTH = 2


def word_tokens(text: Column) -> Column:
    """Split at non-word runs, drop empty strings, lower-case."""
    return F.transform(F.filter(F.split(text, NON_WORD), lambda t: t != ""), lambda t: F.lower(t))


def space_tokens(text: Column, lower: bool = True) -> Column:
    """Split on single spaces only (newlines stay inside tokens), drop empty strings."""
    parts = F.filter(F.split(text, " "), lambda t: t != "")
    return F.transform(parts, lambda t: F.lower(t)) if lower else parts


def has_digit(token: Column) -> Column:
    return token.rlike("[0-9]")


def is_stop(token: Column) -> Column:
    return token.isin(STOP_WORDS)


def is_short(token: Column) -> Column:
    return F.length(token) < F.lit(MIN_LENGTH)


def token_frequencies(tokens: DataFrame) -> DataFrame:
    """(token, n, digit, stop, short) over exploded word tokens; partially aggregated."""
    counts = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("token", "n", has_digit(F.col("token")).alias("digit"),
                         is_stop(F.col("token")).alias("stop"), is_short(F.col("token")).alias("short"))


def clean_tokens(docs: DataFrame, train_filter: Column) -> tuple[DataFrame, DataFrame]:
    """(cleaned, rare): docs with `tokens` after dropping digit, stop, rare and short tokens.

    Rare tokens occur exactly once among the digit-free tokens of the documents selected by
    `train_filter`.  Every document keeps a row; one left with no tokens gets an empty array.
    """
    exploded = docs.select("doc_id", train_filter.alias("_train"),
                           F.posexplode(word_tokens(F.col("text"))).alias("pos", "token"))
    digit_free = exploded.filter(~has_digit(F.col("token")))
    rare = (digit_free.filter(F.col("_train")).groupBy("token").agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") == 1).select("token"))
    kept = digit_free.filter(~is_stop(F.col("token")) & ~is_short(F.col("token")))
    kept = kept.join(rare, "token", "left_anti")
    regrouped = kept.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("pos", "token"))).alias("t"))
    cleaned = docs.drop("text").join(regrouped, "doc_id", "left").select(
        *[c for c in docs.columns if c != "text"],
        F.coalesce(F.col("t.token"), F.array().cast("array<string>")).alias("tokens"))
    return cleaned, rare


def term_counts(docs: DataFrame, tokens: str = "tokens") -> DataFrame:
    """(doc_id, term, tf) for every distinct term of every document."""
    return docs.select("doc_id", F.explode(tokens).alias("term")).groupBy("doc_id", "term").agg(
        F.count(F.lit(1)).alias("tf"))


def hashed_term_frequencies(docs: DataFrame, tokens: str = "tokens", dim: int = 2 ** 18,
                            out: str = "tf") -> DataFrame:
    """Raw token counts hashed into a sparse vector of size `dim` (Spark's HashingTF)."""
    from pyspark.ml.feature import HashingTF
    return HashingTF(inputCol=tokens, outputCol=out, numFeatures=dim).transform(docs)


def inverse_document_frequency(tf: DataFrame, train_docs: DataFrame) -> tuple[DataFrame, int]:
    """(term, idf) with idf = ln((N + 1) / (df + 1)) over training documents, and N.

    `tf` has the terms of the training documents only.
    """
    n = train_docs.count()
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return df.select("term", F.log(F.lit(float(n + 1)) / (F.col("df") + F.lit(1.0))).alias("idf")), n


def tfidf(tf: DataFrame, idf: DataFrame, n_train: int) -> DataFrame:
    """(doc_id, term, tf, idf, weight); a term unseen in training gets ln(N + 1)."""
    unseen = math.log(n_train + 1)
    joined = tf.join(idf, "term", "left").withColumn("idf", F.coalesce(F.col("idf"), F.lit(unseen)))
    return joined.select("doc_id", "term", "tf", "idf", (F.col("tf") * F.col("idf")).alias("weight"))


def naive_bayes_topics(train_w: DataFrame, train_docs: DataFrame, test_w: DataFrame, test_docs: DataFrame,
                       smoothing: float, vocabulary: int) -> DataFrame:
    """Multinomial naive Bayes over (doc_id, term, weight); returns (doc_id, topic, predicted).

    Classes are the training topics numbered by name.  A test document's score for class c is
    prior_c + S_d base_c + sum over its terms seen in c of w (ln(W_ct + l) - ln(l)), where S_d is
    its total weight and base_c = ln(l) - ln(W_c + V l): terms absent from a class contribute
    through base_c alone, so only terms that occur in training are joined.  A term has one row with a
    column for each class, which keeps a document's partial sums together in the shuffle.
    """
    classes = [r["topic"] for r in train_docs.select("topic").distinct().orderBy("topic").collect()]
    n_classes = len(classes)
    if n_classes == 0:
        return test_docs.select("doc_id", "topic", F.lit(None).cast("string").alias("predicted"))
    per_class = train_docs.groupBy("topic").agg(F.count(F.lit(1)).alias("n_c")).collect()
    n_c = {r["topic"]: r["n_c"] for r in per_class}
    n = sum(n_c.values())
    of_class = [f"_c{i}" for i in range(n_classes)]
    ensure_checkpoint_dir(train_docs.sparkSession)
    terms = (train_w.join(train_docs.select("doc_id", "topic"), "doc_id").groupBy("term")
             .agg(*[F.sum(F.when(F.col("topic") == c, F.col("weight"))).alias(name) for c, name in zip(classes, of_class)])).checkpoint()
    w_c = terms.agg(*[F.sum(name).alias(name) for name in of_class]).first()
    lam = smoothing
    prior = [math.log(n_c.get(c, 0) + lam) - math.log(n + n_classes * lam) for c in classes]
    base = [math.log(lam) - math.log((w or 0.0) + vocabulary * lam) for w in w_c]
    deltas = terms.select("term", *[(F.log(F.col(name) + F.lit(lam)) - F.lit(math.log(lam))).alias(name) for name in of_class])
    partial = (test_w.join(deltas, "term").groupBy("doc_id")
               .agg(*[F.sum(F.col("weight") * F.col(name)).alias(name) for name in of_class])
               .select("doc_id", F.array(*of_class).alias("partial")))
    totals = test_w.groupBy("doc_id").agg(F.sum("weight").alias("s"))
    docs = test_docs.select("doc_id", "topic").join(totals, "doc_id", "left").join(partial, "doc_id", "left")
    prior_a = F.array(*[F.lit(p) for p in prior])
    base_a = F.array(*[F.lit(b) for b in base])
    s = F.coalesce(F.col("s"), F.lit(0.0))
    scores = F.transform(F.sequence(F.lit(0), F.lit(n_classes - 1)), lambda i: F.get(prior_a, i) + s * F.get(base_a, i)
                         + F.coalesce(F.get("partial", i), F.lit(0.0)))
    names = F.array(*[F.lit(c) for c in classes])
    scored = docs.withColumn("_scores", scores)
    best = F.array_position("_scores", F.array_max("_scores"))
    return scored.select("doc_id", "topic", F.element_at(names, best.cast("int")).alias("predicted"))


def first_docs_per_topic(docs: DataFrame, n: int = 2) -> DataFrame:
    """The n smallest doc_id values of each topic, with their order 1..n."""
    w = Window.partitionBy("topic").orderBy("doc_id")
    return docs.withColumn("ord", F.row_number().over(w)).filter(F.col("ord") <= n)
