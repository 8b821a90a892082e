"""Word vectors from the company that words keep.

How often two words stand within a few places of each other is counted as a table, and weighed by how much more
often that is than chance would have it.  Factorising that table gives every word a vector, close to those of
words with similar neighbours.  Vocabulary, counts and vectors stay in tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.operators.recommend import fit_numbered, number_ratings, top_products
from ridgeline.session import Workspace

WINDOW = 5
LEAST_COUNT = 5
LEAST_TOGETHER = 2
"""Words that stand together less often than this say nothing about each other."""


def neighbour_counts(tokens: DataFrame, window: int = WINDOW) -> DataFrame:
    """word, context and n: how often they stand within `window` places, in either order; `tokens` has an array of that name."""
    def after(offset: int) -> Column:
        return F.arrays_zip(F.slice("tokens", F.lit(1), F.greatest(F.size("tokens") - offset, F.lit(0))).alias("word"),
                            F.slice("tokens", F.lit(offset + 1), F.greatest(F.size("tokens") - offset, F.lit(0))).alias("context"))

    pairs = tokens.filter(F.size("tokens") > 1).select(F.inline(F.concat(*(after(i) for i in range(1, window + 1))))).toDF("word", "context")
    # both orders of two words are counted as one, and told apart again afterwards
    swapped = F.col("context") < F.col("word")
    counts = pairs.groupBy(F.when(swapped, F.col("context")).otherwise(F.col("word")).alias("word"),
                           F.when(swapped, F.col("word")).otherwise(F.col("context")).alias("context")).agg(F.count(F.lit(1)).alias("n"))
    one, other = F.struct("word", "context", "n"), F.struct(F.col("context").alias("word"), F.col("word").alias("context"), "n")
    twice = F.struct("word", "context", (2 * F.col("n")).alias("n"))
    return counts.select(F.inline(F.when(F.col("word") == F.col("context"), F.array(twice)).otherwise(F.array(one, other))))


def word_vectors(ws: Workspace, tokens: DataFrame, size: int = 50, window: int = WINDOW, least_count: int = LEAST_COUNT,
                 rounds: int = 4) -> DataFrame:
    """id, word, n and features (unit length) of every word that occurs `least_count` times; ids are dense."""
    words = ws.checkpoint(tokens.select(F.explode("tokens").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                          .filter(F.col("n") >= least_count), "vocabulary")
    counts = ws.checkpoint(neighbour_counts(tokens, window).join(words.select("word"), "word", "left_semi")
                           .join(words.select(F.col("word").alias("context")), "context", "left_semi"), "neighbours")
    totals = counts.groupBy("word").agg(F.sum("n").alias("total"))
    everything = totals.agg(F.sum("total")).first()[0] or 1
    surprise = F.log(F.col("n") * F.lit(float(everything)) / (F.col("total") * F.col("context_total")))
    weighed = (counts.filter(F.col("n") >= LEAST_TOGETHER).join(totals, "word").join(totals.select(F.col("word").alias("context"), F.col("total").alias("context_total")), "context")
               .select(F.col("word").alias("user_id"), F.col("context").alias("item_id"), surprise.alias("rating")).filter("rating > 0"))
    train, ids, _ = number_ratings(ws.spark, ws.checkpoint(weighed, "weighed"))
    if ids.isEmpty():
        return ws.spark.createDataFrame([], "id long, word string, n long, features array<double>")
    vectors, _ = fit_numbered(ws.checkpoint(train, "numbered"), size, rounds, implicit=True)
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    named = vectors.join(ids.select(F.col("u").alias("id"), F.col("user_id").alias("word")), "id").join(words, "word").withColumn("length", length)
    return ws.checkpoint(named.filter("length > 0").select(
        F.col("id").cast("long"), "word", "n", F.transform("features", lambda x: x.cast("double") / F.col("length")).alias("features")), "vectors")


def nearest_words(vectors: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """word, synonym and similarity: the k words with the highest cosine to each word of `asked`, itself left out."""
    queries = vectors.join(asked.select("word").distinct(), "word", "left_semi").select("id", "features", F.array("id").alias("seen"))
    found = top_products(queries, vectors.select("id", "features"), k)
    return (found.join(vectors.select(F.col("id").alias("user_id"), "word"), "user_id")
            .join(vectors.select(F.col("id").alias("item_id"), F.col("word").alias("synonym")), "item_id")
            .select("word", "synonym", F.col("score").alias("similarity")))
