"""Average film scores, one vote per member, kept while ratings arrive late, repeated and out of order.

A member's vote for a film is their latest rating, the highest one among equals.  That is a maximum, so it does
not matter in which order, or how often, ratings are read: every micro-batch stores the votes it saw under its own
number, and the current votes are the maximum over all batches.  A batch that runs again stores the same votes in
the same place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.sources.ratings import is_valid_rating
from ridgeline.sources.tables import read_table
from ridgeline.streaming.time_of_day import stream_locations, stream_path

VOTE = "user_id long, item_id long, vote struct<ts: long, rating: int>"


def _latest(votes: DataFrame) -> DataFrame:
    return votes.groupBy("user_id", "item_id").agg(F.max("vote").alias("vote"))


def run_film_scores(spark: SparkSession, source: str, checkpoint: str, results: str) -> None:
    """Read every rating file that is new since `checkpoint`, publish votes and scores below `results`, and stop."""
    schema = spark.read.parquet(source).select("user_id", "item_id", "rating", "ts").schema
    events = spark.readStream.schema(schema).parquet(stream_path(spark, source)).filter(is_valid_rating(F.col("rating")))
    votes = events.select("user_id", "item_id", F.struct("ts", F.col("rating").cast("int").alias("rating")).alias("vote"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        _latest(batch).write.mode("overwrite").parquet(f"{results}/seen/batch={batch_id}")
        _latest(spark.read.schema(VOTE).parquet(f"{results}/seen")).write.mode("overwrite").parquet(f"{results}/votes")
        scores = spark.read.schema(VOTE).parquet(f"{results}/votes").groupBy("item_id").agg(
            F.count(F.lit(1)).alias("n_votes"), F.avg("vote.rating").alias("mean_rating"))
        scores.write.mode("overwrite").parquet(f"{results}/scores")

    query = votes.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def live_film_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the ratings, going on where the last run stopped, and return the published scores with titles."""
    source = f"{tables_dir.rstrip('/')}/film_ratings.parquet"
    checkpoint, results = stream_locations(spark, source, "live_film_scores")
    run_film_scores(spark, source, checkpoint, results)
    films = read_table(spark, tables_dir, "films", ["item_id", "title"])
    return spark.read.parquet(f"{results}/scores").join(films, "item_id", "left").select("item_id", "title", "n_votes", "mean_rating")


LIVE_FILM_SCORES_SQL = """
WITH v AS (SELECT user_id, item_id, max({'ts': ts, 'rating': rating}) AS vote FROM film_ratings WHERE rating BETWEEN 1 AND 5 GROUP BY ALL)
SELECT v.item_id, any_value(title) AS title, count(*) AS n_votes, avg(vote.rating) AS mean_rating
FROM v LEFT JOIN films USING (item_id) GROUP BY v.item_id
"""
