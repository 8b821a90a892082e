"""Running counts of valid ratings per UTC hour while rating files stream in.

The rating table is read as an append-only file stream.  Counts per hour are a stateful
aggregate with no watermark: there are only 24 keys, so state stays tiny however late a row
arrives, and no late row is ever dropped.  Each micro-batch overwrites the results table
with the complete counts, so replaying a batch after a failure writes the same table again.
The checkpoint lives in the shared folder, keyed by the source path, so a stop and restart
resumes from the last committed batch without losing or double-counting rows.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.dates import hour_of_day, time_of_day
from ridgeline.session import OUTPUT_DIR_CONF, shared_dir
from ridgeline.sources.ratings import is_valid_rating


def stream_path(spark: SparkSession, source: str) -> str:
    """A path the file stream source can watch: a folder as is, a single file as a glob that
    also picks up later files sharing its name as prefix (such as appended part files)."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return source + "*" if files.getFileStatus(path).isFile() else source


def stream_locations(spark: SparkSession, source: str, job: str = "rating_time_of_day_stream") -> tuple[str, str]:
    """(checkpoint, results) folders for one job and source path, stable across restarts."""
    key = hashlib.sha1(source.encode()).hexdigest()[:16]
    # the context's own checkpoint folder is new in every session; the configured one is not
    folder = spark.conf.get(OUTPUT_DIR_CONF, None) or spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    root = f"{folder.rstrip('/')}/ridgeline/{job}/{key}"
    return f"{root}/checkpoint", f"{root}/results"


def run_hourly_counts(spark: SparkSession, source: str, checkpoint: str, results: str) -> None:
    """Process every file now in `source` (resuming from `checkpoint`) and stop."""
    schema = spark.read.parquet(source).select("user_id", "item_id", "rating", "ts").schema
    events = spark.readStream.schema(schema).parquet(
        stream_path(spark, source))
    counts = (events.filter(is_valid_rating(F.col("rating")))
              .select(hour_of_day(F.col("ts")).alias("hour"))
              .groupBy("hour").agg(F.count(F.lit(1)).alias("n")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(results)

    query = (counts.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def hourly_counts(spark: SparkSession, results: str) -> DataFrame:
    """The latest published counts with each hour's part of the day."""
    return spark.read.parquet(results).select(
        F.col("hour").cast("int").alias("hour"), time_of_day(F.col("hour")).alias("period"),
        F.col("n").cast("bigint").alias("n"))


def rating_time_of_day_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the rating table, keep per-hour counts, and return the published counts."""
    source = f"{tables_dir.rstrip('/')}/film_ratings.parquet"
    checkpoint, results = stream_locations(spark, source)
    run_hourly_counts(spark, source, checkpoint, results)
    return hourly_counts(spark, results).orderBy("hour")
