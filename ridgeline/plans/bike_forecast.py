"""Forecast of hourly bike rentals for the latest weeks, from earlier weeks only.

The log of the count is a sum of effects: hour of working or free days, station, warmth, weather, humidity, the
station's latest level, and the station's own hours.  Each effect is the mean of what the ones before it leave
over, shrunk towards 0 where rows are few, so a new station or category falls back to the wider groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.operators.metrics import regression_metrics
from ridgeline.session import Workspace
from ridgeline.sources.tables import read_table

TEST_DAYS = 28
LEVEL_DAYS = 56
"""Days over which a station's level counts as one; the forecast goes on from the latest such stretch."""
PRIOR_ROWS = 10
"""Rows of effect 0 that every group is taken to have besides its own."""
EFFECTS = (["hr", "workingday"], ["station_id"], ["warmth"], ["weathersit"], ["damp"], ["station_id", "stretch"], ["station_id", "hr", "workingday"])


def with_effects(rows: DataFrame, effects: list[DataFrame]) -> DataFrame:
    """Add the effects of each row's groups to `level`; a group without one adds nothing."""
    for effect in effects:
        keys = [c for c in effect.columns if c != "effect"]
        rows = rows.join(effect, keys, "left").withColumn("level", F.col("level") + F.coalesce("effect", F.lit(0.0))).drop("effect")
    return rows


def fit_effects(ws: Workspace, rows: DataFrame, target: str, groups: tuple[list[str], ...] = EFFECTS) -> list[DataFrame]:
    """One written table of shrunk mean residuals per group, in turn; `rows` has `level`, the estimate to start from."""
    effects = []
    for i, keys in enumerate(groups):
        left_over = F.sum(F.col(target) - F.col("level")) / (F.count(F.lit(1)) + PRIOR_ROWS)
        effects.append(ws.checkpoint(with_effects(rows, effects).groupBy(*keys).agg(left_over.alias("effect")), f"effect_{i}_{'_'.join(keys)}"))
    return effects


def bike_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast the last 28 days, hour by hour and station by station; its error and the training mean's are written.

    Records delivered twice count once.  The forecast is NULL only when there are no earlier rows.
    """
    ws = Workspace(spark, "bike_demand_forecast")
    hours = read_table(spark, tables_dir, "bike_hours", ["instant", "station_id", "dteday", "hr", "workingday", "weathersit", "temp", "hum", "cnt"])
    last = hours.agg(F.max(F.to_date("dteday"))).first()[0]
    age = F.date_diff(F.lit(last), F.to_date("dteday"))
    rows = ws.checkpoint(hours.dropDuplicates(["instant"]).select(
        "*", (age < TEST_DAYS).alias("test"), F.greatest(F.lit(0), F.floor((age - TEST_DAYS) / LEVEL_DAYS)).alias("stretch"),
        F.round(F.col("temp") * 10).alias("warmth"), F.round(F.col("hum") * 5).alias("damp"), F.log1p("cnt").alias("log_cnt")), "hours")
    train = rows.filter("not test")
    mean = train.agg(F.avg("log_cnt").alias("log"), F.avg("cnt").alias("plain")).first()
    start = F.lit(mean["log"]).cast("double")
    effects = fit_effects(ws, train.withColumn("level", start), "log_cnt")
    level = with_effects(rows.filter("test").withColumn("level", start), effects)
    count = F.when(F.col("level").isNotNull(), F.greatest(F.lit(0.0), F.expm1("level")))
    forecast = ws.checkpoint(level.select("instant", "station_id", "dteday", "hr", "cnt", count.alias("forecast")), "forecast")
    plain = F.lit(mean["plain"]).cast("double")
    ws.write_rows([{"forecast": name, "rmsle": regression_metrics(forecast, guess, F.col("cnt"))["rmsle"]}
                   for name, guess in (("effects", F.col("forecast")), ("training mean", plain))], "errors", "forecast string, rmsle double")
    return forecast
