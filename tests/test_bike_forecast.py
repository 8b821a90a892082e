"""The demand forecast: test counts have no say in it, and it beats the training mean."""

import os
import tempfile

import numpy as np
from pyspark.sql import functions as F

from ridgeline.plans.bike_forecast import bike_demand_forecast


def changed(spark, source, change):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    change(spark.read.parquet(f"{source}/bike_hours.parquet")).write.parquet(os.path.join(folder, "bike_hours.parquet"))
    return folder


def test_forecast_ignores_test_counts_and_beats_the_mean(spark, small_dir):
    rows = {r.instant: r for r in bike_demand_forecast(spark, small_dir).collect()}
    hours = spark.read.parquet(f"{small_dir}/bike_hours.parquet").dropDuplicates(["instant"]).toPandas()
    first = np.datetime64(hours.dteday.max()) - 27
    test = hours.dteday.to_numpy().astype("datetime64[D]") >= first
    assert set(rows) == set(hours.instant[test])
    log = np.log1p([[r.forecast, r.cnt] for r in rows.values()])
    mean = np.log1p(hours.cnt[~test].mean())
    assert np.sqrt(((log[:, 0] - log[:, 1]) ** 2).mean()) < 0.5 * np.sqrt(((mean - log[:, 1]) ** 2).mean())

    tested = F.col("dteday") >= str(first)
    folder = changed(spark, small_dir, lambda df: df.withColumns(
        {c: F.when(tested, F.lit(9999)).otherwise(F.col(c)).cast("int") for c in ("cnt", "casual", "registered")}))
    again = {r.instant: r.forecast for r in bike_demand_forecast(spark, folder).collect()}
    assert all(abs(again[i] - r.forecast) < 1e-9 * (1 + r.forecast) for i, r in rows.items())


def test_new_stations_and_no_training_rows(spark, tiny_dir):
    tested = F.to_date("dteday") > F.date_sub(F.lit("2012-12-31").cast("date"), 10)
    folder = changed(spark, tiny_dir, lambda df: df.withColumns(
        {"station_id": F.when(tested, F.lit(-5)).otherwise(F.col("station_id")).cast("long"), "hum": F.lit(None).cast("double"),
         "weathersit": F.when(tested, F.lit(9)).otherwise(F.col("weathersit")).cast("int")}))
    found = bike_demand_forecast(spark, folder).collect()
    assert any(r.station_id == -5 for r in found) and all(np.isfinite(r.forecast) and r.forecast >= 0 for r in found)
    folder = changed(spark, tiny_dir, lambda df: df.filter(tested))
    found = bike_demand_forecast(spark, folder).collect()
    assert found and all(r.forecast is None for r in found)
