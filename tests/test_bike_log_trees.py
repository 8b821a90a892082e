"""Trees trained on the log of the rental count."""

import hashlib

import numpy as np
import pytest

from ridgeline.plans import bikes


def test_log_tree_sweep_agrees_with_its_predictions(spark, tiny_dir):
    df = bikes.bike_tree_log_sweep(spark, tiny_dir)
    path = next(p for p in df.inputFiles() if "/predictions/" in p).rsplit("/", 1)[0]
    written = spark.read.parquet(path).toPandas()
    hours = spark.read.parquet(f"{tiny_dir}/bike_hours.parquet").dropna().toPandas()
    test = np.array([int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) / 2 ** 32 < 0.2 for i in hours["instant"]])
    low, high = hours["cnt"][~test].min(), hours["cnt"][~test].max()
    rows = {r.depth: r for r in df.collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 10, 20]
    for depth, part in written.groupby("depth"):
        assert sorted(part["instant"]) == sorted(hours["instant"][test]) and rows[depth].n_test == test.sum()
        assert part["prediction"].nunique() <= 2 ** depth and part["prediction"].between(low - 1e-6, high + 1e-6).all()
        error = np.sqrt(np.mean((np.log1p(part["prediction"]) - np.log1p(part["label"])) ** 2))
        assert rows[depth].rmsle == pytest.approx(error, rel=1e-9)
    assert rows[5].rmsle < rows[1].rmsle
