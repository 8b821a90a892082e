"""Hourly bike rentals: encoded examples, a reproducible hold-out, linear and tree regression.

Every linear fit here is squared loss, so one pass builds X^T X and X^T y (a few thousand
numbers) and every iteration of every setting runs on those; a second pass scores all
settings at once.  Trees come from pyspark.ml and are fitted concurrently in sweeps.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.hashing import uniform_hash
from ridgeline.plans.ratings import histogram_sql
from ridgeline.plans.descent_sql import chain_ctes, held_out_rmsle_sql, regression_sql
from ridgeline.operators.linear import Descent, descend_least_squares, least_squares_statistics
from ridgeline.operators.metrics import linear_regression_metrics, regression_metrics
from ridgeline.operators.stats import histograms
from ridgeline.operators.trees import as_vectors, ensemble_rules, fit_all, rules_frame
from ridgeline.session import Workspace
from ridgeline.sources.tables import read_table
from ridgeline.sources.bikes import (
    CATEGORICAL, block_widths, bike_rows, category_levels, encode_examples, ordinal_examples)

HOLDOUT_SEED = 42
TEST_SHARE = 0.2
LINEAR = Descent("squared", iters=10, step=0.1)
ERRORS = "mse double, mae double, rmsle double"


def _examples(spark: SparkSession, tables_dir: str):
    kept, left_out = bike_rows(spark, tables_dir)
    levels = category_levels(kept, CATEGORICAL)
    return encode_examples(kept, levels), levels, left_out


def test_part(instant) -> F.Column:
    return uniform_hash(instant, HOLDOUT_SEED) < F.lit(TEST_SHARE)


def bike_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-hot blocks plus weather features per complete row; widths and left-out count written."""
    ws = Workspace(spark, "bike_examples")
    examples, levels, left_out = _examples(spark, tables_dir)
    ws.write_rows(block_widths(levels), "block_widths", "column string, start int, width int")
    ws.write_rows([{"left_out": left_out.count()}], "left_out", "left_out long")
    ws.write(examples, "examples")
    return ws.read("examples")


BIKE_EXAMPLES_SQL = """
WITH k AS (SELECT * FROM bike_hours WHERE season IS NOT NULL AND yr IS NOT NULL AND mnth IS NOT NULL
           AND hr IS NOT NULL AND holiday IS NOT NULL AND weekday IS NOT NULL AND workingday IS NOT NULL
           AND weathersit IS NOT NULL AND temp IS NOT NULL AND atemp IS NOT NULL AND hum IS NOT NULL
           AND windspeed IS NOT NULL AND cnt IS NOT NULL),
lv AS (SELECT """ + ", ".join(f"list_sort(list(DISTINCT {c})) AS {c}" for c in CATEGORICAL) + """ FROM k)
SELECT k.instant, flatten([""" + ", ".join(
    f"list_transform(lv.{c}, lambda v: CASE WHEN v = k.{c} THEN 1.0 ELSE 0.0 END::DOUBLE)" for c in CATEGORICAL) + """,
       [k.temp, k.atemp, k.hum, k.windspeed]]) AS features, k.cnt::DOUBLE AS label
FROM k, lv
"""


def bike_holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reproducible fifth of the examples as 'test' (by a hash of instant); both parts written."""
    ws = Workspace(spark, "bike_holdout_split")
    examples, _, _ = _examples(spark, tables_dir)
    parted = examples.withColumn("part", F.when(test_part(F.col("instant")), "test").otherwise("train"))
    ws.write(parted.filter(F.col("part") == "train").drop("part"), "train")
    ws.write(parted.filter(F.col("part") == "test").drop("part"), "test")
    return parted.groupBy("part").agg(F.count(F.lit(1)).alias("n"))


BIKE_HOLDOUT_SPLIT_SQL = """
WITH k AS (SELECT instant FROM bike_hours WHERE season IS NOT NULL AND yr IS NOT NULL AND mnth IS NOT NULL
           AND hr IS NOT NULL AND holiday IS NOT NULL AND weekday IS NOT NULL AND workingday IS NOT NULL
           AND weathersit IS NOT NULL AND temp IS NOT NULL AND atemp IS NOT NULL AND hum IS NOT NULL
           AND windspeed IS NOT NULL AND cnt IS NOT NULL)
SELECT CASE WHEN ('0x' || substr(md5(concat('42:', instant)), 1, 8))::BIGINT / 4294967296.0 < 0.2
            THEN 'test' ELSE 'train' END AS part, count(*) AS n
FROM k GROUP BY 1
"""


def _split(examples: DataFrame):
    train = examples.filter(~test_part(F.col("instant")))
    test = examples.filter(test_part(F.col("instant")))
    return train, test


def _width(levels) -> int:
    return sum(len(levels[c]) for c in CATEGORICAL) + 4


def bike_linear_sgd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least squares by ten gradient steps (step 0.1), with training mse, mae and rmsle."""
    examples, levels, _ = _examples(spark, tables_dir)
    d = _width(levels)
    examples = examples.persist()
    try:
        stats = least_squares_statistics(examples, "features", "label", d)
        w = descend_least_squares(stats, [LINEAR])[LINEAR][LINEAR.iters]
        m = linear_regression_metrics(examples, "features", "label", d, [w], [False])[0]
    finally:
        examples.unpersist()
    row = {"weights": [float(v) for v in w], **{k: m[k] for k in ("mse", "mae", "rmsle", "bad_rows")}}
    return spark.createDataFrame([row], "weights array<double>, " + ERRORS + ", bad_rows bigint").select(
        "weights", "mse", "mae", "rmsle", "bad_rows")


def _sweep(spark: SparkSession, tables_dir: str, grid: list[tuple]) -> list[dict]:
    """Train every (label, value, setting) on 'train' from one Gram pass; score all on 'test'."""
    examples, levels, _ = _examples(spark, tables_dir)
    d = _width(levels)
    examples = examples.persist()
    try:
        train, test = _split(examples)
        stats = least_squares_statistics(train, "features", "label", d)
        settings = [g[-1] for g in grid]
        trained = descend_least_squares(stats, settings)
        weights = [trained[s][s.iters] for s in settings]
        return linear_regression_metrics(test, "features", "label", d, weights, [s.intercept for s in settings])
    finally:
        examples.unpersist()


def bike_linear_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out RMSLE over iteration counts (step 0.01) and step sizes (10 iterations)."""
    grid = ([("iterations", float(i), Descent("squared", iters=i, step=0.01)) for i in (1, 5, 10, 20, 50, 100)]
            + [("step", s, Descent("squared", iters=10, step=s)) for s in (0.01, 0.025, 0.05, 0.1, 1.0)])
    metrics = _sweep(spark, tables_dir, grid)
    rows = [(p, v, m["rmsle"], m["bad_rows"]) for (p, v, _), m in zip(grid, metrics)]
    return spark.createDataFrame(rows, "param string, value double, rmsle double, bad_rows bigint")


def bike_penalty_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out RMSLE over L2 and L1 strengths at 10 iterations, step 0.1."""
    grid = ([("l2", r, Descent("squared", iters=10, step=0.1, l2=r)) for r in (0.0, 0.01, 0.1, 1.0, 5.0, 10.0, 20.0)]
            + [("l1", r, Descent("squared", iters=10, step=0.1, l1=r))
               for r in (0.0, 0.01, 0.1, 1.0, 10.0, 100.0, 1000.0)])
    metrics = _sweep(spark, tables_dir, grid)
    rows = [(p, v, m["rmsle"], m["bad_rows"]) for (p, v, _), m in zip(grid, metrics)]
    return spark.createDataFrame(rows, "penalty string, value double, rmsle double, bad_rows bigint")


def bike_intercept_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out RMSLE at L2 = 1 without and with an intercept (penalised, starting at 1.0)."""
    grid = [(b, Descent("squared", iters=10, step=0.1, l2=1.0, intercept=b)) for b in (False, True)]
    metrics = _sweep(spark, tables_dir, grid)
    rows = [(b, m["rmsle"], m["bad_rows"]) for (b, _), m in zip(grid, metrics)]
    return spark.createDataFrame(rows, "intercept boolean, rmsle double, bad_rows bigint")


def bike_l1_sparsity(spark: SparkSession, tables_dir: str, l1s=(1.0, 10.0, 100.0)) -> DataFrame:
    """Weights driven exactly to zero by L1 penalties, training on all examples."""
    examples, levels, _ = _examples(spark, tables_dir)
    d = _width(levels)
    stats = least_squares_statistics(examples, "features", "label", d)
    settings = [Descent("squared", iters=10, step=0.1, l1=r) for r in l1s]
    trained = descend_least_squares(stats, settings)
    rows = [(float(r), int(np.sum(trained[s][10] == 0.0)), d) for r, s in zip(l1s, settings)]
    return spark.createDataFrame(rows, "l1 double, zero_weights int, n_weights int")


def _tree_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept, _ = bike_rows(spark, tables_dir)
    return ordinal_examples(kept)


def _tree_errors(scored: DataFrame, pred: str = "prediction", exp_output: bool = False) -> dict:
    p = F.exp(F.col(pred)) if exp_output else F.col(pred)
    return regression_metrics(scored, p, F.col("y"))


def bike_tree_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Depth-5 variance tree on ordinal features; training errors; split rules written."""
    ws = Workspace(spark, "bike_tree_regression")
    ex = as_vectors(_tree_examples(spark, tables_dir)).persist()
    try:
        model = DecisionTreeRegressor(maxDepth=5, maxBins=32, labelCol="label").fit(ex)
        ws.write(rules_frame(spark, ensemble_rules(model, "regression_tree")), "split_rules")
        m = _tree_errors(model.transform(ex).withColumn("y", F.col("label")))
    finally:
        ex.unpersist()
    return spark.createDataFrame([(model.depth, model.numNodes, m["mse"], m["mae"], m["rmsle"])],
                                 "depth int, nodes int, " + ERRORS)


def bike_log_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear and tree models on raw counts and on ln(count); log models predict exp(output)."""
    examples, levels, _ = _examples(spark, tables_dir)
    d = _width(levels)
    examples = examples.persist()
    trees = as_vectors(_tree_examples(spark, tables_dir)).withColumn("log_label", F.log(F.col("label"))).persist()
    try:
        raw = descend_least_squares(least_squares_statistics(examples, "features", "label", d), [LINEAR])[LINEAR][10]
        logw = descend_least_squares(least_squares_statistics(examples, "features", "label", d, log_label=True),
                                     [LINEAR])[LINEAR][10]
        lin = linear_regression_metrics(examples, "features", "label", d, [raw, logw], [False, False], [False, True])
        t_raw, t_log = fit_all([DecisionTreeRegressor(maxDepth=5, maxBins=32, labelCol="label"),
                                DecisionTreeRegressor(maxDepth=5, maxBins=32, labelCol="log_label")], trees)
        scored = t_log.setPredictionCol("p_log").transform(t_raw.setPredictionCol("p_raw").transform(trees))
        scored = scored.withColumn("y", F.col("label"))
        tr, tl = _tree_errors(scored, "p_raw"), _tree_errors(scored, "p_log", exp_output=True)
    finally:
        examples.unpersist()
        trees.unpersist()
    rows = [("linear", "raw", lin[0]), ("linear", "log", lin[1]), ("tree", "raw", tr), ("tree", "log", tl)]
    return spark.createDataFrame([(a, b, m["mse"], m["mae"], m["rmsle"]) for a, b, m in rows],
                                 "model string, target string, " + ERRORS)


def bike_target_histograms(spark: SparkSession, tables_dir: str, bins: int = 40) -> DataFrame:
    """40-bin histograms of cnt, ln(cnt) and sqrt(cnt), from one bounds pass and one count pass."""
    rows = read_counts(spark, tables_dir)
    cnt = F.col("cnt").cast("double")
    out = histograms(spark, rows, {"raw": cnt, "log": F.when(cnt > 0, F.log(cnt)), "sqrt": F.sqrt(cnt)}, bins)
    return out.withColumnRenamed("name", "transform").orderBy("transform", "bin")


def read_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bike_hours", ["cnt"])


def bike_tree_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out RMSLE of trees over depths (32 bins) and bin counts (depth 5), fitted concurrently."""
    ex = as_vectors(_tree_examples(spark, tables_dir)).persist()
    grid = ([("depth", dp, DecisionTreeRegressor(maxDepth=dp, maxBins=32)) for dp in (1, 2, 3, 4, 5, 10, 20)]
            + [("bins", b, DecisionTreeRegressor(maxDepth=5, maxBins=b)) for b in (2, 4, 8, 16, 32, 64, 100)])
    try:
        train, test = _split(ex)
        models = fit_all([g[2] for g in grid], train)
        scored = test.withColumn("y", F.col("label"))
        for i, m in enumerate(models):
            scored = m.setPredictionCol(f"p{i}").transform(scored)
        row = scored.agg(*[F.avg(F.when(F.col(f"p{i}") > -1,
                                        F.pow(F.log1p(F.col(f"p{i}")) - F.log1p(F.col("y")), 2))).alias(f"e{i}")
                           for i in range(len(models))],
                         *[F.count_if(F.col(f"p{i}") <= -1).alias(f"b{i}") for i in range(len(models))]).first()
    finally:
        ex.unpersist()
    rows = []
    for i, (param, value, _) in enumerate(grid):
        e, bad = row[f"e{i}"], row[f"b{i}"]
        rows.append((param, int(value), math.sqrt(e) if e is not None and bad == 0 else None))
        if param == "depth" and models[i].depth > value:
            raise AssertionError("tree deeper than its limit")
    return spark.createDataFrame(rows, "param string, value int, rmsle double")


def bike_tree_log_sweep(spark: SparkSession, tables_dir: str, depths=(1, 2, 3, 4, 5, 10, 20)) -> DataFrame:
    """Held-out RMSLE of trees trained on ln(count), by maximum depth; the test predictions are written."""
    ws = Workspace(spark, "bike_tree_log_sweep")
    examples = as_vectors(_tree_examples(spark, tables_dir)).withColumn("log_label", F.log("label")).persist()
    try:
        train, scored = _split(examples)
        models = fit_all([DecisionTreeRegressor(maxDepth=d, maxBins=32, labelCol="log_label") for d in depths], train)
        for d, model in zip(depths, models):
            scored = model.setPredictionCol(f"p{d}").transform(scored)
        by_depth = F.explode(F.array(*[F.struct(F.lit(d).alias("depth"), F.exp(f"p{d}").alias("prediction")) for d in depths]))
        predictions = ws.checkpoint(scored.select("instant", "label", by_depth.alias("p")).select("instant", "label", "p.*"), "predictions")
    finally:
        examples.unpersist()
    errors = predictions.groupBy("depth").agg(
        F.sqrt(F.avg(F.pow(F.log1p("prediction") - F.log1p("label"), 2))).alias("rmsle"), F.count(F.lit(1)).alias("n_test"))
    return (spark.createDataFrame([(d,) for d in depths], "depth int").join(errors, "depth", "left")
            .select("depth", "rmsle", F.coalesce("n_test", F.lit(0)).cast("long").alias("n_test")))


BIKE_LINEAR_SGD_SQL = regression_sql(BIKE_EXAMPLES_SQL, LINEAR.iters, LINEAR.step)


def _split_sql() -> list[str]:
    u = "('0x' || substr(md5(concat('42:', instant)), 1, 8))::BIGINT / 4294967296.0"
    return [f"ex AS ({BIKE_EXAMPLES_SQL})",
            f"tr AS (SELECT features AS x, label AS y FROM ex WHERE NOT {u} < 0.2)",
            f"te AS (SELECT features AS x, label AS y FROM ex WHERE {u} < 0.2)",
            "tri AS (SELECT list_prepend(1.0, x) AS x, y FROM tr)",
            "tei AS (SELECT list_prepend(1.0, x) AS x, y FROM te)",
            "dims AS (SELECT unnest(range(max(len(x)))) AS j FROM tr)",
            "dimsi AS (SELECT unnest(range(max(len(x)))) AS j FROM tri)"]


def _sweep_sql(grid: list[tuple], label_cols: tuple[str, str]) -> str:
    """grid: (label value 1, label value 2, Descent); one chain per setting."""
    ctes, selects = _split_sql(), []
    for i, (a, b, s) in enumerate(grid):
        src, dims, test = ("tri", "dimsi", "tei") if s.intercept else ("tr", "dims", "te")
        ctes += chain_ctes(f"c{i}", src, dims, "squared", s.iters, s.step, s.l2, s.l1, s.intercept)
        labels = ", ".join(f"{v} AS {c}" for v, c in zip((a, b), label_cols) if c)
        selects.append(held_out_rmsle_sql(f"c{i}_w{s.iters}", test, labels))
    return "WITH " + ",\n".join(ctes) + "\n" + "\nUNION ALL\n".join(f"SELECT * FROM ({q})" for q in selects)


BIKE_LINEAR_SWEEP_SQL = _sweep_sql(
    [("'iterations'", f"{float(i)!r}::DOUBLE", Descent("squared", iters=i, step=0.01)) for i in (1, 5, 10, 20, 50, 100)]
    + [("'step'", f"{s!r}::DOUBLE", Descent("squared", iters=10, step=s)) for s in (0.01, 0.025, 0.05, 0.1, 1.0)],
    ("param", "value"))
BIKE_PENALTY_SWEEP_SQL = _sweep_sql(
    [("'l2'", f"{r!r}::DOUBLE", Descent("squared", iters=10, step=0.1, l2=r)) for r in (0.0, 0.01, 0.1, 1.0, 5.0, 10.0, 20.0)]
    + [("'l1'", f"{r!r}::DOUBLE", Descent("squared", iters=10, step=0.1, l1=r))
       for r in (0.0, 0.01, 0.1, 1.0, 10.0, 100.0, 1000.0)],
    ("penalty", "value"))
BIKE_INTERCEPT_SWEEP_SQL = _sweep_sql(
    [(str(b).lower(), None, Descent("squared", iters=10, step=0.1, l2=1.0, intercept=b)) for b in (False, True)],
    ("intercept", None))


def _l1_sparsity_sql(l1s=(1.0, 10.0, 100.0)) -> str:
    ctes = [f"ex AS ({BIKE_EXAMPLES_SQL})", "al AS (SELECT features AS x, label AS y FROM ex)",
            "dims AS (SELECT unnest(range(max(len(x)))) AS j FROM al)"]
    selects = []
    for i, r in enumerate(l1s):
        ctes += chain_ctes(f"c{i}", "al", "dims", "squared", 10, 0.1, l1=r)
        selects.append(f"SELECT {r!r}::DOUBLE AS l1, CAST(len(list_filter(w, lambda v: v = 0.0)) AS INTEGER) AS zero_weights, "
                       f"CAST(len(w) AS INTEGER) AS n_weights FROM c{i}_w10")
    return "WITH " + ",\n".join(ctes) + "\n" + "\nUNION ALL\n".join(selects)


BIKE_L1_SPARSITY_SQL = _l1_sparsity_sql()


BIKE_TARGET_HISTOGRAMS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS transform, * FROM ({histogram_sql(f'SELECT {expr} AS v FROM bike_hours', 40)})"
    for name, expr in (("raw", "cnt::DOUBLE"), ("log", "CASE WHEN cnt > 0 THEN ln(cnt) END"), ("sqrt", "sqrt(cnt)")))
