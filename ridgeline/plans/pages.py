"""Labelled web pages: parsing, scaling, splits, four classifiers, comparisons and sweeps."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.hashing import uniform_hash
from ridgeline.operators import naive_bayes as nb
from ridgeline.operators.features import (
    column_moments, l2_normalize, one_hot, sorted_levels, standardize)
from ridgeline.operators.linear import Descent, descend_by_passes, expand_features, finite
from ridgeline.operators.metrics import binary_metrics, confusion_counts, score_areas
from ridgeline.operators.trees import as_vectors, ensemble_rules, fit_all, rules_frame
from ridgeline.functions.vectors import linear_combination
from ridgeline.plans.descent_sql import binary_auc_sql, binary_metrics_sql, binary_sql, chain_ctes
from ridgeline.session import Workspace
from ridgeline.sources.pages import FEATURES, labeled_pages as parse_pages

D = len(FEATURES)
SPLIT_SEED = 123
TRAIN_SHARE = 0.6
METRIC_SCHEMA = "accuracy double, auc_roc double, auc_pr double"


def labeled_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed page examples (urlid, category, 19 features, label), written as a table."""
    ws = Workspace(spark, "labeled_pages")
    ws.write(parse_pages(spark, tables_dir), "examples")
    return ws.read("examples")


def _unq(c: str) -> str:
    return f"replace({c}, '\"', '')"


LABELED_PAGES_SQL = f"""
SELECT {_unq('urlid')} AS urlid, {_unq('category')} AS category,
       [{', '.join(f"CASE WHEN {_unq(c)} = '?' THEN 0.0 ELSE TRY_CAST({_unq(c)} AS DOUBLE) END" for c in FEATURES)}]
         AS features,
       TRY_CAST({_unq('label')} AS DOUBLE) AS label
FROM site_pages
"""


def page_feature_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-dimension mean, range, sample variance and non-zero count, from one aggregate."""
    ex = parse_pages(spark, tables_dir)
    aggs = []
    for j in range(D):
        x = F.col("features")[j]
        aggs += [F.avg(x).alias(f"mean{j}"), F.min(x).alias(f"min{j}"), F.max(x).alias(f"max{j}"),
                 F.var_samp(x).alias(f"var{j}"), F.count_if(x != 0).alias(f"nz{j}")]
    one = ex.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(j).alias("dim"), F.col(f"mean{j}").alias("mean"), F.col(f"min{j}").alias("min"),
                              F.col(f"max{j}").alias("max"), F.col(f"var{j}").alias("variance"),
                              F.col(f"nz{j}").cast("bigint").alias("nonzeros")) for j in range(D)])
    return one.select(F.inline(rows))


PAGE_FEATURE_SUMMARY_SQL = f"""
WITH e AS ({LABELED_PAGES_SQL}), x AS (SELECT unnest(features) AS v, generate_subscripts(features, 1) - 1 AS dim FROM e)
SELECT CAST(dim AS INTEGER) AS dim, avg(v) AS mean, min(v) AS min, max(v) AS max, var_samp(v) AS variance,
       count(*) FILTER (WHERE v <> 0) AS nonzeros
FROM x GROUP BY dim
"""


def page_standardized_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feature standardised to zero mean and unit sample deviation."""
    ex = parse_pages(spark, tables_dir)
    means, stds = column_moments(ex, "features", D)
    return ex.select("urlid", "label", standardize(F.col("features"), means, stds).alias("features"))


PAGE_STANDARDIZED_FEATURES_SQL = f"""
WITH e AS ({LABELED_PAGES_SQL}),
x AS (SELECT row_number() OVER () AS rid, urlid, label, features FROM e),
l AS (SELECT rid, unnest(features) AS v, generate_subscripts(features, 1) AS dim FROM x),
m AS (SELECT dim, avg(v) AS mu, stddev_samp(v) AS sd FROM l GROUP BY dim),
z AS (SELECT l.rid, l.dim, CASE WHEN m.sd > 0 THEN (l.v - m.mu) / m.sd ELSE 0.0 END AS v FROM l JOIN m USING (dim))
SELECT x.urlid, x.label, list(z.v ORDER BY z.dim) AS features FROM x JOIN z USING (rid) GROUP BY x.rid, x.urlid, x.label
"""


def page_normalized_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    ex = parse_pages(spark, tables_dir)
    return ex.select("urlid", "label", l2_normalize(F.col("features")).alias("features"))


PAGE_NORMALIZED_FEATURES_SQL = f"""
WITH e AS ({LABELED_PAGES_SQL})
SELECT urlid, label,
       list_transform(features, lambda v: CASE WHEN list_sum(list_transform(features, lambda w: w * w)) > 0
                      THEN v / sqrt(list_sum(list_transform(features, lambda w: w * w))) ELSE 0.0 END) AS features
FROM e
"""


def split_part(urlid) -> F.Column:
    return F.when(uniform_hash(urlid, SPLIT_SEED) < F.lit(TRAIN_SHARE), "train").otherwise("test")


def page_random_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reproducible 60/40 split by a hash of urlid; part sizes are written as a report."""
    ws = Workspace(spark, "page_random_split")
    parts = parse_pages(spark, tables_dir).select("urlid", split_part(F.col("urlid")).alias("part"))
    sizes = [r.asDict() for r in parts.groupBy("part").agg(F.count(F.lit(1)).alias("n")).collect()]
    ws.write_rows(sizes, "part_sizes", "part string, n long")
    return parts


def _u_sql(key: str, seed: int) -> str:
    return f"(('0x' || substr(md5(concat('{seed}:', {key})), 1, 8))::BIGINT / 4294967296.0)"


def page_part_sql(key: str) -> str:
    return f"CASE WHEN {_u_sql(key, SPLIT_SEED)} < {TRAIN_SHARE} THEN 'train' ELSE 'test' END"


PAGE_RANDOM_SPLIT_SQL = f"""
WITH e AS ({LABELED_PAGES_SQL})
SELECT urlid, {page_part_sql('urlid')} AS part FROM e
"""


# ---------------------------------------------------------------- training procedures

def _metrics_row(preds: dict, xy: DataFrame) -> dict:
    counts = confusion_counts(xy, preds, F.col("y"))
    return {name: binary_metrics(c) for name, c in counts.items()}


def logistic_prediction(xs, w) -> F.Column:
    """1.0 when sigmoid(w.x) > 0.5, i.e. when the margin is positive."""
    return F.when(linear_combination(xs, w) > 0, F.lit(1.0)).otherwise(F.lit(0.0))


def svm_prediction(xs, w) -> F.Column:
    return F.when(linear_combination(xs, w) > 0, F.lit(1.0)).otherwise(F.lit(0.0))


def _examples_xy(spark: SparkSession, tables_dir: str):
    ex = parse_pages(spark, tables_dir)
    xy, xs = expand_features(ex, "features", D)
    return xy.persist(), xs


def _sgd_job(spark: SparkSession, tables_dir: str, setting: Descent, predictor) -> DataFrame:
    xy, xs = _examples_xy(spark, tables_dir)
    try:
        w = descend_by_passes(xy, xs, [setting])[setting][setting.iters]
        m = _metrics_row({"m": predictor(xs, w)}, xy)["m"] if finite(w) else {
            "accuracy": None, "auc_roc": None, "auc_pr": None}
    finally:
        xy.unpersist()
    row = {"weights": [float(v) for v in w], **m}
    return spark.createDataFrame([row], "weights array<double>, " + METRIC_SCHEMA).select(
        "weights", "accuracy", "auc_roc", "auc_pr")


LOGISTIC = Descent("logistic", iters=10, step=1.0)
SVM = Descent("hinge", iters=10, step=1.0, l2=0.01)


def page_logistic_sgd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic regression, ten full-batch gradient steps, scored on the training rows."""
    return _sgd_job(spark, tables_dir, LOGISTIC, logistic_prediction)


def page_svm_sgd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear SVM, ten full-batch subgradient steps with L2 0.01, scored on the training rows."""
    return _sgd_job(spark, tables_dir, SVM, svm_prediction)


def _clipped_xy(xy: DataFrame, xs):
    clipped = xy.select(*[F.greatest(x, F.lit(0.0)).alias(f"x{j}") for j, x in enumerate(xs)], "y")
    return clipped, [F.col(f"x{j}") for j in range(len(xs))]


PAGE_LOGISTIC_SGD_SQL = binary_sql(LABELED_PAGES_SQL, "logistic", LOGISTIC.iters, LOGISTIC.step)
PAGE_SVM_SGD_SQL = binary_sql(LABELED_PAGES_SQL, "hinge", SVM.iters, SVM.step, SVM.l2)


def page_naive_bayes(spark: SparkSession, tables_dir: str, smoothing: float = 1.0) -> DataFrame:
    """Multinomial naive Bayes on clipped features, scored on the training rows."""
    xy, xs = _examples_xy(spark, tables_dir)
    try:
        cx, cxs = _clipped_xy(xy, xs)
        model = nb.fit(nb.class_sums(cx, cxs), smoothing)
        m = _metrics_row({"m": nb.predict(model, cxs)}, cx)["m"]
    finally:
        xy.unpersist()
    return spark.createDataFrame([m], METRIC_SCHEMA)


def _nb_sql(smoothing: float, features_sql: str, d: int) -> str:
    return f"""
WITH e AS ({features_sql}),
x AS (SELECT row_number() OVER () AS rid, label, list_transform(features, lambda v: greatest(v, 0.0)) AS f FROM e),
l AS (SELECT rid, label, unnest(f) AS v, generate_subscripts(f, 1) AS j FROM x),
cls AS (SELECT c FROM (VALUES (0.0), (1.0)) t(c)),
n AS (SELECT count(*) AS n FROM x),
nc AS (SELECT cls.c, count(x.rid) AS n_c FROM cls LEFT JOIN x ON x.label = cls.c GROUP BY cls.c),
dims AS (SELECT DISTINCT j FROM l),
s AS (SELECT cls.c, dims.j, coalesce(sum(l.v), 0) AS s FROM cls CROSS JOIN dims
      LEFT JOIN l ON l.label = cls.c AND l.j = dims.j GROUP BY cls.c, dims.j),
st AS (SELECT c, sum(s) AS tot FROM s GROUP BY c),
theta AS (SELECT s.c, s.j, ln(s.s + {smoothing}) - ln(st.tot + (SELECT count(*) FROM dims) * {smoothing}) AS t
          FROM s JOIN st USING (c)),
prior AS (SELECT nc.c, ln(nc.n_c + {smoothing}) - ln(n.n + 2 * {smoothing}) AS p FROM nc, n),
score AS (SELECT l.rid, theta.c, sum(theta.t * l.v) AS sc FROM l JOIN theta ON theta.j = l.j GROUP BY l.rid, theta.c),
pred AS (SELECT x.rid, x.label,
                CASE WHEN (SELECT p FROM prior WHERE c = 1.0) + coalesce(s1.sc, 0)
                        > (SELECT p FROM prior WHERE c = 0.0) + coalesce(s0.sc, 0) THEN 1.0 ELSE 0.0 END AS pr
         FROM x LEFT JOIN score s1 ON s1.rid = x.rid AND s1.c = 1.0 LEFT JOIN score s0 ON s0.rid = x.rid AND s0.c = 0.0)
"""


def _hard_metrics_sql(pred_cte: str) -> str:
    return f"""{pred_cte},
cm AS (SELECT count(*) FILTER (WHERE pr = 1 AND label = 1) AS tp, count(*) FILTER (WHERE pr = 1 AND label = 0) AS fp,
              count(*) FILTER (WHERE pr = 0 AND label = 0) AS tn, count(*) FILTER (WHERE pr = 0 AND label = 1) AS fn
       FROM pred),
r AS (SELECT (tp + tn) / (tp + fp + tn + fn) AS accuracy, tp / NULLIF(tp + fn, 0) AS tpr, tn / NULLIF(tn + fp, 0) AS tnr,
             CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 1.0 END AS prec, (tp + fn) / (tp + fp + tn + fn) AS pi FROM cm)
"""


PAGE_NAIVE_BAYES_SQL = _hard_metrics_sql(_nb_sql(1.0, LABELED_PAGES_SQL, D)) + """
SELECT accuracy, (tpr + tnr) / 2 AS auc_roc, tpr * prec + (1 - tpr) * (prec + pi) / 2 AS auc_pr FROM r
"""


def page_tree_classifier(spark: SparkSession, tables_dir: str, impurity: str = "entropy",
                         max_depth: int = 5, max_bins: int = 32) -> DataFrame:
    """Depth-5 entropy tree on the 19 continuous features; split rules are written."""
    ws = Workspace(spark, "page_tree_classifier")
    ex = as_vectors(parse_pages(spark, tables_dir)).select("features", "label").persist()
    try:
        model = DecisionTreeClassifier(impurity=impurity, maxDepth=max_depth, maxBins=max_bins,
                                       labelCol="label", featuresCol="features").fit(ex)
        ws.write(rules_frame(spark, ensemble_rules(model, "tree")), "split_rules")
        scored = model.transform(ex)
        m = _metrics_row({"m": F.col("prediction")}, scored.withColumnRenamed("label", "y"))["m"]
    finally:
        ex.unpersist()
    return spark.createDataFrame([{"depth": model.depth, "nodes": model.numNodes, **m}],
                                 "depth int, nodes int, " + METRIC_SCHEMA)


def page_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training accuracy, PR area and ROC area of the four page classifiers, one pass each."""
    xy, xs = _examples_xy(spark, tables_dir)
    try:
        trained = descend_by_passes(xy, xs, [LOGISTIC, SVM])
        w_log, w_svm = trained[LOGISTIC][10], trained[SVM][10]
        cx, cxs = _clipped_xy(xy, xs)
        model = nb.fit(nb.class_sums(cx, cxs), 1.0)
        preds = {"logistic": logistic_prediction(xs, w_log), "svm": svm_prediction(xs, w_svm),
                 "naive_bayes": nb.predict(model, [F.greatest(x, F.lit(0.0)) for x in xs])}
        metrics = _metrics_row(preds, xy)
    finally:
        xy.unpersist()
    tree = page_tree_classifier(spark, tables_dir).first()
    metrics["tree"] = {"accuracy": tree["accuracy"], "auc_pr": tree["auc_pr"], "auc_roc": tree["auc_roc"]}
    rows = [(name, m["accuracy"], m["auc_pr"], m["auc_roc"]) for name, m in metrics.items()]
    return spark.createDataFrame(rows, "model string, accuracy double, auc_pr double, auc_roc double")


# ------------------------------------------------------------------- feature sets

def _category_block(ex: DataFrame, levels: list) -> DataFrame:
    return ex.withColumn("block", one_hot(F.col("category"), levels))


def _scaled_sets(ex: DataFrame, levels: list, fit_rows: DataFrame | None = None,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Adds 'scaled', 'scaled_category' and 'category' feature arrays; stats from `fit_rows`."""
    ex = _category_block(ex, levels)
    fit_rows = _category_block(fit_rows, levels) if fit_rows is not None else ex
    both = F.concat(F.col("block"), F.col("features"))
    m1, s1 = column_moments(fit_rows, "features", D)
    m2, s2 = column_moments(fit_rows.select(both.alias("f")), "f", D + len(levels))
    return ex.select("urlid", "label", *keep,
                     standardize(F.col("features"), m1, s1).alias("scaled"),
                     standardize(both, m2, s2).alias("scaled_category"),
                     F.col("block").alias("category"))


def page_feature_set_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic on scaled and scaled-with-category features, naive Bayes on the category alone."""
    ex = parse_pages(spark, tables_dir)
    levels = sorted_levels(ex, "category")
    sets = _scaled_sets(ex, levels).persist()
    k = len(levels)
    out = []
    try:
        for name, width in (("scaled", D), ("scaled_category", D + k)):
            xy, xs = expand_features(sets, name, width)
            w = descend_by_passes(xy, xs, [LOGISTIC])[LOGISTIC][10]
            m = _metrics_row({"m": logistic_prediction(xs, w)}, xy)["m"] if finite(w) else {}
            out.append((name, m.get("accuracy"), m.get("auc_pr"), m.get("auc_roc")))
        xy, xs = expand_features(sets, "category", k)
        model = nb.fit(nb.class_sums(xy, xs), 1.0)
        m = _metrics_row({"m": nb.predict(model, xs)}, xy)["m"]
        out.append(("category", m["accuracy"], m["auc_pr"], m["auc_roc"]))
    finally:
        sets.unpersist()
    return spark.createDataFrame(out, "feature_set string, accuracy double, auc_pr double, auc_roc double")


def page_score_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC and precision-recall area of six page classifiers from their real-valued scores on the training rows."""
    space = Workspace(spark, "page_score_areas")
    names, scored = [], []

    def add(xy, feature_set, scores):
        for model, score in scores.items():
            names.append((model, feature_set))
            scored.append(xy.select(F.lit(model).alias("model"), F.lit(feature_set).alias("feature_set"), score.alias("score"), "y"))

    def margin(xs, w):
        return linear_combination(xs, w) if finite(w) else F.lit(None).cast("double")

    raw, xs = _examples_xy(spark, tables_dir)
    ex = parse_pages(spark, tables_dir)
    levels = sorted_levels(ex, "category")
    sets = _scaled_sets(ex, levels).persist()
    try:
        trained = descend_by_passes(raw, xs, [LOGISTIC, SVM])
        clipped, cxs = _clipped_xy(raw, xs)
        add(raw, "raw", {"logistic": margin(xs, trained[LOGISTIC][LOGISTIC.iters]), "svm": margin(xs, trained[SVM][SVM.iters])})
        add(clipped, "raw", {"naive_bayes": nb.margin(nb.fit(nb.class_sums(clipped, cxs), 1.0), cxs)})
        for name, width in (("scaled", D), ("scaled_category", D + len(levels))):
            xy, xs = expand_features(sets, name, width)
            add(xy, name, {"logistic": margin(xs, descend_by_passes(xy, xs, [LOGISTIC])[LOGISTIC][LOGISTIC.iters])})
        xy, xs = expand_features(sets, "category", len(levels))
        add(xy, "category", {"naive_bayes": nb.margin(nb.fit(nb.class_sums(xy, xs), 1.0), xs)})
        areas = score_areas(space, reduce(DataFrame.union, scored), ["model", "feature_set"])
    finally:
        raw.unpersist()
        sets.unpersist()
    return spark.createDataFrame(names, "model string, feature_set string").join(areas, ["model", "feature_set"], "left")


def logistic_param_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training ROC area over iterations, step sizes and L2 strengths on scaled-with-category
    features; every setting advances in the same aggregate per iteration."""
    ex = parse_pages(spark, tables_dir)
    levels = sorted_levels(ex, "category")
    width = D + len(levels)
    sets = _scaled_sets(ex, levels)
    xy, xs = expand_features(sets, "scaled_category", width)
    xy = xy.persist()
    grid = ([("iterations", float(i), Descent("logistic", iters=i, step=1.0)) for i in (1, 5, 10, 50)]
            + [("step", s, Descent("logistic", iters=10, step=s)) for s in (0.001, 0.01, 0.1, 1.0, 10.0)]
            + [("l2", r, Descent("logistic", iters=10, step=1.0, l2=r)) for r in (0.001, 0.01, 0.1, 1.0, 10.0)])
    try:
        trained = descend_by_passes(xy, xs, [g[2] for g in grid])
        preds = {}
        for i, (_, _, s) in enumerate(grid):
            w = trained[s][s.iters]
            if finite(w):
                preds[str(i)] = logistic_prediction(xs, w)
        metrics = _metrics_row(preds, xy) if preds else {}
    finally:
        xy.unpersist()
    rows = [(p, v, metrics.get(str(i), {}).get("auc_roc")) for i, (p, v, _) in enumerate(grid)]
    return spark.createDataFrame(rows, "param string, value double, auc_roc double")


def naive_bayes_smoothing_sweep(spark: SparkSession, tables_dir: str,
                                values=(0.001, 0.01, 0.1, 1.0, 10.0)) -> DataFrame:
    """Training ROC area of naive Bayes over smoothing values: class sums once, one scoring pass."""
    xy, xs = _examples_xy(spark, tables_dir)
    try:
        cx, cxs = _clipped_xy(xy, xs)
        sums = nb.class_sums(cx, cxs)
        preds = {str(v): nb.predict(nb.fit(sums, v), cxs) for v in values}
        metrics = _metrics_row(preds, cx)
    finally:
        xy.unpersist()
    return spark.createDataFrame([(float(v), metrics[str(v)]["auc_roc"]) for v in values],
                                 "smoothing double, auc_roc double")


NAIVE_BAYES_SMOOTHING_SWEEP_SQL = " UNION ALL ".join(
    f"SELECT * FROM ({_hard_metrics_sql(_nb_sql(v, LABELED_PAGES_SQL, D))} "
    f"SELECT {v}::DOUBLE AS smoothing, (tpr + tnr) / 2 AS auc_roc FROM r)"
    for v in (0.001, 0.01, 0.1, 1.0, 10.0))


def page_naive_bayes_category_sweep(spark: SparkSession, tables_dir: str,
                                    values=(0.001, 0.01, 0.1, 1.0, 10.0)) -> DataFrame:
    """Training ROC area of naive Bayes on the page category alone, over smoothing values.

    All pages of a category get the same prediction, so counts by category and label are all it needs.
    """
    counts = parse_pages(spark, tables_dir).groupBy("category").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"))
    k, pos, neg = counts.agg(F.count("category"), F.coalesce(F.sum("pos"), F.lit(0)), F.coalesce(F.sum("neg"), F.lit(0))).first()
    smoothing = F.col("smoothing")

    def score(n_c: int, in_category: str) -> F.Column:
        prior = F.log(n_c + smoothing) - F.log(pos + neg + 2 * smoothing)
        return prior + F.when(F.col("category").isNull(), 0.0).otherwise(
            F.log(F.col(in_category) + smoothing) - F.log(n_c + k * smoothing))

    yes = score(pos, "pos") > score(neg, "neg")
    hits = counts.withColumn("smoothing", F.explode(F.array(*map(F.lit, values)))).groupBy("smoothing").agg(
        F.sum(F.when(yes, F.col("pos")).otherwise(0)).alias("tp"), F.sum(F.when(yes, 0).otherwise(F.col("neg"))).alias("tn"))
    return spark.createDataFrame([(v,) for v in values], "smoothing double").join(hits, "smoothing", "left").select(
        "smoothing", ((F.try_divide("tp", F.lit(pos)) + F.try_divide("tn", F.lit(neg))) / 2).alias("auc_roc"))


PAGE_NAIVE_BAYES_CATEGORY_SWEEP_SQL = f"""
WITH c AS (SELECT category, count(*) FILTER (label = 1) AS pos, count(*) FILTER (label = 0) AS neg
           FROM ({LABELED_PAGES_SQL}) GROUP BY category),
t AS (SELECT count(category) AS k, sum(pos) AS p, sum(neg) AS n FROM c),
s AS (SELECT l, c.pos, c.neg, p, n,
             ln(p + l) + CASE WHEN category IS NULL THEN 0 ELSE ln(pos + l) - ln(p + k * l) END
             > ln(n + l) + CASE WHEN category IS NULL THEN 0 ELSE ln(neg + l) - ln(n + k * l) END AS yes
      FROM c, t, (VALUES (0.001::DOUBLE), (0.01), (0.1), (1.0), (10.0)) v(l))
SELECT l AS smoothing, (sum(CASE WHEN yes THEN pos ELSE 0 END) / nullif(any_value(p), 0)
                        + sum(CASE WHEN yes THEN 0 ELSE neg END) / nullif(any_value(n), 0)) / 2 AS auc_roc
FROM s GROUP BY l
"""


def logistic_reg_validation(spark: SparkSession, tables_dir: str,
                            regs=(0.0, 0.001, 0.0025, 0.005, 0.01)) -> DataFrame:
    """Held-out ROC area over L2 strengths; categories and scaling come from the train part."""
    ex = parse_pages(spark, tables_dir).withColumn("part", split_part(F.col("urlid")))
    train_raw = ex.filter(F.col("part") == "train")
    levels = sorted_levels(train_raw, "category")
    width = D + len(levels)
    sets = _scaled_sets(ex, levels, fit_rows=train_raw, keep=("part",))
    xs = [F.col(f"x{j}") for j in range(width)]
    scaled = sets.select(*[F.col("scaled_category")[j].alias(f"x{j}") for j in range(width)],
                         F.col("label").cast("double").alias("y"), "part").persist()
    try:
        train = scaled.filter(F.col("part") == "train")
        test = scaled.filter(F.col("part") == "test")
        settings = [Descent("logistic", iters=10, step=1.0, l2=r) for r in regs]
        trained = descend_by_passes(train, xs, settings)
        preds = {str(i): logistic_prediction(xs, trained[s][10]) for i, s in enumerate(settings)
                 if finite(trained[s][10])}
        metrics = _metrics_row(preds, test) if preds else {}
    finally:
        scaled.unpersist()
    return spark.createDataFrame([(float(r), metrics.get(str(i), {}).get("auc_roc")) for i, r in enumerate(regs)],
                                 "l2 double, auc_roc double")


def tree_depth_sweep(spark: SparkSession, tables_dir: str,
                     depths=(1, 2, 3, 4, 5, 10, 20), impurities=("entropy", "gini")) -> DataFrame:
    """Training ROC area of trees over depths and impurities; the fits run concurrently."""
    ex = as_vectors(parse_pages(spark, tables_dir)).select("features", "label").persist()
    grid = [(imp, d) for imp in impurities for d in depths]
    try:
        models = fit_all([DecisionTreeClassifier(impurity=imp, maxDepth=d, maxBins=32) for imp, d in grid], ex)
        scored = ex
        preds = {}
        for i, model in enumerate(models):
            model.setPredictionCol(f"p{i}").setRawPredictionCol(f"raw{i}").setProbabilityCol(f"prob{i}")
            scored = model.transform(scored)
            preds[str(i)] = F.col(f"p{i}")
        metrics = _metrics_row(preds, scored.withColumnRenamed("label", "y"))
    finally:
        ex.unpersist()
    rows = [(imp, d, metrics[str(i)]["auc_roc"]) for i, (imp, d) in enumerate(grid)]
    for (imp, d), model in zip(grid, models):
        if model.depth > d:
            raise AssertionError(f"tree deeper than its limit: {imp} {d} -> {model.depth}")
    return spark.createDataFrame(rows, "impurity string, depth int, auc_roc double")



def _scaled_sql(with_category: bool, fit_where: str = "TRUE", keep: str = "") -> list[str]:
    """CTEs ending in `x` (x, y{keep}): features (with the category block first when asked)
    standardised by means and sample deviations of the rows matching `fit_where`."""
    u = "('0x' || substr(md5(concat('123:', urlid)), 1, 8))::BIGINT / 4294967296.0"
    block = ("list_concat(list_transform(lv.levels, lambda c: CASE WHEN c = e.category THEN 1.0 ELSE 0.0 END), "
             "e.features)") if with_category else "e.features"
    return [
        f"e AS (SELECT *, CASE WHEN {u} < {TRAIN_SHARE} THEN 'train' ELSE 'test' END AS part FROM ({LABELED_PAGES_SQL}))",
        f"lv AS (SELECT coalesce(list_sort(list(DISTINCT category)), []::VARCHAR[]) AS levels FROM e WHERE {fit_where})",
        f"sc AS (SELECT e.label AS y, e.part, {block} AS raw FROM e, lv)",
        f"mom AS (SELECT j, avg(v) AS mu, stddev_samp(v) AS sd FROM (SELECT unnest(raw) AS v, "
        f"generate_subscripts(raw, 1) AS j FROM sc WHERE {fit_where}) GROUP BY j)",
        "st AS (SELECT list(mu ORDER BY j) AS m, list(sd ORDER BY j) AS s FROM mom)",
        f"x AS (SELECT list_transform(raw, lambda v, i: CASE WHEN st.s[i] > 0 THEN (v - st.m[i]) / st.s[i] "
        f"ELSE 0.0 END) AS x, y{keep} FROM sc, st)",
    ]


def _logistic_param_sweep_sql() -> str:
    ctes = _scaled_sql(True) + ["dims AS (SELECT unnest(range(max(len(x)))) AS j FROM x)"]
    ctes += chain_ctes("it", "x", "dims", "logistic", 50, 1.0)
    selects = [binary_auc_sql(f"it_w{i}", "x", f"'iterations' AS param, {float(i)!r}::DOUBLE AS value")
               for i in (1, 5, 10, 50)]
    for n, step in enumerate((0.001, 0.01, 0.1, 1.0, 10.0)):
        ctes += chain_ctes(f"st{n}", "x", "dims", "logistic", 10, step)
        selects.append(binary_auc_sql(f"st{n}_w10", "x", f"'step' AS param, {step!r}::DOUBLE AS value"))
    for n, reg in enumerate((0.001, 0.01, 0.1, 1.0, 10.0)):
        ctes += chain_ctes(f"l{n}", "x", "dims", "logistic", 10, 1.0, l2=reg)
        selects.append(binary_auc_sql(f"l{n}_w10", "x", f"'l2' AS param, {reg!r}::DOUBLE AS value"))
    return "WITH " + ",\n".join(ctes) + "\n" + "\nUNION ALL\n".join(f"SELECT * FROM ({q})" for q in selects)


LOGISTIC_PARAM_SWEEP_SQL = _logistic_param_sweep_sql()


def _logistic_reg_validation_sql(regs=(0.0, 0.001, 0.0025, 0.005, 0.01)) -> str:
    ctes = _scaled_sql(True, "part = 'train'", ", part") + [
        "tr AS (SELECT x, y FROM x WHERE part = 'train')", "te AS (SELECT x, y FROM x WHERE part = 'test')",
        "dims AS (SELECT unnest(range(max(len(x)))) AS j FROM x)"]
    selects = []
    for n, reg in enumerate(regs):
        ctes += chain_ctes(f"l{n}", "tr", "dims", "logistic", 10, 1.0, l2=reg)
        selects.append(binary_auc_sql(f"l{n}_w10", "te", f"{reg!r}::DOUBLE AS l2"))
    return "WITH " + ",\n".join(ctes) + "\n" + "\nUNION ALL\n".join(f"SELECT * FROM ({q})" for q in selects)


LOGISTIC_REG_VALIDATION_SQL = _logistic_reg_validation_sql()


def _feature_set_comparison_sql() -> str:
    parts = []
    for name, with_cat in (("scaled", False), ("scaled_category", True)):
        ctes = _scaled_sql(with_cat) + ["dims AS (SELECT unnest(range(max(len(x)))) AS j FROM x)"]
        ctes += chain_ctes("c", "x", "dims", "logistic", 10, 1.0)
        parts.append("WITH " + ",\n".join(ctes) + "\n" + binary_metrics_sql("c_w10", "x", f"'{name}' AS feature_set"))
    category_rows = ("SELECT list_transform(lv.levels, lambda c: CASE WHEN c = e.category THEN 1.0 ELSE 0.0 END) "
                     f"AS features, e.label FROM ({LABELED_PAGES_SQL}) e, "
                     f"(SELECT list_sort(list(DISTINCT category)) AS levels FROM ({LABELED_PAGES_SQL})) lv")
    parts.append(_hard_metrics_sql(_nb_sql(1.0, category_rows, 0)) +
                 "SELECT 'category' AS feature_set, accuracy, tpr * prec + (1 - tpr) * (prec + pi) / 2 AS auc_pr, "
                 "(tpr + tnr) / 2 AS auc_roc FROM r")
    return "\nUNION ALL\n".join(f"SELECT * FROM ({q})" for q in parts)


PAGE_FEATURE_SET_COMPARISON_SQL = _feature_set_comparison_sql()
