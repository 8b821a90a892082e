"""The sparse 'label index:value' sample: parsing and three tree models on a 70/30 split."""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier, GBTClassifier, RandomForestClassifier
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.hashing import uniform_hash
from ridgeline.operators.trees import ensemble_rules, ensemble_sum, fit_all, rules_frame
from ridgeline.session import Workspace
from ridgeline.sources.libsvm import example_lines, libsvm_text, parse_examples, with_size

SPLIT_SEED = 42
TRAIN_SHARE = 0.7


def libsvm_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """label, size (largest index in the table), 0-based indices and values per line."""
    parsed = with_size(parse_examples(example_lines(spark, tables_dir)))
    return parsed.select("label", "size", "indices", "values")


LIBSVM_EXAMPLES_SQL = """
WITH l AS (SELECT trim(line) AS t FROM svm_lines WHERE trim(line) <> '' AND NOT starts_with(trim(line), '#')),
f AS (SELECT list_filter(regexp_split_to_array(t, '\\s+'), lambda s: s <> '') AS parts FROM l),
p AS (SELECT parts[1]::DOUBLE AS label,
             list_transform(parts[2:], lambda e: {'i': split_part(e, ':', 1)::INTEGER - 1,
                                                   'v': split_part(e, ':', 2)::DOUBLE}) AS e FROM f),
s AS (SELECT label, list_sort(e) AS e FROM p),
m AS (SELECT max(list_max(list_transform(e, lambda x: x.i))) + 1 AS size FROM s)
SELECT label, CAST(coalesce(m.size, 0) AS INTEGER) AS size, list_transform(e, lambda x: x.i) AS indices,
       list_transform(e, lambda x: x.v) AS values
FROM s, m
"""


def _part(line: Column) -> Column:
    """Repeated lines share a side."""
    return F.when(uniform_hash(line, SPLIT_SEED) < F.lit(TRAIN_SHARE), "train").otherwise("test")


def _split_frames(spark: SparkSession, tables_dir: str, ws: Workspace) -> tuple[DataFrame, DataFrame]:
    """Train and test parts written as libsvm text and read back through Spark's libsvm source."""
    parsed = with_size(parse_examples(example_lines(spark, tables_dir)))
    size = parsed.select("size").first()
    size = size["size"] if size else 0
    parsed = parsed.withColumn("part", _part(F.col("line")))
    frames = []
    for name in ("train", "test"):
        path = ws.path(f"{name}_libsvm")
        libsvm_text(parsed.filter(F.col("part") == name)).write.mode("overwrite").text(path)
        frames.append(spark.read.format("libsvm").option("numFeatures", max(size, 1)).load(path))
    return frames[0], frames[1]


def _fit_models(train: DataFrame) -> dict:
    """A tree, a 3-tree forest and 3 boosting rounds, fitted side by side."""
    estimators = {
        "tree": DecisionTreeClassifier(impurity="gini", maxDepth=5, maxBins=32),
        "forest": RandomForestClassifier(numTrees=3, maxDepth=4, maxBins=32, impurity="gini",
                                         featureSubsetStrategy="auto", seed=SPLIT_SEED),
        "boosted": GBTClassifier(maxIter=3, maxDepth=3, stepSize=0.1, lossType="logistic", seed=SPLIT_SEED),
    }
    train = train.persist()
    try:
        return dict(zip(estimators, fit_all(list(estimators.values()), train)))
    finally:
        train.unpersist()


def _model_rules(spark: SparkSession, models: dict) -> DataFrame:
    return rules_frame(spark, [rule for name, m in models.items() for rule in ensemble_rules(m, name)])


def svm_tree_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test error of a tree, a 3-tree forest and 3 boosting rounds; structures written."""
    ws = Workspace(spark, "svm_tree_models")
    train, test = _split_frames(spark, tables_dir, ws)
    models = _fit_models(train)
    ws.write(_model_rules(spark, models), "tree_structure")
    scored = test
    for i, (name, m) in enumerate(models.items()):
        if hasattr(m, "setRawPredictionCol"):
            m.setRawPredictionCol(f"raw{i}")
        if hasattr(m, "setProbabilityCol"):
            m.setProbabilityCol(f"prob{i}")
        scored = m.setPredictionCol(f"p{i}").transform(scored)
    row = scored.agg(F.count(F.lit(1)).alias("n"),
                     *[F.count_if(F.col(f"p{i}") != F.col("label")).alias(f"e{i}") for i in range(len(models))]).first()
    n = row["n"]
    rows = [(name, row[f"e{i}"] / n if n else None, n) for i, name in enumerate(models)]
    return spark.createDataFrame(rows, "model string, test_error double, n_test bigint")


def tree_model_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every different example line with the three tree models, from their written rules alone.

    A class score is the mean share of label 1 in the leaves reached; the boosted one is the logistic of twice the
    weighted sum of leaf values.  Rules are model-sized, so they become one expression over the examples, and
    one pass over the different lines gives the scores of all models.
    """
    ws = Workspace(spark, "tree_model_scoring")
    train, _ = _split_frames(spark, tables_dir, ws)
    rules = ws.checkpoint(_model_rules(spark, _fit_models(train)), "tree_rules")
    lines = example_lines(spark, tables_dir).groupBy("line").agg(F.count(F.lit(1)).alias("n"))
    examples = parse_examples(lines.withColumn("text", F.trim("line"))).withColumn("entries", F.map_from_arrays("indices", "values"))

    def feature(index: int) -> Column:
        return F.coalesce(F.try_element_at("entries", F.lit(index)), F.lit(0.0))

    scores = []
    for model in ("tree", "forest", "boosted"):
        found = rules.filter(F.col("model") == model).collect()
        total, weight = ensemble_sum(found, feature, "prediction" if model == "boosted" else "share")
        score, sure = (1 / (1 + F.exp(-2 * total)), total > 0) if model == "boosted" else (total / weight, total / weight > 0.5)
        scores.append(F.struct(F.lit(model).alias("model"), score.alias("score"), sure.cast("double").alias("prediction")))
    return (examples.select("line", _part(F.col("line")).alias("part"), "label", "n", F.inline(F.array(*scores)))
            .select("model", "line", "part", "label", "n", "score", "prediction"))


def tree_structure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split rules of every fitted tree: the page classifier, the rental regression tree, and
    the sparse-sample tree, forest and boosted trees, with each model's depth and node count."""
    from pyspark.ml.classification import DecisionTreeClassifier as PageTree
    from pyspark.ml.regression import DecisionTreeRegressor

    from ridgeline.operators.trees import as_vectors
    from ridgeline.sources.bikes import bike_rows, ordinal_examples
    from ridgeline.sources.pages import labeled_pages

    ws = Workspace(spark, "tree_structure")
    train, _ = _split_frames(spark, tables_dir, ws)
    pages = as_vectors(labeled_pages(spark, tables_dir)).select("features", "label")
    bikes = as_vectors(ordinal_examples(bike_rows(spark, tables_dir)[0])).select("features", "label")
    fits = [
        ("page_tree", PageTree(impurity="entropy", maxDepth=5, maxBins=32), pages),
        ("bike_tree", DecisionTreeRegressor(maxDepth=5, maxBins=32), bikes),
        ("svm_tree", DecisionTreeClassifier(impurity="gini", maxDepth=5, maxBins=32), train),
        ("svm_forest", RandomForestClassifier(numTrees=3, maxDepth=4, maxBins=32, featureSubsetStrategy="auto",
                                              seed=SPLIT_SEED), train),
        ("svm_boosted", GBTClassifier(maxIter=3, maxDepth=3, stepSize=0.1, seed=SPLIT_SEED), train),
    ]
    rules, sizes = [], []
    for name, estimator, data in fits:
        model = estimator.fit(data)
        rules += ensemble_rules(model, name)
        trees = getattr(model, "trees", None) or [model]
        sizes += [(name, i, t.depth, t.numNodes) for i, t in enumerate(trees)]
    table = rules_frame(spark, rules)
    size_df = spark.createDataFrame(sizes, "model string, tree int, tree_depth int, tree_nodes int")
    return table.join(size_df, ["model", "tree"]).orderBy("model", "tree", "node")
