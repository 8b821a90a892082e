"""Scores from written tree rules, against the fitted models and the training shares in each leaf."""

import math
from ridgeline.plans import sparse


def test_every_line_is_scored_by_every_model(spark, odd_dir):
    rows = sparse.tree_model_scoring(spark, odd_dir).collect()
    stored = {}
    for r in spark.read.parquet(f"{odd_dir}/svm_lines.parquet").collect():
        if r.line.strip(" ") and not r.line.strip(" ").startswith("#"):
            stored[r.line] = stored.get(r.line, 0) + 1
    for model in ("tree", "forest", "boosted"):
        assert {r.line: r.n for r in rows if r.model == model} == stored
    leaves = {}
    for r in rows:
        assert 0 <= r.score <= 1 and r.prediction == float(r.score > 0.5)
        if r.model == "tree" and r.part == "train":
            n, ones = leaves.get(r.score, (0, 0))
            leaves[r.score] = n + r.n, ones + r.n * r.label
    assert leaves and all(abs(ones / n - score) < 1e-9 for score, (n, ones) in leaves.items())


def test_all_models_score_the_lines_in_one_pass(spark, tmp_path):
    # Made-up examples: index 1 tells the label, and one line comes twice.
    lines = [f"{i % 2} 1:{i % 2} {i + 2}:1" for i in range(20)]
    spark.createDataFrame([(x,) for x in [*lines, lines[0]]], "line string").write.parquet(str(tmp_path / "svm_lines.parquet"))
    scored = sparse.tree_model_scoring(spark, str(tmp_path))
    rows = scored.collect()
    assert sorted((r.model, r.line) for r in rows) == sorted((m, x) for m in ("tree", "forest", "boosted") for x in lines)
    assert all(r.n == (2 if r.line == lines[0] else 1) and r.label == float(r.line[0]) for r in rows)
    plan = scored._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate") == 1 and "Join" not in plan and "Union" not in plan
