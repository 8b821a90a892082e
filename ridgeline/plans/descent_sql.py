"""DuckDB statements of full-batch gradient descent, unrolled one CTE per iteration.

Used as expected-result SQL for the fixed-setting descent jobs: the examples statement must give
`features` (a DOUBLE list) and `label`.
"""

from __future__ import annotations

import math


def descent_sql(examples_sql: str, loss: str, iters: int, step: float, l2: float = 0.0) -> str:
    """CTEs `e` (examples), `dims` (feature positions) and `w{iters}` (final weights `w`)."""
    ctes = [f"e AS (SELECT features AS x, label AS y FROM ({examples_sql}))",
            "dims AS (SELECT unnest(range(max(len(x)))) AS j FROM e)",
            "w0 AS (SELECT list(0.0::DOUBLE ORDER BY j) AS w FROM dims)"]
    for t in range(1, iters + 1):
        eta = step / math.sqrt(t)
        margin = "list_dot_product(p.w, e.x)"
        if loss == "logistic":
            mult = f"(1.0 / (1.0 + exp(-{margin})) - e.y)"
        elif loss == "hinge":
            mult = f"(CASE WHEN (2 * e.y - 1) * {margin} < 1 THEN -(2 * e.y - 1) ELSE 0.0 END)"
        else:
            mult = f"({margin} - e.y)"
        decay = f"(1 - {eta!r} * {l2!r})" if l2 else "1"
        ctes.append(
            f"g{t} AS (SELECT r.j, avg({mult} * e.x[r.j + 1]) AS g FROM e, w{t - 1} p, dims r GROUP BY r.j), "
            f"w{t} AS (SELECT list(p.w[g{t}.j + 1] * {decay} - {eta!r} * g{t}.g ORDER BY g{t}.j) AS w "
            f"FROM g{t}, w{t - 1} p)")
    return "WITH " + ",\n".join(ctes)


def binary_sql(examples_sql: str, loss: str, iters: int, step: float, l2: float = 0.0) -> str:
    """Final weights plus training accuracy and curve areas of the 0/1 predictions."""
    return descent_sql(examples_sql, loss, iters, step, l2) + f""",
pred AS (SELECT e.y AS label, CASE WHEN list_dot_product(w.w, e.x) > 0 THEN 1.0 ELSE 0.0 END AS pr FROM e, w{iters} w),
cm AS (SELECT count(*) FILTER (WHERE pr = 1 AND label = 1) AS tp, count(*) FILTER (WHERE pr = 1 AND label = 0) AS fp,
              count(*) FILTER (WHERE pr = 0 AND label = 0) AS tn, count(*) FILTER (WHERE pr = 0 AND label = 1) AS fn
       FROM pred),
r AS (SELECT (tp + tn) / (tp + fp + tn + fn) AS accuracy, tp / (tp + fn) AS tpr, tn / (tn + fp) AS tnr,
             CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 1.0 END AS prec, (tp + fn) / (tp + fp + tn + fn) AS pi FROM cm)
SELECT w.w AS weights, r.accuracy, (r.tpr + r.tnr) / 2 AS auc_roc, r.tpr * r.prec + (1 - r.tpr) * (r.prec + r.pi) / 2 AS auc_pr
FROM w{iters} w, r
"""


def regression_sql(examples_sql: str, iters: int, step: float) -> str:
    """Final least-squares weights plus training mse, mae, rmsle and rows with p <= -1."""
    return descent_sql(examples_sql, "squared", iters, step) + f""",
pred AS (SELECT e.y, list_dot_product(w.w, e.x) AS p FROM e, w{iters} w),
m AS (SELECT avg((p - y) ^ 2) AS mse, avg(abs(p - y)) AS mae,
             avg(CASE WHEN p > -1 THEN (ln(p + 1) - ln(y + 1)) ^ 2 END) AS msle,
             count(*) FILTER (WHERE p <= -1) AS bad FROM pred)
SELECT w.w AS weights, m.mse, m.mae, CASE WHEN m.bad = 0 THEN sqrt(m.msle) END AS rmsle, m.bad AS bad_rows
FROM w{iters} w, m
"""


def chain_ctes(prefix: str, src: str, dims: str, loss: str, iters: int, step: float, l2: float = 0.0,
               l1: float = 0.0, intercept: bool = False) -> list[str]:
    """CTEs `{prefix}_w0` .. `{prefix}_w{iters}` of one descent chain over `src` (x, y).

    With an intercept, `src` must already carry the leading constant 1.0 in x, and the
    first weight starts at 1.0.
    """
    start = "CASE WHEN j = 0 THEN 1.0 ELSE 0.0 END" if intercept else "0.0"
    ctes = [f"{prefix}_w0 AS (SELECT list(({start})::DOUBLE ORDER BY j) AS w FROM {dims})"]
    for t in range(1, iters + 1):
        eta = step / math.sqrt(t)
        margin = "list_dot_product(p.w, e.x)"
        if loss == "logistic":
            mult = f"(1.0 / (1.0 + exp(-{margin})) - e.y)"
        elif loss == "hinge":
            mult = f"(CASE WHEN (2 * e.y - 1) * {margin} < 1 THEN -(2 * e.y - 1) ELSE 0.0 END)"
        else:
            mult = f"({margin} - e.y)"
        decay = f"(1 - {eta!r} * {l2!r})" if l2 else "1"
        new = f"p.w[g.j + 1] * {decay} - {eta!r} * g.g"
        if l1:
            new = f"sign({new}) * greatest(abs({new}) - {eta * l1!r}, 0.0)"
        ctes.append(
            f"{prefix}_g{t} AS (SELECT r.j, avg({mult} * e.x[r.j + 1]) AS g FROM {src} e, {prefix}_w{t - 1} p, "
            f"{dims} r GROUP BY r.j), "
            f"{prefix}_w{t} AS (SELECT list({new} ORDER BY g.j) AS w FROM {prefix}_g{t} g, {prefix}_w{t - 1} p)")
    return ctes


def held_out_rmsle_sql(weights_cte: str, test: str, label_sql: str) -> str:
    """rmsle (NULL with any p <= -1 or non-finite weights) and bad_rows on `test` (x, y)."""
    return f"""SELECT {label_sql},
       CASE WHEN fin AND bad = 0 THEN sqrt(msle) END AS rmsle, CASE WHEN fin THEN bad END AS bad_rows
FROM (SELECT bool_and(list_bool_and(list_transform(w.w, lambda v: isfinite(v)))) AS fin,
             count(*) FILTER (WHERE list_dot_product(w.w, t.x) <= -1) AS bad,
             avg(CASE WHEN list_dot_product(w.w, t.x) > -1
                      THEN (ln(list_dot_product(w.w, t.x) + 1) - ln(t.y + 1)) ^ 2 END) AS msle
      FROM {test} t, {weights_cte} w)"""


def binary_auc_sql(weights_cte: str, rows: str, label_sql: str) -> str:
    """ROC area (TPR + TNR) / 2 of the 0/1 predictions of `weights_cte` on `rows` (x, y);
    NULL when the weights are not finite."""
    return f"""SELECT {label_sql}, CASE WHEN fin THEN (tp / NULLIF(tp + fn, 0) + tn / NULLIF(tn + fp, 0)) / 2 END AS auc_roc
FROM (SELECT bool_and(list_bool_and(list_transform(w.w, lambda v: isfinite(v)))) AS fin,
             count(*) FILTER (WHERE list_dot_product(w.w, r.x) > 0 AND r.y = 1) AS tp,
             count(*) FILTER (WHERE list_dot_product(w.w, r.x) > 0 AND r.y = 0) AS fp,
             count(*) FILTER (WHERE NOT list_dot_product(w.w, r.x) > 0 AND r.y = 0) AS tn,
             count(*) FILTER (WHERE NOT list_dot_product(w.w, r.x) > 0 AND r.y = 1) AS fn
      FROM {rows} r, {weights_cte} w)"""


def binary_metrics_sql(weights_cte: str, rows: str, label_sql: str) -> str:
    """Accuracy, PR area and ROC area of the 0/1 predictions of `weights_cte` on `rows`."""
    return f"""SELECT {label_sql}, accuracy, tpr * prec + (1 - tpr) * (prec + pi) / 2 AS auc_pr, (tpr + tnr) / 2 AS auc_roc
FROM (SELECT (tp + tn) / NULLIF(tp + fp + tn + fn, 0) AS accuracy, tp / NULLIF(tp + fn, 0) AS tpr,
             tn / NULLIF(tn + fp, 0) AS tnr, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 1.0 END AS prec,
             (tp + fn) / NULLIF(tp + fp + tn + fn, 0) AS pi
      FROM (SELECT count(*) FILTER (WHERE list_dot_product(w.w, r.x) > 0 AND r.y = 1) AS tp,
                   count(*) FILTER (WHERE list_dot_product(w.w, r.x) > 0 AND r.y = 0) AS fp,
                   count(*) FILTER (WHERE NOT list_dot_product(w.w, r.x) > 0 AND r.y = 0) AS tn,
                   count(*) FILTER (WHERE NOT list_dot_product(w.w, r.x) > 0 AND r.y = 1) AS fn
            FROM {rows} r, {weights_cte} w))"""
