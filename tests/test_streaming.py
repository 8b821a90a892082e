"""Hourly counts over a file stream: a restart resumes without losing or repeating rows."""

import os
import tempfile

import pandas as pd

from ridgeline.streaming.time_of_day import hourly_counts, run_hourly_counts


def batch_counts(frames):
    rows = pd.concat(frames)
    valid = rows[rows["rating"].between(1, 5)]
    return (valid["ts"] % 86400 // 3600).value_counts().to_dict()


def test_restart_resumes_from_checkpoint(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, ckpt, results = (os.path.join(root, p) for p in ("events", "ckpt", "results"))
    os.makedirs(source)
    # Made-up rating events: late rows, repeats, a NULL and an out-of-range rating.
    first = pd.DataFrame({"user_id": [1, 2, 2, 3, 4], "item_id": [5, 6, 6, 7, 8],
                          "rating": pd.array([5, 3, 3, None, 0], dtype="Int32"),
                          "ts": [0, 3600 * 5 + 1, 3600 * 5 + 1, 7200, 86399]})
    second = pd.DataFrame({"user_id": [9, 9], "item_id": [1, 2], "rating": pd.array([4, 1], dtype="Int32"),
                           "ts": [3600 * 5 + 10, 86400 * 40 + 3600 * 23]})
    first.to_parquet(os.path.join(source, "part-0.parquet"))
    run_hourly_counts(spark, source, ckpt, results)
    got = {r.hour: r.n for r in hourly_counts(spark, results).collect()}
    assert got == batch_counts([first])
    second.to_parquet(os.path.join(source, "part-1.parquet"))
    run_hourly_counts(spark, source, ckpt, results)
    run_hourly_counts(spark, source, ckpt, results)
    got = {r.hour: (r.period, r.n) for r in hourly_counts(spark, results).collect()}
    assert {h: n for h, (_, n) in got.items()} == batch_counts([first, second])
    assert got[5][0] == "night" and got[23][0] == "night"
