"""File readers as exact round trips of real table rows, plus the row index."""

import os
import tempfile

from pyspark.sql import functions as F

from ridgeline.operators.ranking import dense_index, with_row_index
from ridgeline.sources.files import list_files, read_corpus, read_delimited, read_labeled_tsv, read_ratings


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_delimited_round_trip(spark, small_dir):
    members = spark.read.parquet(f"{small_dir}/members.parquet").filter(
        F.col("zip").isNotNull() & F.col("gender").isNotNull() & F.col("age").isNotNull()
        & (F.col("occupation") != "") & ~F.col("zip").contains(" ") & ~F.col("gender").contains(" "))
    path = os.path.join(scratch(), "users")
    members.write.option("sep", "|").option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False).csv(path)
    back = read_delimited(spark, path, "|", members.schema)
    assert sorted(back.collect()) == sorted(members.collect())


def test_ratings_tsv_round_trip(spark, small_dir):
    src = spark.read.parquet(f"{small_dir}/film_ratings.parquet").filter("rating BETWEEN 1 AND 5")
    path = os.path.join(scratch(), "ratings")
    src.write.option("sep", "\t").csv(path)
    back = read_ratings(spark, path)
    expected = src.select("user_id", "item_id", F.col("rating").cast("double"))
    assert sorted(back.collect()) == sorted(expected.collect())


def test_labeled_tsv_replaces_markers(spark):
    path = os.path.join(scratch(), "pages.tsv")
    # Made-up rows in the quoted page layout.
    with open(path, "w") as f:
        f.write('"url"\t"id"\t"body"\t"cat"\t"a"\t"b"\t"label"\n')
        f.write('"u1"\t"1"\t"x"\t"news"\t"0.5"\t"?"\t"1"\n')
        f.write('"u2"\t"2"\t"y"\t"?"\t"-1"\t"3"\t"0"\n')
    rows = sorted(read_labeled_tsv(spark, path, 7).collect(), key=lambda r: r.label)
    assert [(r.category, r.features, r.label) for r in rows] == [("?", [-1.0, 3.0], 0.0), ("news", [0.5, 0.0], 1.0)]


def test_corpus_and_listing(spark):
    root = scratch()
    for topic, name, text in [("sci", "1", "stars\nand more"), ("sci", "2", ""), ("rec", "3", "games")]:
        os.makedirs(os.path.join(root, topic), exist_ok=True)
        with open(os.path.join(root, topic, name), "w") as f:
            f.write(text)
    docs = {r.path: (r.label, r.text) for r in read_corpus(spark, root).collect()}
    assert docs == {"/sci/1": ("sci", "stars\nand more"), "/sci/2": ("sci", ""), "/rec/3": ("rec", "games")}
    assert {r.path: r.bytes for r in list_files(spark, root).collect()} == {"/sci/1": len("stars\nand more"), "/sci/2": 0, "/rec/3": 5}


def test_row_index_and_dense_index(spark):
    df = spark.createDataFrame([(v, f"w{v % 7}") for v in range(200, 0, -1)], "v int, w string").repartition(5)
    idx = {r.v: r.row_index for r in with_row_index(spark, df, ["v"]).collect()}
    assert idx == {v: v - 1 for v in range(1, 201)}
    codes = {r["w"]: r["index"] for r in dense_index(spark, df, "w").collect()}
    assert codes == {w: i for i, w in enumerate(sorted(codes))}
