"""Raw text files and folders as exact round trips, odd characters and empty files included."""

import os
import tempfile

from ridgeline.plans.raw_files import import_raw_files, profile_fields
from ridgeline.sources.folders import read_folder, write_folder
from ridgeline.sources.records import read_records, write_records

ODD = [None, "", " ", "\\", "\\N", "N", "\\\\n", "\\\n", "a\tb|c\\", "\r\n", "\r", '"', '""x"', "ü 漢🙂", "﻿x", "\\s", "\x00", " ", "0", " 1 "]


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_records_round_trip(spark):
    rows = [(i, a, ODD[(7 * i + j) % len(ODD)]) for j in range(3) for i, a in enumerate(ODD)] + [(None, None, None)]
    df = spark.createDataFrame(rows, "n long, a string, b string").repartition(3)
    for sep in ("\t", "|", ";"):
        path = os.path.join(scratch(), "records")
        write_records(df, path, sep)
        back = read_records(spark, path, "n long, a string, b string", sep)
        assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_plain_lines_with_windows_ends(spark):
    path = os.path.join(scratch(), "plain")
    with open(path, "wb") as f:
        f.write(b"1\tone\r\nx\t\r\n3\r\n")
    assert sorted(map(tuple, read_records(spark, path, "n int, word string").collect()), key=repr) == [(1, "one"), (3, None), (None, "")]


def test_folder_round_trip(spark):
    files = {"/a/1": b"text\r\n", "/a/empty": b"", "/b c/ü.txt.gz": b"\x00\xff" * 9, "/top": b"x", "/a/_hidden": b"h", "/a/deep/er/1%20": b"y"}
    root = scratch()
    table = spark.createDataFrame([(p, bytearray(c)) for p, c in files.items()], "path string, content binary").repartition(2)
    assert write_folder(table, root) == len(files)
    assert {r.path: (r.bytes, bytes(r.content)) for r in read_folder(spark, root).collect()} == {p: (len(c), c) for p, c in files.items()}
    assert {r.path: (r.bytes, r.content) for r in read_folder(spark, root, content=False).collect()} == {p: (len(c), None) for p, c in files.items()}
    assert read_folder(spark, os.path.join(root, "b c")).count() == 1


def test_import_and_profile(spark):
    root = scratch()
    write_records(spark.createDataFrame([(1, 2, 5, 0), (1, 2, None, 0), (1, 3, 9, 7)], "u long, i long, r int, t long"), f"{root}/ratings")
    write_records(spark.createDataFrame([(1, "A|b", "", None, "x\r\n", "0|1")], "a long, b string, c string, d string, e string, f string"), f"{root}/films", "|")
    with open(f"{root}/pages", "w"):
        pass
    write_folder(spark.createDataFrame([("/news/train/a/1", b""), ("/news/test/b/2", "ü\r\n".encode())], "path string, content binary"), f"{root}/articles")
    got = {(r.source, r.field): tuple(r)[2:] for r in import_raw_files(spark, root).collect()}
    assert got["ratings", "rating"] == (3, 1, 2, 1, 1) and got["ratings", "item_id"] == (3, 0, 2, 1, 1)
    assert got["films", "release_date"] == (1, 0, 1, 0, 0) and got["films", "video_release_date"] == (1, 1, 0, None, None)
    assert got["films", "url"] == (1, 0, 1, 3, 3) and got["articles", "text"] == (2, 0, 2, 0, 3)
    assert got["pages", "boilerplate"] == (0, 0, 0, None, None) and len(got) == 4 + 6 + 24 + 2


def test_long_values_are_told_apart(spark):
    df = spark.createDataFrame([("x" * 500,), ("x" * 499 + "y",), ("x" * 500,), ("X" * 500,)], "v string")
    assert tuple(profile_fields({"t": df}).first()) == ("t", "v", 4, 0, 3, 500, 500)
