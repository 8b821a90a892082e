"""Benchmark passages in documents, against a search of every run of words."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from ridgeline.llm.decontamination import document_leaks, find_leaks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items):
    words, hit, found = words_of(text), set(), set()
    for item, item_text in items:
        own = words_of(item_text)
        size = min(10, len(own))
        runs = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1 if own else 0):
            if tuple(words[i:i + size]) in runs:
                hit.update(range(i, i + size))
                found.add(item or "")
    return len(words), hit, sorted(found)


def test_leaks_equal_brute_force(spark):
    rng = random.Random(3)
    vocabulary = ["ab", "Cd", "éa", "Éa", "漢字", "7", "x9", "the"]

    def text(n):
        return "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "-", "\x00"]) for _ in range(n))

    # Made-up benchmark items, short and repeated ones included.
    items = [(str(i), text(n)) for i, n in enumerate([12, 30, 10, 9, 4, 6, 11, 200])]
    items += [("same", items[1][1]), ("0", items[0][1]), (None, text(15)), ("none", None), ("empty", " .,")]
    passages = [t for _, t in items if t]
    texts = [text(rng.randrange(60)) + (rng.choice(passages)[rng.randrange(8):] if i % 2 else "") + text(rng.randrange(30)) for i in range(80)]
    texts += [None, "", "...", "the", text(30_000), texts[1], texts[1]]
    rows = [(i // 2, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, size string").repartition(3)
    found = find_leaks(spark, docs.select(F.struct("doc_id", "size", "text").alias("row"), "text"),
                       spark.createDataFrame(items, "item string, text string")).collect()
    got = sorted((r.row.doc_id, r.row.text or "", r.n_words, sorted({w for s in r.spans for w in range(s.start, s.start + s["size"])}), r["items"])
                 for r in found)
    expected = sorted((d, t or "", n, sorted(hit), names) for d, t, _ in rows for n, hit, names in [brute_force(t, items)])
    assert got == expected


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string").select(F.struct("doc_id").alias("row"), "text")
    items = spark.createDataFrame([("a", "some words")], "item string, text string")
    assert [(r.n_words, r["items"]) for r in find_leaks(spark, docs, items.limit(0)).collect()] == [(2, [])]
    assert find_leaks(spark, docs.limit(0), items).count() == 0
    assert [(r.n_words, r["items"]) for r in find_leaks(spark, docs, items).collect()] == [(2, ["a"])]


def test_report_over_documents(spark, small_dir):
    items = [(str(r.item_id), r.text) for r in spark.read.parquet(f"{small_dir}/benchmark.parquet").collect()]
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").filter("doc_id % 4 = 0").collect()}
    found = {r.doc_id: r for r in document_leaks(spark, small_dir).collect()}
    assert sum(r.contaminated for r in found.values()) > 0
    for doc, text in docs.items():
        n, hit, names = brute_force(text, items)
        digest = hashlib.sha256(",".join(names).encode()).hexdigest()
        assert tuple(found[doc]) == (doc, n, len(hit), len(names), digest, bool(hit))
