"""Finding benchmark passages in training text by winnowed fingerprints.

Of every run of consecutive words that counts as a leak, the smallest hash of its short word groups is its
fingerprint.  Equal runs have equal fingerprints, so each shared run is found, whatever surrounds it.  Runs
whose fingerprint the benchmark has are compared as a whole, and their words are marked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.textbytes import BASE, Hasher, mix, text_chunks, word_bounds
from ridgeline.session import Workspace

RUN = 10
"""Words in a run that counts as a leak; shorter items count as a whole."""
GROUP = 5
"""Words in the groups whose smallest hash stands for a run."""
BITS_EACH = 32
MOST_BITS = 1 << 28
"""Bits of the fingerprint filter: so many a fingerprint, and at most 32 MB.  A fuller filter only lets more runs pass to the join."""

# Letters, digits and everything beyond ASCII form words, with A-Z in lower case; all else separates them.
WORD_BYTES = np.full(256, 32, np.uint8)
for _kept in (range(ord("0"), ord("9") + 1), range(ord("a"), ord("z") + 1), range(128, 256)):
    WORD_BYTES[_kept] = _kept
WORD_BYTES[ord("A"):ord("Z") + 1] = range(ord("a"), ord("z") + 1)


def _words(data: np.ndarray, off: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the index of the first word of each text (n + 1 values)."""
    data = WORD_BYTES[data]
    starts, ends, first = word_bounds(data, off)
    return Hasher(data).slices(starts, ends), first


def _combine(words: np.ndarray, at: np.ndarray | slice, size: int, base: int) -> np.ndarray:
    total = np.zeros(len(words) - size + 1, np.uint64)[at]
    for i in range(size):
        total = total * np.uint64(base) + words[i:len(words) - size + 1 + i][at]
    return mix(total)


def fingerprints(words: np.ndarray, size: int) -> np.ndarray:
    """For every run of `size` words, the smallest hash of the groups inside it."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    group = min(GROUP, size)
    low = _combine(words, slice(None), group, BASE)
    width, span = size - group + 1, 1
    while 2 * span <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    return np.minimum(low[:len(low) - width + span], low[width - span:]) if span < width else low


def _runs(words: np.ndarray, first: np.ndarray, size: int, wanted: Callable) -> tuple[np.ndarray, ...]:
    """Text, start inside it, fingerprint and whole hash of the runs that lie inside a text and are `wanted`."""
    low = fingerprints(words, size)
    at = np.flatnonzero(wanted(low))
    doc = np.searchsorted(first, at, side="right") - 1
    inside = at + size <= first[doc + 1]
    at, doc = at[inside], doc[inside]
    whole = _combine(words, at, size, BASE ^ 0x5A5A5A5A5A) if len(at) else np.zeros(0, np.uint64)
    return doc, at - first[doc], low[at].view(np.int64), whole.view(np.int64)


def _item_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of every item: all of RUN words, or the whole of a shorter item."""
    for rows, data, off in text_chunks(batches):
        words, first = _words(data, off)
        count = np.diff(first)
        for size in range(1, RUN + 1):
            doc, _, low, whole = _runs(words, first, size, lambda low: np.ones(len(low), bool))
            fits = (count[doc] == size) | (size == RUN)
            yield pa.RecordBatch.from_arrays([rows.column("item").take(pa.array(doc[fits])), pa.array(np.full(fits.sum(), size, np.int32)),
                                              pa.array(low[fits]), pa.array(whole[fits])], ["item", "size", "fingerprint", "whole"])


def _find_runs(sizes: list[int], bits: np.ndarray):
    """For each text its number of words and the runs whose fingerprint may be one of the benchmark's."""
    mask = np.uint64(8 * len(bits) - 1)

    def listed(low: np.ndarray) -> np.ndarray:
        slot = low & mask
        return (bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, off in text_chunks(batches):
            words, first = _words(data, off)
            found = [(*_runs(words, first, size, listed), size) for size in sizes]
            doc = np.concatenate([f[0] for f in found] + [np.zeros(0, np.int64)])
            order = np.argsort(doc, kind="stable")
            fields = [np.concatenate([f[i] for f in found] + [np.zeros(0, np.int64)])[order] for i in (1, 2, 3)]
            size = np.concatenate([np.full(len(f[0]), f[4]) for f in found] + [np.zeros(0, np.int64)])[order]
            runs = pa.StructArray.from_arrays([pa.array(fields[0].astype(np.int32)), pa.array(size.astype(np.int32)), pa.array(fields[1]), pa.array(fields[2])],
                                              ["start", "size", "fingerprint", "whole"])
            edges = np.searchsorted(doc[order], np.arange(rows.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([rows.column("row"), pa.array(np.diff(first)), pa.ListArray.from_arrays(pa.array(edges), runs)],
                                             ["row", "n_words", "runs"])
    return find


def _filter_bits(prints: DataFrame) -> np.ndarray:
    """A bitmap of the fingerprints, put together on the executors; its size follows their number up to MOST_BITS."""
    size = min(MOST_BITS, max(1 << 10, 1 << (BITS_EACH * prints.count()).bit_length()))
    slot = F.col("fingerprint").bitwiseAND(F.lit(size - 1))
    rows = prints.groupBy(F.shiftright(slot, 3).alias("byte")).agg(
        F.bit_or(F.expr("shiftleft(1, cast(fingerprint & 7 as int))")).alias("bits")).toPandas()
    bits = np.zeros(size // 8, np.uint8)
    bits[rows["byte"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.uint8)
    return bits


def find_leaks(spark: SparkSession, docs: DataFrame, items: DataFrame) -> DataFrame:
    """Benchmark passages in each document.

    `docs` has row (a struct of columns to carry along) and text, `items` has item (a string) and text.
    Returns row, n_words, spans (starts and sizes, in words, of all runs that an item has too) and items (their
    names, each once).  Runs have RUN words; an item with fewer counts as a whole.  Null and empty texts have no
    words and match nothing; an item without a name counts as "".  Repeated rows are judged one by one.
    """
    space = Workspace(spark, "leaks")
    runs = space.checkpoint(items.select(F.coalesce("item", F.lit("")).alias("item"), "text").mapInArrow(
        _item_runs, "item string, size int, fingerprint long, whole long")
        .groupBy("size", "fingerprint", "whole").agg(F.collect_set("item").alias("items")), "items")
    sizes = sorted(r["size"] for r in runs.select("size").distinct().collect())
    find = _find_runs(sizes, _filter_bits(runs.select("fingerprint").distinct()))
    row = docs.schema["row"].dataType.simpleString()
    found = space.checkpoint(docs.select("row", "text").mapInArrow(
        find, f"row {row}, n_words long, runs array<struct<start: int, size: int, fingerprint: long, whole: long>>")
        .withColumn("at", F.monotonically_increasing_id()), "runs")
    hits = (found.filter(F.size("runs") > 0).select("at", F.inline("runs")).join(runs, ["size", "fingerprint", "whole"])
            .groupBy("at").agg(F.sort_array(F.collect_list(F.struct("start", "size"))).alias("spans"),
                               F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))
    return found.drop("runs").join(hits, "at", "left").select(
        "row", "n_words", F.coalesce("spans", F.array().cast("array<struct<start: int, size: int>>")).alias("spans"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and a digest of the items that it gives away."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select(F.struct(F.col("doc_id").cast("long").alias("doc_id")).alias("row"), "text")
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet").select(F.col("item_id").cast("string").alias("item"), "text")
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach")),
        lambda seen, span: F.struct(
            (seen["n"] + F.greatest(F.lit(0), span["start"] + span["size"] - F.greatest(span["start"], seen["reach"]))).alias("n"),
            F.greatest(seen["reach"], span["start"] + span["size"]).alias("reach")))["n"]
    return find_leaks(spark, docs, items).select(
        "row.doc_id", "n_words", covered.cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))
