"""Text quality rules judged per document and per host.

Each document is measured against simple rules.  Hosts that fail too often are dropped as a
whole: a host's failure rate is shrunk towards the average of all hosts by a beta prior fitted
to the hosts themselves, so a host with three documents isn't condemned by two of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.textbytes import Hasher, SPACE, mix, owner, running, text_chunks, word_bounds
from ridgeline.session import Workspace

SYMBOL = np.zeros(256, bool)
SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True

MEASURES = "doc_id long, source string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _repeated_words(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text: words inside a 3-word window that occurs at least twice in that text."""
    doc = owner(first)
    start = np.flatnonzero(np.arange(len(words)) + 3 <= first[1:][doc])
    key = mix(words[start] * np.uint64(3) + words[start + 1] * np.uint64(5) + words[start + 2] * np.uint64(7)
              + doc[start].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, group, count = np.unique(key, return_inverse=True, return_counts=True)
    start = start[count[group] > 1]
    covered = np.zeros(len(words) + 3, bool)
    for i in range(3):
        covered[start + i] = True
    total = running(covered[:len(words)])
    return total[first[1:]] - total[first[:-1]]


def _repeated_lines(data: np.ndarray, off: np.ndarray, hashes: Hasher, words: np.ndarray) -> np.ndarray:
    """Per text: lines that hold a word and equal an earlier line of that text."""
    n = len(off) - 1
    breaks = np.flatnonzero(data == 10)
    starts = np.concatenate([off[:-1], breaks + 1])
    ends = np.concatenate([breaks, off[1:]])
    starts.sort()
    ends.sort()
    filled = np.searchsorted(words, ends) > np.searchsorted(words, starts)
    starts, ends = starts[filled], ends[filled]
    doc = np.searchsorted(off, starts, side="right") - 1
    key = mix(hashes.slices(starts, ends) + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, at = np.unique(key, return_index=True)
    return np.bincount(doc, minlength=n) - np.bincount(doc[at], minlength=n)


def _measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, off in text_chunks(batches):
        starts, ends, first = word_bounds(data, off)
        hashes = Hasher(data)
        words = hashes.slices(starts, ends)
        letters = running(~SPACE[data] & ((data & 0xC0) != 0x80))
        symbols = running(SYMBOL[data])
        yield pa.RecordBatch.from_arrays([
            rows.column("doc_id"), rows.column("source"), pa.array(np.diff(first)),
            pa.array(letters[off[1:]] - letters[off[:-1]]), pa.array(symbols[off[1:]] - symbols[off[:-1]]),
            pa.array(_repeated_lines(data, off, hashes, starts)), pa.array(_repeated_words(words, first)),
        ], ["doc_id", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"])


def measure_text(docs: DataFrame) -> DataFrame:
    """Word, symbol and repetition counts of every whole text; null text counts as empty.

    Columns: doc_id, source, n_words, word_chars (code points in words), n_symbols (characters of
    `#*$%&|<>`), n_dup_lines (lines with a word that equal an earlier line) and n_repeat_words
    (words in 3-word windows found at least twice).  Other input columns are ignored.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("text").cast("string")).mapInArrow(
        _measure, MEASURES)


def host_verdicts(judged: DataFrame, limit: float = 0.5) -> DataFrame:
    """One row per source: documents, failures, the shrunk failure rate and whether it stays under `limit`.

    The beta prior's mean and strength come from the hosts' own rates by the method of moments:
    the spread of rates beyond what chance gives for hosts of their sizes sets how far a small
    host is pulled to the mean.  Documents without a source form a host of their own.
    """
    hosts = judged.groupBy("source").agg(F.count(F.lit(1)).alias("n_docs"),
                                         F.sum(F.col("failed").cast("long")).alias("n_failed"))
    rate = F.col("n_failed") / F.col("n_docs")
    total = hosts.agg(F.sum("n_docs").alias("n"), F.sum("n_failed").alias("k"), F.count(F.lit(1)).alias("hosts"),
                      F.sum(F.col("n_docs") * rate * rate).alias("square"), F.sum(F.col("n_docs") * F.col("n_docs")).alias("nn")).first()
    n, k = total["n"] or 0, total["k"] or 0
    mean = (k + 1) / (n + 2)
    strength = 1e6
    if n and total["hosts"] > 1:
        # Expected between-host sum of squares: (hosts - 1) p(1-p) from chance, the rest from real differences.
        between = total["square"] - n * (k / n) ** 2
        chance = mean * (1 - mean)
        real = (between - (total["hosts"] - 1) * chance) / max(n - total["nn"] / n, 1e-9)
        if real > 0:
            strength = min(max(chance / real - 1, 1.0), 1e6)
    shrunk = (F.col("n_failed") + F.lit(mean * strength)) / (F.col("n_docs") + F.lit(strength))
    return hosts.withColumn("failure_rate", shrunk).withColumn("host_kept", F.col("failure_rate") <= limit)


def judge_documents(spark: SparkSession, docs: DataFrame, host_limit: float = 0.5) -> DataFrame:
    """Keep or drop every document by its own rules and by its host's record.

    A document fails its own rules with fewer than 50 words, or when over half of its words lie
    in repeated 3-word windows.  For its host's record it also fails when symbols exceed a tenth of
    its word characters or more than one line in 20 words repeats an earlier one.  Kept: passes its own rules, and its
    host's shrunk failure rate is at most `host_limit`.  An empty table gives an empty result;
    repeated rows are judged, and counted for their host, each on its own.
    """
    measured = Workspace(spark, "host-rules").checkpoint(measure_text(docs), "measured")
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = measured.withColumn("base_failed", base).withColumn(
        "failed", base | (10 * F.col("n_symbols") > F.col("word_chars")) | (20 * F.col("n_dup_lines") > F.col("n_words")))
    hosts = host_verdicts(judged, host_limit).select(F.col("source").alias("_host"), "failure_rate", "host_kept")
    return (judged.join(hosts, F.col("source").eqNullSafe(F.col("_host")), "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("host_kept")).alias("kept"), "source", "failure_rate"))


def host_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule measures and the verdict of every document of the corpus."""
    return judge_documents(spark, spark.read.parquet(f"{tables_dir}/documents.parquet"))
