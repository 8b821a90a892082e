"""Document fingerprints from chains of content words that follow common words.

Common words such as articles and prepositions are frequent in running text and rare in menus,
tables and boilerplate.  Each one anchors a signature of the next content words, so a document's
set of signatures follows its prose and survives edits elsewhere in the page.
"""

from __future__ import annotations

import base64
import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.llm.textbytes import Hasher, buffers, mix, owner, plain_text, text_chunks, word_bounds

# Articles, prepositions, pronouns and forms of "be" in English, German, French and Spanish.
COMMON_WORDS = ("a an the of to in is it and that was for on are with as at be by from or this he "
                "der die das und in zu den von mit ist auf für ein eine im des dem nicht auch sie es "
                "le la les de des du et en un une est que dans pour au il avec sur par "
                "el los las del y una es que por con para se no lo al su").split()

CHAIN = 2
"""Content words in a signature."""
EXTRA_ANCHORS = 16
"""One word in so many is an anchor whatever it is, so lists and menus get signatures too."""
SIMILARITY = 0.8

_words = "".join(sorted(set(COMMON_WORDS))).encode()
_ends = np.cumsum([len(w.encode()) for w in sorted(set(COMMON_WORDS))])
COMMON = np.sort(Hasher(np.frombuffer(_words, np.uint8)).slices(np.concatenate([[0], _ends[:-1]]), _ends))


def signatures(data: np.ndarray, off: np.ndarray) -> list[np.ndarray]:
    """The sorted set of 32-bit signatures of each text.

    Words are folded to lower case and stripped of ASCII marks.  A text with words but no anchor
    followed by a content word has one signature, of all its words; a text without words has none.
    """
    data, off = plain_text(data, off)
    starts, ends, first = word_bounds(data, off)
    hashes = Hasher(data)
    words = hashes.slices(starts, ends)
    common = COMMON[np.minimum(np.searchsorted(COMMON, words), len(COMMON) - 1)] == words
    content = np.flatnonzero(~common)
    following = np.searchsorted(content, np.arange(len(words)), side="right")
    doc = owner(first)
    anchors = np.flatnonzero(common | (words % np.uint64(EXTRA_ANCHORS) == 0))
    last = np.minimum(following[anchors] + CHAIN - 1, len(content) - 1)
    fits = (following[anchors] + CHAIN <= len(content))
    anchors, last = anchors[fits], last[fits]
    fits = doc[content[last]] == doc[anchors]
    anchors, at = anchors[fits], following[anchors[fits]]
    total = words[anchors]
    for i in range(CHAIN):
        total = total * np.uint64(31) + words[content[at + i]]
    count = np.diff(first)
    alone = np.flatnonzero((np.bincount(doc[anchors], minlength=len(count)) == 0) & (count > 0))
    whole = hashes.slices(starts[first[alone]], ends[first[alone + 1] - 1]) if len(alone) else np.zeros(0, np.uint64)
    keys = np.concatenate([doc[anchors], alone]).astype(np.uint64) << np.uint64(32) | np.concatenate([mix(total), whole]) >> np.uint64(32)
    keys = np.unique(keys)
    edges = np.searchsorted(keys, np.arange(len(count) + 1, dtype=np.uint64) << np.uint64(32))
    keys = keys.astype("<u4")
    return [keys[a:b] for a, b in zip(edges[:-1], edges[1:])]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two signature sets; two texts without words are alike."""
    small, large = sorted((len(a), len(b)))
    if large == 0:
        return 1.0
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (small + large - shared)


def as_text(fingerprint: np.ndarray) -> str:
    return base64.b64encode(fingerprint.tobytes()).decode()


def from_text(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), "<u4")


def _marks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, off in text_chunks(batches):
        marks = signatures(data, off)
        edges = np.concatenate([[0], np.cumsum([len(m) for m in marks])]).astype(np.int32)
        yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.ListArray.from_arrays(edges, pa.array(np.concatenate(marks).view(np.int32)))],
                                         ["doc_id", "marks"])


def print_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, print_id, marks): every document's signature set, and the smallest id among documents with an equal set.

    Null, empty and blank texts have an empty set and share one group; repeated rows come back repeated.
    """
    found = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_marks, "doc_id long, marks array<int>")
    found = found.withColumn("digest", F.sha2(F.array_join("marks", ","), 256))
    first = found.groupBy("digest").agg(F.min("doc_id").alias("print_id"))
    return found.join(first, "digest").select("doc_id", "print_id", "marks")


def similar_prints(groups: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """All pairs (a, b, likeness) of different signature sets with a Jaccard similarity of at least `similarity`.

    `groups` comes from `print_groups`; a and b are print ids, a < b, so copies add no pairs.  Sets are partitioned by
    length, in steps so wide that similar sets lie in the same step or in neighbouring ones.  Within those they meet
    through their rarest signatures: a similar pair shares one even if all that may differ comes first.  Pairs whose
    lengths alone rule them out are dropped before the sets are compared.  Sets without signatures have no partner.
    """
    sets = groups.filter("doc_id = print_id and size(marks) > 0").select("print_id", "marks").dropDuplicates(["print_id"])
    ranked = (sets.select("print_id", F.explode("marks").alias("mark"))
              .withColumn("texts", F.count("*").over(Window.partitionBy("mark")))
              .groupBy("print_id").agg(F.array_sort(F.collect_list(F.struct("texts", "mark"))).alias("ranked"))
              .withColumn("size", F.size("ranked"))
              .withColumn("step", F.floor(F.log("size") / -math.log(similarity) + 1e-9)))
    looked_up = F.explode(F.slice("ranked", 1, (F.col("size") - F.ceil(similarity * F.col("size") - 1e-9) + 1).cast("int"))).alias("entry")
    keys = ranked.select("print_id", "size", "step", looked_up).filter("entry.texts > 1").select("print_id", "size", "step", "entry.mark")
    short = keys.select("step", "mark", F.col("print_id").alias("x"), F.col("size").alias("size_x"))
    long = keys.select(F.explode(F.array(F.col("step"), F.col("step") - 1)).alias("step"), "mark", F.col("print_id").alias("y"), F.col("size").alias("size_y"))
    pairs = (short.join(long, ["step", "mark"])
             .filter((F.struct("size_x", "x") < F.struct("size_y", "y")) & (F.col("size_x") >= similarity * F.col("size_y") - 1e-9))
             .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
    shared = F.size(F.array_intersect("marks_a", "marks_b"))
    return (pairs.join(sets.select(F.col("print_id").alias("a"), F.col("marks").alias("marks_a")), "a")
            .join(sets.select(F.col("print_id").alias("b"), F.col("marks").alias("marks_b")), "b")
            .select("a", "b", (shared / (F.size("marks_a") + F.size("marks_b") - shared)).alias("likeness"))
            .filter(F.col("likeness") >= similarity))


def with_next(docs: DataFrame, partitions: int | None = None) -> DataFrame:
    """Lay documents out in descending id order so that each is followed by its next document.

    Returns part, doc_id, text and `helper`, with the rows of a part together and in order.  Parts
    are ranges of ids with about equally many rows; each part ends with a copy of the next part's
    first row (helper true), and the last part with a copy of the very first.  Only one id for each
    part passes through the driver.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(docs.approxQuantile("doc_id", [i / n for i in range(1, n)], 0.1 / n))) if n > 1 else []
    part = F.size(F.filter(F.lit([int(c) for c in cuts] or [None]).cast("array<bigint>"), lambda c: c >= F.col("doc_id")))
    docs = docs.withColumn("part", part)
    tops = {r["part"]: r["top"] for r in docs.groupBy("part").agg(F.max("doc_id").alias("top")).collect()}
    order = sorted(tops)
    heads = [(tops[p], order[i - 1]) for i, p in enumerate(order)]  # copied to the part before; the first goes to the last
    copies = F.filter(F.array(*[F.when(F.col("doc_id") == top, F.lit(p)) for top, p in heads] or [F.lit(None).cast("int")]), lambda p: p.isNotNull())
    rows = docs.withColumn("to", F.concat(F.array(F.struct(F.col("part"), F.lit(False).alias("helper"))),
                                          F.transform(copies, lambda p: F.struct(p.alias("part"), F.lit(True).alias("helper")))))
    rows = rows.select(F.explode("to").alias("to"), "doc_id", "text").select("to.part", "to.helper", "doc_id", "text")
    return (rows.repartition(n, "part")
            .sortWithinPartitions(F.col("part"), F.col("helper"), F.col("doc_id").desc(), F.col("text")))


OUTPUT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def _edited(text: str, following: str) -> str:
    """`text` with its last third replaced by as many first characters of the next document."""
    n = len(text) // 3
    return text[:len(text) - n] + following[:n]


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list = []  # (part, doc_id, text, signatures) of the row that still waits for its next one
    for rows, data, off in text_chunks(batches):
        marks = signatures(data, off)
        both = [*held, *zip(rows.column("part").to_pylist(), rows.column("helper").to_pylist(),
                            rows.column("doc_id").to_pylist(), rows.column("text").to_pylist(), marks)]
        held = both[-1:]
        pairs = [(a, b) for a, b in zip(both, both[1:]) if not a[1]]
        if not pairs:
            continue
        texts = [_edited(a[3], b[3]) for a, b in pairs]
        edited = signatures(*buffers(pa.array(texts, pa.large_string())))
        yield pa.RecordBatch.from_arrays([
            pa.array([a[2] for a, _ in pairs], pa.int64()), pa.array([len(a[3]) for a, _ in pairs], pa.int64()),
            pa.array([hashlib.sha256(t.encode()).hexdigest() for t in texts]),
            pa.array([as_text(a[4]) for a, _ in pairs]), pa.array([as_text(e) for e in edited]),
            pa.array([likeness(a[4], e) for (a, _), e in zip(pairs, edited)], pa.float64()),
            pa.array([likeness(a[4], b[4]) for a, b in pairs], pa.float64()),
        ], ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def fingerprint_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited copy of it, and tell how alike the prints are.

    The edit replaces the last third of a text by the start of the next document in descending id
    order (the first follows the last), which shows how far a print survives a changed ending.
    Null texts count as empty.  Rows with equal ids follow each other in order of their text; a
    single document is its own next one.  An empty table gives an empty result.
    """
    return with_next(docs).select("part", "helper", "doc_id", "text").mapInArrow(_compare, OUTPUT)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of the whole corpus."""
    return fingerprint_with_edits(spark.read.parquet(f"{tables_dir}/documents.parquet"))
