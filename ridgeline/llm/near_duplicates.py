"""Near-duplicate documents by BagMinHash over multisets of word shingles.

A signature component keeps the first point of a Poisson process on the weight axis of every
shingle.  Processes are arranged in shells of doubling width, so a shingle that occurs w times
costs about log w of them, and all components of a text share one process whose points are dealt
out at random: the work is in proportion to the shingles plus the signature, not their product.
Equal components estimate the weighted Jaccard similarity without bias.  Bands of components
find candidate pairs, whose multiset overlap is then counted in full.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.llm.textbytes import Hasher, mix, shingles, text_chunks, word_bounds
from ridgeline.session import Workspace

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 48, 8
"""Of pairs at similarity 0.8, 1 in 7,000 shares no band; at 0.85, 1 in 4 million.  Long bands keep texts that only
share a passage out of each other's groups."""
BLOCK = 20_000
LEVELS = 20
"""Texts around a centre are looked up by level of cost: steps of 1 / LEVELS of the centre's size, the last one open."""

GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def signature(doc: np.ndarray, element: np.ndarray, weight: np.ndarray, n_docs: int, size: int = BANDS * ROWS) -> np.ndarray:
    """n_docs x size signature components of weighted sets given as (text, element hash, integer weight) rows.

    Components of texts without elements are infinite.
    """
    shells = np.ceil(np.log2(weight.astype(float))).astype(int) + 1  # [0,1) [1,2) [2,4) [4,8) ... below the weight
    item = np.repeat(np.arange(len(doc)), shells)
    shell = np.arange(len(item)) - np.repeat(np.cumsum(shells) - shells, shells)
    width = np.where(shell > 1, 1 << np.maximum(shell - 1, 0), 1)
    low = np.where(shell > 0, width, 0)
    low[shell == 1] = 1
    seed, doc, weight = mix(element[item] + shell.astype(np.uint64) * GOLDEN), doc[item], weight[item]
    out = np.full(n_docs * size, np.inf)
    at, step = np.zeros(len(item)), 0
    while len(doc):
        points = max(1, min(64, BLOCK // len(doc)))  # many for each of the few processes that go on long
        steps = np.array([(step + i) * int(GOLDEN) & 0xFFFFFFFFFFFFFFFF for i in range(1, points + 1)], np.uint64)
        step += points
        draw = mix(seed[:, None] + steps)
        other = mix(draw ^ GOLDEN)
        gap = -np.log(((draw >> np.uint64(11)).astype(float) + 1) * 2.0 ** -53) / (size * width)[:, None]
        reached = at[:, None] + np.cumsum(gap, axis=1)
        component = (other % np.uint64(size)).astype(np.int64) + doc[:, None] * size
        place = low[:, None] + ((other >> np.uint64(32)).astype(np.int64) & (width - 1)[:, None])
        inside = place < weight[:, None]
        np.minimum.at(out, component[inside], reached[inside])
        open_, own = np.unique(doc, return_inverse=True)
        go_on = reached[:, -1] < out.reshape(n_docs, size)[open_].max(axis=1)[own]
        at = reached[:, -1]
        seed, doc, weight, width, low, at = (x[go_on] for x in (seed, doc, weight, width, low, at))
    return out.reshape(n_docs, size)


def _prints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, off in text_chunks(batches):
        starts, ends, first = word_bounds(data, off)
        words = Hasher(data).slices(starts, ends)
        n = len(off) - 1
        values, doc = shingles(words, first, SHINGLE)
        order = np.lexsort((values, doc))
        values, doc = values[order], doc[order]
        new = np.ones(len(values), bool)
        new[1:] = (values[1:] != values[:-1]) | (doc[1:] != doc[:-1])
        heads = np.flatnonzero(new)
        weight = np.diff(np.append(heads, len(values)))
        found = signature(doc[heads], values[heads], weight, n).view(np.uint64)
        bands = np.zeros((n, BANDS), np.uint64)
        for i in range(ROWS):
            bands = mix(bands + found[:, i::ROWS] + np.arange(1, BANDS + 1, dtype=np.uint64))
        occurrence = np.arange(len(values)) - np.repeat(heads, weight)
        members = (mix(values + occurrence.astype(np.uint64) * GOLDEN) >> np.uint64(32)).astype(np.uint32).view(np.int32)
        sizes = np.bincount(doc, minlength=n)
        filled = sizes > 0
        copies = [hashlib.blake2b(words[a:b].tobytes(), digest_size=16).hexdigest() if b > a else None
                  for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
        yield pa.RecordBatch.from_arrays([
            rows.column("doc_id"), pa.array(copies, pa.string()), pa.array(sizes.astype(np.int32)),
            pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(filled * BANDS)]).astype(np.int32), pa.array(bands[filled].ravel().view(np.int64))),
            pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), pa.array(members)),
        ], ["doc_id", "copy", "size", "bands", "members"])


def prints(docs: DataFrame) -> DataFrame:
    """Per document: a key that equal word sequences share, band keys, and the shingle multiset as 32-bit hashes.

    The i-th occurrence of a shingle has a hash of its own, so plain set operations count multisets.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _prints, "doc_id long, copy string, size int, bands array<long>, members array<int>")


def overlaps(pairs: DataFrame, sets: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The pairs (a, b) with their multisets, the number of shingles shared, and whether that makes them similar.

    `cost` is the number of shingles of a that b lacks, plus `similarity` times the number that it adds; `level` is
    its step on a scale of the size of a.
    """
    a = sets.select(F.col("doc_id").alias("a"), F.col("members").alias("members_a"))
    b = sets.select(F.col("doc_id").alias("b"), F.col("members").alias("members_b"))
    return (pairs.join(a, "a").join(b, "b")
            .withColumn("shared", F.size(F.array_intersect("members_a", "members_b")))
            .withColumn("union", F.size("members_a") + F.size("members_b") - F.col("shared"))
            .withColumn("similar", F.col("shared") >= similarity * F.col("union"))
            .withColumn("cost", F.size("members_a") - F.col("shared") + similarity * (F.size("members_b") - F.col("shared")))
            .withColumn("level", F.least(F.lit(LEVELS), F.floor(LEVELS * F.col("cost") / F.size("members_a"))).cast("int")))


def pairs_beside_centres(tried: DataFrame, sets: DataFrame, classes: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Pairs (a, b) of texts around one centre that may be similar although one of them is not similar to the centre.

    `tried` holds (a = centre, b, similar, cost, level), `classes` the (node, component) of texts already linked; pairs
    within a component are left out.  At similarity t, a text is similar to a centre of P shingles if its cost is at
    most (1 - t) P, and two texts are similar if they have at least (both costs - (1 - t) P) / (1 + t) of their
    differences from the centre in common.  So it is enough to look up the rarest differences of each text, and those
    are mostly its own edits.  A text looks for partners level by level: the more a partner costs, the fewer
    differences need to be looked up.
    """
    levels = tried.groupBy("a", "level").agg(F.count("*").alias("texts"), F.min("cost").alias("lowest"),
                                             F.min(F.when(~F.col("similar"), F.col("cost"))).alias("lowest_far"))
    spread = (levels.groupBy("a").agg(F.sum("texts").alias("texts"), F.min("lowest_far").alias("lowest_far"),
                                      F.collect_list(F.struct("level", "lowest")).alias("levels"))
              .filter("texts > 1 and lowest_far is not null").drop("texts"))
    around = overlaps(tried.join(spread, "a", "left_semi").select("a", "b"), sets, similarity)
    facts = ["similar", "cost", "level", "size", "spare"]
    differences = around.withColumns({"size": F.size("members_b"), "spare": (1 - similarity) * F.size("members_a")}).select(
        "a", "b", *facts,
        F.explode(F.concat(F.array_except("members_a", "members_b"), F.array_except("members_b", "members_a"))).alias("shingle"))
    texts = (differences.withColumn("texts", F.count("*").over(Window.partitionBy("a", "shingle"))).filter("texts > 1")
             .groupBy("a", "b").agg(*[F.first(c).alias(c) for c in facts],
                                    F.array_sort(F.collect_list(F.struct("texts", "shingle"))).alias("common"))
             .join(spread, "a").join(classes.select(F.col("node").alias("b"), "component"), "b", "left")
             .withColumn("component", F.coalesce("component", "b")))

    def rarest(other: str) -> Column:
        """The differences to look up for partners whose cost is at least `other`: all but those that must be shared, and one more."""
        least = F.ceil((F.col("cost") + F.col(other) - F.col("spare")) / (1 + similarity) - 1e-9)
        return F.explode(F.slice("common", 1, F.greatest(F.lit(0), F.size("common") - least + 1).cast("int")).getField("shingle"))

    far = (texts.filter("not similar").select("*", F.explode("levels").alias("partners")).withColumn("lowest", F.col("partners.lowest"))
           .select("a", F.col("partners.level").alias("level"), F.col("b").alias("x"), F.col("size").alias("size_x"),
                   F.col("component").alias("class_x"), rarest("lowest").alias("shingle")))
    near = texts.select("a", "level", F.col("b").alias("y"), F.col("size").alias("size_y"), F.col("component").alias("class_y"),
                        rarest("lowest_far").alias("shingle"))
    return (far.join(near, ["a", "level", "shingle"])
            .filter((F.col("class_x") != F.col("class_y")) & (F.least("size_x", "size_y") >= similarity * F.greatest("size_x", "size_y")))
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())


def components(space: Workspace, links: DataFrame, name: str) -> DataFrame:
    """(node, component) of every linked node, the component being its smallest node.

    Each round a node takes the smallest label around it and then that label's own label, so long
    chains shorten by halves.  Labels are written to the shared folder each round.
    """
    edges = space.checkpoint(links.select(F.col("a").alias("x"), F.col("b").alias("y")).union(links.select("b", "a")).distinct(), f"{name}-edges")
    labels = space.checkpoint(edges.groupBy("x").agg(F.least("x", F.min("y")).alias("label")), f"{name}-0")
    for i in count(1):
        near = edges.join(labels.select(F.col("x").alias("y"), "label"), "y").groupBy("x").agg(F.min("label").alias("near"))
        step = labels.join(near, "x").select("x", "label", F.least("label", "near").alias("best"))
        jump = labels.select(F.col("x").alias("best"), F.col("label").alias("beyond"))
        after = space.checkpoint(step.join(jump, "best").select("x", F.least("best", "beyond").alias("label"), F.col("label").alias("was")), f"{name}-{i}")
        labels = after.select("x", "label")
        if after.filter("label <> was").isEmpty():
            return labels.select(F.col("x").alias("node"), F.col("label").alias("component"))


def near_duplicate_classes(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The class of every document: doc_id, class_id (smallest id in the class) and kept (one document a class).

    Classes are the connected groups of documents whose multisets of five-word shingles have a
    weighted Jaccard similarity of at least 0.8.  Documents with equal words are one node.  The
    members of a band group are compared with its centre, the one that meets most others in all its
    groups; pairs beside the centre are compared if they share enough of what sets them apart from it.
    Texts without words (null, empty or blank) are alone in their class.  Repeated rows share a
    class and come back repeated; other columns are ignored; an empty table gives an empty result.
    """
    space = Workspace(spark, "near-duplicates")
    everything = space.checkpoint(prints(docs), "prints")
    copies = everything.select("doc_id", F.coalesce("copy", F.col("doc_id").cast("string")).alias("copy"))
    nodes = copies.groupBy("copy").agg(F.min("doc_id").alias("node"))
    nodes = space.checkpoint(copies.join(nodes, "copy").select("doc_id", "node"), "nodes")
    keys = everything.filter("size > 0").select("doc_id", "bands").join(nodes.filter("doc_id = node").distinct(), "doc_id").dropDuplicates(["doc_id"])
    near = space.checkpoint(
        keys.select("doc_id", F.explode("bands").alias("band"))
        .withColumn("texts", F.count("*").over(Window.partitionBy("band"))).filter("texts > 1"), "groups")
    meets = near.groupBy("doc_id").agg(F.sum("texts").alias("meets"))
    centres = near.join(meets, "doc_id").groupBy("band").agg(F.max_by("doc_id", F.struct("meets", -F.col("doc_id"))).alias("a"))
    around = space.checkpoint(near.join(centres, "band").select("a", F.col("doc_id").alias("b")).filter("a <> b").distinct(), "around")
    sets = everything.select("doc_id", "members").hint("merge").join(  # one plan at every size, so small runs foretell large ones
        around.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "doc_id").dropDuplicates(["doc_id"])
    sets = space.checkpoint(sets, "sets")
    tried = space.checkpoint(overlaps(around, sets).select("a", "b", "similar", "cost", "level"), "tried")
    classes = components(space, tried.filter("similar"), "classes")
    beside = space.checkpoint(pairs_beside_centres(tried, sets, classes), "beside")
    late = overlaps(beside, sets).filter("similar")
    for end in "a", "b":  # links between texts of different classes merge the classes
        late = (late.select("a", "b").join(classes.select(F.col("node").alias(end), "component"), end, "left")
                .withColumn(end, F.coalesce("component", end)))
    merged = components(space, late, "merged").select(F.col("node").alias("first_class"), F.col("component").alias("merged"))
    return (nodes.join(classes, "node", "left").withColumn("first_class", F.coalesce("component", "node"))
            .join(merged, "first_class", "left").select("doc_id", F.coalesce("merged", "first_class").alias("class_id"))
            .withColumn("kept", F.col("doc_id") == F.col("class_id")))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of the whole corpus."""
    return near_duplicate_classes(spark, spark.read.parquet(f"{tables_dir}/documents.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each near-duplicate class, whole."""
    dropped = near_duplicate_classes(spark, docs).filter("not kept").select("doc_id").distinct()
    return docs.hint("merge").join(dropped, "doc_id", "left_anti").select(*docs.columns)
