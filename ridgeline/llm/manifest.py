"""A Merkle manifest of a dataset: one root digest vouches for every row, and short proofs check single rows.

Each part of the dataset (a language, a shard) has a tree of its own, and the parts' roots form one more
tree.  Only every LEVELS-th level is written.  A proof is taken from the top down: each aligned subtree
between two written levels is computed again from its stored nodes, hands its siblings on to the proofs
below, and is dropped.  A task never holds more than one subtree of FAN ** LEVELS nodes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.operators.ranking import with_row_index
from ridgeline.session import Workspace

FAN = 8
LEVELS = 3
"""Levels from one written level to the next."""
BLOCK = FAN ** LEVELS
SIZE = 32


def row_digest(columns: list[str | Column]) -> Column:
    """SHA-256 over the values as text, each with its length in front; null differs from every text."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def join_digests(digests: bytes) -> bytes:
    """The digest of several digests, which count as hexadecimal text."""
    return sha256(digests.hex().encode()).digest()


def fold(digest: bytes, places: list[int], siblings: list[bytes]) -> bytes:
    """The root that follows from a leaf and its proof: its place in each run and the run's other nodes."""
    for place, others in zip(places, siblings):
        digest = join_digests(others[:SIZE * place] + digest + others[SIZE * place:])
    return digest


def _subtree(digests: list[bytes], n: int) -> list[list[bytes]]:
    """Levels of one aligned subtree, from its stored nodes to the next stored level.

    `n` is the number of nodes on the tree's whole level; where one is left, the tree ends.
    """
    levels = [digests]
    while n > 1 and len(levels) <= LEVELS:
        below = levels[-1]
        levels.append([join_digests(b"".join(below[i:i + FAN])) for i in range(0, len(below), FAN)])
        n = -(-n // FAN)
    return levels


def _blocks(rows: pa.RecordBatch) -> Iterator[tuple[int, pa.StructArray, list[list[bytes]]]]:
    """Each stored block's row number, nodes and levels."""
    nodes = rows.column("nodes")
    for i, n in enumerate(rows.column("n").to_pylist()):
        block = nodes[i].values
        yield i, block, _subtree(block.field("digest").to_pylist(), n)


def _tops(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The node above each block, as a node of the next written level."""
    for rows in batches:
        tops = [levels[-1][0] for _, _, levels in _blocks(rows)]
        n = [-(-n // BLOCK) for n in rows.column("n").to_pylist()]
        yield pa.RecordBatch.from_arrays([rows.column("tree"), pa.array(n, pa.int64()), rows.column("block"),
                                          pa.array(tops, pa.binary())], ["tree", "n", "position", "digest"])


def _proofs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Proofs of a block's nodes: siblings inside the block, then the proof of the node above it."""
    for rows in batches:
        trees, above = rows.column("tree").to_pylist(), [rows.column(c).to_pylist() for c in ("roots", "places", "siblings")]
        for i, block, levels in _blocks(rows):
            roots, upper_places, upper_siblings = (column[i] for column in above)
            runs = [[b"".join(level[j:j + FAN]) for j in range(0, len(level), FAN)] for level in levels[:-1]]
            places, siblings = [], []
            for at in range(len(block)):
                own, others = [], []
                for run in runs:
                    at, place = divmod(at, FAN)
                    own.append(place)
                    others.append(run[at][:SIZE * place] + run[at][SIZE * (place + 1):])
                places.append(own + upper_places)
                siblings.append(others + upper_siblings)
            yield pa.RecordBatch.from_arrays(
                [pa.array([trees[i]] * len(block), pa.int64()), block.field("position"), block.field("digest"), block.field("row"),
                 pa.array([roots] * len(block), pa.list_(pa.binary())), pa.array(places, pa.list_(pa.int32())),
                 pa.array(siblings, pa.list_(pa.binary()))],
                ["tree", "position", "digest", "row", "roots", "places", "siblings"])


def _grow(space: Workspace, nodes: DataFrame, name: str) -> tuple[list[DataFrame], DataFrame]:
    """Write the levels of all trees that are kept, lowest first, and return them with the trees' roots."""
    levels = []
    while True:
        blocks = nodes.groupBy("tree", "n", F.floor(F.col("position") / BLOCK).alias("block")).agg(
            F.sort_array(F.collect_list(F.struct("position", "digest", "row"))).alias("nodes"))
        levels.append(space.checkpoint(blocks, f"{name}-{LEVELS * len(levels)}"))
        tops = levels[-1].mapInArrow(_tops, "tree long, n long, position long, digest binary")
        if levels[-1].filter(F.col("n") > BLOCK).isEmpty():
            return levels, tops
        nodes = tops.withColumn("row", F.lit(None).cast("long"))


def _descend(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """Proofs of the lowest level's nodes, from those of the trees' roots."""
    for blocks in reversed(levels):
        row = blocks.schema["nodes"].dataType.elementType["row"].dataType.simpleString()
        above = blocks.join(above.withColumnRenamed("position", "block"), ["tree", "block"]).mapInArrow(
            _proofs, f"tree long, position long, digest binary, row {row}, roots array<binary>, places array<int>, siblings array<binary>"
        ).select("tree", "position", "digest", "row", "roots", "places", "siblings")
        proofs, above = above, above.drop("digest", "row")
    return proofs


def merkle_proofs(spark: SparkSession, leaves: DataFrame) -> DataFrame:
    """Build the manifest of `leaves` and take the proof of every leaf.

    `leaves` has part, key (order inside the part), digest (32 bytes) and row, a struct of columns to carry
    along.  Returns digest, row, roots (the part's and the dataset's), places and siblings; `fold` leads from
    a digest to the dataset's root.  Parts come in the order of their names, null first.  Null keys come
    first, and equal keys follow their digests, so repeated rows are leaves of their own.  A part of one leaf
    has that leaf as its root.  An empty table has no proofs.
    """
    space = Workspace(spark, "manifest")
    ordered = with_row_index(spark, leaves.select("part", "key", "digest", "row"), ["part", "key", "digest"], "at")
    parts = space.checkpoint(ordered.groupBy("part").agg(F.min("at").alias("tree"), F.count(F.lit(1)).alias("n")), "parts")
    nodes = ordered.join(parts.withColumnRenamed("part", "_part"), F.col("part").eqNullSafe(F.col("_part"))).select(
        "tree", "n", (F.col("at") - F.col("tree")).alias("position"), "digest", "row")
    levels, part_roots = _grow(space, nodes, "level")
    roots = with_row_index(spark, part_roots.select("tree", "digest"), ["tree"], "position")
    top_levels, root = _grow(space, roots.select(
        F.lit(0).cast("long").alias("tree"), F.lit(parts.count()).cast("long").alias("n"), "position", "digest",
        F.col("tree").alias("row")), "root")
    start = root.select("tree", "position", F.array("digest").alias("roots"), F.array().cast("array<int>").alias("places"),
                        F.array().cast("array<binary>").alias("siblings"))
    above = _descend(top_levels, start).select(
        F.col("row").alias("tree"), F.lit(0).cast("long").alias("position"),
        F.concat(F.array("digest"), "roots").alias("roots"), "places", "siblings")
    return _descend(levels, above).drop("tree", "position")


def _verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        row = rows.column("row")
        digests, claims, roots, places, siblings = (
            column.to_pylist() for column in (rows.column("digest"), row.field("claim"), *map(rows.column, ("roots", "places", "siblings"))))
        folded = [fold(*proof) for proof in zip(claims, places, siblings)]
        columns = [[d.hex() for d in digests], [r[0].hex() for r in roots], [r[1].hex() for r in roots],
                   [join_digests(b"".join(s)).hex() for s in siblings], [f.hex() for f in folded],
                   [f == r[1] for f, r in zip(folded, roots)]]
        yield pa.RecordBatch.from_arrays([row.field("doc_id"), *map(pa.array, columns)],
                                         ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])


def verify_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Check texts that came back from elsewhere against the manifest of the documents as they were recorded.

    `docs` has doc_id, source, lang, n_chars and text as recorded, and the returned text in `received`.  Each
    language is a part.  Returns doc_id, the leaf, both roots, a digest of the proof, the root that follows from
    the received text, and whether it is the manifest's.
    """
    digest, claim = (row_digest(["doc_id", "source", "lang", "n_chars", text]) for text in ("text", "received"))
    leaves = docs.select(F.col("lang").alias("part"), F.col("doc_id").alias("key"), digest.alias("digest"),
                         F.struct(F.col("doc_id").cast("long").alias("doc_id"), claim.alias("claim")).alias("row"))
    return merkle_proofs(spark, leaves).mapInArrow(
        _verify, "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
