"""Exact nearest neighbours inside one table of vectors.

Vectors are grouped around pivots taken from the table.  A first search inside a vector's own group gives a
distance to beat; by the triangle inequality only groups whose ring around their pivot comes that close are
searched as well.  Tasks hold one group of at most about CELL_ROWS vectors and stream the others past it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.session import Workspace

CELL_ROWS = 4096
TILE_ROWS = 256
TIE = 1e-6
"""Distances this close to the smallest one count as equal; the smallest id wins."""
FOUND = "id string, match_id string, distance double"


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distance of every row of `a` to every row of `b`, summed dimension by dimension."""
    total = np.zeros((len(a), len(b)))
    for k in range(a.shape[1]):
        total += (a[:, k, None] - b[None, :, k]) ** 2
    return np.sqrt(total)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _ties(ids: list[str], near: np.ndarray, members: list[str]) -> Iterator[tuple[str, str, float]]:
    """Each row's matches that may win: one further off than another only if its id is smaller."""
    near = np.where(np.array(ids, object)[:, None] == np.array(members, object)[None, :], np.inf, near)
    least = near.min(axis=1)
    for i in np.flatnonzero(np.isfinite(least)):
        best = None
        for distance, match in sorted((float(near[i, j]), members[j]) for j in np.flatnonzero(near[i] <= least[i] + TIE)):
            if best is None or match < best:
                best = match
                yield ids[i], match, distance


def _search(width: int):
    """Compare rows that visit a cell with its members, which come first in the sorted stream."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, members, vectors = None, [], []
        for batch in batches:
            cells, visits = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("cell", "visit"))
            edges = np.flatnonzero(np.diff(cells, prepend=-1) | np.diff(visits.astype(np.int8), prepend=2))
            for start, stop in zip(edges, [*edges[1:], len(cells)]):
                if cells[start] != cell:
                    cell, members, vectors = cells[start], [], []
                for at in range(start, stop, TILE_ROWS if visits[start] else stop - start):
                    part = batch.slice(at, min(TILE_ROWS, stop - at) if visits[start] else stop - at)
                    ids, own = part.column("id").to_pylist(), _matrix(part.column("vector"), width)
                    if not visits[start]:
                        members, vectors = members + ids, [*vectors, own]
                        continue
                    vectors = [np.concatenate(vectors)]
                    found = list(_ties(ids, distances(own, vectors[0]), members))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([f[i] for f in found], t) for i, t in enumerate((pa.string(), pa.string(), pa.float64()))],
                        ["id", "match_id", "distance"])
    return run


def nearest_others(spark: SparkSession, rows: DataFrame, width: int) -> DataFrame:
    """id, match_id and distance: for every row the nearest one with another id, ties to the smallest id.

    `rows` has id (string) and vector (`width` finite doubles).  A row without another has no result.
    """
    ws = Workspace(spark, "nearest")
    rows = ws.checkpoint(rows.select("id", "vector"), "vectors")
    n_pivots = max(1, int(np.ceil(np.sqrt(rows.count()))))
    pivots = np.array([r["vector"] for r in rows.orderBy(F.xxhash64("id"), "id").limit(n_pivots).collect()]).reshape(-1, width)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TILE_ROWS):
                part = batch.slice(at, TILE_ROWS)
                off = distances(_matrix(part.column("vector"), width), pivots)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(off.argmin(axis=1)), pa.array(off.min(axis=1))],
                                                 ["id", "vector", "pivot", "off"])

    placed = ws.checkpoint(rows.mapInArrow(place, "id string, vector array<double>, pivot long, off double"), "placed")
    # Crowded groups are cut into several cells with the same pivot.
    parts = placed.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / CELL_ROWS).alias("parts"))
    cell = F.col("pivot") + n_pivots * F.pmod(F.xxhash64("id"), F.col("parts"))
    placed = ws.checkpoint(placed.join(parts, "pivot").select("id", "vector", "off", cell.alias("cell")), "cells")
    rings = placed.groupBy("cell").agg(F.min("off").alias("inner"), F.max("off").alias("outer")).toPandas()
    cells, inner, outer = (rings[c].to_numpy() for c in ("cell", "inner", "outer"))

    def search(visitors: DataFrame) -> DataFrame:
        both = placed.select("cell", F.lit(False).alias("visit"), "id", "vector").union(visitors.select("cell", F.lit(True), "id", "vector"))
        return both.repartition("cell").sortWithinPartitions("cell", "visit").mapInArrow(_search(width), FOUND)

    def visit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send each row to the other cells that may hold a vector nearer than the one found."""
        for batch in batches:
            for at in range(0, batch.num_rows, TILE_ROWS):
                part = batch.slice(at, TILE_ROWS)
                off = distances(_matrix(part.column("vector"), width), pivots)[:, cells % n_pivots]
                beat = part.column("beat").to_numpy(zero_copy_only=False)[:, None]
                gap = np.maximum(off - outer, inner - off)
                reach = (gap <= beat + 2 * TIE + 1e-9 * off) & (cells != part.column("cell").to_numpy(zero_copy_only=False)[:, None])
                row, target = np.nonzero(reach)
                taken = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([pa.array(cells[target]), taken.column("id"), taken.column("vector")], ["cell", "id", "vector"])

    own = ws.checkpoint(search(placed), "own_cell")
    beaten = placed.join(own.groupBy("id").agg(F.min("distance").alias("beat")), "id", "left").select(
        "id", "vector", "cell", F.coalesce("beat", F.lit(float("inf"))).alias("beat"))
    visitors = ws.checkpoint(beaten.mapInArrow(visit, "cell long, id string, vector array<double>"), "visits")
    found = own.union(search(visitors)).groupBy("id").agg(F.min("distance").alias("distance"), F.collect_list(F.struct("match_id", "distance")).alias("found"))
    ties = F.filter("found", lambda f: f["distance"] <= F.col("distance") + TIE)
    return found.select("id", F.array_min(F.transform(ties, lambda f: f["match_id"])).alias("match_id"), "distance")
