"""Mixing overlapping sources to target weights by min-cost flow.

Documents are counted by membership pattern (the set of sources a document belongs to).  A small
flow network routes each pattern's words to the sources' quotas; taking a pattern's words a
second or third time costs more each time, so text is repeated only where a quota needs it.
Seeded draws then decide which documents carry each pattern's extra copy.
"""

from __future__ import annotations

from collections import deque

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.session import Workspace

COPY_COSTS = (0, 1, 3)
"""Cost of a word's first, second and third copy: convex, so no word is repeated before all are used once."""
SPLIT = 1024
POOL = 1000
WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def quotas(sizes: dict, weights: dict, copies: int = len(COPY_COSTS)) -> dict:
    """Share the sum of `sizes` by weight, no source above `copies` times its size; excess is reshared by weight."""
    left, open_, out = float(sum(sizes.values())), [s for s in sizes if sizes[s] > 0], {s: 0.0 for s in sizes}
    while open_:
        total = sum(weights[s] for s in open_)
        full = [s for s in open_ if left * weights[s] / total >= copies * sizes[s]]
        if not full:
            return out | {s: left * weights[s] / total for s in open_}
        for s in full:
            out[s] = float(copies * sizes[s])
            left -= out[s]
        open_ = [s for s in open_ if s not in full]
    return out


def route_words(patterns: dict[tuple, int], targets: dict) -> dict[tuple, int]:
    """Words to take from each pattern so that the sources' quotas are met at the least repetition cost.

    Successive shortest paths on: start -> pattern (one arc for each copy, at its cost) -> source -> end.
    The network has one node for each pattern and source, however many documents there are.
    """
    arcs: list[list] = []  # [to, capacity, cost]; the reverse arc is at index ^ 1
    out: dict = {}

    def arc(a, b, capacity, cost):
        for x, y, c, w in ((a, b, capacity, cost), (b, a, 0, -cost)):
            out.setdefault(x, []).append(len(arcs))
            arcs.append([y, c, w])

    for pattern, size in patterns.items():
        for cost in COPY_COSTS:
            arc("start", ("pattern", pattern), size, cost)
        for source in pattern:
            arc(("pattern", pattern), ("source", source), len(COPY_COSTS) * size, 0)
    for source, target in targets.items():
        arc(("source", source), "end", round(target), 0)
    while True:
        best, back, queue, queued = {"start": 0}, {}, deque(["start"]), {"start"}
        while queue:
            node = queue.popleft()
            queued.discard(node)
            for i in out.get(node, ()):
                to, capacity, cost = arcs[i]
                if capacity > 0 and best[node] + cost < best.get(to, float("inf")):
                    best[to], back[to] = best[node] + cost, i
                    if to not in queued:
                        queue.append(to)
                        queued.add(to)
        if "end" not in best:
            break
        path, node = [], "end"
        while node != "start":
            path.append(back[node])
            node = arcs[back[node] ^ 1][0]
        moved = min(arcs[i][1] for i in path)
        for i in path:
            arcs[i][1] -= moved
            arcs[i ^ 1][1] += moved
    return {p: sum(arcs[i ^ 1][1] for i in out["start"] if arcs[i][0] == ("pattern", p)) for p in patterns}


def _fill(pool: pd.DataFrame) -> pd.DataFrame:
    """Extra copies of one pattern's last undecided documents: in seeded order, those that still fit.

    Where a document is too long for what is wanted, shorter ones are repeated instead.
    """
    pool = pool.sort_values(["draw", "size", "doc_id"])
    left, extra = int(pool["wanted"].iloc[0]), [0] * len(pool)
    for _ in range(len(COPY_COSTS) - int(pool["copies"].iloc[0])):
        for i, size in enumerate(pool["size"]):
            if size <= left:
                extra[i] += 1
                left -= size
    return pool.assign(extra=extra)[["doc_id", "extra"]]


def plan_copies(sized: DataFrame, wanted: dict[tuple, int], sizes: dict[tuple, int]) -> tuple[DataFrame, DataFrame]:
    """Decide each document's number of copies.

    `sized` has doc_id, pattern, size and draw (a seeded uniform long).  A pattern that needs r and a
    part times its words gives every document r copies; those with the lowest draws get one more.
    The cut in the draws is found by counting words in ever finer ranges, at most SPLIT rows a
    pattern each time; the at most POOL documents left around it are filled in one by one.

    Returns one row a pattern (pattern, copies, cut: draws below get one more) and one row for each
    document around the cut (doc_id, extra).
    """
    spark = sized.sparkSession
    state = {p: {"copies": wanted[p] // sizes[p], "left": wanted[p] % sizes[p], "low": 0, "high": 1 << 60}
             for p in wanted if sizes[p] > 0}
    schema = "pattern array<string>, low long, high long, wanted long, copies long"

    def ranges(patterns):
        return F.broadcast(spark.createDataFrame(
            [(list(p), state[p]["low"], state[p]["high"], state[p]["left"], state[p]["copies"]) for p in patterns], schema))

    def inside(patterns):
        return sized.join(ranges(patterns), "pattern").filter(
            (F.col("size") > 0) & (F.col("draw") >= F.col("low")) & (F.col("draw") < F.col("high")))

    unsettled = [p for p in state if state[p]["left"]]
    while unsettled:
        counts: dict = {}
        for r in (inside(unsettled).groupBy("pattern", F.expr("(draw - low) div greatest((high - low) div %d, 1)" % SPLIT).alias("part"))
                  .agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()):
            counts.setdefault(tuple(r["pattern"]), {})[r["part"]] = (r["size"], r["n"])
        again = []
        for p in unsettled:
            s = state[p]
            width, parts, at = max((s["high"] - s["low"]) // SPLIT, 1), sorted(counts.get(p, {})), 0
            n = sum(counts[p][x][1] for x in parts)
            while n > POOL and at < len(parts) and counts[p][parts[at]][0] <= s["left"]:
                s["left"] -= counts[p][parts[at]][0]
                n -= counts[p][parts[at]][1]
                at += 1
            if at:
                s["low"] += (parts[at - 1] + 1) * width
            if n > POOL and width > 1:
                last, seen = at, counts[p][parts[at]][1]
                while last + 1 < len(parts) and seen + counts[p][parts[last + 1]][1] <= POOL:
                    last += 1
                    seen += counts[p][parts[last]][1]
                s["high"] = min(s["high"], s["low"] - (parts[at - 1] + 1 if at else 0) * width + (parts[last] + 1) * width)
                if seen > POOL:
                    again.append(p)
        unsettled = again
    cuts = spark.createDataFrame([(list(p), s["copies"], s["low"]) for p, s in state.items()],
                                 "pattern array<string>, copies long, cut long")
    rest = [p for p in state if state[p]["left"]]
    if not rest:
        return cuts, spark.createDataFrame([], "doc_id long, extra long")
    return cuts, (inside(rest).select("pattern", "doc_id", "size", "draw", "wanted", "copies").groupBy("pattern")
                  .applyInPandas(_fill, "doc_id long, extra long"))


def plan_mix(spark: SparkSession, docs: DataFrame, members: Column, weights=None, seed: int = 7) -> tuple[DataFrame, dict]:
    """Choose how often each document appears in the mix.

    `members` gives a document's sources as an array (null elements allowed); `weights` maps sources to
    weights, by default 1, 2, 3 and again by code point with null last.  The quotas share all words.
    Returns each input row as the struct `row` with its `size` in words and its `copies` (0 to 3), and each
    source's size and quota.

    Null texts have size 0 and, like all texts without words, no copies.  Rows with one id are taken equally
    often; repeated rows with ids of their own are chosen one by one.  An empty table gives an empty mix.
    """
    def label(s: Column) -> Column:  # sources as strings that sort by code point, null last
        return F.when(s.isNull(), F.lit("n")).otherwise(F.concat(F.lit("="), s))

    keys = docs.select(
        F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), count_words(F.col("text")).alias("size"),
        F.array_sort(F.array_distinct(F.transform(members, label))).alias("pattern"),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 4).alias("draw"))
    sized = Workspace(spark, "mix").checkpoint(keys.drop("row"), "sizes")
    patterns = {tuple(r["pattern"]): r["size"] for r in sized.groupBy("pattern").agg(F.sum("size").alias("size")).collect()}
    names = sorted({s for p in patterns for s in p}, key=lambda s: (s[0] == "n", s))
    weights = {s: i % 3 + 1 for i, s in enumerate(names)} if weights is None else {
        s: weights.get(None if s == "n" else s[1:], 0) for s in names}
    sizes = {s: sum(n for p, n in patterns.items() if s in p) for s in names}
    targets = quotas(sizes, weights)
    if any(len(p) > 1 for p in patterns):  # words shared by sources count once in what the mix takes
        scale = sum(patterns.values()) / max(sum(sizes.values()), 1)
        targets = {s: t * scale for s, t in targets.items()}
    cuts, around = plan_copies(sized, route_words(patterns, targets), patterns)
    around = around.groupBy("doc_id").agg(F.max("extra").alias("extra"))
    taken = F.col("copies") + F.coalesce(F.col("extra"), (F.col("draw") < F.col("cut")).cast("long"))
    chosen = (keys.join(F.broadcast(cuts), "pattern", "left").join(F.broadcast(around), "doc_id", "left")
              .select("row", "size", F.when(F.col("size") > 0, taken).otherwise(F.lit(0)).cast("long").alias("copies")))
    return chosen, {None if s == "n" else s[1:]: (sizes[s], targets[s]) for s in names}


def mix(spark: SparkSession, docs: DataFrame, members: Column, weights=None, seed: int = 7) -> tuple[DataFrame, dict]:
    """The input rows with `copies`, how often each appears in the mix; see `plan_mix`.  A column of that name is replaced."""
    chosen, sources = plan_mix(spark, docs, members, weights, seed)
    return chosen.select(*(F.col("row")[c].alias(c) for c in docs.columns if c != "copies"), "copies"), sources


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "source")
    chosen, sources = plan_mix(spark, docs, F.array("source"))
    table = spark.createDataFrame([(s, n, t) for s, (n, t) in sources.items()], "_source string, source_size long, target double")
    return (chosen.join(F.broadcast(table), F.col("row.source").eqNullSafe(F.col("_source")))
            .select("row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "row.source"))


def mix_corpus(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents of the mix, each row repeated as often as it is taken, with their columns as they are.

    Documents without words (null, empty or blank texts) are in no mix; an empty table gives an empty one.
    """
    chosen, _ = plan_mix(spark, docs, F.array("source"))
    return (chosen.filter("copies > 0").select("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
            .select(*(F.col("row")[c].alias(c) for c in docs.columns)))
