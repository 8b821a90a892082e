"""The prefix trie of a set of conversations, with totals over every subtree.

Conversations that start alike share the nodes of their common turns.  Totals are rolled up by centroid
decomposition of the parent edges: take the node whose removal leaves no piece with more than half of a
component's turns, total what lies at or below it, add that along the path from it to the component's top,
and go on with the pieces.  Even a chain of a million turns takes about twenty such steps.  Large components
are split side by side in Spark; pieces of up to SMALL turns are finished in one task each.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.operators.ranking import with_row_index
from ridgeline.session import Workspace

SMALL = 1024
"""Turns, counted once per conversation, that a component may have when one task finishes it."""
STRETCH = 4096
"""Turns of one conversation whose running hash is taken in one go."""
WORD = r"[^\x20\x09-\x0D]+"
NODE = "node binary, n_leaves long, saved_tokens long"


def number_turns(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """conv_id, position (from 0, gapless), role and text of every turn, in the order of `turn`, null first.

    Null roles and texts become empty; turns with one number follow their roles and texts; repeated rows are
    turns of their own.  No task holds a whole conversation.
    """
    plain = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    ordered = with_row_index(spark, plain, ["conv_id", "turn", "role", "text"], "at")
    return (ordered.join(ordered.groupBy("conv_id").agg(F.min("at").alias("start")), "conv_id")
            .select("conv_id", (F.col("at") - F.col("start")).alias("position"), "role", "text"))


def _node(one: Column, two: Column) -> Column:
    return F.unhex(F.md5(F.concat_ws(",", one, two)))


def _prefixes(turns: DataFrame) -> DataFrame:
    """Per turn: the node of the conversation up to it, that of the turn before it and that of the first turn.

    A node is known by the exclusive or of two hashes of each turn with its place.
    """
    hashed = turns.select(
        "conv_id", (F.col("position") + 1).alias("depth"), F.regexp_count("text", F.lit(WORD)).cast("long").alias("n_words"),
        F.xxhash64("position", "role", "text").alias("one"), F.xxhash64("text", "role", "position", F.lit(1)).alias("two"),
        F.floor(F.col("position") / STRETCH).alias("stretch"))
    inside = Window.partitionBy("conv_id", "stretch").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = (hashed.groupBy("conv_id", "stretch").agg(F.bit_xor("one").alias("c1"), F.bit_xor("two").alias("c2"))
               .select("conv_id", "stretch", F.bit_xor("c1").over(before).alias("c1"), F.bit_xor("c2").over(before).alias("c2"))
               .filter("stretch > 0"))
    whole = hashed.groupBy("conv_id").agg(F.max("depth").alias("last"), *(
        F.max(F.when(F.col("depth") == 1, F.col(c))).alias(f"first_{c}") for c in ("one", "two")))

    def up_to(c: str, carry: str) -> Column:
        return F.bit_xor(c).over(inside).bitwiseXOR(F.coalesce(carry, F.lit(0)))

    return (hashed.join(carried, ["conv_id", "stretch"], "left").join(whole, "conv_id")
            .withColumn("p1", up_to("one", "c1")).withColumn("p2", up_to("two", "c2"))
            .select("conv_id", "depth", "last", "n_words", _node(F.col("p1"), F.col("p2")).alias("node"),
                    _node(F.col("p1").bitwiseXOR(F.col("one")), F.col("p2").bitwiseXOR(F.col("two"))).alias("parent"),
                    _node(F.col("first_one"), F.col("first_two")).alias("first")))


def _finish(top: bytes, children: dict, weight: dict, value: dict, found: dict) -> tuple[int, int]:
    """Roll up a component by its centroids; returns its totals and adds each node's to `found`."""
    path = [top]
    while True:  # the centroid is the lowest node with more than half of the weight
        heavy = next((c for c in children.get(path[-1], ()) if c in weight and 2 * weight[c] > weight[top]), None)
        if heavy is None:
            break
        path.append(heavy)
    centre = path.pop()
    cut = weight.pop(centre)
    below = [value[centre], *(_finish(c, children, weight, value, found) for c in children.get(centre, ()) if c in weight)]
    totals = sum(b[0] for b in below), sum(b[1] for b in below)
    for node in (centre, *path):
        had = found.get(node, (0, 0))
        found[node] = had[0] + totals[0], had[1] + totals[1]
    if not path:
        return totals
    for node in path:
        weight[node] -= cut
    rest = _finish(top, children, weight, value, found)
    return totals[0] + rest[0], totals[1] + rest[1]


def _finish_components(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["component", "node", "parent", "weight", "n_leaves", "saved_tokens"]
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in names)))
    found: dict[bytes, tuple[int, int]] = {}

    def out() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), *(pa.array([v[i] for v in found.values()], pa.int64()) for i in (0, 1))],
                                          ["node", "n_leaves", "saved_tokens"])

    for component, members in groupby(rows, itemgetter(0)):
        children, weight, value = {}, {}, {}
        for _, node, parent, w, leaves, saved in members:
            children.setdefault(parent, []).append(node)
            weight[node], value[node] = w, (leaves, saved)
        _finish(component, children, weight, value, found)
        if len(found) > 10_000:
            yield out()
            found.clear()
    yield out()


def _roll_up(space: Workspace, nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """n_leaves and saved_tokens of every node, summed over its subtree.

    `nodes` has node, parent, depth, conv_id (any conversation through it), weight (turns at or below it, over
    all conversations), component (its top node) and its own n_leaves and saved_tokens.
    """
    own = [F.col("n_leaves"), F.col("saved_tokens")]
    done, step = [], 0
    while True:
        sizes = nodes.groupBy("component").agg(F.max("weight").alias("whole"))
        large = space.checkpoint(sizes.filter(F.col("whole") > SMALL), f"large-{step}")
        done.append(nodes.join(large, "component", "left_anti")
                    .select("component", "node", "parent", "weight", *own).repartition("component")
                    .sortWithinPartitions("component").mapInArrow(_finish_components, NODE))
        if large.isEmpty():
            break
        heavy = nodes.join(large, "component").withColumn("upper", 2 * F.col("weight") > F.col("whole"))
        centres = heavy.filter("upper").groupBy("component").agg(
            F.max(F.struct("depth", "node", "weight")).alias("centre"))
        # A node's conversation tells through which child of the centroid it hangs, if it hangs below it at all.
        branch = turns.select("conv_id", (F.col("depth") - 1).alias("centre_depth"), F.col("parent").alias("via"), F.col("node").alias("child"))
        placed = heavy.join(centres, "component").withColumn("centre_depth", F.col("centre.depth")).join(branch, ["conv_id", "centre_depth"], "left")
        is_centre = F.col("node") == F.col("centre.node")
        below = (F.col("depth") > F.col("centre_depth")) & F.coalesce(F.col("via") == F.col("centre.node"), F.lit(False))
        placed = space.checkpoint(placed.select("*", is_centre.alias("is_centre"), below.alias("below")), f"split-{step}")
        totals = placed.filter("is_centre or below").groupBy("component").agg(*(F.sum(c).alias(f"sum_{i}") for i, c in enumerate(own)))
        done.append(placed.filter("upper").join(totals, "component").select(
            "node", F.col("sum_0").alias("n_leaves"), F.col("sum_1").alias("saved_tokens")))
        nodes = placed.filter("not is_centre").select(
            "node", "parent", "depth", "conv_id", F.when(F.col("below"), F.col("child")).otherwise(F.col("component")).alias("component"),
            (F.col("weight") - F.when(F.col("upper"), F.col("centre.weight")).otherwise(0)).alias("weight"), *own)
        step += 1
    rolled = done[0]
    for part in done[1:]:
        rolled = rolled.union(part)
    return rolled.groupBy("node").agg(*(F.sum(c).alias(c) for c in ("n_leaves", "saved_tokens")))


def _id_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring ids of a node as one piece of text."""
    for batch in batches:
        rows = zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist())
        lists = [(node, [c for _, c in ids]) for node, ids in groupby(rows, itemgetter(0))]
        yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in lists], pa.binary()), pa.array([i[0] for _, i in lists], pa.int64()),
                                          pa.array([",".join(map(str, i)) for _, i in lists])], ["node", "start", "ids"])


def _hash_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each node's ids, from pieces that arrive in order."""
    rows = (row for batch in batches for row in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()))
    for node, pieces in groupby(rows, itemgetter(0)):
        digest = sha256(next(pieces)[1].encode())
        for _, ids in pieces:
            digest.update(f",{ids}".encode())
        yield node, digest.hexdigest()


def _end_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = []

    def out() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([n for n, _ in found], pa.binary()), pa.array([d for _, d in found], pa.string())], ["node", "ends_sha256"])

    for row in _hash_lists(batches):
        found.append(row)
        if len(found) == 10_000:
            yield out()
            found.clear()
    yield out()


def conversation_trie(spark: SparkSession, turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations, the empty one included.

    `turns` has conv_id, position (from 0, gapless), role and text, none null; `conversations` lists every
    conv_id once, also those without turns.  Returns conv_id (the smallest that begins so), depth in turns,
    parent_conv_id, n_convs, n_children, and over the subtree n_leaves and saved_tokens, the words that need not
    be read again when each node is read once; ends_sha256 digests the ids that end at the node.  Equal
    conversations share all nodes.  Without conversations there are no nodes.
    """
    space, empty = Workspace(spark, "conversation-trie"), _node(F.lit(0), F.lit(0))
    turns = space.checkpoint(_prefixes(turns), "turns")
    grouped = space.checkpoint(turns.groupBy("node", "parent", "first", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("n_words").alias("n_words"),
        F.sum(F.col("last") - F.col("depth") + 1).alias("weight")), "nodes")
    children = grouped.groupBy("parent").agg(F.count(F.lit(1)).alias("n_children")).withColumnRenamed("parent", "node")
    nodes = space.checkpoint(grouped.join(children, "node", "left").fillna(0, ["n_children"]), "linked")
    rolled = space.checkpoint(_roll_up(space, nodes.select(
        "node", "parent", "depth", "conv_id", F.col("first").alias("component"), "weight",
        (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("n_words")).alias("saved_tokens")), turns), "totals")

    no_turns = conversations.join(turns.select("conv_id").distinct(), "conv_id", "left_anti").select(empty.alias("node"), "conv_id")
    ends = (turns.filter("depth = last").select("node", "conv_id").union(no_turns)
            .repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
            .mapInArrow(_id_lists, "node binary, start long, ids string")
            .repartition("node").sortWithinPartitions("node", "start").mapInArrow(_end_digests, "node binary, ends_sha256 string"))

    # The root parts the components, so its totals are theirs.
    top = nodes.filter("depth = 1").join(rolled, "node").agg(
        F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")).first()
    everyone = conversations.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"))
    root = everyone.filter("n_convs > 0").select(
        empty.alias("node"), "conv_id", F.lit(0).cast("long").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"), "n_convs",
        F.lit(top["n_children"]).cast("long").alias("n_children"), F.lit(top["n_leaves"] or 1).cast("long").alias("n_leaves"),
        F.lit(top["saved_tokens"] or 0).cast("long").alias("saved_tokens"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")).union(root.select("node", "conv_id"))
    below = (nodes.join(parents, "parent").join(rolled, "node")
             .select("node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"))
    return below.union(root).join(ends, "node", "left").fillna(sha256().hexdigest(), ["ends_sha256"]).drop("node")
