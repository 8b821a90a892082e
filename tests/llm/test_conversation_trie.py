"""The prefix trie against dictionaries of prefixes, with large components split in Spark and without."""

import hashlib
import random
import re

import pytest

from ridgeline.llm import conversation_trie as trie


def brute_force(conversations):
    """Node by node: every prefix, its members, and sums over the prefixes that extend it."""
    members = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    children, leaves, saved = {}, {}, {}
    for node in sorted(members, key=len, reverse=True):
        kids = children.get(node, [])
        own = (len(members[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[k] for k in kids) or 1
        saved[node] = own + sum(saved[k] for k in kids)
        if node:
            children.setdefault(node[:-1], []).append(node)
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(children.get(n, [])), leaves[n], saved[n],
                   hashlib.sha256(",".join(map(str, sorted(c for c in m if len(conversations[c]) == len(n)))).encode()).hexdigest())
                  for n, m in members.items())


@pytest.mark.parametrize("small", [8, 1024])
def test_trie_equals_brute_force(spark, monkeypatch, small):
    monkeypatch.setattr(trie, "SMALL", small)
    monkeypatch.setattr(trie, "STRETCH", 5)
    rng = random.Random(9)
    # Made-up chat turns.
    turn = [("user", "a b"), ("", ""), ("bot", "ü  c\n d"), ("user", "a"), ("usera", " b")]
    conversations = {i: [rng.choice(turn[:2]) for _ in range(rng.randrange(4))] + [rng.choice(turn) for _ in range(rng.randrange(5))] for i in range(-3, 60)}
    conversations |= {100 + i: [turn[0]] * 40 for i in range(12)} | {200: [turn[0]] * 37 + [turn[1]], 201: []}
    rows = [(c, p, *t) for c, turns in conversations.items() for p, t in enumerate(turns)]
    found = trie.conversation_trie(spark, spark.createDataFrame(rows, "conv_id long, position long, role string, text string").repartition(3),
                                   spark.createDataFrame([(c,) for c in conversations], "conv_id long")).fillna(-1, ["parent_conv_id"])
    assert found.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert sorted(map(tuple, found.collect())) == brute_force(conversations)


def test_numbered_turns_and_empty_tables(spark):
    # Made-up chat turns, with null and repeated turn numbers.
    rows = [(1, 2, "b", "y", "x"), (1, None, None, "z", "x"), (1, 2, "b", None, "x"), (1, 2, "b", "y", "x"), (2, 7, "a", "w", "x"), (None, 1, "a", "v", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, position string")
    got = sorted(map(tuple, trie.number_turns(spark, turns).collect()))
    assert got == [(1, 0, "", "z"), (1, 1, "b", ""), (1, 2, "b", "y"), (1, 3, "b", "y"), (2, 0, "a", "w")]
    empty = trie.number_turns(spark, turns.limit(0))
    assert trie.conversation_trie(spark, empty, empty.select("conv_id")).count() == 0
    assert [tuple(r) for r in trie.conversation_trie(spark, empty, turns.select("conv_id").distinct().filter("conv_id = 2")).collect()] == [
        (2, 0, None, 1, 0, 1, 0, hashlib.sha256(b"2").hexdigest())]
