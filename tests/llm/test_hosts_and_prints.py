"""Hosts judged by their documents' record, and fingerprints joined by length and rare signatures."""

from __future__ import annotations

import random

from ridgeline.llm import fingerprints, host_rules

SCHEMA = "doc_id long, source string, text string"


def test_bad_hosts_lose_their_good_documents(spark):
    """Made-up hosts: large and small ones, good or mostly too short pages, and one page alone."""
    rng = random.Random(4)

    def page(good):
        return " ".join(f"w{rng.randrange(5000)}" for _ in range(80 if good else 10))

    plan = {"large-good": (300, 0.03), "large-bad": (300, 0.9), "small-good": (12, 0.0), "small-bad": (12, 1.0), None: (40, 0.05)}
    rows = [(source, i >= bad * n) for source, (n, bad) in plan.items() for i in range(n)] + [("large-bad", True), ("one-page", False), ("small-bad", True)]
    docs = spark.createDataFrame([(i, source, page(good)) for i, (source, good) in enumerate(rows)], SCHEMA)
    found = {r.doc_id: r for r in host_rules.judge_documents(spark, docs).collect()}
    assert len(found) == len(rows)
    for i, (source, good) in enumerate(rows):
        assert found[i].base_failed == (not good)
        assert found[i].kept == (good and source not in ("large-bad", "small-bad")), (source, good, found[i])
    rate = {r.source: r.failure_rate for r in found.values()}
    assert rate["large-bad"] > 0.85 and rate["small-bad"] < 13 / 13 and rate["one-page"] < rate["small-bad"]


def test_similar_prints_equal_brute_force(spark):
    rng = random.Random(8)
    words = [f"{a}{b}{c}" for a in "bdfgkl" for b in "aeiou" for c in "mnrst"] + fingerprints.COMMON_WORDS[:12] * 6

    def prose(n):
        return [rng.choice(words) for _ in range(n)]

    texts = [prose(rng.choice([8, 60, 200, 400])) for _ in range(30)]
    for i in range(60):  # edited copies, some of them of edited copies
        text = list(rng.choice(texts))
        for _ in range(rng.randint(0, 1 + len(text) // 40)):
            text[rng.randrange(len(text))] = rng.choice(words)
        texts.append(text[:len(text) - rng.choice([0, 0, len(text) // 10])])
    texts = [" ".join(t) for t in texts] + [None, "", " \n", "one"]
    groups = fingerprints.print_groups(spark.createDataFrame([(i, "s", t) for i, t in enumerate(texts)], SCHEMA)).cache()
    rows = groups.collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    sets = {r.doc_id: set(r.marks) for r in rows}
    assert all(r.print_id == min(i for i in sets if sets[i] == sets[r.doc_id]) for r in rows)
    first = sorted({r.print_id for r in rows})
    wanted = {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for b in first for a in first if a < b and sets[a] | sets[b]}
    wanted = {pair: share for pair, share in wanted.items() if share >= 0.8}
    found = {(r.a, r.b): r.likeness for r in fingerprints.similar_prints(groups).collect()}
    assert len(wanted) > 10 and found == wanted
    assert fingerprints.similar_prints(groups.limit(0)).count() == 0
