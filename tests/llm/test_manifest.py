"""The dataset manifest against a plain recursive tree, on odd and repeated rows and across stored levels."""

import hashlib

from pyspark.sql import functions as F

from ridgeline.llm.manifest import fold, merkle_proofs, row_digest


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """Root of a list of digests, and each leaf's siblings from the bottom up."""
    proofs, at = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for proof, i in zip(proofs, at):
            run = i // 8 * 8
            proof += leaves[run:i] + leaves[i + 1:run + 8]
        leaves = [h(*leaves[i:i + 8]) for i in range(0, len(leaves), 8)]
        at = [i // 8 for i in at]
    return leaves[0], proofs


def text_of(*values):
    return "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def check(spark, rows):
    parts = {}
    for part, key, text in rows:
        parts.setdefault(part, []).append((key is not None, key or 0, h(text_of(key, text))))
    names = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    trees = [tree([d for *_, d in sorted(parts[p])]) for p in names]
    root, tops = tree([r for r, _ in trees])
    expected = sorted((part or "", digest, part_root, root, h(*proof, *top)) for part, (part_root, proofs), top in zip(names, trees, tops)
                      for (*_, digest), proof in zip(sorted(parts[part]), proofs))
    docs = spark.createDataFrame(rows, "part string, key long, text string").repartition(3)
    found = merkle_proofs(spark, docs.select("part", "key", row_digest(["key", "text"]).alias("digest"), F.struct("part").alias("row"))).collect()
    assert sorted((r.row.part or "", r.digest.hex(), r.roots[0].hex(), r.roots[1].hex(),
                   h(*(s.hex() for s in r.siblings))) for r in found) == expected
    assert all(fold(bytes(r.digest), r.places, [bytes(s) for s in r.siblings]).hex() == root for r in found)


def test_manifest_equals_plain_tree(spark):
    odd = [(None, 4, "a"), (None, None, None), ("", 5, ""), ("é", 1, "ü" * 3000), ("z", 7, "same"), ("z", 7, "same"), ("z", -7, None)]
    check(spark, odd + [("long", i, f"text {i}") for i in range(513)] + [("even", i, "x") for i in range(64)])


def test_single_row_and_many_parts(spark):
    check(spark, [("one", 1, "alone")])
    check(spark, [(f"part {i}", j, "x") for i in range(530) for j in range(i % 3 + 1)])


def test_changed_leaf_fails_and_empty_table(spark):
    docs = spark.range(20).select(F.lit("p").alias("part"), F.col("id").alias("key"), row_digest(["id"]).alias("digest"), F.struct("id").alias("row"))
    proof = merkle_proofs(spark, docs).filter("row.id = 9").first()
    siblings = [bytes(s) for s in proof.siblings]
    assert fold(bytes(proof.digest), proof.places, siblings) == proof.roots[-1]
    assert fold(hashlib.sha256(b"other").digest(), proof.places, siblings) != proof.roots[-1]
    assert merkle_proofs(spark, docs.limit(0)).count() == 0
