"""Corpus operators against brute force on small invented rows, odd ones included."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from conftest import assert_same_rows

from ridgeline.llm import (fingerprints, host_rules, mixing, near_duplicates, packing, page_language,
                           repeated_text, toxicity, url_filter)

SCHEMA = "doc_id long, text string, lang string, source string, size string"  # `size` clashes with a working column
WORDS = [a + b for a in ("ka", "lo", "mi", "tu", "re", "sha") for b in ("n", "ra", "del", "vo", "st", "é")]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", ",", "."]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: prose, copies, near copies, shared passages, and odd texts."""
    rng = random.Random(5)
    texts = [prose(rng, rng.choice([3, 60, 200, 500])) for _ in range(40)]
    passage = prose(rng, 70)
    texts += [texts[1], texts[1], " ".join(w for i, w in enumerate(texts[2].split()) if i != 20)]
    texts += [f"{prose(rng, 20)} {passage} {prose(rng, 30)}" for _ in range(4)]
    texts += [None, "", " \n\t ", "a", "a b\na b\na b\na b a b", "é" * 300, "x" * 500, prose(rng, 20_000), "Ünï cödé 漢字 🙂 # % <b>"]
    return [(3 * i + 1, t, None if i % 9 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", "z") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_repeated_text_equals_brute_force(spark, docs, rows):
    seen, expected = set(), {}
    for doc, text, *_ in sorted(rows):
        data, gone = (text or "").encode(), set()
        for p in range(len(data) - 99):
            piece = data[p:p + 100]
            if piece in seen:
                gone.update(range(p, p + 100))
            seen.add(piece)
        spans = sum(p - 1 not in gone for p in gone)
        expected[doc] = (len(gone), spans, bytes(b for i, b in enumerate(data) if i not in gone))
    ranges = repeated_text.repeated_ranges(spark, docs)
    found = docs.join(ranges, "doc_id", "left").select("doc_id", "text", "ranges").mapInArrow(
        repeated_text._digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string").collect()
    assert {r.doc_id: (r.n_removed, r.n_spans, r.kept_sha256) for r in found} == {
        d: (n, s, hashlib.sha256(b).hexdigest()) for d, (n, s, b) in expected.items()}
    stripped = repeated_text.remove_repeated_text(spark, docs)
    assert stripped.columns == docs.columns
    for r in stripped.collect():
        assert "�" not in r.text and len(r.text.encode()) >= len(expected[r.doc_id][2])


def test_common_passage_fills_no_index(spark, monkeypatch):
    rng, index = random.Random(8), repeated_text._match_groups
    passage = prose(rng, 40)
    texts = [f"{prose(rng, 20)} {passage} {prose(rng, 20)}" for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def small_groups(batches):
        for batch in batches:
            assert max(Counter(batch.column("anchor").to_pylist()).values()) <= 10
            yield from index([batch])

    monkeypatch.setattr(repeated_text, "CROWDED", 10)
    monkeypatch.setattr(repeated_text, "_match_groups", small_groups)
    seen = set()
    found = {r.doc_id: {p for a, b in r.ranges for p in range(a, b)} for r in repeated_text.repeated_ranges(spark, docs).collect()}
    for doc, text in enumerate(texts):
        data, gone = text.encode(), set()
        for p in range(len(data) - 99):
            if data[p:p + 100] in seen:
                gone.update(range(p, p + 100))
            seen.add(data[p:p + 100])
        assert found.get(doc, set()) == gone


def test_run_length_index_finds_every_earlier_match():
    rng = random.Random(1)
    base = bytes(rng.choice(b"abc") for _ in range(400))
    texts = [base[a:a + rng.randint(100, 220)] for a in (rng.randint(0, 180) for _ in range(30))]
    index = repeated_text.RunLengthIndex(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))
    hit, seen = index.matched(), set()
    for text, end in zip(texts, index.ends):
        for p in range(len(text)):
            piece = text[p:p + 100]
            assert hit[end - len(text) + p] == (len(piece) == 100 and piece in seen)
            seen.add(piece)


def test_different_texts_around_one_passage_are_no_copies():
    passage = prose(random.Random(2), 40).replace("é", "e")[:92]
    texts = pa.array([f"{i:07d} {passage}" for i in range(390_000)])
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), texts], ["doc_id", "text"])
    assert not any(out.column("repeat").true_count for out in repeated_text._find_segments([batch]))


def shingle_bag(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def test_near_duplicates_equal_brute_force(spark, docs, rows):
    bags, parent = {d: shingle_bag(t) for d, t, *_ in rows}, {d: d for d, *_ in rows}
    for a in sorted(bags):
        for b in (b for b in bags if b < a):
            shared = (bags[a] & bags[b]).total()
            if shared and shared >= 0.8 * (bags[a] | bags[b]).total():
                low, high = sorted((parent[a], parent[b]))
                parent = {k: low if v == high else v for k, v in parent.items()}
    assert {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(spark, docs).collect()} == parent


def test_pairs_beside_a_centre_lose_no_link(spark):
    rng, sets = random.Random(5), {0: set(range(100))}
    for i in range(1, 160):  # most differ too much from each other, and every fifth shares edits with an earlier one
        edits = rng.randint(2, 16)
        start = sets[rng.randrange(1, i)] if i % 5 == 0 else sets[0]
        sets[i] = set(rng.sample(sorted(start), len(start) - edits)) | {1000 * i + k for k in range(rng.randint(0, edits))}
    similar = {(a, b) for b in sets for a in range(b) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    members = spark.createDataFrame([(i, sorted(s)) for i, s in sets.items()], "doc_id long, members array<int>")
    around = spark.createDataFrame([(0, i) for i in sets if i], "a long, b long")
    tried = near_duplicates.overlaps(around, members).select("a", "b", "similar", "cost", "level")
    alone = spark.createDataFrame([], "node long, component long")
    found = {tuple(r) for r in near_duplicates.pairs_beside_centres(tried, members, alone).collect()}
    wanted = {(a, b) for a, b in similar if a and not {(0, a), (0, b)} <= similar}
    assert wanted and wanted <= found and len(found) < 159 * 158 / 2 / 3


def test_signature_estimates_weighted_similarity():
    keys = np.random.default_rng(3).integers(0, 2 ** 63, 300).astype(np.uint64)
    a, b = np.r_[np.full(200, 5), np.zeros(100, int)], np.r_[np.full(100, 3), np.full(200, 2)]
    doc = np.repeat([0, 1], 300)[np.r_[a, b] > 0]
    found = near_duplicates.signature(doc, np.r_[keys, keys][np.r_[a, b] > 0], np.r_[a, b][np.r_[a, b] > 0], 2, 2000)
    assert abs((found[0] == found[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.05


def test_packing_places_every_token_once(spark, docs, rows):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, sequences = Tokenizer.from_file(path), packing.pack(spark, docs, path).cache()
    pieces = packing.piece_digests(sequences).collect()
    packed, by_doc, by_sequence = {s.sequence_id: s.ids for s in sequences.collect()}, {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for doc, text, *_ in rows:
        ids, at = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4"), 0
        for p in sorted(by_doc[doc], key=lambda p: p.start):
            assert (p.start, p.ids_crc32, p.doc_tokens) == (at, zlib.crc32(ids[at:at + p.length]), len(ids))
            assert bytes(packed[p.sequence_id][4 * p.offset:4 * (p.offset + p.length)]) == ids[at:at + p.length].tobytes()
            at += p.length
        assert at == len(ids)
    for parts in by_sequence.values():
        ends = [0, *(o + n for o, n in sorted(parts))]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= packing.SEQUENCE
    assert len(by_sequence) <= sum(p.length for p in pieces) / packing.SEQUENCE + 2


def test_mix_meets_quotas(spark, docs, rows):
    from pyspark.sql import functions as F
    rows = [r for r in rows if len(r[1] or "") < 20_000]
    chosen, sources = mixing.mix(spark, spark.createDataFrame(rows, SCHEMA), F.array("source"))
    taken, spare = Counter(), {}
    for r in chosen.select("source", "copies", mixing.count_words(F.col("text")).alias("n")).collect():
        assert 0 <= r.copies <= 3 and (r.n or not r.copies)
        taken[r.source] += r.copies * r.n
        if r.n and r.copies < 3:
            spare[r.source] = min(r.n, spare.get(r.source, r.n))
    for source, (size, target) in sources.items():  # no document that could be taken once more still fits
        assert target <= 3 * size and -1 <= target - taken[source] <= spare[source]


def test_routes_use_shared_words_before_repeating():
    found = mixing.route_words({("a",): 100, ("a", "b"): 100, ("b",): 10}, {"a": 100, "b": 110})
    assert found == {("a",): 100, ("a", "b"): 100, ("b",): 10}
    assert mixing.quotas({"a": 10, "b": 1000}, {"a": 1, "b": 1}) == {"a": 30.0, "b": 980.0}


def test_host_rule_measures(spark, docs, rows):
    found = {r.doc_id: r for r in host_rules.judge_documents(spark, docs).collect()}
    for doc, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = found[doc]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words)) and not (r.kept and r.base_failed)


def test_fingerprints_of_edited_texts(spark, docs, rows):
    found = {r.doc_id: r for r in fingerprints.fingerprint_with_edits(docs).collect()}
    order = sorted(rows, reverse=True)
    prints = {}
    for (doc, text, *_), (_, after, *_) in zip(order, order[1:] + order[:1]):
        text, after = text or "", after or ""
        n, r = len(text) // 3, found[doc]
        assert r.n_chars == len(text) and r.edited_sha256 == hashlib.sha256((text[:len(text) - n] + after[:n]).encode()).hexdigest()
        assert prints.setdefault(text, r.fingerprint) == r.fingerprint and 0 <= r.near_next <= 1
    long = [found[d] for d, t, *_ in rows if t and len(set(t.split())) > 30]
    assert np.mean([r.near_edited for r in long]) > np.mean([r.near_next for r in long]) + 0.2


def test_url_verdicts_equal_sql(spark, tiny_dir, odd_dir):
    for folder in (tiny_dir, odd_dir):
        assert_same_rows(url_filter.page_url_verdicts(spark, folder), folder, url_filter.PAGE_URL_VERDICTS_SQL)


def test_toxicity_on_held_out_labels(spark, small_dir):
    folder = os.path.join(os.path.dirname(small_dir), "sf0.1")  # insults in four languages need some thousand labels
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    model = toxicity.train(spark, docs, labels.filter("doc_id % 3 > 0"))
    rated = toxicity.rate(docs, model).join(labels.filter("doc_id % 3 = 0").withColumnRenamed("toxic", "label"), "doc_id").collect()
    assert np.all(np.diff(model.thresholds) > 0)
    assert np.mean([r.toxic == bool(r.label) for r in rated]) > 0.95
    assert np.mean([r.toxic for r in rated if not r.label]) < 0.01


def test_page_language_agrees_with_address(spark, tiny_dir):
    found = page_language.page_languages(spark, tiny_dir).collect()
    assert np.mean([r.lang == r.declared for r in found]) > 0.95 and all(0 < r.probability <= 1 for r in found)
