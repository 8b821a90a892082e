"""Packing tokenised documents into training sequences by non-negative least squares.

Documents are cut into whole sequences, one piece of a multiple of STEP tokens, and a tail shorter
than STEP.  Only the histogram of piece lengths is needed to plan: shallow combinations of
lengths that fill a sequence exactly get repeat counts by non-negative least squares, the counts
are rounded down, and what is left over is packed greedily together with the tails.  Each task does so for
blocks of its own documents, so their ids don't move.  Pieces that fill no sequence there are planned once
more over the whole corpus, and look up their sequence by their number within their length.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.llm.textbytes import Hasher, text_chunks, word_bounds
from ridgeline.session import Workspace

SEQUENCE = 2048
STEP = 64
DEPTH = 4
END_ID = 1
BUCKETS = 1024
KNOWN_WORDS = 1 << 18
"""Words whose ids a task keeps at a time; they start anew beyond that."""

BLOCK_TOKENS = 4 << 20
"""Tokens that a task packs among themselves before it goes on."""
SEQUENCES = ("sequence_id long, ids binary, "
             "pieces array<struct<offset: long, length: long, doc_id: long, start: long, doc_tokens: long>>")


# A letter before one of these marks ends a token; apostrophes and bars can be part of longer ones.
MARK = np.zeros(256, bool)
MARK[[ord(c) for c in "!\"#$%&()*+,-./:;<=>?@[]^_`{}~"]] = True
LETTER = np.zeros(256, bool)
LETTER[ord("a"):ord("z") + 1] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
PLAIN = re.compile("[a-zß-öø-ÿ]+")


class WordTokenizer:
    """Token ids of whole texts, each distinct word encoded once.

    Right for tokenizers that fold case, drop white space and mark word ends, as then no token
    spans two words or a word and the marks after it.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.last = np.zeros(self.tokenizer.get_vocab_size() + 1, bool)
        self.last[[i for t, i in self.tokenizer.get_vocab().items() if t.endswith("</w>")]] = True
        self.known: dict[int, bytes] = {}

    def encode(self, words: list[str]) -> list[bytes]:
        """Ids of each word.  Plain words go together in lines, which are cut at their word ends."""
        out: list = [None] * len(words)
        plain = [i for i, w in enumerate(words) if PLAIN.fullmatch(w)]
        lines = [plain[i:i + 100] for i in range(0, len(plain), 100)]
        for line, e in zip(lines, self.tokenizer.encode_batch_fast([" ".join([words[i] for i in x]) for x in lines], add_special_tokens=False)):
            ids = np.array(e.ids, "<u4")
            ends = np.flatnonzero(self.last[ids]) + 1
            if len(ends) == len(line):
                raw, ends = ids.tobytes(), (4 * ends).tolist()
                for i, a, b in zip(line, [0, *ends], ends):
                    out[i] = raw[a:b]
        rest = [i for i, ids in enumerate(out) if ids is None]
        for i, e in zip(rest, self.tokenizer.encode_batch_fast([words[i] for i in rest], add_special_tokens=False)):
            out[i] = np.array(e.ids, "<u4").tobytes()
        return out

    def ids(self, data: np.ndarray, off: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids, END_ID after each text, and the texts' n + 1 offsets into them."""
        if b"<|" not in data.tobytes():  # the names of special tokens keep their case
            data = LOWER[data]
        latin = (data[1:-1] >= 0x9F) & (data[1:-1] != 0xB7) & (data[:-2] == 0xC3)
        letter = LETTER[data[:-1]]
        letter[1:] |= latin
        starts, ends, first = word_bounds(data, off, np.flatnonzero(letter & MARK[data[1:]]) + 1)
        keys, at, word = np.unique(Hasher(data).slices(starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        raw, names = data.tobytes(), keys.tolist()
        new = [i for i, k in enumerate(names) if k not in self.known]
        if new:
            texts = [raw[s:e].decode("utf-8", "replace") for s, e in zip(starts[at[new]].tolist(), ends[at[new]].tolist())]
            self.known.update(zip([names[i] for i in new], self.encode(texts)))
        parts = [self.known[k] for k in names]
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        flat = np.frombuffer(b"".join(parts), "<u4")
        base = np.concatenate([[0], np.cumsum(sizes)])
        count = sizes[word]
        end = np.concatenate([[0], np.cumsum(count)])
        tokens = flat[np.arange(end[-1]) + np.repeat(base[word] - end[:-1], count)]
        offsets = end[first] + np.arange(len(off))
        out = np.full(len(tokens) + len(off) - 1, END_ID, "<u4")
        body = np.ones(len(out), bool)
        body[offsets[1:] - 1] = False
        out[body] = tokens
        return out, offsets


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer a Python worker, for all tasks that the worker runs."""
    return WordTokenizer(path)


def cuts(tokens: int) -> list[int]:
    """Piece lengths of a document: whole sequences, a multiple of STEP, a tail."""
    whole, rest = divmod(tokens, SEQUENCE)
    return [SEQUENCE] * whole + [n for n in (rest - rest % STEP, rest % STEP) if n]


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 with the least |a x - b|, by active sets."""
    x, free = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(10 * a.shape[1]):
        gain = np.where(free, -np.inf, a.T @ (b - a @ x))
        if gain.max() <= 1e-9 * max(1.0, np.abs(b).max()):
            break
        free[np.argmax(gain)] = True
        while True:
            trial = np.zeros_like(x)
            trial[free] = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            bad = free & (trial <= 1e-12)
            if not bad.any():
                break
            step = np.min(x[bad] / np.maximum(x[bad] - trial[bad], 1e-300))
            x += step * (trial - x)
            free &= x > 1e-12
        x = trial
    return x


def fillings(total: int, most: int, depth: int) -> Iterator[list[int]]:
    """Descending lists of at most `depth` numbers up to `most` that add up to `total`."""
    if total == 0:
        yield []
    elif depth:
        for n in range(min(most, total), 0, -1):
            if n * depth < total:
                break
            for rest in fillings(total - n, n, depth - 1):
                yield [n, *rest]


def plan(counts: dict[int, int]) -> list[tuple[int, dict[int, int]]]:
    """(repeats, {length: pieces in the sequence}) that place every counted piece exactly once."""
    left = {n: c for n, c in counts.items() if c}
    out = [(left.pop(SEQUENCE), {SEQUENCE: 1})] if SEQUENCE in left else []
    units = SEQUENCE // STEP
    combos = list(fillings(units, units - 1, DEPTH))
    shape = np.zeros((units - 1, len(combos)))
    for j, combo in enumerate(combos):
        np.add.at(shape[:, j], np.array(combo) - 1, 1)
    wanted = np.array([left.get(STEP * (i + 1), 0) for i in range(units - 1)], float)
    repeats = nonnegative_least_squares(shape, wanted) if wanted.any() else np.zeros(len(combos))
    for j in np.argsort(-repeats, kind="stable"):
        use = {STEP * (i + 1): int(shape[i, j]) for i in np.flatnonzero(shape[:, j]).tolist()}
        times = min(int(round(repeats[j])), *(left.get(n, 0) // u for n, u in use.items()))
        if times > 0:
            out.append((times, use))
            for n, u in use.items():
                left[n] -= times * u
    while left := {n: c for n, c in left.items() if c}:
        room, use = SEQUENCE, {}
        for n in sorted(left, reverse=True):
            if u := min(left[n], room // n):
                use[n] = u
                room -= n * u
        times = min(left[n] // u for n, u in use.items())
        out.append((times, use))
        for n, u in use.items():
            left[n] -= times * u
    return out


def _fill_block(pieces: list[tuple]) -> tuple[list[list[tuple]], list[tuple]]:
    """Sequences that a block's pieces fill without padding, and the pieces left over; a piece starts with its length."""
    by_length: dict[int, list[tuple]] = {}
    for piece in pieces:
        by_length.setdefault(piece[0], []).append(piece)
    full = []
    for times, use in plan({n: len(found) for n, found in by_length.items()}):
        if sum(n * u for n, u in use.items()) == SEQUENCE:
            full += [[by_length[n].pop() for n, u in use.items() for _ in range(u)] for _ in range(times)]
    return full, [piece for found in by_length.values() for piece in found]


def _sequences(first_id: int, full: list[list[tuple]], rest: list[tuple]) -> pa.RecordBatch:
    """Full sequences and left-over pieces as rows."""
    rows = full + [[piece] for piece in rest]
    parts = [p for row in rows for p in row]
    ends = np.cumsum([0, *map(len, rows)])
    length = np.array([p[0] for p in parts], np.int64)
    before = np.concatenate([[0], np.cumsum(length)])
    offset = before[:-1] - np.repeat(before[ends[:-1]], np.diff(ends))
    pieces = pa.StructArray.from_arrays([pa.array(offset), pa.array(length), *(pa.array([p[i] for p in parts], pa.int64()) for i in (1, 2, 3))],
                                        ["offset", "length", "doc_id", "start", "doc_tokens"])
    return pa.RecordBatch.from_arrays(
        [pa.array([*range(first_id, first_id + len(full)), *[None] * len(rest)], pa.int64()),
         pa.array([b"".join(p[4] for p in row) for row in rows], pa.binary()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pieces)],
        ["sequence_id", "ids", "pieces"])


def pack_blocks(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Full sequences, packed where their documents are read, and the pieces left over, which have no sequence_id."""
    def pack_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        # The ids below the first task's stay free for sequences of left-over pieces.
        next_id = (TaskContext.get().partitionId() + 1) << 33
        held, n_held = [], 0
        for rows, data, off in text_chunks(batches):
            ids, offsets = tokenizer.ids(data, off)
            for doc, begin, end in zip(rows.column("doc_id").to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist()):
                at = begin
                for n in cuts(end - begin):
                    held.append((n, doc, at - begin, end - begin, ids[at:at + n].tobytes()))
                    at += n
            n_held += len(ids)
            if n_held >= BLOCK_TOKENS:
                full, rest = _fill_block(held)
                yield _sequences(next_id, full, rest)
                next_id += len(full)
                held, n_held = [], 0
        tokenizer.known.clear()  # workers live on for other steps
        yield _sequences(next_id, *_fill_block(held))
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack_task, SEQUENCES)


def pack_rest(spark: SparkSession, pieces: DataFrame) -> DataFrame:
    """Pack pieces (doc_id, start, length, ids, doc_tokens) from all over the corpus, with as little padding as possible."""
    pieces = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "start"), F.lit(BUCKETS)).cast("int"))
    sizes = pieces.groupBy("length", "bucket").agg(F.count(F.lit(1)).alias("n"))
    before = sizes.select("length", "bucket", (F.sum("n").over(
        Window.partitionBy("length").orderBy("bucket")) - F.col("n")).alias("before"))
    slots, sequence, taken = [], 0, {}
    for times, use in plan({r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}):
        offset = 0
        for n, u in use.items():
            start = taken.get(n, 0)
            taken[n] = start + times * u
            slots.append((n, start, taken[n], u, sequence, offset))
            offset += n * u
        sequence += times
    table = spark.createDataFrame(slots, "length long, low long, high long, each long, first_sequence long, first_offset long")
    number = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("doc_id", "start", "ids")) - 1 + F.col("before")
    k = F.col("number") - F.col("low")
    placed = (pieces.join(F.broadcast(before), ["length", "bucket"]).withColumn("number", number)
            .join(F.broadcast(table.withColumnRenamed("length", "_length")),
                  (F.col("length") == F.col("_length")) & (F.col("number") >= F.col("low")) & (F.col("number") < F.col("high")))
            .select("doc_id", "start", "length", "ids", "doc_tokens",
                    (F.col("first_sequence") + F.expr("(number - low) div each")).alias("sequence_id"),
                    (F.col("first_offset") + F.pmod(k, F.col("each")) * F.col("length")).alias("offset")))
    parts = F.array_sort(F.collect_list(F.struct("offset", "length", "doc_id", "start", "doc_tokens", "ids")))
    return placed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids"),
        F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"))


def pack(spark: SparkSession, docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Place every token of every document in a sequence of at most SEQUENCE tokens.

    Returns one row a sequence: sequence_id, its token ids (little-endian 32-bit integers) and its pieces,
    each with offset, length, doc_id, start and doc_tokens, in the order of their offsets.  Almost all ids stay in
    the task that reads their documents; only what fills no sequence there is packed across the corpus.  A null or
    empty text is its end id alone.  Repeated rows are packed each on its own; other columns are ignored; an
    empty table gives no pieces.
    """
    blocks = Workspace(spark, "packing").checkpoint(pack_blocks(docs, tokenizer_path), "blocks")
    rest = blocks.filter("sequence_id is null").select("ids", F.inline("pieces")).drop("offset")
    return blocks.filter("sequence_id is not null").union(pack_rest(spark, rest))


def piece_digests(sequences: DataFrame) -> DataFrame:
    """One row for each piece of packed sequences, with the CRC-32 of its ids."""
    return sequences.select("sequence_id", "ids", F.explode("pieces").alias("piece")).select("sequence_id", "ids", "piece.*").select(
        "doc_id", "start", "length", F.expr("crc32(substring(ids, int(4 * offset + 1), int(4 * length)))").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of the corpus stands in its packed sequences, with a digest of the ids there.

    They are packed with the lower-case word tokenizer found in TOKENIZER_DIR.
    """
    return piece_digests(pack_corpus(spark, spark.read.parquet(f"{tables_dir}/documents.parquet"), tables_dir))


def pack_corpus(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents that the earlier steps kept into training sequences."""
    return pack(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
