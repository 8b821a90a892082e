"""Removing long passages that occur earlier in the corpus, with a run-length compressed index.

Any two equal strings of LENGTH bytes contain the same anchor: the PIECE bytes with the smallest hash
in them.  Texts are cut into segments of consecutive strings with one anchor, and only anchors that
occur more than once matter.  A segment that occurs elsewhere in full is a copy as it stands.  Where
an anchor has different surroundings, its segments go into an index: a Burrows-Wheeler transform
kept as runs, with the earliest text position of every group of long matches.  Each segment is then
streamed backwards through the index, which tells at every byte whether the string that starts
there started earlier, too.
Anchors of very common passages would fill an index of any size, so their strings meet by content hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.llm.textbytes import Hasher, buffers, mix, text_chunks
from ridgeline.session import Workspace

LENGTH = 100
PIECE = 24
CROWDED = 20_000
"""Anchors with more segments than this are not indexed: each of their strings is looked up by its content."""
INDEX_BYTES = 1 << 20
FLUSH = 400_000
SECOND_VALUES = np.random.default_rng(100).integers(0, 1 << 64, 256, np.uint64)
"""Segments count as equal only if two 64-bit hashes agree; the second one gives bytes these values."""


def segments(data: np.ndarray, off: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cut texts into segments whose LENGTH-byte strings share one anchor.

    Returns each segment's anchor hash, content hash, second content hash, first string and number of
    strings (byte positions in `data`).  Texts shorter than LENGTH have no segments.
    """
    n = len(data)
    if n < LENGTH:
        return (np.zeros(0, np.uint64),) * 3 + (np.zeros(0, np.int64),) * 2
    hashes = Hasher(data)
    value = (hashes.prefix[PIECE:] - hashes.prefix[:n - PIECE + 1]) * hashes.back[:n - PIECE + 1]
    value ^= value >> np.uint64(29)
    value *= np.uint64(0x7FB5D329728EA185)
    value &= np.uint64(0xFFFFFFFF00000000)
    value |= np.arange(len(value), dtype=np.uint64)
    width, span = LENGTH - PIECE + 1, 1
    while 2 * span <= width:
        value = np.minimum(value[:-span], value[span:])
        span *= 2
    if span < width:
        value = np.minimum(value[:n - LENGTH + 1], value[width - span:])
    at = (value & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.zeros(len(at) + 1, bool)
    inside[1:] = np.arange(len(at)) + LENGTH <= np.repeat(off[1:], np.diff(off))[:len(at)]
    same = np.zeros(len(at) + 1, bool)
    same[1:-1] = (at[1:] == at[:-1]) & inside[1:-1]
    starts = np.flatnonzero(inside[1:] & ~same[:-1])
    ends = np.flatnonzero(inside[1:] & ~(same[1:] & np.append(inside[2:], False))) + 1
    stops = ends + LENGTH - 1
    return (hashes.slices(at[starts], at[starts] + PIECE), hashes.slices(starts, stops),
            Hasher(data, SECOND_VALUES).slices(starts, stops), starts, ends - starts)


SEGMENTS = "anchor long, content long, second long, doc_id long, start int, strings short, repeat boolean"


def _segment_rows(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """One row for each distinct segment of these texts, at its first place, and one for every later copy.

    Copies found here need no company, so they get anchors of their own and a hot passage reaches
    the shuffle about once a task.
    """
    anchor, content, second, doc, start, strings = (np.concatenate(c) for c in zip(*parts))
    order = np.lexsort((start, doc, second, content))
    anchor, content, second, doc, start, strings = (c[order] for c in (anchor, content, second, doc, start, strings))
    head = np.ones(len(content), bool)
    head[1:] = (content[1:] != content[:-1]) | (second[1:] != second[:-1])
    first = np.flatnonzero(head)[np.cumsum(head) - 1]
    repeat = (doc != doc[first]) | (start != start[first])
    anchor = np.where(repeat, mix(anchor + doc.astype(np.uint64) * np.uint64(3) + start.astype(np.uint64)), anchor)
    return pa.RecordBatch.from_arrays(
        [pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)), pa.array(second.view(np.int64)), pa.array(doc), pa.array(start.astype(np.int32)),
         pa.array(strings.astype(np.int16)), pa.array(repeat)],
        ["anchor", "content", "second", "doc_id", "start", "strings", "repeat"])


def _find_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts, rows_held = [], 0
    for rows, data, off in text_chunks(batches):
        anchor, content, other, start, strings = segments(data, off)
        text = np.searchsorted(off, start, side="right") - 1
        parts.append((anchor, content, other, rows.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)[text], start - off[text], strings))
        rows_held += len(start)
        if rows_held > FLUSH:
            yield _segment_rows(parts)
            parts, rows_held = [], 0
    if parts:
        yield _segment_rows(parts)


class RunLengthIndex:
    """Burrows-Wheeler transform of a set of texts as runs, with the earliest place of every long match.

    Rows are the suffixes of all texts in order.  For each run of equal preceding bytes the index
    keeps its first row and where that row's preceding suffix stands; for each group of rows that
    agree in LENGTH bytes, its first row and the earliest text position in it.
    """

    def __init__(self, data: np.ndarray, off: np.ndarray):
        n_texts, n = len(off) - 1, len(data) + len(off) - 1
        text = np.repeat(np.arange(n_texts), np.diff(off))
        symbols = np.zeros(n + LENGTH, np.uint64)  # a 0 ends each text
        symbols[np.arange(len(data)) + text] = data.astype(np.uint64) + np.uint64(1)
        self.ends = off[1:] + np.arange(n_texts)
        self.sizes = np.diff(off)

        key, going = np.zeros(n, np.uint64), np.ones(n, np.uint64)
        for i in range(7):
            going *= symbols[i:i + n] > 0
            key = key << np.uint64(9) | symbols[i:i + n] * going
        near_end = np.zeros(n + 1, np.int64)  # texts' ends are all different, in the order of the texts
        for i in range(7):
            near_end[np.maximum(self.ends - i, 0)] = np.arange(n_texts) + 1
        near_end[-1] = 0
        rank = self._ranks(self._ranks(key) * np.int64(n_texts + 1) + near_end[:n])
        depth, longest = 7, int(self.sizes.max(initial=0)) + 1
        group = None
        while depth < longest or group is None:
            if group is None and 2 * depth >= LENGTH:
                group = self._pairs(rank, LENGTH - depth)
            if depth < longest:
                rank = self._ranks(self._pairs(rank, depth))
            depth *= 2
        order = np.empty(n, np.int64)
        order[rank] = np.arange(n)

        before = symbols[order - 1]
        before[order == 0] = 0
        heads = np.flatnonzero(np.append(True, before[1:] != before[:-1]))
        lengths, char = np.diff(np.append(heads, n)), before[heads]
        by_char = np.argsort(char, kind="stable")
        target = np.empty(len(heads), np.int64)
        target[by_char] = np.cumsum(lengths[by_char]) - lengths[by_char]
        self.run_rows, self.run_targets = heads, target

        group = group[order]
        heads = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        self.match_rows, self.match_first = heads, np.minimum.reduceat(order, heads)

    @staticmethod
    def _ranks(key: np.ndarray) -> np.ndarray:
        order = np.argsort(key)
        ordered = key[order]
        rank = np.empty(len(key), np.int64)
        rank[order] = np.cumsum(np.append(False, ordered[1:] != ordered[:-1]))
        return rank

    @staticmethod
    def _pairs(rank: np.ndarray, distance: int) -> np.ndarray:
        after = np.zeros_like(rank)
        after[:-distance] = rank[distance:] + 1
        return rank * np.int64(len(rank) + 1) + after

    def matched(self) -> np.ndarray:
        """Stream every text backwards; true where the LENGTH bytes from there on also start earlier.

        Positions count the end mark of each text, as in `ends`.
        """
        out = np.zeros(int(self.ends[-1]) + 1 if len(self.ends) else 0, bool)
        lane = np.argsort(-self.sizes, kind="stable")
        sizes, row = self.sizes[lane], lane.copy()  # a text's end mark is the row of its number
        for step in range(1, int(self.sizes.max(initial=0)) + 1):
            active = np.searchsorted(-sizes, -step, side="right")
            lane, sizes, row = lane[:active], sizes[:active], row[:active]
            run = np.searchsorted(self.run_rows, row, side="right") - 1
            row = self.run_targets[run] + row - self.run_rows[run]
            if step >= LENGTH:
                at = self.ends[lane] - step
                out[at] = self.match_first[np.searchsorted(self.match_rows, row, side="right") - 1] < at
        return out


MARKS = "doc_id long, start int, stop int"


def _match(group: pa.Table) -> pa.RecordBatch:
    """Index the segments of whole anchors and return the byte ranges that earlier text covers."""
    anchor, doc, start = (group.column(c).to_numpy() for c in ("anchor", "doc_id", "start"))
    order = np.lexsort((start, doc, anchor))
    new = np.ones(len(order), bool)
    a, d, s = anchor[order], doc[order], start[order]
    new[1:] = (a[1:] != a[:-1]) | (d[1:] != d[:-1]) | (s[1:] != s[:-1])
    order = order[new]
    doc, start = doc[order], start[order]
    column = group.column("segment").combine_chunks().take(pa.array(order)).cast(pa.large_binary())
    off = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], np.uint8)[off[0]:off[-1]]
    index = RunLengthIndex(data, off - off[0])
    hit = np.concatenate([[False], index.matched(), [False]])
    begin, end = np.flatnonzero(hit[1:] & ~hit[:-1]), np.flatnonzero(hit[:-1] & ~hit[1:])
    text = np.searchsorted(index.ends, begin)
    base = start[text] - (index.ends - index.sizes)[text]
    return pa.RecordBatch.from_arrays(
        [pa.array(doc[text]), pa.array((begin + base).astype(np.int32)), pa.array((end + base + LENGTH - 1).astype(np.int32))],
        ["doc_id", "start", "stop"])


def _match_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches come sorted by anchor; an index takes whole anchors, about INDEX_BYTES of them."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        for at in range(0, batch.num_rows, 2000):
            part = batch.slice(at, 2000)
            held.append(part)
            size += part.column("segment").nbytes
            if size > INDEX_BYTES:
                table = pa.Table.from_batches(held)
                anchor = table.column("anchor").to_numpy()
                last = int(np.searchsorted(anchor, anchor[-1]))
                if last:
                    yield _match(table.slice(0, last))
                    held = table.slice(last).to_batches()
                    size = sum(b.column("segment").nbytes for b in held)
    if held:
        yield _match(pa.Table.from_batches(held))


def _wanted_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """For texts with the segments wanted of them: the texts' bytes, and each segment's anchor, text id, start, first byte and size."""
    for rows, data, off in text_chunks(batches):
        wanted = rows.column("wanted")
        count = np.diff(wanted.offsets.to_numpy())
        fields = wanted.flatten()
        anchor, start, strings = (fields.field(i).to_numpy(zero_copy_only=False) for i in range(3))
        text = np.repeat(np.arange(len(count)), count)
        yield data, anchor, rows.column("doc_id").to_numpy()[text], start, off[:-1][text] + start, strings.astype(np.int64) + LENGTH - 1


def _cut_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for data, anchor, doc, start, begin, size in _wanted_segments(batches):
        ends = np.concatenate([[0], np.cumsum(size)])
        cut = data[np.arange(ends[-1]) + np.repeat(begin - ends[:-1], size)]
        column = pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(cut)])
        yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(doc), pa.array(start.astype(np.int32)), column],
                                         ["anchor", "doc_id", "start", "segment"])


def _hash_strings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Two content hashes for every string of the wanted segments."""
    for data, _, doc, start, begin, size in _wanted_segments(batches):
        count = size - LENGTH + 1
        ends = np.cumsum(count)
        step = np.arange(count.sum()) - np.repeat(ends - count, count)
        at = np.repeat(begin, count) + step
        one, two = (Hasher(data, v).slices(at, at + LENGTH).view(np.int64) for v in (None, SECOND_VALUES))
        yield pa.RecordBatch.from_arrays([pa.array(one), pa.array(two), pa.array(np.repeat(doc, count)),
                                          pa.array((np.repeat(start, count) + step).astype(np.int32))], ["content", "second", "doc_id", "start"])


def repeated_ranges(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Byte ranges (doc_id, ranges: array of start and stop) covered by strings that start earlier in the corpus."""
    space = Workspace(spark, "repeated-text")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    place = F.struct("doc_id", "start")
    anchor, segment = Window.partitionBy("anchor"), Window.partitionBy("anchor", "content", "second")
    found = space.checkpoint(
        docs.mapInArrow(_find_segments, SEGMENTS)
        .withColumn("copy", F.col("repeat") | (place > F.min(place).over(segment)))
        .withColumn("varied", (F.min("content").over(anchor) != F.max("content").over(anchor))
                    | (F.min("second").over(anchor) != F.max("second").over(anchor)))
        .withColumn("crowded", F.count(F.lit(1)).over(anchor) > CROWDED)
        .filter("copy or varied").drop("content", "second", "repeat", "varied"), "segments")

    def texts_with(rows: DataFrame) -> DataFrame:
        return docs.join(rows.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "strings")).alias("wanted")), "doc_id")

    matches = (texts_with(found.filter("not copy and not crowded")).mapInArrow(_cut_segments, "anchor long, doc_id long, start int, segment binary")
               .repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_match_groups, MARKS))
    crowded = found.filter("not copy and crowded")
    if not crowded.isEmpty():
        strings = space.checkpoint(texts_with(crowded).mapInArrow(_hash_strings, "content long, second long, doc_id long, start int"), "strings")
        first = strings.groupBy("content", "second").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
        later = strings.join(first, ["content", "second"]).filter(place > F.col("first"))
        matches = matches.union(later.select("doc_id", "start", (F.col("start") + LENGTH).cast("int").alias("stop")))
    copies = found.filter("copy").select("doc_id", "start", (F.col("start") + F.col("strings") + F.lit(LENGTH - 1)).cast("int").alias("stop"))
    return copies.union(matches).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("ranges"))


def _spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge ranges that overlap or touch."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order].astype(np.int64), np.maximum.accumulate(stops[order].astype(np.int64))
    new = np.append(True, starts[1:] > reach[:-1])
    return starts[new], reach[np.append(np.flatnonzero(new)[1:] - 1, len(reach) - 1)]


def _kept(rows: pa.RecordBatch, whole_characters: bool) -> Iterator[tuple[bytes, int, int, int]]:
    """Per text: the bytes that stay, its size, the bytes removed and the number of removed spans."""
    data, off = buffers(rows.column("text"))
    ranges = rows.column("ranges")
    edges, fields = ranges.offsets.to_numpy(), ranges.values
    starts, stops = (fields.field(i).to_numpy(zero_copy_only=False) for i in range(2))
    missing = ranges.is_null().to_pylist()
    for i in range(rows.num_rows):
        text = data[off[i]:off[i + 1]]
        if missing[i] or edges[i] == edges[i + 1]:
            yield text.tobytes(), len(text), 0, 0
            continue
        begin, end = _spans(starts[edges[i]:edges[i + 1]], stops[edges[i]:edges[i + 1]])
        if whole_characters:  # a character stays whole unless all its bytes go
            heads = np.append(np.flatnonzero((text & 0xC0) != 0x80), len(text))
            begin, end = heads[np.searchsorted(heads, begin)], heads[np.searchsorted(heads, end, side="right") - 1]
        change = np.zeros(len(text) + 1, np.int8)
        np.add.at(change, begin, 1)
        np.add.at(change, end, -1)
        stay = np.cumsum(change[:-1], dtype=np.int8) <= 0
        yield text[stay].tobytes(), len(text), int((end - begin).sum()), len(begin)


def _digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, _, _ in text_chunks(batches):
        kept = [(n, removed, spans, hashlib.sha256(text).hexdigest()) for text, n, removed, spans in _kept(rows, False)]
        yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *map(pa.array, zip(*kept))],
                                         ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def _strip(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, _, _ in text_chunks(batches):
        texts = pa.array([text.decode("utf-8", "replace") for text, *_ in _kept(rows, True)], rows.schema.field("text").type)
        names = [c for c in rows.schema.names if c != "ranges"]
        yield pa.RecordBatch.from_arrays([texts if c == "text" else rows.column(c) for c in names], names)


def remove_repeated_text(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with every passage cut out that occurs earlier in the corpus; other columns stay.

    A byte goes if a string of LENGTH bytes over it also starts earlier: in a document with a smaller
    id, or further up in the same one.  Characters are never split.  Null texts come back empty,
    texts shorter than LENGTH unchanged; rows with equal ids and texts count as one document, so
    neither empties the other.  An empty table stays empty.
    """
    return docs.join(repeated_ranges(spark, docs), "doc_id", "left").select(*docs.columns, "ranges").mapInArrow(_strip, docs.schema)


def repeated_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of the bytes that stay."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select(F.col("doc_id").cast("long"), "text")
    return docs.join(repeated_ranges(spark, docs), "doc_id", "left").mapInArrow(
        _digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def strip_repeated_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove repeated passages from the texts and bring their lengths up to date."""
    out = remove_repeated_text(spark, docs)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out
