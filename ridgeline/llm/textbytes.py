"""Vectorised work on Arrow columns of text: words, lines and content hashes without per-row loops.

A batch of texts is one UTF-8 byte buffer with offsets.  Words are runs of bytes other than
ASCII white space (blank, tab, line feed, vertical tab, form feed, carriage return).  Hashes
are 64-bit and depend on the bytes alone, so equal strings agree across tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20
BASE = 0x9E3779B97F4A7C15 | 1
BASE_INVERSE = pow(BASE, -1, 1 << 64)

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def _powers(base: int, size: int) -> np.ndarray:
    out = np.empty(size, np.uint64)
    out[0] = 1
    filled = 1
    while filled < size:
        step = np.uint64(pow(base, filled, 1 << 64))
        n = min(filled, size - filled)
        np.multiply(out[:n], step, out=out[filled:filled + n])
        filled += n
    return out


@lru_cache(maxsize=2)
def _chunk_powers(base: int) -> np.ndarray:
    return _powers(base, CHUNK_BYTES + 1)


def powers(base: int, size: int) -> np.ndarray:
    """base ** 0 .. base ** (size - 1) modulo 2 ** 64.

    A worker keeps the table that fits ordinary chunks; the one for a longer text goes with that text.
    """
    return _chunk_powers(base)[:size] if size <= CHUNK_BYTES + 1 else _powers(base, size)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


def buffers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and its n + 1 offsets into them; null counts as the empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if n == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    off = np.frombuffer(offsets, np.int64)[column.offset:column.offset + n + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[off[0]:off[-1]], off - off[0]


def text_chunks(batches: Iterable[pa.RecordBatch], column: str = "text",
                size: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches with about `size` bytes of text each (one text at least), with their buffers.

    Keeps the temporary arrays of a task small whatever the number of rows in a batch.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        data, off = buffers(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(off, off[start] + size, side="right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield (batch.slice(start, end - start), data[off[start]:off[end]], off[start:end + 1] - off[start])
            start = end


def running(mask: np.ndarray, dtype=np.int64) -> np.ndarray:
    """Running count with a leading zero, so counts between two positions are one difference."""
    out = np.zeros(len(mask) + 1, dtype)
    np.cumsum(mask, out=out[1:])
    return out


class Hasher:
    """Content hashes of any slice of a buffer in constant time each; other `values` of the 256 bytes give other hashes."""

    def __init__(self, data: np.ndarray, values: np.ndarray | None = None):
        numbers = data.astype(np.uint64) + np.uint64(1) if values is None else values[data]
        self.prefix = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(numbers * powers(BASE, len(data)), out=self.prefix[1:])
        self.back = powers(BASE_INVERSE, len(data) + 1)

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.prefix[ends] - self.prefix[starts]) * self.back[starts])


def word_bounds(data: np.ndarray, off: np.ndarray, breaks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of the first word of each text (n + 1 values).

    `breaks` are positions where a new word starts even without white space before it.
    """
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(SPACE[data], out=inside[1:-1])
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    edges = off[1:-1] if breaks is None else np.concatenate([off[1:-1], breaks])
    edges = edges[(edges > 0) & (edges < len(data))]
    both = edges[inside[edges] & inside[edges + 1]]
    starts[both] = True
    ends[both] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return starts, ends, np.searchsorted(starts, off)


def owner(first: np.ndarray) -> np.ndarray:
    """For each item, the index of the text that holds it, from the texts' first-item indexes."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def shingles(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of `width` words inside a text, and the text that each belongs to.

    A text with fewer words, but at least one, has a single shingle of all its words.
    """
    doc, count = owner(first), np.diff(first)
    keep = np.arange(len(words)) + width <= first[1:][doc]
    short = np.flatnonzero((count > 0) & (count < width))
    keep[first[short]] = True
    at = np.flatnonzero(keep)
    ends = first[1:][doc[at]]
    total = np.zeros(len(at), np.uint64)
    for i in range(width):
        there = at + i < ends
        total = total * np.uint64(BASE) + np.where(there, words[np.minimum(at + i, len(words) - 1)], np.uint64(0))
    return mix(total), doc[at]


FOLD = np.arange(256, dtype=np.uint8)
FOLD[ord("A"):ord("Z") + 1] += 32
PLAIN = SPACE.copy()
PLAIN[ord("a"):ord("z") + 1] = PLAIN[128:] = PLAIN[ord("0"):ord("9") + 1] = True


def plain_text(data: np.ndarray, off: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts in lower case (A-Z only) without ASCII marks and controls."""
    data = FOLD[data]
    kept = PLAIN[data]
    return data[kept], running(kept)[off]
