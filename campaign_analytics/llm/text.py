"""Words, lines and their hashes for whole Arrow columns of text at once.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Its hash is a polynomial of its bytes modulo 2**64,
taken from running sums over the column, so no Python loop visits a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of text that are worked on at a time; a longer text is taken alone.
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit over the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the polynomial's base and of its inverse."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        p = np.full(n, base, np.uint64)
        p[0] = 1
        out.append(np.cumprod(p, dtype=np.uint64))
    return out[0], out[1]


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span ``data[start:end]``; spans are in order and do not overlap."""
    out = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        base = start[i]
        j = max(i + 1, int(np.searchsorted(end, base + BLOCK_BYTES, "right")))
        block = data[base:end[j - 1]]
        size = BLOCK_BYTES
        while size < len(block) + 1:
            size *= 2
        power, inverse = _powers(size)
        total = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(_BYTE[block] * power[:len(block)], out=total[1:])
        s, e = start[i:j] - base, end[i:j] - base
        out[i:j] = mix((total[e] - total[s]) * inverse[s] + (e - s).astype(np.uint64))
        i = j
    return out


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and, for each text, where it starts; null is empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(column.buffers()[1], kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    held = column.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    return data[at[0]:at[-1]], at - at[0]


def blocks(batch: pa.RecordBatch, column: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about ``size`` bytes of text; a longer text comes alone."""
    _, at = column_bytes(batch.column(column))
    i = 0
    while i < batch.num_rows:
        j = max(i + 1, int(np.searchsorted(at, at[i] + size, "right")) - 1)
        yield batch.slice(i, j - i)
        i = j


class Words:
    """The words of a column of texts, in order.

    ``start`` and ``end`` are places in ``data``, ``row`` is the text's number,
    ``first`` each text's first word (with one more entry at the end) and
    ``count`` its number of words. ``between`` tells which bytes separate words.
    """

    def __init__(self, column: pa.Array, lower: bool = False, between: np.ndarray = SPACE):
        data, self.offsets = column_bytes(column)
        self.data = LOWER[data] if lower else data
        n = len(data)
        inside = ~between[data]
        cut = np.zeros(n + 1, bool)
        cut[self.offsets] = True
        starts = inside.copy()
        starts[1:] &= ~inside[:-1] | cut[1:n]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:] | cut[1:n]
        self.start = np.flatnonzero(starts)
        self.end = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, self.offsets)
        self.count = np.diff(self.first)
        self.row = np.repeat(np.arange(len(self.count)), self.count)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.start, self.end)


def rolling(hashes: np.ndarray, k: int) -> np.ndarray:
    """A hash of every run of ``k`` hashes."""
    n = max(0, len(hashes) - k + 1)
    value = hashes[:n].copy()
    for i in range(1, k):
        value = value * _STEP + hashes[i:i + n]
    return mix(value)


def windows(words: Words, hashes: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``k`` words that lies in one text."""
    value = rolling(hashes, k)
    inside = np.flatnonzero(words.row[:len(value)] == words.row[k - 1:][:len(value)])
    return inside, value[inside]


def sums_by_row(values: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    return np.bincount(row, weights=values, minlength=rows)
