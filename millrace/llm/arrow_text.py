"""Vectorised access to the words of a text column inside Arrow batches.

A word is a maximal run of bytes other than space and the control characters 0x09-0x0D,
so it can be found on UTF-8 bytes without decoding them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BLOCK_BYTES = 2 << 20

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

# Odd 64-bit multipliers of a multiply-xor-shift hash.
MIX_1 = np.uint64(0x9E3779B97F4A7C15)
MIX_2 = np.uint64(0xBF58476D1CE4E5B9)
LONG_WORD = 256


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose texts hold about ``size`` bytes together, so
    that a task's working arrays do not depend on the batch size. One longer text forms a
    block of its own."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and, per row, where they start and end (rows + 1 offsets).
    Null reads as the empty text."""
    if column.null_count:
        column = pc.fill_null(column, "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


class Words:
    """The words of a block of texts: ``start`` and ``end`` byte positions of each word in
    ``data``, and ``first``, the index of each row's first word (rows + 1 entries). ``gaps`` marks the byte values between words."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = False, gaps: np.ndarray = IS_SPACE):
        self.data, self.offsets = LOWER[data] if lower else data, offsets
        solid = ~gaps[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        opens, closes = edge[:-1].copy(), edge[1:].copy()
        opens[1:] |= ~solid[:-1]
        closes[:-1] |= ~solid[1:]
        self.start = np.flatnonzero(solid & opens)
        self.end = np.flatnonzero(solid & closes) + 1
        self.first = np.searchsorted(self.start, offsets)

    def __len__(self) -> int:
        return len(self.start)

    @property
    def row(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def text(self, i: int) -> bytes:
        return self.data[self.start[i]:self.end[i]].tobytes()

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes, equal for equal words in any block."""
        padded = np.zeros(len(self.data) + 8, np.uint8)
        padded[:len(self.data)] = self.data
        eight = np.ndarray((len(self.data) + 1,), "<u8", padded, strides=(1,))
        length = self.end - self.start
        out = mix(length.astype(np.uint64))
        todo = np.flatnonzero(length <= LONG_WORD)
        done = 0
        while len(todo):
            left = length[todo] - done
            part = eight[self.start[todo] + done]
            short = np.minimum(left, 8).astype(np.uint64)
            part &= np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - np.uint64(8) * short)
            out[todo] = mix(out[todo] ^ part)
            done += 8
            todo = todo[left > 8]
        for i in np.flatnonzero(length > LONG_WORD):
            out[i] = xxhash.xxh64_intdigest(self.text(i))
        return out


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x + MIX_1) * MIX_2
    x ^= x >> np.uint64(29)
    x *= MIX_1
    x ^= x >> np.uint64(32)
    return x


def shingles(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's runs of ``width`` words, and where each row's runs begin (rows +
    1 entries). A row with fewer words has one run, all its words; one without words none."""
    n = np.diff(first)
    runs = np.where(n >= width, n - width + 1, np.minimum(n, 1))
    begins = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(begins[-1]) + np.repeat(first[:-1] - begins[:-1], runs)
    left = np.repeat(np.minimum(n, width), runs)
    out = np.zeros(len(at), np.uint64)
    short = bool((left < width).any())
    for k in range(width):
        if short:
            here = k < left
            out[here] = mix(out[here] ^ hashes[at[here] + k])
        else:
            out = mix(out ^ hashes[at + k])
    return out, begins
