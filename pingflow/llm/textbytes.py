"""Words and word n-grams of whole text columns, hashed with numpy over UTF-8 bytes.

Texts arrive as Arrow string columns; nothing here loops over words or characters in
Python.  Null texts count as empty.  Hashes have 64 bits and depend on the bytes alone, so
every task and every run gives a word the same hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19
#: Rows in a chunk at most, so that a row's number fits in ten bits.
CHUNK_ROWS = 1 << 10

_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the finaliser of splitmix64)."""
    x = x.astype(_U, copy=True)
    x ^= x >> _U(30)
    x *= _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


_BYTE_CODE = mix(np.arange(1, 257, dtype=_U) * _U(0x9E3779B97F4A7C15)) | _U(1)
_BASE = 0xD1342543DE82EF95
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {b: np.ones(1, _U) for b in (_BASE, _INVERSE)}


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(max(n, CHUNK_BYTES), base, _U)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=_U)
    return _powers[base][:n]


def byte_table(keep) -> np.ndarray:
    """For each byte value, whether ``keep(byte)`` holds."""
    return np.array([bool(keep(b)) for b in range(256)])


LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
#: Everything but ASCII white space.
NOT_SPACE = byte_table(lambda b: b != 0x20 and not 9 <= b <= 13)


class Chunk(NamedTuple):
    """Rows ``first`` to ``last`` (exclusive) of a column: their bytes and offsets into them."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def chunks(column: pa.Array) -> Iterator[Chunk]:
    """The column in runs of rows of about CHUNK_BYTES; a longer text is a run of its own."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    n = len(column)
    if not n:
        return
    filled = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, where, data = filled.buffers()
    offsets = np.frombuffer(where, np.int64)[filled.offset : filled.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1
        end = min(max(end, row + 1), row + CHUNK_ROWS, n)
        yield Chunk(row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end
    # Arrow keeps freed buffers otherwise, which adds up in workers that live long.
    del filled, where, data
    pa.default_memory_pool().release_unused()


class Words(NamedTuple):
    """Words in text order: byte range, row within the chunk, hash; and words per row."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hash: np.ndarray
    per_row: np.ndarray


def words(chunk: Chunk, word_byte: np.ndarray = NOT_SPACE, fold: np.ndarray = LOWER) -> Words:
    """Maximal runs of bytes that ``word_byte`` marks, after ``fold`` has mapped each byte."""
    data, offsets = fold[chunk.data], chunk.offsets
    n, rows = len(data), len(offsets) - 1
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none, none, none, none.astype(_U), np.zeros(rows, np.int64))
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = word_byte[data]
    before, after = inside[:-2].copy(), inside[2:].copy()
    before[offsets[:-1][offsets[:-1] < n]] = False
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    start = np.flatnonzero(inside[1:-1] & ~before)
    end = np.flatnonzero(inside[1:-1] & ~after) + 1
    sums = np.zeros(n + 1, _U)
    np.cumsum(_BYTE_CODE[data] * _power(_BASE, n), out=sums[1:])
    hashed = mix((sums[end] - sums[start]) * _power(_INVERSE, n)[start])
    per_row = np.diff(np.searchsorted(start, offsets))
    return Words(start, end, np.repeat(np.arange(rows), per_row), hashed, per_row)


def ngrams(found: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of every run of ``n`` words within a row, in text order."""
    if len(found.hash) < n:
        return np.zeros(0, _U), np.zeros(0, np.int64)
    last = len(found.hash) - n + 1
    first = np.flatnonzero(found.row[:last] == found.row[n - 1 :])
    return mix(_joined(found.hash, first, n)), first


def whole_rows(found: Words, below: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the whole word sequence, and its first word, for rows of 1 to ``below`` - 1 words."""
    begins = np.cumsum(found.per_row) - found.per_row
    out = [(np.zeros(0, _U), np.zeros(0, np.int64))]
    for n in range(1, below):
        first = begins[found.per_row == n]
        out.append((mix(_joined(found.hash, first, n)), first))
    return np.concatenate([h for h, _ in out]), np.concatenate([f for _, f in out])


def _joined(hashes: np.ndarray, first: np.ndarray, n: int) -> np.ndarray:
    total = np.full(len(first), n, _U)
    for k in range(n):
        total *= _U(0x9FB21C651E98DF25)
        total += hashes[first + k]
    return total
