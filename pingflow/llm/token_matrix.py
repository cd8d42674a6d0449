"""Fixed-width matrices of token ids, packed best-fit decreasing.

Each output row is one line of the matrix: ``width`` ids as little-endian 32-bit integers,
padded at the end, with the bounds of its segments and every id's position in its segment.
Attention kernels for packed sequences take the bounds as cumulative lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingflow.llm import tokens

SCHEMA = "row_id long, n_tokens int, input_ids binary, cu_seqlens array<int>, position_ids binary, doc_ids array<long>, starts array<long>"


class RoomTree:
    """A segment tree over all amounts of room, 0 to ``width``: finds the least that suffices."""

    def __init__(self, width: int):
        self.leaves = 1 << width.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(width + 1)]

    def add(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        self._change(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Removes and returns (room, row) of a row with the least room of ``need`` or more."""
        node = need + self.leaves
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return room, self.rows[room].pop()

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1


def best_fit_decreasing(lengths: list[int], width: int) -> list[list[tuple[int, int, int]]]:
    """Rows of (document, first token, tokens); longer documents are split, none loses a token."""
    pieces = [(i, at, min(width, n - at)) for i, n in enumerate(lengths) for at in range(0, n, width)]
    pieces.sort(key=lambda p: (-p[2], p[0], p[1]))
    rows: list[list[tuple[int, int, int]]] = []
    tree = RoomTree(width)
    for piece in pieces:
        room, row = tree.take(piece[2]) or (width, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        if room > piece[2]:
            tree.add(room - piece[2], row)
    return rows


def _matrix(batches: Iterator[pa.RecordBatch], width: int, pad: int, vocabulary: str, block_tokens: int) -> Iterator[pa.RecordBatch]:
    next_id = TaskContext.get().partitionId() << 33
    ids: list[int | None] = []
    encoded: list[np.ndarray] = []
    held = 0

    def flush() -> Iterator[pa.RecordBatch]:
        nonlocal next_id
        rows = best_fit_decreasing([len(x) for x in encoded], width)
        for low in range(0, len(rows), 1024):
            part = rows[low : low + 1024]
            matrix = np.full((len(part), width), pad, "<u4")
            positions = np.zeros((len(part), width), "<u4")
            bounds = []
            for n, row in enumerate(part):
                at = 0
                bounds.append([0])
                for doc, first, size in row:
                    matrix[n, at : at + size] = encoded[doc][first : first + size]
                    positions[n, at : at + size] = np.arange(size)
                    at += size
                    bounds[-1].append(at)
            yield pa.record_batch([
                pa.array(range(next_id, next_id + len(part)), pa.int64()),
                pa.array([b[-1] for b in bounds], pa.int32()),
                pa.array([x.tobytes() for x in matrix], pa.binary()),
                pa.array(bounds, pa.list_(pa.int32())),
                pa.array([x.tobytes() for x in positions], pa.binary()),
                pa.array([[ids[d] for d, _, _ in row] for row in part], pa.list_(pa.int64())),
                pa.array([[first for _, first, _ in row] for row in part], pa.list_(pa.int64())),
            ], ["row_id", "n_tokens", "input_ids", "cu_seqlens", "position_ids", "doc_ids", "starts"])
            next_id += len(part)
        ids.clear()
        encoded.clear()

    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            ids.append(doc_id)
            encoded.append(tokens.encode(vocabulary, text.as_py()))
            held += len(encoded[-1])
            if held >= block_tokens:
                yield from flush()
                held = 0
    if ids:
        yield from flush()


def token_matrix(docs: DataFrame, width: int = 2048, pad: int = 50256, vocabulary: str | None = None, block_tokens: int = 1 << 23) -> DataFrame:
    """All tokens of ``docs`` (doc_id, text; other columns are ignored) in rows of ``width`` ids.

    ``cu_seqlens`` has the segments' bounds, 0 first; segment k is ``doc_ids[k]`` from its
    token ``starts[k]`` on.  ``position_ids`` counts from 0 in each segment.  A task packs
    ``block_tokens`` tokens at a time, which bounds its memory; one longer document is a block
    of its own.  Null and empty texts are in no row; repeated rows are packed as often as they
    occur.  ``vocabulary`` is a token rank file that every executor can open.
    """
    path = vocabulary or tokens.default_vocabulary()
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(lambda it: _matrix(it, width, pad, path, block_tokens), SCHEMA)


def document_tokens(matrix: DataFrame) -> DataFrame:
    """(doc_id, start, ids) of every segment: the matrix read back into documents."""
    n = F.size("doc_ids")
    at = F.explode(F.sequence(F.lit(0), n - 1))
    return matrix.where(n > 0).select("*", at.alias("k")).select(
        F.col("doc_ids")[F.col("k")].alias("doc_id"), F.col("starts")[F.col("k")].alias("start"),
        F.expr("substring(input_ids, 4 * cu_seqlens[k] + 1, 4 * (cu_seqlens[k + 1] - cu_seqlens[k]))").alias("ids"),
    )
