"""Packing documents into training sequences of several permitted lengths.

Texts are packed where they are read: a task gathers up to ``block_tokens`` tokens' worth of
lengths, packs them and goes on, so nothing is shuffled and memory stays bounded however much
there is.  Each sequence lists the pieces of documents that it holds.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingflow.llm import tokens

Piece = tuple[int, int, int]  # document's place in the block, first token, tokens


def sequence_cost(capacity: int, overhead: int = 32, attention: int = 1 << 16) -> float:
    """What training on a sequence costs, in tokens: a fixed part, and for each token one and its
    attention, which costs as much again at a length of ``attention`` tokens."""
    return overhead + capacity * (1 + capacity / attention)


def best_fit(lengths: Sequence[int], capacities: Sequence[int], cost=sequence_cost) -> list[tuple[int, list[Piece]]]:
    """(capacity, pieces) of each sequence; every token is in exactly one piece.

    Documents longer than the largest capacity fill sequences of their own and leave a rest.
    Pieces go, longest first, where they leave the least room.  If none has room, a sequence
    of the capacity opens that costs least per token it can expect: it can hold no more than
    the pieces still to come.  At the end each sequence shrinks to the smallest capacity that
    holds its pieces.
    """
    capacities = sorted(capacities)
    largest = capacities[-1]
    done: list[list[Piece]] = []
    pieces: list[Piece] = []
    for place, length in enumerate(lengths):
        full = length // largest * largest
        done += [[(place, at, largest)] for at in range(0, full, largest)]
        if length > full:
            pieces.append((place, full, length - full))
    pieces.sort(key=lambda p: (-p[2], p[0]))
    to_come = sum(p[2] for p in pieces)
    room: list[tuple[int, int]] = []  # (tokens left, sequence), sorted
    for piece in pieces:
        need = piece[2]
        at = bisect_left(room, (need, -1))
        if at < len(room):
            left, n = room.pop(at)
        else:
            left = min((c for c in capacities if c >= need), key=lambda c: (cost(c) / min(c, to_come), -c))
            n = len(done)
            done.append([])
        done[n].append(piece)
        to_come -= need
        if left > need:
            insort(room, (left - need, n))
    used = (sum(p[2] for p in held) for held in done)
    return [(capacities[bisect_left(capacities, n)], held) for n, held in zip(used, done)]


SCHEMA = "sequence_id long, capacity int, n_tokens int, doc_ids array<long>, starts array<long>, lengths array<int>"


def _pack(batches: Iterator[pa.RecordBatch], capacities: Sequence[int], vocabulary: str, block_tokens: int) -> Iterator[pa.RecordBatch]:
    next_id = TaskContext.get().partitionId() << 33
    ids: list[int | None] = []
    lengths: list[int] = []
    held = 0

    def flush() -> pa.RecordBatch:
        nonlocal next_id
        packed = best_fit(lengths, capacities)
        rows = pa.record_batch([
            pa.array(range(next_id, next_id + len(packed)), pa.int64()),
            pa.array([c for c, _ in packed], pa.int32()),
            pa.array([sum(p[2] for p in held) for _, held in packed], pa.int32()),
            pa.array([[ids[p[0]] for p in held] for _, held in packed], pa.list_(pa.int64())),
            pa.array([[p[1] for p in held] for _, held in packed], pa.list_(pa.int64())),
            pa.array([[p[2] for p in held] for _, held in packed], pa.list_(pa.int32())),
        ], ["sequence_id", "capacity", "n_tokens", "doc_ids", "starts", "lengths"])
        next_id += len(packed)
        ids.clear()
        lengths.clear()
        return rows

    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            ids.append(doc_id)
            lengths.append(len(tokens.encode(vocabulary, text.as_py())))
            held += lengths[-1]
            if held >= block_tokens:
                yield flush()
                held = 0
    if ids:
        yield flush()


def pack_documents(docs: DataFrame, capacities: Sequence[int] = (1024, 2048, 4096, 8192), vocabulary: str | None = None, block_tokens: int = 1 << 26) -> DataFrame:
    """Sequences that hold every token of ``docs`` (doc_id, text; other columns are ignored).

    A row per sequence: ``capacity``, ``n_tokens`` and, piece by piece, the document
    (``doc_ids``), its first token there (``starts``) and how many (``lengths``).  Null and
    empty texts have no tokens and are in no sequence.  A document without doc_id is packed
    under a null id; repeated rows are packed as often as they occur.  ``vocabulary`` is a
    token rank file that every executor can open.
    """
    path = vocabulary or tokens.default_vocabulary()
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(lambda it: _pack(it, tuple(capacities), path, block_tokens), SCHEMA)
