"""Document quality from its lines: a linear-chain conditional random field.

Each line is good or bad.  Its features are measured on its own bytes and on the lines before
and after it; the chain adds that good and bad lines come in stretches.  A document's quality
is the share of its text, by length, that the marginals call good.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingflow.llm import samples
from pingflow.llm import textbytes as tb
from pingflow.llm.staging import staged

_NOT_NEWLINE = tb.byte_table(lambda b: b != 10)
_SAME = np.arange(256, dtype=np.uint8)
_CLASSES = [tb.byte_table(f) for f in (
    lambda b: chr(b) in "#*$%&<>", lambda b: chr(b) in "|", lambda b: chr(b) in "!?", lambda b: 65 <= b <= 90,
    lambda b: 48 <= b <= 57, lambda b: chr(b) in ".,;:",
)]
#: Measures of a line.
OWN = len(_CLASSES) + 7


class Lines(NamedTuple):
    """Features of non-empty lines, their length in bytes, and lines per document."""

    features: np.ndarray
    size: np.ndarray
    per_row: np.ndarray


def lines(chunk: tb.Chunk) -> Lines:
    found = tb.words(chunk, _NOT_NEWLINE, _SAME)
    inner = tb.words(chunk)
    n = len(found.start)
    size = found.end - found.start
    low, high = np.searchsorted(inner.start, found.start), np.searchsorted(inner.start, found.end)
    count = np.maximum(high - low, 1)
    out = np.zeros((n + 2, OWN), np.float32)
    own = out[1:-1]
    for k, table in enumerate(_CLASSES):
        sums = np.concatenate([[0], np.cumsum(table[chunk.data], dtype=np.int64)])
        own[:, k] = np.minimum((sums[found.end] - sums[found.start]) / count, 4)
    again = np.zeros(len(inner.hash) + 1, np.int64)
    if len(inner.hash) > 1:
        again[2:] = np.cumsum(inner.hash[1:] == inner.hash[:-1])
    k = len(_CLASSES)
    own[:, k] = np.where(high > low, again[high] - again[np.minimum(low + 1, len(inner.hash))], 0) / count
    packed = (found.row.astype(np.uint64) << np.uint64(54)) | (found.hash >> np.uint64(10))
    own[:, k + 1] = 1
    own[np.unique(packed, return_index=True)[1], k + 1] = 0
    own[:, k + 2] = np.log1p(count) / 5
    own[:, k + 3] = np.minimum(size / count / 10, 3)
    own[:, k + 4] = high - low < 4
    own[:, k + 5] = size == 0
    own[:, k + 6] = 1
    before, after = out[:-2].copy(), out[2:].copy()
    begins = np.cumsum(found.per_row) - found.per_row
    held = found.per_row > 0
    before[begins[held]] = 0
    after[(begins + found.per_row - 1)[held]] = 0
    return Lines(np.hstack([own, before, after]), size, found.per_row)


def _step(r: np.ndarray, stay: np.ndarray) -> np.ndarray:
    """The log odds that a neighbour with log odds ``r`` passes on."""
    return np.logaddexp(r + stay[1], 0) - np.logaddexp(r, stay[0])


def odds(unary: np.ndarray, per_row: np.ndarray, stay: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward log odds of each line being good; their sum is the marginal's.

    All documents advance together, a line at a time.
    """
    order = np.argsort(-per_row, kind="stable")
    begins = (np.cumsum(per_row) - per_row)[order]
    alive = np.searchsorted(-per_row[order], -np.arange(1, (per_row.max() if len(per_row) else 0) + 1), side="right")
    forward, backward = unary.copy(), np.zeros_like(unary)
    for t in range(1, len(alive)):
        at = begins[: alive[t]] + t
        forward[at] += _step(forward[at - 1], stay)
    for t in range(len(alive) - 1, 0, -1):
        at = begins[: alive[t]] + t
        backward[at - 1] = _step(unary[at] + backward[at], stay)
    return forward, backward


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Model(NamedTuple):
    """Feature weights, the bonus for staying bad and staying good, and the calibration."""

    weights: np.ndarray
    stay: np.ndarray
    scale: np.ndarray

    def share(self, found: Lines) -> np.ndarray:
        """Per document, the good share of its text; 0 without a line."""
        marginal = _sigmoid(sum(odds(found.features @ self.weights, found.per_row, self.stay)))
        total = np.concatenate([[0], np.cumsum(found.size)])
        good = np.concatenate([[0], np.cumsum(found.size * marginal)])
        ends = np.cumsum(found.per_row)
        return (good[ends] - good[ends - found.per_row]) / np.maximum(total[ends] - total[ends - found.per_row], 1)

    def score(self, found: Lines) -> np.ndarray:
        return _sigmoid(self.share(found) * self.scale[0] + self.scale[1])


def _train(found: Lines, good: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights that maximise the likelihood of the lines' labels, by gradient ascent (Adam)."""
    n = found.features.shape[1]
    theta, mean, square = np.zeros(n + 2), np.zeros(n + 2), np.zeros(n + 2)
    later = np.ones(len(good), bool)
    begins = np.cumsum(found.per_row) - found.per_row
    later[begins[found.per_row > 0]] = False
    at = np.flatnonzero(later)
    seen = np.array([np.sum(~good[at] & ~good[at - 1]), np.sum(good[at] & good[at - 1])])
    for t in range(1, steps + 1):
        w, stay = theta[:n], theta[n:]
        unary = found.features @ w
        forward, backward = odds(unary, found.per_row, stay)
        a, b = forward[at - 1], unary[at] + backward[at]
        total = np.logaddexp(np.logaddexp(a + stay[1] + b, stay[0]), np.logaddexp(a, b))
        expected = np.array([np.exp(stay[0] - total).sum(), np.exp(a + stay[1] + b - total).sum()])
        gradient = np.concatenate([found.features.T @ (good - _sigmoid(forward + backward)), seen - expected]) / max(1, len(good)) - 1e-4 * theta
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        theta = theta + 0.15 * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
    return theta[:n], theta[n:]


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = 4000, steps: int = 100, sample_lines: int = 400_000) -> Model:
    """A model from ``labels`` (doc_id, quality) of at most ``sample_rows`` documents, which have
    ``sample_lines`` lines at most together: with more, the longest documents teach nothing.

    Lines take their document's label at first; then lines of bad documents that look good to
    the field count as good, and it learns again.
    """
    measured = samples.labelled(docs, labels, "quality", sample_rows).mapInArrow(_measured, "label int, per_row long, features binary, size binary")
    measured = staged(docs.sparkSession, measured, "measured-lines")
    total, longest = 0, -1
    for r in measured.groupBy("per_row").count().orderBy("per_row").collect():
        total += r["per_row"] * r["count"]
        longest = r["per_row"] if total <= sample_lines else longest
    rows = measured.where(F.col("per_row") <= longest).collect()
    rows.sort(key=lambda r: (r.label, bytes(r.features)))
    width = 3 * OWN
    found = Lines(
        np.concatenate([np.frombuffer(r.features, np.float32).reshape(-1, width) for r in rows] or [np.zeros((0, width), np.float32)]).astype(np.float64),
        np.concatenate([np.frombuffer(r.size, np.int64) for r in rows] or [np.zeros(0, np.int64)]),
        np.array([r.per_row for r in rows], np.int64),
    )
    label = np.array([r.label for r in rows], np.int64)
    if len(np.unique(label)) < 2:
        return Model(np.zeros(width), np.zeros(2), np.array([0.0, 4.0 if not len(label) or label[0] else -4.0]))
    good = np.repeat(label == 1, found.per_row)
    weights, stay = _train(found, good, steps)
    looks = sum(odds(found.features @ weights, found.per_row, stay)) > 0
    weights, stay = _train(found, good | looks, steps)
    model = Model(weights, stay, np.array([1.0, 0.0]))
    return model._replace(scale=samples.logistic(model.share(found)[:, None], label))


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in tb.chunks(batch.column("text")):
            found = lines(chunk)
            cut = np.cumsum(found.per_row)[:-1]
            yield pa.record_batch([
                batch.column("label").slice(chunk.first, chunk.last - chunk.first), pa.array(found.per_row),
                pa.array([x.tobytes() for x in np.split(found.features, cut)], pa.binary()), pa.array([x.tobytes() for x in np.split(found.size, cut)], pa.binary()),
            ], ["label", "per_row", "features", "size"])


def _scored(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = [model.score(lines(chunk)) for chunk in tb.chunks(batch.column("text"))]
        columns = [batch.column(i) for i, name in enumerate(batch.schema.names) if name != "text"]
        names = [name for name in batch.schema.names if name != "text"]
        yield pa.record_batch([*columns, pa.array(np.concatenate([np.zeros(0), *scores]))], [*names, "score"])


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) for every row of ``docs``: 0 to 1, higher for better text.

    Null texts and texts without a line score as wholly bad ones.  Repeated rows score alike;
    other columns are ignored.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(lambda it: _scored(it, model), "doc_id long, score double")


def good_documents(docs: DataFrame, model: Model, least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns kept, that score ``least`` or more."""
    columns = docs.columns
    kept = lambda it: (_filtered(batch, model, least) for batch in it)
    return docs.mapInArrow(kept, docs.schema).select(columns)


def _filtered(batch: pa.RecordBatch, model: Model, least: float) -> pa.RecordBatch:
    scores = [model.score(lines(chunk)) for chunk in tb.chunks(batch.column("text"))]
    return batch.filter(pa.array(np.concatenate([np.zeros(0), *scores]) >= least))
