"""Toxicity of documents, with disguised words restored first.

Writers hide insults as ``1d10t``, ``s t u p i d`` or ``loooser``.  A noisy channel explains
such strings: each character may stand for other letters, separate letters or words, or repeat one.
The Viterbi path through these readings, under a character language model of the whole corpus, is
the restored word.  Plain words have one reading and need no search.

Words and word beginnings that toxic documents use far more often than others then score the
restored text; a word's beginning also catches inflected and compounded forms.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingflow.llm import samples
from pingflow.llm import textbytes as tb

#: What a character may stand for besides itself; the empty string: a separator.
READINGS = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "*": "aeiou",
}
SEPARATORS = "*.-_ "
_LETTER = tb.byte_table(lambda b: b >= 128 or chr(b).isalpha())
_DIGIT = tb.byte_table(lambda b: 48 <= b <= 57)
#: Codes that also count at a word's end, where the others are mostly punctuation.
_CLOSING = _DIGIT | tb.byte_table(lambda b: chr(b) in "$@+|")
#: What may stand alone in a spaced word.
_SPACED = _LETTER | tb.byte_table(lambda b: chr(b) in READINGS)
_CODED = tb.byte_table(lambda b: b != 32 and chr(b) in "".join(READINGS) + SEPARATORS)
_BLOB = _LETTER | _CODED
#: Symbols of the language model: 0 between words, a to z, and five for bytes beyond ASCII.
_SYMBOL = np.array([b - 96 if 97 <= b <= 122 else 27 + b % 5 if b >= 128 else 0 for b in range(256)], np.int32)
SYMBOL_BITS, ORDER = 5, 4
CODES = 1 << (SYMBOL_BITS * ORDER)


def folded(data: np.ndarray) -> np.ndarray:
    """Lower-cased bytes: ASCII letters and the accented capitals of Latin-1."""
    out = tb.LOWER[data]
    accented = np.zeros(len(out), bool)
    accented[1:] = (out[:-1] == 0xC3) & (out[1:] >= 0x80) & (out[1:] <= 0x9E) & (out[1:] != 0x97)
    return out + np.where(accented, np.uint8(32), np.uint8(0))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(CODES, np.int64)
    for batch in batches:
        for chunk in tb.chunks(batch.column("text")):
            symbols = np.concatenate([np.zeros(ORDER - 1, np.int32), _SYMBOL[folded(chunk.data)]])
            code = np.zeros(len(chunk.data), np.int32)
            for k in range(ORDER):
                code = code << SYMBOL_BITS | symbols[k : len(chunk.data) + k]
            total += np.bincount(code, minlength=CODES)
    code = np.flatnonzero(total)
    yield pa.record_batch({"code": code.astype(np.int32), "n": total[code]})


def language_model(docs: DataFrame) -> np.ndarray:
    """log P(symbol | three before it) for every code, from all texts of ``docs``.

    The number of codes is fixed, so what comes to the driver is, too.
    """
    counts = docs.select(F.col("text").cast("string")).mapInArrow(_counted, "code int, n long").groupBy("code").agg(F.sum("n").alias("n")).toPandas()
    seen = np.zeros(CODES)
    seen[counts["code"].to_numpy(np.int64)] = counts["n"].to_numpy()
    base = 1 << SYMBOL_BITS
    lower = np.full(base, 1 / base)
    for n in range(1, ORDER + 1):
        at = seen.reshape(-1, base**n).sum(axis=0).reshape(-1, base)
        kinds = (at > 0).sum(axis=1, keepdims=True) + 0.5
        lower = ((at + kinds * np.resize(lower, at.size).reshape(at.shape)) / (at.sum(axis=1, keepdims=True) + kinds)).ravel()
    return np.log(lower).astype(np.float32)


#: Log probability of writing a letter in another way, of a separator, and of a repetition.
DISGUISED, SEPARATED, REPEATED = -2.5, -1.0, -1.0


def restore(text: str, model: np.ndarray) -> str:
    """The likeliest words behind lower-case ``text``: the best path through its readings."""
    mask = CODES - 1
    best: dict[int, tuple[float, str]] = {0: (0.0, "")}
    at = 0
    while at < len(text):
        end = at + 1
        while end < len(text) and text[end] == text[at]:
            end += 1
        c, run = text[at], end - at
        options = [(c * k, REPEATED if run > k else 0.0) for k in {min(run, 2), 1}] if c.isalpha() else []
        options += [(r * k, DISGUISED + (REPEATED if run > k else 0.0)) for r in READINGS.get(c, "") for k in {min(run, 2), 1}]
        if c in SEPARATORS or not options or (c == "!" and end == len(text)):
            options.append(("", SEPARATED))
        if c in SEPARATORS:
            options.append((" ", SEPARATED))
        after: dict[int, tuple[float, str]] = {}
        for context, (score, word) in best.items():
            for letters, cost in options:
                code, total = context, score + cost
                for b in letters.encode():
                    code = (code << SYMBOL_BITS | int(_SYMBOL[b])) & mask
                    total += float(model[code])
                code &= mask >> SYMBOL_BITS
                if code not in after or total > after[code][0]:
                    after[code] = (total, word + letters)
        best, at = after, end
    return max(best.items(), key=lambda x: x[1][0] + float(model[x[0] << SYMBOL_BITS & mask]))[1][1]


#: Longer strings are restored in pieces of this many characters, which overlap by UNBROKEN.
LONGEST, UNBROKEN = 256, 64
#: What follows the first UNBROKEN characters of a string without separators, such as an encoded
#: file, begins no word, and terms are words and their beginnings.
_TAIL = re.compile(rf"([^{re.escape(SEPARATORS)}]{{{UNBROKEN}}})[^{re.escape(SEPARATORS)}]+")


def _pieces(text: str) -> list[str]:
    """The string in pieces that begin where a word may; a piece that repeats comes once.

    Three equal characters in a row stand for more in a string over LONGEST characters.
    """
    if len(text) > LONGEST:
        text = _TAIL.sub(r"\1", re.sub(r"(.)\1{3,}", r"\1\1\1", text, flags=re.DOTALL))
    at, out = 0, {text[:LONGEST]: None}
    while at + LONGEST < len(text):
        at = 1 + max(text.rfind(c, at, at + LONGEST - UNBROKEN) for c in SEPARATORS)
        out[text[at : at + LONGEST]] = None
    return list(out)


def disguised(chunk: tb.Chunk) -> list[tuple[int, str]]:
    """(row, string) for strings that have more than one reading and hold a letter; very long
    ones in pieces."""
    data = folded(chunk.data)
    if not len(data):
        return []
    plain = tb.Chunk(chunk.first, chunk.last, data, chunk.offsets)
    blobs = tb.words(plain, _BLOB, np.arange(256, dtype=np.uint8))
    letter, coded = _LETTER[data], _CODED[data]
    # Any coded character counts before a letter or digit; elsewhere only those that are no punctuation.
    ahead = np.zeros(len(data) + 1, bool)
    ahead[:-1] = coded
    ahead[:-2] &= (letter | _DIGIT[data])[1:]
    inner = ahead[:-1] | _CLOSING[data]
    thrice = np.zeros(len(data), bool)
    thrice[2:] = (data[2:] == data[1:-1]) & (data[1:-1] == data[:-2]) & letter[2:]
    marks = np.concatenate([[0], np.cumsum(inner | thrice)])
    letters = np.concatenate([[0], np.cumsum(letter)])
    which = np.flatnonzero((marks[blobs.end] > marks[blobs.start]) & (letters[blobs.end] > letters[blobs.start]))
    out = [(int(blobs.row[i]), data[blobs.start[i] : blobs.end[i]].tobytes().decode("utf-8", "ignore").strip("".join(SEPARATORS))) for i in which]
    # Single characters with one space between them, three or more in a row.  A digit beside
    # such a word may be a mere number, so letters in a row are read on their own, too.
    alone = blobs.end - blobs.start == 1
    found = set()
    for kind in (_SPACED, _LETTER):
        single = np.flatnonzero(alone & kind[data[blobs.start]])
        near = (np.diff(single) == 1) & (np.diff(blobs.start[single]) == 2) & (np.diff(blobs.row[single]) == 0)
        bounds = np.concatenate([[0], np.flatnonzero(~near) + 1, [len(single)]])
        for k in np.flatnonzero(np.diff(bounds) > 2):
            run = single[bounds[k] : bounds[k + 1]]
            if letter[blobs.start[run]].any():
                found.add((int(run[0]), int(run[-1])))
    for first, last in sorted(found):
        out.append((int(blobs.row[first]), data[blobs.start[first] : blobs.end[last]].tobytes().decode()))
    return [(row, piece) for row, text in out for piece in _pieces(text)]


class Terms(NamedTuple):
    """Features of words: the word and its beginnings, a column per length; 0 where too short."""

    ids: np.ndarray
    row: np.ndarray


BEGINNINGS = (4, 5, 6, 7, 8)


def terms(chunk: tb.Chunk, model: np.ndarray, restored) -> Terms:
    """Of all words of a chunk, and of the restored forms of disguised ones."""
    found = _terms(tb.Chunk(chunk.first, chunk.last, folded(chunk.data), chunk.offsets))
    hidden = [(row, restored(text)) for row, text in disguised(chunk)]
    if not hidden:
        return found
    column = pa.array([w for _, w in hidden], pa.string())
    rows = np.array([row for row, _ in hidden])
    parts = [(_terms(c), c.first) for c in tb.chunks(column)]
    return Terms(np.concatenate([found.ids, *(p.ids for p, _ in parts)]), np.concatenate([found.row, *(rows[p.row + first] for p, first in parts)]))


def _terms(chunk: tb.Chunk) -> Terms:
    found = tb.words(chunk, _LETTER, np.arange(256, dtype=np.uint8))
    ids = np.zeros((len(found.start), len(BEGINNINGS) + 1), np.uint64)
    ids[:, -1] = found.hash | np.uint64(1)
    size = found.end - found.start
    data = np.append(chunk.data, np.zeros(max(BEGINNINGS), np.uint8))
    value = np.zeros(len(size), np.uint64)
    for k in range(max(BEGINNINGS)):
        value = value << np.uint64(8) | data[found.start + k]
        if k + 1 in BEGINNINGS:
            column = BEGINNINGS.index(k + 1)
            ids[:, column] = np.where(size > k, tb.mix(value + np.uint64(k)) | np.uint64(1), np.uint64(0))
    return Terms(ids, found.row)


def _term_counts(batches: Iterator[pa.RecordBatch], model: np.ndarray) -> Iterator[pa.RecordBatch]:
    restored = lru_cache(1 << 17)(lambda text: restore(text, model))
    for batch in batches:
        labels = batch.column("label").to_numpy(zero_copy_only=False)
        for chunk in tb.chunks(batch.column("text")):
            found = terms(chunk, model, restored)
            row = np.repeat(found.row, found.ids.shape[1])
            pairs = np.unique(np.column_stack([found.ids.ravel(), row.astype(np.uint64)]).view([("id", np.uint64), ("row", np.uint64)]).ravel())
            pairs = pairs[pairs["id"] > 0]
            ids, at = np.unique(pairs["id"], return_inverse=True)
            toxic = labels[chunk.first + pairs["row"].astype(np.int64)] == 1
            yield pa.record_batch({"term": ids.view(np.int64), "toxic": np.bincount(at, toxic, len(ids)).astype(np.int64), "clean": np.bincount(at, ~toxic, len(ids)).astype(np.int64)})


class Model(NamedTuple):
    """The language model, telling terms (sorted) with their weights, and the calibration."""

    language: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    scale: np.ndarray
    bitmap: np.ndarray

    def evidence(self, chunk: tb.Chunk, restored) -> np.ndarray:
        """Per document: weight of its telling words, and its number of words in hundreds."""
        found = terms(chunk, self.language, restored)
        rows = chunk.last - chunk.first
        slot = found.ids & np.uint64(8 * len(self.bitmap) - 1)
        word, column = np.nonzero(self.bitmap[(slot >> np.uint64(3)).astype(np.int64)] >> (slot & np.uint64(7)).astype(np.uint8) & 1)
        ids = found.ids[word, column]
        at = np.minimum(np.searchsorted(self.terms, ids), max(0, len(self.terms) - 1))
        known = self.terms[at] == ids if len(self.terms) else np.zeros(len(ids), bool)
        value = np.zeros(len(found.row))
        np.maximum.at(value, word[known], self.weights[at[known]])
        return np.column_stack([np.bincount(found.row, value, rows), np.bincount(found.row, minlength=rows) / 100])

    def score(self, chunk: tb.Chunk, restored) -> np.ndarray:
        x = self.evidence(chunk, restored)
        return 1 / (1 + np.exp(-np.clip(x @ self.scale[:-1] + self.scale[-1], -30, 30)))


def _bitmap(ids: np.ndarray, slots: int = 1 << 24) -> np.ndarray:
    out = np.zeros(slots // 8, np.uint8)
    slot = ids & np.uint64(slots - 1)
    np.bitwise_or.at(out, (slot >> np.uint64(3)).astype(np.int64), np.uint8(1) << (slot & np.uint64(7)).astype(np.uint8))
    return out


def fit(spark: SparkSession, docs: DataFrame, labels: DataFrame, sample_rows: int = 10_000, most_terms: int = 50_000, least_odds: float = 1.5, sure: float = 3.0) -> Model:
    """A model: the language from all ``docs``, the terms from ``labels`` (doc_id, toxic) of at
    most ``sample_rows`` documents.

    A term tells if its log odds are ``least_odds`` or more, and ``sure`` standard errors; the
    model holds the surest ``most_terms`` of them.
    Without toxic or without clean documents every text scores alike.
    """
    language = language_model(docs)
    sample = samples.labelled(docs, labels, "toxic", sample_rows)
    sizes = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    yes, no = sizes.get(1, 0) + 1, sizes.get(0, 0) + 1
    counts = sample.mapInArrow(lambda it: _term_counts(it, language), "term long, toxic long, clean long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    weight = F.log((F.col("toxic") + 0.5) / yes) - F.log((F.col("clean") + 0.5) / no)
    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    telling = counts.where("toxic >= 3").withColumn("weight", weight).where((F.col("weight") >= least_odds) & (F.col("weight") >= sure * error))
    telling = telling.orderBy((F.col("weight") / error).desc(), "term").limit(most_terms).select("term", "weight").toPandas()
    ids = telling["term"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(ids)
    model = Model(language, ids[order], telling["weight"].to_numpy(np.float64)[order], np.zeros(3), _bitmap(ids))
    seen = sample.mapInArrow(lambda it: _evidence(it, model), "label int, weight double, words double").toPandas().sort_values(["label", "weight", "words"])
    return model._replace(scale=samples.logistic(seen[["weight", "words"]].to_numpy(np.float64), seen["label"].to_numpy()))


def _evidence(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    restored = lru_cache(1 << 17)(lambda text: restore(text, model.language))
    for batch in batches:
        for chunk in tb.chunks(batch.column("text")):
            x = model.evidence(chunk, restored)
            yield pa.record_batch([batch.column("label").slice(chunk.first, len(x)), pa.array(x[:, 0]), pa.array(x[:, 1])], ["label", "weight", "words"])


def _scored(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    restored = lru_cache(1 << 17)(lambda text: restore(text, model.language))
    for batch in batches:
        for chunk in tb.chunks(batch.column("text")):
            yield pa.record_batch([batch.column("doc_id").slice(chunk.first, chunk.last - chunk.first), pa.array(model.score(chunk, restored))], ["doc_id", "score"])


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) for every row of ``docs``: 0 to 1, higher for toxic text.

    Null and empty texts score as texts without any telling word.  Repeated rows score alike;
    other columns are ignored.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(lambda it: _scored(it, model), "doc_id long, score double")
