"""What each quality filter removes in any order of the filters, per part of the corpus.

Every filter keeps a posting list of the documents that fail it, range of ids by range of ids.
One merge over a range's lists tells how many documents fail exactly which filters; these sizes
add up over ranges, and answer every order without looking at a text again.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingflow.llm import textbytes as tb
from pingflow.llm.staging import sized, staged

#: A: few words; B: few different words; C: many capitals; D: symbols of markup or code; E: a
#: repeated text.
FILTERS = "ABCDE"
#: What is known of documents beside the filters, as further lists.
TRAITS = ("good", "toxic")
LISTS = (*FILTERS, *TRAITS)
ALL = (1 << len(FILTERS)) - 1

LEAST_WORDS, LEAST_DISTINCT_PERCENT, MOST_CAPITALS_PERCENT = 200, 50, 3
_AS_IS = np.arange(256, dtype=np.uint8)
_CAPITAL = tb.byte_table(lambda b: 65 <= b <= 90)
_SYMBOL = tb.byte_table(lambda b: chr(b) in "#$%&*|")
_FIRST_BYTE = tb.byte_table(lambda b: b & 0xC0 != 0x80)


def failures(chunk: tb.Chunk) -> np.ndarray:
    """For each text, the filters A to D that it fails, as bits."""
    found, rows = tb.words(chunk, fold=_AS_IS), chunk.last - chunk.first
    different = np.unique(found.row.astype(np.uint64) << np.uint64(54) | found.hash >> np.uint64(10))
    distinct = np.bincount((different >> np.uint64(54)).astype(np.int64), minlength=rows)

    def count(table: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(table[chunk.data])])[chunk.offsets])

    fails = (
        found.per_row < LEAST_WORDS, 100 * distinct < LEAST_DISTINCT_PERCENT * found.per_row,
        100 * count(_CAPITAL) > MOST_CAPITALS_PERCENT * count(_FIRST_BYTE), count(_SYMBOL) > 0,
    )
    return sum(x.astype(np.int32) << k for k, x in enumerate(fails))


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fails = [failures(chunk) for chunk in tb.chunks(batch.column("text"))]
        yield pa.record_batch([*(batch.column(c) for c in ("doc_id", "part", "digest")), pa.array(np.concatenate([np.zeros(0, np.int32), *fails]), pa.int32())], ["doc_id", "part", "digest", "fails"])


def _lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each run of ids of one part: its documents, and the places of those in each list."""
    for batch in batches:
        parts, marks = batch.column("part").to_pylist(), batch.column("marks").to_numpy(zero_copy_only=False)
        bounds = [0, *(i for i in range(1, len(parts)) if parts[i] != parts[i - 1]), len(parts)]
        runs = [(a, b) for a, b in zip(bounds, bounds[1:]) if b > a]
        listed = {name: pa.array([np.flatnonzero(marks[a:b] >> k & 1).astype(np.int32) for a, b in runs], pa.list_(pa.int32())) for k, name in enumerate(LISTS)}
        ids = pa.ListArray.from_arrays(pa.array([*(a for a, _ in runs), len(parts)], pa.int32()), batch.column("doc_id"))
        yield pa.record_batch({"part": pa.array([parts[a] for a, _ in runs], pa.string()), "doc_ids": ids, **listed})


def failing_lists(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Posting lists of ``docs`` (doc_id, text, lang): a row per part and range of ids.

    ``doc_ids`` are the range's documents in order; each of the columns A to E lists the places
    therein of those that fail the filter, ``good`` and ``toxic`` of those that ``labels``
    (doc_id, quality, toxic) call so.  The part is ``lang``, null counting as an empty one.

    Null texts are empty ones.  A document repeats another if its text is that of a smaller
    doc_id anywhere; one without doc_id neither repeats nor is repeated.  Every row counts as a
    document, also if its doc_id occurs again.  Of several labels of a document any will do.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    narrow = docs.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
        F.unhex(F.substring(F.sha2(text.cast("binary"), 256), 1, 32)).alias("digest"), text.alias("text"),
    )
    judged = staged(spark, narrow.mapInArrow(_judged, "doc_id long, part string, digest binary, fails int"), "judged-documents")
    repeated = judged.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    repeated = staged(spark, repeated, "repeated-texts")
    known = labels.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(*(F.max((F.col(c) == 1).cast("int")).alias(t) for c, t in zip(("quality", "toxic"), TRAITS)))
    bit = lambda name, fails: F.when(fails, F.lit(1 << LISTS.index(name))).otherwise(0)
    marked = judged.join(sized(repeated), "digest", "left").join(known, "doc_id", "left").select(
        "doc_id", "part", (F.col("fails") + bit("E", F.col("doc_id") > F.col("first_id")) + bit("good", F.col("good") == 1) + bit("toxic", F.col("toxic") == 1)).alias("marks"),
    )
    ranges = marked.repartitionByRange("part", "doc_id").sortWithinPartitions("part", "doc_id")
    return ranges.mapInArrow(_lists, f"part string, doc_ids array<long>, {', '.join(f'{name} array<int>' for name in LISTS)}")


def gallop(ids: Sequence[int], at: int, limit: int) -> int:
    """Place of the first of sorted ``ids`` from ``at`` on that isn't below ``limit``."""
    step = 1
    while at + step < len(ids) and ids[at + step] < limit:
        at, step = at + step, 2 * step
    return bisect_left(ids, limit, at, min(at + step, len(ids)))


def shared_sizes(lists: Sequence[Sequence[int]]) -> Counter[int]:
    """How many ids are in exactly which of the sorted lists (a bit each): a k-way merge.

    A list whose next ids all come before those of the others hands them over at once.
    """
    sizes: Counter[int] = Counter()
    ahead = [(ids[0], k, 0) for k, ids in enumerate(lists) if ids]
    heapify(ahead)
    while ahead:
        smallest, k, at = heappop(ahead)
        if not ahead or ahead[0][0] > smallest:
            end = gallop(lists[k], at, ahead[0][0]) if ahead else len(lists[k])
            sizes[1 << k] += end - at
            holders = [(k, end)]
        else:
            holders = [(k, at + 1)]
            while ahead and ahead[0][0] == smallest:
                _, k, at = heappop(ahead)
                holders.append((k, at + 1))
            sizes[sum(1 << k for k, _ in holders)] += 1
        for k, at in holders:
            if at < len(lists[k]):
                heappush(ahead, (lists[k][at], k, at))
    return sizes


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        lists = zip(*(batch.column(name).to_pylist() for name in LISTS))
        for part, n, of_range in zip(batch.column("part").to_pylist(), batch.column("n_docs").to_pylist(), lists):
            sizes = shared_sizes(of_range)
            rows += [(part, marks, size) for marks, size in sizes.items()] + [(part, 0, n - sizes.total())]
        part, marks, size = zip(*rows) if rows else ((), (), ())
        yield pa.record_batch({"part": pa.array(part, pa.string()), "marks": pa.array(marks, pa.int32()), "n": pa.array(size, pa.int64())})


def _steps() -> str:
    """Every step of every order: the filter applied, and those before it, as bits."""
    bit = {name: 1 << k for k, name in enumerate(FILTERS)}
    return json.dumps([
        {"filter_order": "".join(order), "step": k + 1, "own": bit[name], "before": sum(bit[x] for x in order[:k])}
        for order in permutations(FILTERS) for k, name in enumerate(order)
    ])


def audit(lists: DataFrame) -> DataFrame:
    """What the filters remove, from ``failing_lists``: a row per part, order and step.

    ``kept`` documents are left after the step, which has ``removed`` some, ``good_lost`` and
    ``toxic_lost`` among them.  ``redundant`` ones fail its filter but had gone before;
    ``unique_fails`` fail no other.  ``shapley`` is what the filter removes over all orders.
    Without documents there is no row.
    """
    sizes = lists.select("part", F.size("doc_ids").cast("long").alias("n_docs"), *LISTS).mapInArrow(_sizes, "part string, marks int, n long").groupBy("part", "marks").agg(F.sum("n").alias("n"))
    # For every set of filters: documents that pass them all, and labelled ones that don't.
    sets = sizes.withColumn("filters", F.explode(F.sequence(F.lit(0), F.lit(ALL)))).withColumn("gone", F.col("marks").bitwiseAND(F.col("filters")) != 0)
    total = lambda kept: F.coalesce(F.sum(F.when(kept, F.col("n"))), F.lit(0))
    has = lambda trait: F.col("marks").bitwiseAND(1 << LISTS.index(trait)) != 0
    sets = sets.groupBy("part", "filters").agg(total(~F.col("gone")).alias("pass"), *(total(F.col("gone") & has(t)).alias(t) for t in TRAITS))
    by_set = sets.groupBy("part").agg(F.array_sort(F.collect_list(F.struct("filters", "pass", *TRAITS))).alias("sets"))
    steps = F.from_json(F.lit(_steps()), "array<struct<filter_order: string, step: int, own: int, before: int>>")
    at = lambda filters, of="pass": F.get("sets", filters)[of]
    own, before = F.col("own"), F.col("before")
    after = own + before
    weight = lambda s: F.factorial(F.bit_count(s)) * F.factorial(len(FILTERS) - 1 - F.bit_count(s))
    orders = F.aggregate(
        F.filter(F.sequence(F.lit(0), F.lit(ALL)), lambda s: s.bitwiseAND(own) == 0), F.lit(0).cast("long"),
        lambda sum_, s: sum_ + weight(s) * (at(s) - at(s + own)),
    )
    removed = at(before) - at(after)
    return by_set.select("part", "sets", F.inline(steps)).select(
        "part", "filter_order", "step", at(after).alias("kept"), removed.alias("removed"), (at(F.lit(0)) - at(own) - removed).alias("redundant"),
        (at(ALL - own) - at(F.lit(ALL))).alias("unique_fails"), *((at(after, t) - at(before, t)).alias(f"{t}_lost") for t in TRAITS), orders.alias("shapley"),
    )
