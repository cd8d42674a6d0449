"""Training texts that contain passages of benchmark items, found by winnowing.

Every span of ``window`` words is represented by the smallest hash among its shorter word
n-grams.  Equal spans have equal representatives, so a text's spans whose representative no
benchmark item has can't match and stay in the task that read them: a bitmap of fixed size
tells them apart.  The others are joined with the benchmark's spans on the hash of all their
words, and neighbouring hits extend to the passage they cover.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingflow.llm import textbytes as tb
from pingflow.llm.staging import sized, staged

#: ASCII letters and digits, and all bytes of other characters.
WORD = tb.byte_table(lambda b: b >= 128 or chr(b).isalnum())
#: Slots in the bitmap of the benchmark's representatives: two megabytes, whatever its size.
SLOTS = 1 << 24


def spans(found: tb.Words, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each run of ``length`` words in a row: first word, hash, and representative."""
    whole, first = tb.ngrams(found, length)
    if length <= gram or not len(first):
        return first, whole, whole
    short = np.full(len(found.hash), np.iinfo(np.uint64).max, np.uint64)
    hashes, at = tb.ngrams(found, gram)
    short[at] = hashes
    least = short[first]
    for k in range(1, length - gram + 1):
        np.minimum(least, short[first + k], out=least)
    return first, whole, least


def _benchmark(batches: Iterator[pa.RecordBatch], window: int, gram: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in tb.chunks(batch.column("text")):
            found = tb.words(chunk, WORD)
            first, whole, least = spans(found, window, gram)
            hashes, alone = tb.whole_rows(found, window)
            rows = found.row[np.concatenate([first, alone])]
            lengths = np.concatenate([np.full(len(first), window), found.per_row[found.row[alone]]])
            yield pa.record_batch({
                "item_id": batch.column("item_id").take(pa.array(rows + chunk.first)),
                "span": np.concatenate([whole, hashes]).view(np.int64),
                "words": lengths.astype(np.int32),
                "slot": (np.concatenate([least, hashes]) % np.uint64(SLOTS)).astype(np.int32),
            })


def _candidates(batches: Iterator[pa.RecordBatch], lengths: list[int], window: int, gram: int, bitmap: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A row per text: its number of words, and start, length and hash of the spans to join."""
    row_id = (TaskContext.get().partitionId() << 33) - 1
    for batch in batches:
        for chunk in tb.chunks(batch.column("text")):
            found = tb.words(chunk, WORD)
            rows = len(found.per_row)
            parts = []
            for length in lengths:
                first, whole, least = spans(found, length, gram) if length == window else spans(found, length, length)
                slot = (least % np.uint64(SLOTS)).astype(np.int64)
                keep = (bitmap[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1
                parts.append((first[keep], np.full(int(keep.sum()), length), whole[keep]))
            first, length, whole = (np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, np.int64),) * 3
            order = np.argsort(first, kind="stable")
            first, length, whole = first[order], length[order], whole[order].view(np.int64)
            begins = np.cumsum(found.per_row) - found.per_row
            cut = pa.array(np.searchsorted(first, np.append(begins, len(found.hash))), pa.int32())
            of = found.row[first] if len(first) else first
            lists = (pa.ListArray.from_arrays(cut, pa.array(x, t)) for x, t in ((first - begins[of] if len(first) else first, pa.int32()), (length, pa.int32()), (whole, pa.int64())))
            ids = np.arange(row_id + 1, row_id + rows + 1)
            row_id += rows
            yield pa.record_batch([batch.column("doc_id").slice(chunk.first, rows), pa.array(ids), pa.array(found.per_row.astype(np.int64)), *lists], ["doc_id", "row_id", "n_words", "at", "words", "span"])


def benchmark_hits(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 6) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words inside a benchmark span),
    ``items`` (sorted item ids as strings) and ``passages`` (start and end word of each
    stretch of hit words).

    A span is ``window`` consecutive words of an item, or all words of a shorter item; words
    are lower-cased runs of ASCII letters, digits and other characters beyond ASCII.  Items
    and texts that are null or have no words match nothing; repeated rows each get a row.
    Columns other than doc_id, item_id and text are ignored.
    """
    items = staged(spark, benchmark.select("item_id", F.col("text").cast("string")).mapInArrow(
        lambda it: _benchmark(it, window, gram), f"item_id {benchmark.schema['item_id'].dataType.simpleString()}, span long, words int, slot int"
    ), "benchmark-spans")
    bitmap = np.zeros(SLOTS // 8, np.uint8)
    slots = items.select("slot").distinct().toPandas()["slot"].to_numpy(np.int64)
    np.bitwise_or.at(bitmap, slots >> 3, np.uint8(1) << (slots & 7).astype(np.uint8))
    lengths = sorted(r.words for r in items.select("words").distinct().collect())
    found = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        lambda it: _candidates(it, lengths, window, gram, bitmap),
        "doc_id long, row_id long, n_words long, at array<int>, words array<int>, span array<long>",
    )
    # Texts without candidates take part under a key of their own, so that they spread evenly.
    each = found.select("doc_id", "row_id", "n_words", F.explode_outer(F.arrays_zip("at", "words", "span")).alias("s")).select(
        "doc_id", "row_id", "n_words", "s.at", F.coalesce("s.words", F.lit(0)).alias("words"), F.coalesce("s.span", "row_id").alias("span")
    )
    known = items.select(F.col("item_id").cast("string").alias("item"), "span", "words").distinct()
    hits = each.join(sized(known), ["span", "words"], "left").groupBy("row_id").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
        F.collect_set("item").alias("items"),
        F.sort_array(F.collect_set(F.when(F.col("item").isNotNull(), F.struct("at", (F.col("at") + F.col("words")).alias("to"))))).alias("hit"),
    )
    merged = F.aggregate(
        "hit", F.array().cast("array<struct<at:int,to:int>>"),
        lambda done, x: F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["to"] >= x["at"]), F.concat(
            F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))),
            F.array(F.struct(F.try_element_at(done, F.lit(-1))["at"].alias("at"), F.greatest(F.try_element_at(done, F.lit(-1))["to"], x["to"]).alias("to"))),
        )).otherwise(F.concat(done, F.array(x))),
    )
    return hits.withColumn("passages", merged).select(
        "doc_id", "n_words",
        F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["to"] - p["at"]).alias("n_hit"),
        F.array_sort("items").alias("items"), "passages",
    )


def without_benchmark(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of ``docs``, all columns kept, whose doc_id has no text with a benchmark passage."""
    leaked = staged(spark, benchmark_hits(spark, docs, benchmark, **options).where("n_hit > 0").select("doc_id").distinct(), "leaked")
    return docs.join(sized(leaked), "doc_id", "left_anti").select(docs.columns)
