"""Groups of near-identical documents by bottom-k sketches.

A document's sketch is the smallest hashes of its word shingles, under one hash function.

1. Inverted lists say which documents retain a value.  Two documents over the threshold share
   more than a certain number of retained values, so they meet in the list of one of the rarest
   that either has.
2. Each list is compared with its most central document, the one whose values most others have
   too.  That joins most copies to what they were copied from, with work in proportion to the
   list.  Only documents that are then still apart are compared with each other.
3. The sketch of two documents' union estimates how similar they are.  Pairs that may reach the
   threshold are confirmed on their whole shingle sets.

Documents with equal shingle sets count as one throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingflow.llm import textbytes as tb
from pingflow.llm.ngram_join import components, set_ids, shingle_sets
from pingflow.llm.staging import sized, staged

#: Documents, and shingles of whole sets, that are compared at a time at most (one document's may be more).
BLOCK, BLOCK_SHINGLES = 256, 1 << 21
#: How likely two documents exactly at the threshold may share fewer retained values than assumed.
LOSS = 1e-9


def least_shared(size: int, percent: int) -> int:
    """Retained values of a union's sketch that two documents at the threshold share at least,
    but for a chance of LOSS."""
    t, below = percent / 100, 0.0
    for n in range(size + 1):
        below += comb(size, n) * t**n * (1 - t) ** (size - n)
        if below > LOSS:
            return n
    return size


def _sketched(batches: Iterator[pa.RecordBatch], words: int, size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in tb.chunks(batch.column("text")):
            row, shingle, sizes = shingle_sets(chunk, words)  # ascending within a row
            place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            offsets = np.concatenate([[0], np.cumsum(np.minimum(sizes, size))])
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").slice(chunk.first, len(sizes)), "n_shingles": sizes.astype(np.int64), "set_id": set_ids(row, shingle, sizes).view(np.int64),
                "sketch": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(shingle[place < size].astype(np.int64))),
            })


def _whole(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in tb.chunks(batch.column("text")):
            row, shingle, sizes = shingle_sets(chunk, words)
            offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
            yield pa.record_batch({"set_id": set_ids(row, shingle, sizes).view(np.int64), "hashes": pa.ListArray.from_arrays(offsets, pa.array(shingle.astype(np.int64)))})


class _Block:
    """The documents of a block with their hashes (sketches or whole sets), ascending for each."""

    def __init__(self, table: pa.Table):
        table = table.combine_chunks()
        self.ids, self.roots, self.probe = (table.column(c).to_numpy() for c in ("set_id", "root", "probe"))
        lists = table.column("hashes").chunk(0)
        self.sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        self.hashes = lists.flatten().to_numpy()
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.owner = np.repeat(np.arange(len(self.ids)), self.sizes)

    def shared(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes document ``k`` has too, and how many smaller ones it has."""
        own = self.hashes[self.begins[k] : self.begins[k] + self.sizes[k]]
        place = np.searchsorted(own, self.hashes)
        return own[np.minimum(place, len(own) - 1)] == self.hashes, place


def _likely(table: pa.Table, size: int, least: int, percent: int) -> pa.Table:
    """The documents of a block that may reach the threshold with another: of two, one is a probe."""
    block = _Block(table)
    keep = np.zeros(len(block.ids), bool)
    within = np.arange(len(block.hashes)) - block.begins[block.owner]
    for k in np.flatnonzero(block.probe):
        shared, smaller = block.shared(k)
        before = np.cumsum(shared) - shared
        before -= before[np.minimum(block.begins, len(before) - 1)][block.owner]
        retained = shared & (within + smaller - before < size)  # by the sketch of the union
        both = np.bincount(block.owner[retained], minlength=len(keep))
        union = block.sizes + block.sizes[k] - np.bincount(block.owner[shared], minlength=len(keep))
        near = np.where(union < size, 100 * both >= percent * union, both >= least) & (block.roots != block.roots[k])
        keep |= near
        keep[k] |= near.any()
    return table.filter(pa.array(keep)).select(["at", "i", "j", "set_id", "root", "probe"])


def _links(table: pa.Table, percent: int) -> pa.Table:
    """Links between documents of a block that aren't connected yet, by whole shingle sets."""
    block, links = _Block(table), []
    label = np.unique(block.roots, return_inverse=True)[1]
    for k in np.flatnonzero(block.probe):
        both = np.bincount(block.owner[block.shared(k)[0]], minlength=len(label))
        near = np.flatnonzero((100 * both >= percent * (block.sizes + block.sizes[k] - both)) & (label != label[k]))
        groups, first = np.unique(label[near], return_index=True)
        links += [(block.ids[k], block.ids[near[i]]) for i in first]
        label[np.isin(label, groups)] = label[k]
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def _compared(groups: DataFrame, sets: DataFrame, docs: DataFrame, words: int, size: int, percent: int) -> DataFrame:
    """Links (a, b) within ``groups`` (at, set_id, root, probe, n_shingles): between probes and
    all documents of the group, as far as their roots differ.

    Sketches come from ``sets``, whole sets from the texts of ``docs`` that may have a link.
    """
    spark = docs.sparkSession
    parts = lambda rows: F.greatest(F.ceil(F.count(F.when(rows, 1)) / BLOCK), F.ceil(F.sum(F.when(rows, F.col("n_shingles")).otherwise(0)) / BLOCK_SHINGLES), F.lit(1)).cast("int")
    counts = staged(spark, groups.groupBy("at").agg(parts(F.col("probe")).alias("rows"), parts(F.lit(True)).alias("columns")), "group-blocks")
    # Probes of row i meet the documents of column j; a probe is also a document of its own column.
    own = lambda n: F.pmod(F.xxhash64("set_id"), F.col(n)).cast("int")
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    cell = lambda i, j, probe: F.struct(i.alias("i"), j.alias("j"), F.lit(probe).alias("probe"))
    as_probe = F.transform(every("columns"), lambda j: cell(own("rows"), j, True))
    as_member = F.transform(every("rows"), lambda i: cell(i, own("columns"), False))
    cells = F.when(F.col("probe"), F.concat(as_probe, F.filter(as_member, lambda c: c["i"] != own("rows")))).otherwise(as_member)
    placed = groups.join(sized(counts), "at").select("at", "set_id", "root", F.inline(cells))
    least = least_shared(size, percent)
    sketches = sets.select("set_id", F.col("sketch").alias("hashes"))
    likely = placed.join(sketches, "set_id").groupBy("at", "i", "j").applyInArrow(lambda t: _likely(t, size, least, percent), "at long, i int, j int, set_id long, root long, probe boolean")
    likely = staged(spark, likely, "likely-pairs")
    wanted = staged(spark, sets.join(likely.select("set_id").distinct(), "set_id", "left_semi").select(F.col("first_id").alias("doc_id")), "likely-documents")
    whole = docs.join(sized(wanted), "doc_id", "left_semi").select("text").mapInArrow(lambda it: _whole(it, words), "set_id long, hashes array<long>").dropDuplicates(["set_id"])
    return staged(spark, likely.join(whole, "set_id").groupBy("at", "i", "j").applyInArrow(lambda t: _links(t, percent), "a long, b long"), "links")


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle_words: int = 5, percent: int = 85, sketch: int = 64) -> DataFrame:
    """Per row of ``docs`` (doc_id, text; other columns are ignored): ``doc_id``, ``n_shingles``,
    ``component_id``, the smallest doc_id that links lead to, and ``kept``: whether that is its own.

    Two documents link if their sets of lower-cased ``shingle_words``-word shingles have a
    Jaccard similarity of ``percent`` or more; a shorter text is one shingle.  Texts without
    words and null texts have no shingle, link with nothing and are kept.  A row without doc_id
    has no component and is kept.  Repeated rows each get a row.  ``sketch`` is how many hashes
    a document retains; a link is missed with a chance of at most LOSS.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = docs.mapInArrow(lambda it: _sketched(it, shingle_words, sketch), "doc_id long, n_shingles long, set_id long, sketch array<long>")
    found = staged(spark, found, "sketches")
    sets = found.where("doc_id IS NOT NULL AND n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
    sets = staged(spark, sets, "distinct-sets")

    values = sets.select("set_id", F.explode("sketch").alias("value"))
    sharers = staged(spark, values.groupBy("value").agg(F.count("*").alias("sharers")).where("sharers > 1"), "shared-values")
    held = values.join(sized(sharers), "value").groupBy("set_id").agg(F.sort_array(F.collect_list(F.struct("sharers", "value"))).alias("shared"))
    size, n = F.size("sketch"), F.col("n_shingles")
    least = F.least(F.ceil(n * percent / 100), F.lit(least_shared(sketch, percent)))
    # The rarest values come first, and those of no other document are the rarest.
    reach = (size - least + 1 - (size - F.size("shared"))).cast("int")
    central = F.aggregate("shared", F.lit(0).cast("long"), lambda total, s: total + s["sharers"])
    lists = held.join(sets, "set_id").where(reach > 0).select("set_id", "n_shingles", central.alias("central"), F.explode(F.slice("shared", F.lit(1), reach)["value"]).alias("value"))
    lists = staged(spark, lists, "inverted-lists")
    centres = lists.groupBy("value").agg(F.max(F.struct("central", "set_id", "n_shingles")).alias("centre"), F.count("*").alias("n")).where("n > 1")
    centres = staged(spark, centres.select("value", F.col("centre.set_id").alias("at"), F.col("centre.n_shingles").alias("at_shingles")), "central-documents")

    compared = lambda groups: _compared(groups, sets, docs, shingle_words, sketch, percent)
    around = lists.join(sized(centres), "value").where("set_id != at").select("at", "set_id", F.col("set_id").alias("root"), F.lit(False).alias("probe"), "n_shingles").distinct()
    middle = centres.select("at", F.col("at").alias("set_id"), F.col("at").alias("root"), F.lit(True).alias("probe"), F.col("at_shingles").alias("n_shingles")).distinct()
    groups = staged(spark, around.union(middle), "around-central")
    links = compared(groups)
    labels = components(spark, links)

    # Documents around a central one that aren't all connected yet: the others meet everyone.
    rooted = groups.drop("root").join(labels, F.col("set_id") == F.col("node"), "left").withColumn("root", F.coalesce("root", "set_id")).drop("node")
    rooted = staged(spark, rooted, "rooted-groups")
    apart = rooted.groupBy("at").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.max(F.when(F.col("probe"), F.col("root"))).alias("centre_root")).where("low != high")
    apart = staged(spark, apart.select("at", "centre_root"), "groups-apart")
    rest = rooted.drop("probe").join(sized(apart), "at").withColumn("probe", F.col("root") != F.col("centre_root")).drop("centre_root")
    more = compared(staged(spark, rest, "documents-apart"))
    if more.limit(1).count():
        labels = components(spark, links.union(more))

    rooted = staged(spark, sets.select("set_id", "first_id").join(labels, F.col("set_id") == F.col("node"), "left").select("set_id", "first_id", F.coalesce("root", "set_id").alias("root")), "rooted")
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = staged(spark, rooted.join(lowest, "root").select("set_id", "component_id"), "components")
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).when(F.col("doc_id").isNotNull(), F.col("component_id"))
    return found.drop("sketch").join(named, "set_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
    )
