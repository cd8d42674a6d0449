"""Pings that carry a number from their device: duplicates and losses by that number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pingflow.functions.pings import DECLARED_FIELDS, clean_id
from pingflow.operators import parse, quality

#: Numbers are looked at in blocks of 2 ** BLOCK_BITS, so that a busy truck's are spread over tasks.
BLOCK_BITS = 12


def clean_sequence(raw: Column) -> Column:
    """A whole number from 0 to 2^63 - 1, also in quotes or led by zeros; else NULL."""
    return F.when(raw.rlike(r"^[0-9]+\z"), raw.try_cast("bigint"))


def numbered_pings(lines: DataFrame) -> DataFrame:
    """Raw pings of landed lines with their device's number as ``seq``."""
    pings = parse.parse_pings(lines, (*DECLARED_FIELDS, "seq"))
    return pings.withColumn("seq", clean_sequence(F.col("seq")))


def dedupe_by_sequence(numbered: DataFrame) -> DataFrame:
    """The first valid ping in landing order of each truck and number.

    A ping sent again keeps its number, even with another time or position.  A ping without a
    number can't be known as a repeat, so each stays.
    """
    classified = quality.classify(numbered).filter(F.col("reason").isNull())
    valid = classified.select(
        F.col("id").alias("truck_id"), "seq", F.col("ts").alias("event_ts"), F.col("lat").alias("latitude"),
        F.col("lon").alias("longitude"), *quality.LANDING_ORDER, F.when(F.col("seq").isNull(), F.struct("source_file", "line_no")).alias("_unnumbered"),
    )
    return quality.dedupe_first(valid, ("truck_id", "seq", "_unnumbered")).drop("_unnumbered")


def lost_pings(numbered: DataFrame) -> DataFrame:
    """Longest runs of numbers that never arrived, between two of the same truck that did.

    Rejected pings have arrived too.  Pings without a truck or number are left out.
    """
    arrived = numbered.select(clean_id(F.col("truck_id")).alias("truck_id"), "seq").filter("truck_id <> '' AND seq IS NOT NULL")
    blocks = arrived.groupBy("truck_id", F.shiftright("seq", BLOCK_BITS).alias("_block")).agg(F.array_sort(F.collect_set("seq")).alias("_seqs"))
    pair = lambda before, after: F.struct(before.alias("before"), after.alias("after"))
    holes = F.filter(F.transform("_seqs", lambda s, i: pair(s, F.get("_seqs", i + 1))), lambda p: p["after"] - p["before"] > 1)
    ends = blocks.select("truck_id", holes.alias("_holes"), F.array_min("_seqs").alias("_first"), F.array_max("_seqs").alias("_last"))
    following = F.lead("_first").over(Window.partitionBy("truck_id").orderBy("_first"))
    joined = ends.withColumn("_next", following).select("truck_id", F.inline(F.concat("_holes", F.array(pair(F.col("_last"), F.col("_next"))))))
    return joined.filter(F.col("after") - F.col("before") > 1).select(
        "truck_id", (F.col("before") + 1).alias("from_seq"), (F.col("after") - 1).alias("to_seq"),
        (F.col("after") - F.col("before") - 1).alias("missing"),
    )
