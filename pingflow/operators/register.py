"""The truck register: exports applied in order to a type-1 dimension.

``register_history`` computes, in one pass partitioned by truck, what applying every
export in ``snapshot_id`` order does to each truck -- the same result as running
``merge.upsert_changed`` export by export, without rewriting the dimension once per
export.  The views below (final dimension, state after each export, change log,
per-export summary) are all projections of that history.
"""

from __future__ import annotations

from collections.abc import Sequence


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pingflow.sources.tables import ATTRIBUTES


def distinct_export_rows(register: DataFrame, attrs: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """One row per (snapshot_id, truck_id); exact repeated rows count once.

    Copies that disagree make the upsert ambiguous, so they fail the job.
    """
    rows = register.select("snapshot_id", "truck_id", *attrs).dropDuplicates()
    w = Window.partitionBy("truck_id", "snapshot_id")
    return rows.withColumn("_versions", F.count(F.lit(1)).over(w)).select(
        "snapshot_id",
        "truck_id",
        *[
            F.when(F.col("_versions") > 1, F.raise_error(F.concat(
                F.lit("conflicting register rows for truck "), F.col("truck_id"),
                F.lit(" in export "), F.col("snapshot_id").cast("string"),
            )).cast(register.schema[a].dataType)).otherwise(F.col(a)).alias(a) if i == 0 else F.col(a)
            for i, a in enumerate(attrs)
        ],
    )


def register_history(register: DataFrame, attrs: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """One row per (snapshot_id, truck_id) listed in an export.

    ``action`` is 'inserted' (first export listing the truck), 'updated' (an attribute
    differs from the truck's previous values, NULL equal to NULL, exact text) or
    'unchanged'; ``changed`` lists the differing attribute names; ``changed_in`` is the
    export of the truck's insert or last real update up to this one.
    """
    rows = distinct_export_rows(register, attrs)
    w = Window.partitionBy("truck_id").orderBy("snapshot_id")
    prev = {a: F.lag(a).over(w) for a in attrs}
    first = F.lag("snapshot_id").over(w).isNull()
    staged = rows.select(
        "*",
        first.alias("_first"),
        F.array_compact(F.array(*[
            F.when(~F.col(a).eqNullSafe(prev[a]), F.lit(a)) for a in sorted(attrs)
        ])).alias("_diff"),
    )
    action = (
        F.when(F.col("_first"), F.lit("inserted"))
        .when(F.size("_diff") > 0, F.lit("updated"))
        .otherwise(F.lit("unchanged"))
    )
    staged = staged.withColumn("action", action).withColumn(
        "changed",
        F.when(F.col("action") == "updated", F.col("_diff")).otherwise(F.array().cast("array<string>")),
    )
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    changed_in = F.max(F.when(F.col("action") != "unchanged", F.col("snapshot_id"))).over(running)
    return staged.withColumn("changed_in", changed_in.cast("int")).drop("_first", "_diff")


def dimension_as_of_last(history: DataFrame, attrs: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """The dimension after the last export: each truck's latest listed values."""
    w = Window.partitionBy("truck_id").orderBy(F.col("snapshot_id").desc())
    return history.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").select(
        "truck_id", *attrs, "changed_in"
    )


def dimension_as_of_each(history: DataFrame, attrs: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """The dimension after every export k: trucks listed up to k, with their latest
    values up to k (trucks absent from k keep their row)."""
    # uncorrelated scalar subquery: the sorted export ids, one value per export
    exports = history.agg(F.array_sort(F.collect_set("snapshot_id"))).scalar()
    w = Window.partitionBy("truck_id").orderBy("snapshot_id")
    spans = history.withColumn("_next", F.lead("snapshot_id").over(w))
    expanded = spans.select("*", F.explode(exports).alias("as_of")).filter(
        (F.col("as_of") >= F.col("snapshot_id")) & (F.col("_next").isNull() | (F.col("as_of") < F.col("_next")))
    ).select("as_of", "truck_id", *attrs, "changed_in")
    return expanded.withColumnRenamed("as_of", "snapshot_id")


def change_log(history: DataFrame) -> DataFrame:
    return history.filter(F.col("action") == "updated").select("snapshot_id", "truck_id", "changed")


def export_summary(history: DataFrame) -> DataFrame:
    """Per export: inserted, updated, unchanged and absent_kept truck counts.

    Aggregates first (one row per export), so the running total runs over a handful of
    rows, not over trucks.
    """
    per = history.groupBy("snapshot_id").agg(
        F.count(F.when(F.col("action") == "inserted", 1)).alias("inserted"),
        F.count(F.when(F.col("action") == "updated", 1)).alias("updated"),
        F.count(F.when(F.col("action") == "unchanged", 1)).alias("unchanged"),
    )
    w = Window.orderBy("snapshot_id").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("inserted").over(w), F.lit(0))
    return per.select(
        F.col("snapshot_id").cast("int"),
        "inserted", "updated", "unchanged",
        (before - F.col("updated") - F.col("unchanged")).cast("bigint").alias("absent_kept"),
    )


def duplicate_rows(register: DataFrame, attrs: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """(snapshot_id, truck_id) listed more than once, with copies and distinct versions."""
    return register.groupBy("snapshot_id", "truck_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.struct(*attrs)).alias("versions"),
    ).filter(F.col("copies") > 1)


