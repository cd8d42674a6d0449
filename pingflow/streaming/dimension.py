"""Register exports -> the truck dimension (type-1 upsert, one new version per export).

A small ledger table records which exports have been applied, with the merge's counts,
so each export is applied once and in ``snapshot_id`` order.  Re-applying the latest
export (e.g. after a crash before the ledger write) is a no-op by construction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType, TimestampType

from pingflow.operators import merge, register
from pingflow.sources.tables import ATTRIBUTES, DIMENSION, append, read_snapshot, read_table, write_snapshot

LEDGER = StructType([
    StructField("snapshot_id", IntegerType()), StructField("exported_at", TimestampType()),
    StructField("applied_at", TimestampType()), StructField("inserted", LongType()),
    StructField("updated", LongType()), StructField("unchanged", LongType()),
    StructField("absent_kept", LongType()),
])


def apply_export(
    spark: SparkSession,
    export_rows: DataFrame,
    dimension_path: str,
    clock: Column | None = None,
) -> DataFrame:
    """Merge one full export into the dimension; returns a one-row count summary.

    Writes a new dimension version only when a row was inserted or updated, so
    ``_updated_at`` of unchanged rows never moves.
    """
    source = register.distinct_export_rows(export_rows).drop("snapshot_id")
    target = read_snapshot(spark, dimension_path, DIMENSION)
    stamp = {"_updated_at": clock if clock is not None else F.current_timestamp()}
    merged = merge.upsert_changed(target, source, ["truck_id"], ATTRIBUTES, stamp)
    counts = merged.groupBy().agg(*[
        F.count(F.when(F.col(merge.ACTION) == a, 1)).alias(a)
        for a in ("inserted", "updated", "unchanged", "absent_kept")
    ])
    summary = counts.collect()[0]
    if summary["inserted"] + summary["updated"] > 0:
        write_snapshot(merged.drop(merge.ACTION, "_changed"), dimension_path, DIMENSION, "dimension")
    return spark.range(0, 1, 1, 1).select(*[F.lit(n).cast("bigint").alias(a) for a, n in summary.asDict().items()])


def upsert_exports(
    spark: SparkSession,
    register_df: DataFrame,
    dimension_path: str,
    ledger_path: str,
    exported_before=None,
    clock: Column | None = None,
    stamp_export_time: bool = False,
) -> DataFrame:
    """Apply every export not yet in the ledger (optionally only those exported before
    an instant), oldest first.  Returns the ledger rows written by this call.

    Changed rows are stamped with ``clock``, the current time by default, or with the time of
    the export that changed them.
    """
    applied = read_table(spark, ledger_path, LEDGER).select("snapshot_id")
    exports = register_df.select("snapshot_id", "exported_at").distinct().join(
        applied, "snapshot_id", "left_anti"
    )
    if exported_before is not None:
        exports = exports.filter(F.col("exported_at") < F.lit(exported_before))
    # one row per register export: a short, ordered list of export ids
    pending = exports.orderBy("snapshot_id").collect()
    written = []
    for e in pending:
        rows = register_df.filter(F.col("snapshot_id") == e["snapshot_id"])
        counts = apply_export(spark, rows, dimension_path, F.lit(e["exported_at"]) if stamp_export_time else clock)
        entry = counts.select(
            F.lit(e["snapshot_id"]).cast("int").alias("snapshot_id"),
            F.lit(e["exported_at"]).cast("timestamp").alias("exported_at"),
            F.current_timestamp().alias("applied_at"),
            "inserted", "updated", "unchanged", "absent_kept",
        )
        append(entry, ledger_path)
        written.append(entry)
    if not written:
        return spark.createDataFrame([], LEDGER)
    out = written[0]
    for w in written[1:]:
        out = out.unionByName(w)
    return out
