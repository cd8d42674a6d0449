"""Alerts about trucks that have gone silent, from the stream of silver pings.

What is kept of a truck are its stretches: the times from when to when it was heard without a
silence.  They are the same however the stream is cut into batches, in whatever order pings come,
and if a batch is worked off twice.  An alert is what lies between two stretches, or after the last.
"""

from __future__ import annotations

from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pingflow.functions.pings import utc_date
from pingflow.sources.tables import SILVER, S, T, read_snapshot, read_table_stream, table_schema, write_snapshot

STRETCHES = table_schema(("truck_id", S, False), ("heard_from", T, False), ("heard_until", T, False))
ALERTS = table_schema(("truck_id", S, False), ("silent_since", T, False), ("heard_again_at", T, True), ("_raised_at", T, True))
SILENCE_SECONDS = 24 * 3600


def _joined(stretches: DataFrame, by: list[str], silence_seconds: int) -> DataFrame:
    """Stretches of equal ``by`` put together, unless over ``silence_seconds`` lie between them."""
    w = Window.partitionBy(*by).orderBy("heard_from", "heard_until")
    before = F.max("heard_until").over(w.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.unix_micros("heard_from") - F.unix_micros(before) > silence_seconds * 1_000_000, F.lit(True))
    numbered = stretches.withColumn("_apart", apart.cast("long")).withColumn("_run", F.sum("_apart").over(w))
    return numbered.groupBy(*by, "_run").agg(F.min("heard_from").alias("heard_from"), F.max("heard_until").alias("heard_until")).drop("_run")


def heard(silver: DataFrame, silence_seconds: int = SILENCE_SECONDS) -> DataFrame:
    """Stretches of silver rows, by when their files landed.  A day's are joined first, so that a
    busy truck's pings aren't put in order in one task."""
    moments = silver.groupBy("truck_id", F.col("_landed_at").alias("heard_from")).agg(F.max("_landed_at").alias("heard_until"))
    daily = _joined(moments.withColumn("_day", utc_date(F.col("heard_from"))), ["truck_id", "_day"], silence_seconds)
    return _joined(daily.drop("_day"), ["truck_id"], silence_seconds)


def listen(spark: SparkSession, silver_path: str, stretches_path: str, checkpoint: str, trigger: dict | None = None,
           silence_seconds: int = SILENCE_SECONDS) -> StreamingQuery:
    """Start the stream that keeps the table of stretches up to date."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        known = read_snapshot(spark, stretches_path, STRETCHES)
        merged = _joined(known.unionByName(heard(batch, silence_seconds)), ["truck_id"], silence_seconds).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if not merged.join(known, STRETCHES.names, "left_anti").isEmpty():
                write_snapshot(merged, stretches_path, STRETCHES, "stretches")
        finally:
            merged.unpersist()

    w = read_table_stream(spark, silver_path, SILVER).writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"availableNow": True})).start()


def silences(stretches: DataFrame, now: datetime, silence_seconds: int = SILENCE_SECONDS) -> DataFrame:
    """One row per silence up to ``now``; ``heard_again_at`` is NULL while it lasts."""
    again = F.lead("heard_from").over(Window.partitionBy("truck_id").orderBy("heard_from"))
    silent = F.unix_micros(F.lit(now).cast("timestamp")) - F.unix_micros("heard_until") > silence_seconds * 1_000_000
    rows = stretches.select("truck_id", F.col("heard_until").alias("silent_since"), again.alias("heard_again_at"), silent.alias("_silent"))
    return rows.where("heard_again_at IS NOT NULL OR _silent").drop("_silent")


def raise_alerts(spark: SparkSession, stretches_path: str, alerts_path: str, now: datetime, silence_seconds: int = SILENCE_SECONDS) -> DataFrame:
    """Bring the table of alerts up to ``now``, and return those that this call has raised.

    An alert is raised once; when its truck is heard again, it is closed and keeps its
    ``_raised_at``.  With nothing to raise or close, the table stays as it is.
    """
    known = read_snapshot(spark, alerts_path, ALERTS)
    was = known.select("truck_id", "silent_since", F.col("heard_again_at").alias("_was"), "_raised_at")
    current = silences(read_snapshot(spark, stretches_path, STRETCHES), now, silence_seconds).join(was, ["truck_id", "silent_since"], "left")
    changed = F.col("_raised_at").isNull() | ~F.col("_was").eqNullSafe(F.col("heard_again_at"))
    if current.where(changed).isEmpty():
        return known.limit(0)
    at = F.lit(now).cast("timestamp")
    write_snapshot(current.withColumn("_raised_at", F.coalesce("_raised_at", at)), alerts_path, ALERTS, "alerts")
    return read_snapshot(spark, alerts_path, ALERTS).join(known, ["truck_id", "silent_since"], "left_anti")
