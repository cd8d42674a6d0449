"""Silver -> gold: one current, enriched position per truck, kept in a snapshot table.

Per micro-batch: the latest silver row per truck (``latest_per_key``), then the
dimension as it stands now (re-read every batch, so register changes show up without a
restart), the geofence flag, and a strictly-newer merge into the current gold version.
A late or replayed ping never moves a truck backwards, and a batch that changes nothing
writes no new version.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pingflow.operators import merge, positions
from pingflow.session import together
from pingflow.sources.tables import (
    DIMENSION,
    GOLD,
    SILVER,
    WITHDRAWN,
    read_snapshot,
    read_table_stream,
    remove_own_version,
    with_columns,
    without_listed,
    write_snapshot,
)
from pingflow.streaming.metrics import record_batch


def latest_positions(silver: DataFrame, promoted: Iterable[str] = ()) -> DataFrame:
    return positions.latest_per_key(silver.select("truck_id", "latitude", "longitude", "event_ts", *promoted))


def gold_candidates(latest: DataFrame, dim: DataFrame, clock: Column | None = None, promoted: Iterable[str] = ()) -> DataFrame:
    """Gold's rows for trucks' latest positions."""
    enriched = positions.flag_geofence(positions.enrich(latest, dim))
    stamped = enriched.withColumn("_updated_at", clock if clock is not None else F.current_timestamp())
    return stamped.select(*GOLD.names, *promoted)


def update_gold(
    batch: DataFrame,
    gold_path: str,
    dimension_path: str,
    clock: Column | None = None,
    promoted: Iterable[str] = (),
) -> int | None:
    """Merge one batch of silver rows into gold; returns the new version or None.

    Of the batch, only the latest row per truck is held between the two looks at it.
    """
    spark = batch.sparkSession
    dim = read_snapshot(spark, dimension_path, DIMENSION, drop=("_updated_at",))
    schema = with_columns(GOLD, promoted)
    target = read_snapshot(spark, gold_path, schema)
    few = latest_positions(batch, promoted).coalesce(spark.sparkContext.defaultParallelism)  # held rows keep their partitions
    latest = few.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if merge.upsert_newer(target.select("truck_id", "event_ts"), latest.select("truck_id", "event_ts")).where(F.col(merge.ACTION) != "kept").isEmpty():
            return None
        merged = merge.upsert_newer(target, gold_candidates(latest, dim, clock, promoted))
        return write_snapshot(merged.drop(merge.ACTION).hint("rebalance"), gold_path, schema, "gold")
    finally:
        latest.unpersist()


def track_latest(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    dimension_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    clock: Column | None = None,
    metrics_path: str | None = None,
    withdrawn_path: str | None = None,
    keep_versions: int = 100,
    promoted: Iterable[str] = (),
) -> StreamingQuery:
    """Start the silver -> gold stream.

    Of the gold versions that it writes, the last ``keep_versions`` stay, so that a stream
    running for months doesn't fill the storage; readers have that many batches to finish.
    """
    written: list[int] = []
    silver = read_table_stream(spark, silver_path, with_columns(SILVER, promoted))

    def handle(batch: DataFrame, batch_id: int) -> None:
        steps = [lambda: update_gold(without_listed(batch, withdrawn_path, WITHDRAWN), gold_path, dimension_path, clock, promoted)]
        if metrics_path:
            steps.append(lambda: record_batch(batch.withColumnRenamed("event_ts", "_event"), "gold", batch_id, metrics_path))
        version = together(spark, *steps)[0]
        if version is not None:
            written.append(version)
        while len(written) > keep_versions:
            remove_own_version(spark, gold_path, written.pop(0))

    w = silver.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"availableNow": True})).start()
