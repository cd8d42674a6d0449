"""Per-batch stream metrics: rows read, batch time and how far processing lags events."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingflow.sources.tables import append, path_exists


def record_batch(batch: DataFrame, stream: str, batch_id: int, metrics_path: str) -> None:
    """Append one row for a micro-batch: its size and event-time span, and the lag of
    processing behind the newest and the median event (``_event`` column) in seconds;
    the median is robust to a few far-future timestamps.

    One aggregate over the (already persisted or small) batch; the row is written by
    Spark, never assembled on the driver.
    """
    row = batch.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("_event").alias("min_event_ts"),
        F.max("_event").alias("max_event_ts"),
        F.percentile_approx(F.unix_micros("_event"), 0.5, 1000).alias("_median_us"),
    ).select(
        F.lit(stream).alias("stream"),
        F.lit(int(batch_id)).cast("bigint").alias("batch_id"),
        F.current_timestamp().alias("processed_at"),
        "rows",
        "min_event_ts",
        "max_event_ts",
        ((F.unix_micros(F.current_timestamp()) - F.unix_micros("max_event_ts")) / 1e6).alias("lag_seconds"),
        ((F.unix_micros(F.current_timestamp()) - F.col("_median_us")) / 1e6).alias("median_lag_seconds"),
    )
    append(row.coalesce(1), metrics_path)


def batch_report(spark: SparkSession, progress: Mapping[str, Sequence[dict]], metrics_path: str) -> DataFrame:
    """One row per stream and batch of a pass (``PassResult.progress``): when it started, how long
    it took and how many rows it read, with what ``record_batch`` has stored of its events."""
    observed = lambda stream, p: p["observedMetrics"][stream]["rows"] if stream in (p.get("observedMetrics") or {}) else None
    rows = [
        (stream, int(p["batchId"]), observed(stream, p), datetime.fromisoformat(p["timestamp"].replace("Z", "+00:00")), int(p.get("durationMs", {}).get("triggerExecution", 0)))
        for stream, batches in progress.items() for p in batches if p["numInputRows"]
    ]
    batches = spark.createDataFrame(rows, "stream string, batch_id bigint, rows bigint, started_at timestamp, batch_ms bigint")
    if not path_exists(spark, metrics_path):
        return batches
    stored = spark.read.parquet(metrics_path).withColumnRenamed("rows", "_stored")
    return batches.join(stored, ["stream", "batch_id"], "left").withColumn("rows", F.coalesce("rows", "_stored")).drop("_stored")
