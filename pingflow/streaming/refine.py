"""Bronze -> silver and quarantine in one stream with two insert-only sinks.

Each micro-batch is classified once and persisted; the valid branch is deduplicated
(first landed ping per key) and merged into silver, the rejected branch deduplicated
per raw payload and file and merged into quarantine, at the same time.  Both merges insert
only rows the target lacks, so a batch replayed after a failure -- including one that stopped
with one of the two written -- adds exactly the missing rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pingflow.functions.pings import DECLARED_FIELDS, rescued_number, utc_date
from pingflow.operators import merge, quality
from pingflow.session import together
from pingflow.sources.tables import (
    BRONZE,
    QUARANTINE,
    SILVER,
    WITHDRAWN,
    append_by_day,
    conform,
    ensure_table,
    read_table,
    read_table_stream,
    with_columns,
    without_listed,
)
from pingflow.streaming.metrics import record_batch

StageHook = Callable[[int, str], None]


def silver_rows(classified: DataFrame, clock: Column | None = None, promoted: Mapping[str, str] = {}) -> DataFrame:
    """Valid pings, one per key, with columns for ``promoted`` undeclared fields (column: field)."""
    fields = {column: rescued_number(F.col("_rescued_data"), field) for column, field in promoted.items()}
    valid = quality.dedupe_first(quality.valid_rows(classified, clock, fields))
    return conform(valid.withColumn("event_date", utc_date(F.col("event_ts"))), with_columns(SILVER, promoted), "silver")


def quarantine_rows(classified: DataFrame, clock: Column | None = None) -> DataFrame:
    rejected = quality.dedupe_rejects(quality.rejected_rows(classified, clock))
    return conform(rejected.withColumn("landing_date", utc_date(F.col("_landed_at"))), QUARANTINE, "quarantine")


def insert_into_silver(
    spark: SparkSession, rows: DataFrame, dates: Sequence[date], silver_path: str, standing: Callable[[DataFrame], DataFrame] = lambda silver: silver
) -> None:
    """Append rows whose (truck_id, event_ts) silver lacks; ``standing`` picks the rows of
    silver that count.

    Silver is partitioned by event date and the key contains the event time, so only the
    partitions of the rows' event ``dates`` can hold a match: the target is pruned to them.
    """
    if not dates:
        return
    target = standing(read_table(spark, silver_path, SILVER)).filter(F.col("event_date").isin(dates))
    new = merge.insert_new(target, rows, quality.SILVER_KEYS)
    append_by_day(new.select(*rows.columns), silver_path, "event_date", after=True)


def insert_into_quarantine(spark: SparkSession, rows: DataFrame, dates: Sequence[date], quarantine_path: str) -> None:
    """Append rejected rows quarantine lacks, NULL matching NULL.

    Quarantine is partitioned by landing date.  The source file is part of the key and
    all rows of a file share its landing date, so only the partitions of the rows' landing
    ``dates`` can hold a match.
    """
    if not dates:
        return
    target = read_table(spark, quarantine_path, QUARANTINE).filter(F.col("landing_date").isin(dates))
    new = merge.insert_new_null_safe(target, rows, quality.QUARANTINE_KEYS)
    append_by_day(new.select(*rows.columns), quarantine_path, "landing_date")


def kept_columns(classified: DataFrame, promoted: Mapping[str, str] = {}) -> DataFrame:
    """What silver and quarantine take of classified pings, to be held while both are written: raw
    values of rejected pings only, and undeclared fields only where some became columns."""
    rejected = F.col("reason").isNotNull()
    slim = classified.withColumns({c: F.when(rejected, F.col(c)) for c in DECLARED_FIELDS})
    return slim if promoted else slim.drop("_rescued_data")


def refine_batch(
    batch: DataFrame,
    batch_id: int,
    silver_path: str,
    quarantine_path: str,
    clock: Column | None = None,
    on_stage: StageHook | None = None,
    metrics_path: str | None = None,
    withdrawn_path: str | None = None,
    promoted: Mapping[str, str] = {},
) -> None:
    """One micro-batch of bronze rows, less withdrawn files, into silver and quarantine.

    With ``on_stage``, which is told of each write when it ends, quarantine follows silver.
    """
    spark = batch.sparkSession
    standing = lambda rows: without_listed(rows, withdrawn_path, WITHDRAWN)
    classified = kept_columns(quality.classify(standing(batch)), promoted).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # one value per calendar day: when valid pings happened, and when rejected ones landed
        valid = F.col("reason").isNull()
        days = classified.agg(
            F.collect_set(F.when(valid, utc_date(F.col("ts")))).alias("valid"), F.collect_set(F.when(~valid, utc_date(F.col("_landed_at")))).alias("rejected")
        ).first()
        writes = {
            "silver": lambda: insert_into_silver(spark, silver_rows(classified, clock, promoted), days["valid"], silver_path, standing),
            "quarantine": lambda: insert_into_quarantine(spark, quarantine_rows(classified, clock), days["rejected"], quarantine_path),
        }
        if metrics_path:
            writes["metrics"] = lambda: record_batch(classified.withColumnRenamed("ts", "_event"), "silver", batch_id, metrics_path)
        if on_stage:
            for stage in ("silver", "quarantine"):
                writes.pop(stage)()
                on_stage(batch_id, stage)
        if writes:
            together(spark, *writes.values())
    finally:
        classified.unpersist()


def route_stream(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    quarantine_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    clock: Column | None = None,
    on_stage: StageHook | None = None,
    metrics_path: str | None = None,
    withdrawn_path: str | None = None,
    promoted: Mapping[str, str] = {},
) -> StreamingQuery:
    """Start the bronze -> silver + quarantine stream."""
    ensure_table(spark, silver_path)
    ensure_table(spark, quarantine_path)
    bronze = read_table_stream(spark, bronze_path, BRONZE)

    def handle(batch: DataFrame, batch_id: int) -> None:
        refine_batch(batch, batch_id, silver_path, quarantine_path, clock, on_stage, metrics_path, withdrawn_path, promoted)

    w = bronze.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"availableNow": True})).start()
