"""Validation and in-batch duplicate removal.

``classify`` adds typed values and the rejection reason to raw pings once; ``valid_rows``
and ``rejected_rows`` split the result.  Both branches of a micro-batch come from the
same classified rows, so callers persist it once and reuse it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pingflow.functions import pings as P

LANDING_ORDER = ("_landed_at", "source_file", "line_no")
SILVER_KEYS = ("truck_id", "event_ts")
QUARANTINE_KEYS = ("truck_id", "latitude", "longitude", "event_ts", "source_file")


def lenient_cast(pings: DataFrame) -> DataFrame:
    """Add clean values next to the raw text: ``id`` (ASCII spaces trimmed), ``ts``,
    ``lat`` and ``lon``; anything unreadable becomes NULL."""
    return P.evaluate_once(
        pings,
        {
            "id": P.clean_id(F.col("truck_id")),
            "ts": P.clean_instant(F.col("event_ts")),
            "lat": P.clean_number(F.col("latitude")),
            "lon": P.clean_number(F.col("longitude")),
        },
    )


def tag_reject_reason(cleaned: DataFrame) -> DataFrame:
    """Add ``reason``: the first of the six rules the ping fails, or NULL."""
    return cleaned.withColumn(
        "reason", P.reject_reason(F.col("id"), F.col("ts"), F.col("lat"), F.col("lon"))
    )


def classify(pings: DataFrame) -> DataFrame:
    return tag_reject_reason(lenient_cast(pings))


def valid_rows(classified: DataFrame, clock=None, fields: Mapping[str, Column] = {}) -> DataFrame:
    """Pings with no reason, typed, with lineage and ``_processed_at``; then further ``fields``."""
    lineage = [c for c in ("source_file", "line_no", "_landed_at", "_ingested_at") if c in classified.columns]
    return classified.filter(F.col("reason").isNull()).select(
        F.col("id").alias("truck_id"),
        F.col("lat").alias("latitude"),
        F.col("lon").alias("longitude"),
        F.col("ts").alias("event_ts"),
        *lineage,
        (clock if clock is not None else F.current_timestamp()).alias("_processed_at"),
        *(value.alias(name) for name, value in fields.items()),
    )


def rejected_rows(classified: DataFrame, clock=None) -> DataFrame:
    """Pings with a reason, raw values untouched, with lineage and ``_quarantined_at``."""
    lineage = [c for c in ("source_file", "line_no", "_landed_at", "_ingested_at") if c in classified.columns]
    return classified.filter(F.col("reason").isNotNull()).select(
        "truck_id", "latitude", "longitude", "event_ts", "reason",
        *lineage,
        (clock if clock is not None else F.current_timestamp()).alias("_quarantined_at"),
    )


def dedupe_first(df: DataFrame, keys: Sequence[str] = SILVER_KEYS, order: Sequence[str] = LANDING_ORDER) -> DataFrame:
    """One row per key: the row that comes first by ``order`` (landing order by default).

    Written as ``min(struct(order..., rest...))`` so Spark aggregates partially before
    the shuffle: copies inside one input partition collapse map-side.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.min(F.struct(*[F.col(c) for c in (*order, *rest)])).alias("_first")
    return df.groupBy(*keys).agg(packed).select(
        *keys, *[F.col(f"_first.{c}").alias(c) for c in (*order, *rest)]
    ).select(*df.columns)


def dedupe_rejects(df: DataFrame, keys: Sequence[str] = QUARANTINE_KEYS) -> DataFrame:
    """One row per raw payload and source file; NULLs group together.  The reason is a
    function of the raw values, so the survivor is the first line in landing order."""
    return dedupe_first(df, keys, [c for c in ("line_no",) if c in df.columns])
