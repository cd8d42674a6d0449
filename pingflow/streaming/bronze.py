"""Landing files -> bronze: an append-only table of raw text fields, exactly once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pingflow.operators.parse import parse_pings, stamp_lineage
from pingflow.sources.landing import read_landing_stream
from pingflow.sources.tables import BRONZE, conform, path_exists


class CheckpointMismatch(RuntimeError):
    """A file sink exists without its checkpoint; a fresh checkpoint would skip rows."""


def bronze_rows(lines: DataFrame, clock=None) -> DataFrame:
    """Lines -> bronze rows: declared fields as text, rescued data, lineage."""
    return conform(stamp_lineage(parse_pings(lines), clock), BRONZE, "bronze")


def guard_sink(spark: SparkSession, sink: str, checkpoint: str) -> None:
    """Refuse to start a file sink whose log exists while its checkpoint does not.

    The sink skips batch ids it has already committed, so a new checkpoint would
    silently drop the first new batches.  Rebuild sink and checkpoint together.
    """
    if path_exists(spark, f"{sink}/_spark_metadata") and not path_exists(spark, f"{checkpoint}/offsets"):
        raise CheckpointMismatch(
            f"{sink} already has a file-sink log but {checkpoint} has no offsets; "
            "start both afresh or restore the checkpoint"
        )


def append_stream(df: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None,
                  name: str | None = None) -> StreamingQuery:
    """Append a stream to a Parquet table through the file sink (exactly once)."""
    guard_sink(df.sparkSession, sink, checkpoint)
    w = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if name:
        w = w.queryName(name)
    w = w.trigger(**(trigger or {"availableNow": True}))
    return w.start(sink)


def ingest_bronze(
    spark: SparkSession,
    landing_root: str,
    bronze_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    pattern: str = "*",
    clock: Column | None = None,
) -> StreamingQuery:
    """Start the bronze stream: each landed file once, in landing order.

    Rows are stamped with ``clock``, or with their batch's time.  A fixed time spares Spark
    compiling each batch's code anew, which counts when a backlog is read in many small batches.
    """
    lines = read_landing_stream(spark, landing_root, pattern, max_files_per_trigger)
    counted = bronze_rows(lines, clock).observe("bronze", F.count("*").alias("rows"))
    return append_stream(counted, bronze_path, checkpoint, trigger, name=None)


def drain(query: StreamingQuery) -> list[dict]:
    """Wait for an ``availableNow`` query to process everything new and stop.

    Returns all its progress reports; the next run resumes from the checkpoint.  Spark keeps
    the last 100 only, so they are gathered while the query runs.
    """
    reports, stopped = {}, False
    while not stopped:
        stopped = query.awaitTermination(1)
        reports.update({(r["batchId"], r["timestamp"]): r for r in query.recentProgress})
    if query.exception() is not None:
        raise query.exception()
    return list(reports.values())


def consume_increment(
    spark: SparkSession,
    table_path: str,
    schema,
    checkpoint: str,
    out_path: str,
) -> list[dict]:
    """Run a downstream stream over an append-only table once: copy only the rows
    appended since its checkpoint to ``out_path`` and stop."""
    from pingflow.sources.tables import append, read_table_stream

    def handle(batch: DataFrame, batch_id: int) -> None:
        append(batch, out_path)

    q = (
        read_table_stream(spark, table_path, schema)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return drain(q)
