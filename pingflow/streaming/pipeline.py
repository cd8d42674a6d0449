"""One incremental pass over a landing folder (the scheduled job).

Order: drain bronze, then silver and quarantine, and meanwhile upsert the dimension from new
register exports; then drain gold, which needs both.  Each stage processes everything new since
its checkpoint and stops, so the pass can run on any schedule; a pass with nothing new changes no
table.  Only one pass may run against a root at a time.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pingflow.operators import quality
from pingflow.operators.merge import keep_stamps
from pingflow.operators.quality import SILVER_KEYS
from pingflow.session import listing_by_core, new_run_dir, together
from pingflow.sources.tables import (
    BRONZE,
    DIMENSION,
    GOLD,
    QUARANTINE,
    REPAIRED,
    SILVER,
    WITHDRAWN,
    compacted_path,
    ensure_table,
    read_snapshot,
    read_table,
    with_columns,
    without_listed,
    write_snapshot,
    written,
)
from pingflow.streaming.bronze import drain, ingest_bronze
from pingflow.streaming.corrections import silver_of_history
from pingflow.streaming.dimension import upsert_exports
from pingflow.streaming.gold import gold_candidates, latest_positions, track_latest
from pingflow.streaming.layout import Layout
from pingflow.streaming.lock import RootLock
from pingflow.streaming.refine import StageHook, quarantine_rows, route_stream
from pingflow.streaming.reshape import promoted_fields, write_silver

log = logging.getLogger(__name__)


@dataclass
class PassResult:
    layout: Layout
    progress: dict = field(default_factory=dict)
    counts: dict[str, int] = field(default_factory=dict)  # rows of each table at the end of the pass

    def tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        """The tables as they stand, without withdrawn files and repaired quarantine rows."""
        lay, promoted = self.layout, promoted_fields(spark, self.layout)
        standing = lambda path, schema: without_listed(read_table(spark, path, schema), lay.withdrawn, WITHDRAWN)
        return {
            "bronze": standing(lay.bronze, BRONZE),
            "silver": standing(lay.silver, with_columns(SILVER, promoted)),
            "quarantine": without_listed(standing(lay.quarantine, QUARANTINE), lay.repaired, REPAIRED),
            "gold": read_snapshot(spark, lay.gold, with_columns(GOLD, promoted)),
            "dimension": read_snapshot(spark, lay.dimension, DIMENSION),
        }

    def row_counts(self, spark: SparkSession) -> dict[str, int]:
        """Rows of each table as it stands."""
        tables = self.tables(spark)
        return dict(zip(tables, together(spark, *[table.count for table in tables.values()])))

    def gold(self, spark: SparkSession) -> DataFrame:
        return read_snapshot(spark, self.layout.gold, GOLD)


def run_pass(
    spark: SparkSession,
    landing_root: str,
    root: str,
    register_df: DataFrame | None = None,
    exported_before=None,
    generation: str = "",
    stages: tuple[str, ...] = ("dimension", "bronze", "silver", "gold"),
    clock: Column | None = None,
    max_files_per_trigger: int | None = None,
    pattern: str = "*",
    on_stage: StageHook | None = None,
    record_metrics: bool = True,
    count_rows: bool = True,
) -> PassResult:
    """Run one pass, and report each table's rows with the result and in the log (unless
    ``count_rows`` is false); ``generation`` names a fresh set of silver/gold checkpoints
    (used to replay bronze after a lost checkpoint), ``pattern`` the landed files to read."""
    lay = Layout(root)
    result = PassResult(lay)
    metrics = lay.metrics if record_metrics else None
    for t in (lay.bronze, lay.silver, lay.quarantine):
        ensure_table(spark, t)
    with RootLock(spark, lay.lock), listing_by_core(spark):
        promoted = promoted_fields(spark, lay)
        begun = clock if clock is not None else F.lit(datetime.now(timezone.utc))

        def trucks() -> None:
            if "dimension" in stages and register_df is not None:
                upsert_exports(spark, register_df, lay.dimension, lay.exports_ledger, exported_before, clock)

        def pings() -> None:
            if "bronze" in stages:
                q = ingest_bronze(spark, landing_root, lay.bronze, lay.checkpoint("bronze"),
                                  max_files_per_trigger=max_files_per_trigger, pattern=pattern, clock=begun)
                result.progress["bronze"] = drain(q)
            if "silver" in stages:
                q = route_stream(spark, lay.bronze, lay.silver, lay.quarantine,
                                 lay.checkpoint("silver", generation), clock=clock, on_stage=on_stage,
                                 metrics_path=metrics, withdrawn_path=lay.withdrawn, promoted=promoted)
                result.progress["silver"] = drain(q)

        together(spark, trucks, pings)
        if "gold" in stages:
            q = track_latest(spark, lay.silver, lay.gold, lay.dimension,
                             lay.checkpoint("gold", generation), clock=clock, metrics_path=metrics,
                             withdrawn_path=lay.withdrawn, promoted=promoted)
            result.progress["gold"] = drain(q)
        if count_rows:
            result.counts = result.row_counts(spark)
            log.info("rows after the pass: %s", result.counts)
    return result


def rebuild(spark: SparkSession, bronze_path: str, dimension_path: str, new_root: str,
            clock: Column | None = None, withdrawn_path: str | None = None, repaired_path: str | None = None,
            promoted: Mapping[str, str] = {}) -> Layout:
    """Recompute silver, quarantine and gold from the whole bronze history in one batch,
    into a fresh set of tables under ``new_root`` (e.g. after a rule change).

    The existing tables are only read; callers switch readers to the new root once this
    returns.  Landing order is explicit in bronze, so the first-landed ping of each key
    still wins when every file is processed together.  Corrections last if their ledgers are
    given: withdrawn files stay out, and repaired pings in silver.
    """
    lay = Layout(new_root)
    bronze = without_listed(read_table(spark, bronze_path, BRONZE), withdrawn_path, WITHDRAWN)
    for path in (lay.silver, lay.quarantine):
        ensure_table(spark, path)
    write_silver(silver_of_history(bronze, repaired_path or lay.repaired, clock, promoted), lay.silver, promoted)
    rejected = without_listed(quarantine_rows(quality.classify(bronze), clock), repaired_path, REPAIRED)
    write_snapshot(rejected.hint("rebalance", "landing_date"), compacted_path(lay.quarantine), QUARANTINE, "quarantine", ["landing_date"])
    dim = read_snapshot(spark, dimension_path, DIMENSION, drop=("_updated_at",))
    latest = latest_positions(read_table(spark, lay.silver, with_columns(SILVER, promoted)), promoted)
    gold = gold_candidates(latest, dim, clock, promoted)
    write_snapshot(gold, lay.gold, with_columns(GOLD, promoted), "gold")
    return lay


def rebuild_in_place(spark: SparkSession, root: str, clock: Column | None = None) -> None:
    """Rebuild silver, quarantine and gold of a pipeline from its history, corrections included.

    The new tables are complete before the first of them takes over, as the next version of the
    old one.  Audit times of rows that come out as they were stay.
    """
    lay = Layout(root)
    with RootLock(spark, lay.lock):
        promoted = promoted_fields(spark, lay)
        new = rebuild(spark, lay.bronze, lay.dimension, new_run_dir(spark, "rebuild"), clock, lay.withdrawn, lay.repaired, promoted)
        tables = PassResult(lay).tables(spark)
        fresh = {
            "silver": (read_table(spark, new.silver, with_columns(SILVER, promoted)), SILVER_KEYS, "_processed_at"),
            "quarantine": (read_table(spark, new.quarantine, QUARANTINE), ("source_file", "line_no"), "_quarantined_at"),
            "gold": (read_snapshot(spark, new.gold, with_columns(GOLD, promoted)), ("truck_id",), "_updated_at"),
        }
        kept = {name: written(keep_stamps(tables[name], *table), f"rebuilt-{name}") for name, table in fresh.items()}
        write_silver(kept["silver"], lay.silver, promoted)
        write_snapshot(kept["quarantine"], compacted_path(lay.quarantine), QUARANTINE, "quarantine", ["landing_date"])
        write_snapshot(kept["gold"], lay.gold, with_columns(GOLD, promoted), "gold")
