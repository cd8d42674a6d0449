"""Batch plans over the raw inputs: landed lines, register exports, the position board.

Each public function takes ``(spark, data_dir)`` where ``data_dir`` holds
``ping_lines.parquet``, ``device_lines.parquet``, ``truck_register.parquet`` and
``position_board.parquet``.  Jobs that write tables do so below the shared folder.  Silver, quarantine and gold computed here follow the same
rules as the incremental pipeline (``pingflow.streaming``), with every file at once:
the first-landed ping of each key wins because landing order is explicit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pingflow.functions import pings as P
from pingflow.functions.pings import YARD
from pingflow.operators import areas, journeys, merge, parse, positions, quality, register, reports, sequences, tracks
from pingflow.sources.landing import lines_from_table
from pingflow.session import new_run_dir
from pingflow.sources.tables import ATTRIBUTES, DIMENSION, GOLD, MIGRATIONS, append, read_snapshot, read_table, write_snapshot, written
from pingflow.streaming.dimension import LEDGER, upsert_exports

GOLD_COLUMNS = ("truck_id", "latitude", "longitude", "event_ts", *ATTRIBUTES, "in_geofence")
SILVER_COLUMNS = ("truck_id", "latitude", "longitude", "event_ts", "source_file")
QUARANTINE_COLUMNS = ("truck_id", "latitude", "longitude", "event_ts", "reason", "source_file")
BOARD_COLUMNS = ("truck_id", "latitude", "longitude", "event_ts", *ATTRIBUTES, "_updated_at")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines_from_table(table(spark, data_dir, "ping_lines"))


# --------------------------------------------------------------------------- layers
def pings_of(lines_df: DataFrame) -> DataFrame:
    return parse.parse_pings(lines_df)


def classified_of(lines_df: DataFrame) -> DataFrame:
    return quality.classify(pings_of(lines_df))


def silver_of(lines_df: DataFrame) -> DataFrame:
    """Valid pings, one per (truck_id, event_ts): the first in landing order."""
    return quality.dedupe_first(quality.valid_rows(classified_of(lines_df)))


def quarantine_of(lines_df: DataFrame) -> DataFrame:
    return quality.dedupe_rejects(quality.rejected_rows(classified_of(lines_df)))


def dimension_of(register_df: DataFrame) -> DataFrame:
    """The truck dimension after every export, with ``changed_in``."""
    return register.dimension_as_of_last(register.register_history(register_df))


def gold_of(silver: DataFrame, dim: DataFrame) -> DataFrame:
    """Latest row per truck first, then the join: one dimension lookup per truck."""
    latest = positions.latest_per_key(silver.select("truck_id", "latitude", "longitude", "event_ts"))
    return positions.flag_geofence(positions.enrich(latest, dim)).select(*GOLD_COLUMNS)


def _dim(spark, d):
    return dimension_of(table(spark, d, "truck_register")).drop("changed_in")


def _silver(spark, d):
    return silver_of(lines(spark, d))


def _gold(spark, d):
    return gold_of(_silver(spark, d), _dim(spark, d))


# ---------------------------------------------------------------------- ping queries
def ping_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared fields of every non-empty landed line, as text."""
    return pings_of(lines(spark, data_dir)).select(
        "source_file", "line_no", "truck_id", "latitude", "longitude", "event_ts"
    )


def ping_rescue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undeclared fields of each ping (and whole non-object lines), set aside."""
    return parse.rescued_fields(lines(spark, data_dir))


def ping_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed values of every ping: trimmed id, instant, coordinates."""
    return quality.lenient_cast(pings_of(lines(spark, data_dir))).select(
        "source_file", "line_no", F.col("truck_id").alias("raw_truck_id"), "id", "ts", "lat", "lon"
    )


def ping_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first failed validation rule of every ping, or NULL."""
    return classified_of(lines(spark, data_dir)).select("source_file", "line_no", "reason")


def valid_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid pings before duplicate removal."""
    return quality.valid_rows(classified_of(lines(spark, data_dir))).select(
        "source_file", "line_no", "truck_id", "latitude", "longitude", "event_ts"
    )


def rejected_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid pings with raw values and reason, before duplicate removal."""
    return quality.rejected_rows(classified_of(lines(spark, data_dir))).select(
        "source_file", "line_no", "truck_id", "latitude", "longitude", "event_ts", "reason"
    )


def malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines that are not exactly one JSON object."""
    return parse.malformed(lines(spark, data_dir))


def batch_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid pings deduplicated within each landed file."""
    return reports.batch_dedupe(quality.valid_rows(classified_of(lines(spark, data_dir))))


def duplicate_ping_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """(truck_id, event_ts) keys held by more than one valid ping."""
    return reports.duplicate_ping_keys(quality.valid_rows(classified_of(lines(spark, data_dir))))


def silver_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver over all landed lines at once (the history-rebuild rule)."""
    return _silver(spark, data_dir).select(*SILVER_COLUMNS)


def quarantine_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarantine_of(lines(spark, data_dir)).select(*QUARANTINE_COLUMNS)


def geofence_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every silver row with its yard flag."""
    return positions.flag_geofence(_silver(spark, data_dir)).select("truck_id", "event_ts", "in_geofence")


def latest_per_truck(spark: SparkSession, data_dir: str) -> DataFrame:
    return positions.latest_per_key(
        _silver(spark, data_dir).select("truck_id", "latitude", "longitude", "event_ts")
    )


def enrich_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every silver row joined to the final dimension (unknown trucks kept)."""
    s = _silver(spark, data_dir).select("truck_id", "event_ts", "latitude", "longitude")
    return positions.enrich(s, _dim(spark, data_dir))


def gold_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return _gold(spark, data_dir)


def position_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ordered_report(_gold(spark, data_dir), GOLD_COLUMNS)


# ------------------------------------------------------------------ register queries
def _history(spark, d):
    return register.register_history(table(spark, d, "truck_register"))


def register_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dimension table after upserting every export in order, with the export that last
    changed each row (``changed_in``)."""
    root, exports = new_run_dir(spark, "truck-details"), table(spark, data_dir, "truck_register")
    upsert_exports(spark, exports, f"{root}/dimension", f"{root}/exports", stamp_export_time=True)
    times = read_table(spark, f"{root}/exports", LEDGER).select(F.col("exported_at").alias("_updated_at"), F.col("snapshot_id").alias("changed_in"))
    return read_snapshot(spark, f"{root}/dimension", DIMENSION).join(times, "_updated_at").select("truck_id", *ATTRIBUTES, "changed_in")


def register_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ordered_report(
        register.dimension_as_of_last(_history(spark, data_dir)), ("truck_id", *ATTRIBUTES)
    )


def register_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return register.dimension_as_of_each(_history(spark, data_dir)).select(
        "snapshot_id", "truck_id", *ATTRIBUTES, "changed_in"
    )


def register_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return register.change_log(_history(spark, data_dir))


def register_upsert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return register.export_summary(_history(spark, data_dir))


def register_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return register.duplicate_rows(table(spark, data_dir, "truck_register"))


# -------------------------------------------------------------------- report queries
def unknown_truck_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.unknown_trucks(_silver(spark, data_dir), _dim(spark, data_dir))


def silent_trucks(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.silent_trucks(_dim(spark, data_dir), _silver(spark, data_dir))


def geofence_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.geofence_occupancy(_gold(spark, data_dir))


def late_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = _silver(spark, data_dir).select("truck_id", "event_ts", *quality.LANDING_ORDER)
    return reports.late_rows(written(silver, "silver")).withColumnRenamed("_landed_at", "landed_at")


def future_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = _silver(spark, data_dir).select("truck_id", "event_ts", "_landed_at")
    return reports.future_rows(written(silver, "silver")).withColumnRenamed("_landed_at", "landed_at")


def arrival_lag_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.arrival_lag_by_day(quality.valid_rows(classified_of(lines(spark, data_dir))))


def arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.arrival_lag_quantiles(quality.valid_rows(classified_of(lines(spark, data_dir))))


def active_trucks_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.active_trucks_approx(_silver(spark, data_dir))


def landing_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    ln = lines(spark, data_dir)
    return reports.landing_inventory(ln, quality.valid_rows(classified_of(ln)))


def validation_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    ln = lines(spark, data_dir)
    pings = written(classified_of(ln), "classified")
    silver = quality.dedupe_first(quality.valid_rows(pings))
    return reports.validation_balance(ln, pings, silver, quality.dedupe_rejects(quality.rejected_rows(pings)))


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.duplicate_files(lines(spark, data_dir))


def rescued_field_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rescued_field_counts(parse.field_names(lines(spark, data_dir)))


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.reject_reason_counts(quality.rejected_rows(classified_of(lines(spark, data_dir))))


def quarantine_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.quarantine_by_file(quarantine_of(lines(spark, data_dir)))


# ------------------------------------------------------------------- journey queries
def yard_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each truck came to the depot yard, and when it was gone."""
    return journeys.yard_visits(_silver(spark, data_dir))


def driver_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pings and distance per truck, day and the driver it had then."""
    return journeys.driver_log(_silver(spark, data_dir), table(spark, data_dir, "truck_register"))


def feed_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device ping beside where the truck's gateway last placed the truck."""
    device = silver_of(lines_from_table(table(spark, data_dir, "device_lines")))
    return tracks.feed_cross_check(device, _silver(spark, data_dir))


def truck_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trucks that came within 200 m of each other, ten minutes apart at most."""
    positions_ = _silver(spark, data_dir).select("truck_id", "event_ts", "latitude", "longitude")
    return tracks.encounters(written(positions_, "silver"))


def track_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily tracks for an overview map, accurate to 2 km."""
    return tracks.track_outlines(_silver(spark, data_dir))


def operating_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas where ten or more pings lie within 3 km of each other, linked where they touch."""
    return areas.operating_areas(_silver(spark, data_dir))


def fault_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fault codes that trucks report: how often, since when, and with which firmware."""
    valid = quality.valid_rows(classified_of(lines(spark, data_dir)), fields={"diag": P.rescued_field(F.col("_rescued_data"), "diag")})
    return reports.fault_log(quality.dedupe_first(valid))


# ----------------------------------------------------------- queries of numbered pings
def _numbered(spark, d):
    return sequences.numbered_pings(lines_from_table(table(spark, d, "device_lines")))


def sequence_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid device pings, one per truck and device number."""
    return sequences.dedupe_by_sequence(_numbered(spark, data_dir)).select(
        "source_file", F.col("line_no").cast("bigint").alias("line_no"), "truck_id", "seq", "latitude", "longitude", "event_ts"
    )


def lost_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device pings that never arrived, as runs of missing numbers."""
    return sequences.lost_pings(_numbered(spark, data_dir))


# ------------------------------------------------------------- position board queries
def board(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "position_board").select(*BOARD_COLUMNS)


def add_geofence_column(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge.add_column(board(spark, data_dir), "in_geofence", "boolean")


def geofence_migration(board_df: DataFrame) -> DataFrame:
    """Add the flag if absent, then backfill it only where it is NULL."""
    added = merge.add_column(board_df, "in_geofence", "boolean")
    return merge.backfill_nulls(added, "in_geofence", YARD.contains(F.col("latitude"), F.col("longitude")))


def migrate_board(spark: SparkSession, board_path: str, migrations_path: str) -> None:
    """Give the board table its geofence flag, once: a new version, and an entry in the list
    of migrations, which makes later calls do nothing."""
    name = "position_board.in_geofence"
    if read_table(spark, migrations_path, MIGRATIONS).where(F.col("name") == name).isEmpty():
        write_snapshot(geofence_migration(read_snapshot(spark, board_path, GOLD)), board_path, GOLD, "board")
        append(spark.range(1).select(F.lit(name).alias("name"), F.current_timestamp().alias("_applied_at")), migrations_path)


def _migrated_board(spark: SparkSession, data_dir: str) -> str:
    """Path of a copy of the board as a versioned table with the flag."""
    root = new_run_dir(spark, "position-board")
    write_snapshot(board(spark, data_dir), f"{root}/board", StructType(GOLD.fields[:-1]), "board")
    migrate_board(spark, f"{root}/board", f"{root}/migrations")
    return f"{root}/board"


def board_geofence_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """The board table after its migration."""
    return read_snapshot(spark, _migrated_board(spark, data_dir), GOLD)


def upsert_newer_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each truck's latest silver position merged into the board, strictly newer only."""
    target = board(spark, data_dir).select("truck_id", "latitude", "longitude", "event_ts")
    source = positions.latest_per_key(
        _silver(spark, data_dir).select("truck_id", "latitude", "longitude", "event_ts")
    )
    return merge.upsert_newer(target, source).withColumnRenamed("_action", "action")


def board_catch_up_rows(board_df: DataFrame, silver: DataFrame, dim: DataFrame, clock=None) -> DataFrame:
    """The board after migration and a strictly-newer merge of gold rows from silver."""
    migrated = geofence_migration(board_df)
    latest = gold_of(silver, dim).withColumn(
        "_updated_at", clock if clock is not None else F.current_timestamp()
    )
    return merge.upsert_newer(migrated, latest.select(*migrated.columns)).drop("_action")


def board_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """The board table after its migration and a new version caught up with silver."""
    path = _migrated_board(spark, data_dir)
    caught_up = board_catch_up_rows(read_snapshot(spark, path, GOLD), _silver(spark, data_dir), _dim(spark, data_dir))
    write_snapshot(caught_up, path, GOLD, "board")
    return read_snapshot(spark, path, GOLD).select(*GOLD_COLUMNS)
