"""Reports over a few landed lines, against rows worked out by hand."""

from datetime import timedelta

import pytest

from pingflow.plans import batch
from tests.helpers import T0, ping

REGISTER = "snapshot_id int, exported_at timestamp, truck_id string, make string, model string, capacity_lbs int, home_depot string, region string, driver string"


@pytest.fixture(scope="module")
def folder(spark):
    """Three files made up for the test: B repeats A whole, C differs from A in its last line."""
    from pingflow.session import new_run_dir

    path = new_run_dir(spark, "small")
    first = [ping('"T1"', ts='"2026-03-03T10:00:00Z"'), "", ping("null"), ping("null"), ping('"T1"', ts='"2026-03-03T10:00:00Z"', lat="1.0")]
    last = ping('"T2"', ts='"2026-03-03T18:00:00Z"')
    rows = [(f, n + 1, T0 + timedelta(hours=h), line) for h, (f, lines) in enumerate({"/A": first, "/B": first, "/C": [*first[:4], last]}.items()) for n, line in enumerate(lines)]
    spark.createDataFrame(rows, "source_file string, line_no int, landed_at timestamp, line string").write.parquet(f"{path}/ping_lines.parquet")
    trucks = [(k, T0 + timedelta(days=k), t, "Mack", None, 1, "Gary", "MW", d) for k, t, d in ((1, "T1", "Ann"), (1, "T9", None), (2, "T1", "Bo"), (2, "T1", "Bo"), (3, "T1", "Bo"))]
    spark.createDataFrame(trucks, REGISTER).write.parquet(f"{path}/truck_register.parquet")
    return path


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_duplicate_files(spark, folder):
    assert rows(batch.duplicate_files(spark, folder)) == [("/B", "/A", 5)]


def test_validation_balance(spark, folder):
    assert rows(batch.validation_balance(spark, folder)) == [
        ("/A", 5, 1, 4, 2, 2, 1, 1), ("/B", 5, 1, 4, 2, 2, 0, 1), ("/C", 5, 1, 4, 2, 2, 1, 1)]


def test_reject_reason_counts(spark, folder):
    assert rows(batch.reject_reason_counts(spark, folder)) == [("missing truck_id", 6, 3)]


def test_batch_dedupe_keeps_one_ping_per_file_and_key(spark, folder):
    assert batch.batch_dedupe(spark, folder).count() == 4


def test_future_pings(spark, folder):
    (r,) = batch.future_pings(spark, folder).collect()
    assert (r.truck_id, r.ahead_seconds, r.is_current) == ("T2", 4 * 3600.0, True)


def test_register_table_and_silent_trucks(spark, folder):
    assert {(r.truck_id, r.driver, r.changed_in) for r in batch.register_upsert(spark, folder).collect()} == {("T1", "Bo", 2), ("T9", None, 1)}
    assert [r.truck_id for r in batch.silent_trucks(spark, folder).collect()] == ["T9"]
    assert [r.truck_id for r in batch.unknown_truck_pings(spark, folder).collect()] == ["T2"]


def test_board_is_migrated_once(spark, scratch):
    from pyspark.sql import functions as F

    from pingflow.sources.tables import GOLD, MIGRATIONS, read_snapshot, read_table, write_snapshot

    board = spark.createDataFrame([("T1", 41.85, -87.65), ("T2", None, 0.0), ("T3", None, -87.65)], "truck_id string, latitude double, longitude double")
    write_snapshot(board, f"{scratch}/board", GOLD)
    for _ in range(2):
        batch.migrate_board(spark, f"{scratch}/board", f"{scratch}/migrations")
    flags = read_snapshot(spark, f"{scratch}/board", GOLD).select("truck_id", "in_geofence", F.input_file_name().contains("v0000000002"))
    assert rows(flags) == [("T1", True, True), ("T2", False, True), ("T3", None, True)]
    assert read_table(spark, f"{scratch}/migrations", MIGRATIONS).count() == 1
