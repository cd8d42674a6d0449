"""Incremental passes over small landed files written by the test."""

import glob
import os
import threading
from datetime import datetime, timezone

import pytest

from pingflow.plans.batch import gold_of, silver_of
from pingflow.session import together
from pingflow.sources.landing import read_landing_batch
from pingflow.sources.tables import BRONZE, GOLD, QUARANTINE, SILVER, read_snapshot, read_table
from pingflow.streaming import refine
from pingflow.streaming.bronze import CheckpointMismatch, ingest_bronze
from pingflow.streaming.gold import track_latest, update_gold
from pingflow.streaming.layout import Layout
from pingflow.streaming.metrics import batch_report
from pingflow.streaming.pipeline import run_pass
from tests.helpers import ping

REG = "snapshot_id int, exported_at timestamp, truck_id string, make string, model string, capacity_lbs int, home_depot string, region string, driver string"


def land_file(root, rel, lines, landed_at):
    path = root + rel
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    ns = int(landed_at.timestamp() * 1_000_000) * 1000
    os.utime(path, ns=(ns, ns))


def t(day, hour, minute=0):
    return datetime(2026, 3, day, hour, minute, tzinfo=timezone.utc)


def ts(day, hour):
    return f'"2026-03-{day:02d}T{hour:02d}:00:00Z"'


# made-up landed files for the test, with planted duplicates and broken lines
FILE1 = [
    ping(truck_id='"T1"', ts=ts(3, 10), lat="41.85", lon="-87.65"),
    ping(truck_id='"T2"', ts=ts(3, 9), lat="41.0"),
    ping(truck_id="null"),
    ping(truck_id='" T1 "', ts='"2026-03-03T12:00:00+02:00"', lat="1.0"),  # same key as line 1
    "",
    "[1,2]",
    ping(truck_id="null"),  # same bad row twice in one file
]
FILE2 = [
    ping(truck_id='"T1"', ts=ts(3, 9), lat="2.0"),  # late: older than the 10:00 ping
    ping(truck_id='"T1"', ts=ts(3, 10), lat="3.0"),  # same key as file 1: file 1 wins
    ping(truck_id='"T3"', ts=ts(3, 11), extra='"speed":3'),
    ping(truck_id="null"),  # same bad row, another file: its own quarantine row
]


def register_df(spark):
    e = datetime(2026, 3, 1, tzinfo=timezone.utc)
    rows = [(1, e, "T1", "Volvo", "VNL", 1, "Gary", "MW", "Ann"), (1, e, "T9", "Mack", "An", 2, "X", "MW", "Bo")]
    return spark.createDataFrame(rows, REG)


def test_two_passes_equal_one_batch(spark, scratch):
    landing, root = f"{scratch}/landing", f"{scratch}/pipe"
    lay = Layout(root)
    reg = register_df(spark)
    land_file(landing, "/gw-0/batch-1.ndjson", FILE1, t(3, 13))
    run_pass(spark, landing, root, reg)
    land_file(landing, "/gw-1/batch-2.ndjson", FILE2, t(3, 14))
    run_pass(spark, landing, root, reg)

    bronze = read_table(spark, lay.bronze, BRONZE)
    assert bronze.count() == len(FILE1) - 1 + len(FILE2)
    assert set(r.source_file for r in bronze.select("source_file").distinct().collect()) == {
        "/gw-0/batch-1.ndjson", "/gw-1/batch-2.ndjson"}

    silver = {(r.truck_id, r.event_ts.hour): (r.latitude, r.source_file) for r in read_table(spark, lay.silver, SILVER).collect()}
    assert silver[("T1", 10)] == (41.85, "/gw-0/batch-1.ndjson")
    assert silver[("T1", 9)][0] == 2.0
    assert len(silver) == 4

    quarantine = read_table(spark, lay.quarantine, QUARANTINE).collect()
    assert sorted((r.source_file, r.reason) for r in quarantine) == [
        ("/gw-0/batch-1.ndjson", "missing truck_id"), ("/gw-0/batch-1.ndjson", "missing truck_id"),
        ("/gw-1/batch-2.ndjson", "missing truck_id")]

    gold = {r.truck_id: r for r in read_snapshot(spark, lay.gold, GOLD).collect()}
    assert gold["T1"].event_ts.hour == 10 and gold["T1"].latitude == 41.85
    assert gold["T1"].driver == "Ann" and gold["T1"].in_geofence is True
    assert gold["T3"].make is None and "T9" not in gold

    # the same rows as one batch over all landed files
    lines = read_landing_batch(spark, landing)
    batch_silver = silver_of(lines)
    assert batch_silver.count() == len(silver)
    assert gold_of(batch_silver, reg.drop("snapshot_id", "exported_at")).count() == len(gold)

    # a pass with nothing new changes nothing, audit times included
    before = {n: sorted(map(tuple, df.collect())) for n, df in (
        ("silver", read_table(spark, lay.silver, SILVER)), ("gold", read_snapshot(spark, lay.gold, GOLD)))}
    run_pass(spark, landing, root, reg)
    after = {n: sorted(map(tuple, df.collect())) for n, df in (
        ("silver", read_table(spark, lay.silver, SILVER)), ("gold", read_snapshot(spark, lay.gold, GOLD)))}
    assert before == after

    # fresh silver and gold checkpoints replay all of bronze and change nothing
    run_pass(spark, landing, root, reg, generation="-2", stages=("silver", "gold"))
    replayed = {n: sorted(map(tuple, df.collect())) for n, df in (
        ("silver", read_table(spark, lay.silver, SILVER)), ("gold", read_snapshot(spark, lay.gold, GOLD)))}
    assert replayed == before
    assert read_table(spark, lay.quarantine, QUARANTINE).count() == 3


def test_fresh_checkpoint_on_existing_sink_is_refused(spark, scratch):
    landing, root = f"{scratch}/landing", f"{scratch}/pipe"
    land_file(landing, "/gw-0/b.ndjson", FILE1, t(3, 13))
    run_pass(spark, landing, root, stages=("bronze",))
    lay = Layout(root)
    with pytest.raises(CheckpointMismatch):
        ingest_bronze(spark, landing, lay.bronze, lay.checkpoint("bronze", "-new"))


def test_line_numbers_and_paths(spark, scratch):
    landing = f"{scratch}/landing"
    land_file(landing, "/gw 0/a+b%.ndjson", ["x", "", "y"], t(3, 1))
    rows = read_landing_batch(spark, landing).orderBy("line_no").collect()
    assert [(r.source_file, r.line_no, r.line) for r in rows][:3] == [
        ("/gw 0/a+b%.ndjson", 1, "x"), ("/gw 0/a+b%.ndjson", 2, ""), ("/gw 0/a+b%.ndjson", 3, "y")]
    assert rows[0]._landed_at == t(3, 1).replace(tzinfo=None)


def test_any_extension_and_old_files_reach_bronze(spark, scratch):
    landing, root = f"{scratch}/landing", f"{scratch}/lake"
    land_file(landing, "/a/new.json", [ping(truck_id='"T1"')], t(20, 8))
    first = run_pass(spark, landing, root, stages=("bronze",))
    land_file(landing, "/a/old.ndjson", [ping(truck_id='"T2"')], t(5, 8))
    run_pass(spark, landing, root, stages=("bronze",))
    assert {r.source_file for r in read_table(spark, first.layout.bronze, BRONZE).collect()} == {"/a/new.json", "/a/old.ndjson"}
    assert first.row_counts(spark)["bronze"] == 2


def test_replay_in_another_time_zone_adds_nothing(spark, scratch):
    landing, root = f"{scratch}/landing", f"{scratch}/lake"
    land_file(landing, "/f1.ndjson", FILE1 + [ping(truck_id='"T5"', ts=ts(4, 2))], t(4, 3))
    before = run_pass(spark, landing, root, register_df(spark)).row_counts(spark)
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        after = run_pass(spark, landing, root, generation="again").row_counts(spark)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert after == before


def test_future_ping_does_not_shut_out_later_ones(spark, scratch):
    from pingflow.operators import quality
    from pingflow.sources.tables import read_table_stream
    from pingflow.streaming.bronze import append_stream, drain
    from pingflow.streaming.dedupe import watermark_dedupe

    landing, root = f"{scratch}/landing", f"{scratch}/lake"
    out = f"{scratch}/out"
    for n, stamp in enumerate(['"2031-01-01T00:00:00Z"', ts(3, 9), ts(3, 9), ts(3, 8)]):
        land_file(landing, f"/f{n}.ndjson", [ping(truck_id='"T1"', ts=stamp)], t(3, 10, n))
        lay = run_pass(spark, landing, root, stages=("bronze",)).layout
        valid = quality.valid_rows(quality.classify(read_table_stream(spark, lay.bronze, BRONZE)))
        drain(append_stream(watermark_dedupe(valid), out, f"{scratch}/checkpoint"))
    assert spark.read.parquet(out).count() == 3


def test_drain_returns_reports_that_spark_has_dropped():
    from pingflow.streaming.bronze import drain

    class Query:
        seen = 0

        def awaitTermination(self, timeout=None):
            self.seen = 250 if timeout is None else self.seen + 50
            return self.seen == 250

        def exception(self):
            return None

        @property
        def recentProgress(self):
            return [{"batchId": i, "timestamp": str(i)} for i in range(max(0, self.seen - 100), self.seen)]

    assert [r["batchId"] for r in drain(Query())] == list(range(250))


def test_batches_report_rows_and_times(spark, scratch):
    landing, root = f"{scratch}/landing", f"{scratch}/lake"
    land_file(landing, "/a/b.json", FILE1, t(3, 13))
    result = run_pass(spark, landing, root, register_df(spark))
    report = {r.stream: r for r in batch_report(spark, result.progress, result.layout.metrics).collect()}
    assert {s: r.rows for s, r in report.items()} == {"bronze": 6, "silver": 6, "gold": 2} and all(r.batch_ms > 0 for r in report.values())
    assert result.counts == {"bronze": 6, "silver": 2, "quarantine": 2, "gold": 2, "dimension": 2}


def test_running_gold_stream_sees_register_changes(spark, scratch):
    landing, root = f"{scratch}/landing", f"{scratch}/lake"
    lay, stages, reg = Layout(root), ("dimension", "bronze", "silver"), register_df(spark)
    land_file(landing, "/a.json", [ping(truck_id='"T1"', ts=ts(3, 1)), ping(truck_id='"T9"', ts=ts(3, 1))], t(3, 13))
    run_pass(spark, landing, root, reg, stages=stages)
    gold = track_latest(spark, lay.silver, lay.gold, lay.dimension, lay.checkpoint("gold"), trigger={"processingTime": "1 second"})
    try:
        gold.processAllAvailable()
        land_file(landing, "/b.json", [ping(truck_id='"T1"', ts=ts(3, 2))], t(3, 14))
        changed = reg.selectExpr("2 AS snapshot_id", "exported_at + interval 1 day AS exported_at", "truck_id", "make", "model", "capacity_lbs", "home_depot", "region", "'Cy' AS driver")
        run_pass(spark, landing, root, reg.union(changed), stages=stages)
        gold.processAllAvailable()
    finally:
        gold.stop()
    assert {r.truck_id: r.driver for r in read_snapshot(spark, lay.gold, GOLD).collect()} == {"T1": "Cy", "T9": "Bo"}


def test_small_snapshots_take_one_file(spark, scratch):
    trucks = [f"T{k}" for k in range(40)]
    land_file(f"{scratch}/landing", "/1.json", [ping(f'"{truck}"') for truck in trucks], t(3, 12))
    register = spark.createDataFrame(
        [(1, t(1, 0), truck, "Harlow", "HX-9", 33000, "Millbrook", "Central", "Ann") for truck in trucks],
        "snapshot_id int, exported_at timestamp, truck_id string, make string, model string, capacity_lbs int, home_depot string, region string, driver string",
    )
    result = run_pass(spark, f"{scratch}/landing", f"{scratch}/lake", register)
    assert (result.counts["gold"], result.counts["dimension"]) == (40, 40)
    for path in (result.layout.gold, result.layout.dimension):
        assert len(glob.glob(f"{path}/v*/part-*")) == 1


def test_a_backlog_of_files_is_not_looked_up_in_a_task_each(spark, scratch):
    for k in range(100):
        land_file(f"{scratch}/landing", f"/{k}.json", [ping()], t(3, 12))
    result = run_pass(spark, f"{scratch}/landing", f"{scratch}/lake", stages=("bronze",))
    tracker = spark.sparkContext.statusTracker()
    jobs = tracker.getJobIdsForGroup(result.progress["bronze"][0]["runId"])
    stages = [tracker.getStageInfo(s) for j in jobs for s in tracker.getJobInfo(j).stageIds]
    assert result.counts["bronze"] == 100
    assert stages and max(s.numTasks for s in stages) < 100


def test_a_batch_holds_raw_text_of_rejected_pings_only(spark):
    from pingflow.operators.parse import parse_pings
    from pingflow.operators.quality import classify
    from pingflow.streaming.refine import kept_columns
    from tests.helpers import lines_df

    classified = classify(parse_pings(lines_df(spark, [ping(), ping(lat='"north"')])))
    good, bad = kept_columns(classified).orderBy("line_no").collect()
    assert (good.id, good.lat, good.reason, good.truck_id, good.latitude, good.event_ts) == ("TRK-1", 41.85, None, None, None, None)
    assert (bad.latitude, bad.truck_id, bad.reason) == ("north", "TRK-1", "missing or invalid latitude")
    assert "_rescued_data" not in kept_columns(classified).columns
    assert "_rescued_data" in kept_columns(classified, {"speed_kmh": "speed_kph"}).columns


def test_batches_of_a_capped_run_share_its_time(spark, scratch):
    landing, lay = f"{scratch}/landing", Layout(f"{scratch}/pipe")
    for n in range(3):
        land_file(landing, f"/gw-0/batch-{n}.ndjson", FILE1, t(3, 13 + n))
    done = run_pass(spark, landing, lay.root, stages=("bronze",), max_files_per_trigger=1).progress["bronze"]
    assert len([p for p in done if p["numInputRows"]]) == 3
    bronze = read_table(spark, lay.bronze, BRONZE)
    assert bronze.count() == 3 * (len(FILE1) - 1) and bronze.select("_ingested_at").distinct().count() == 1


def test_silver_and_quarantine_are_written_at_the_same_time(spark, scratch, monkeypatch):
    landing, lay, both = f"{scratch}/landing", Layout(f"{scratch}/pipe"), threading.Barrier(2, timeout=60)
    for name in ("insert_into_silver", "insert_into_quarantine"):
        insert = getattr(refine, name)
        monkeypatch.setattr(refine, name, lambda *args, insert=insert: (both.wait(), insert(*args)))
    land_file(landing, "/gw-0/batch-1.ndjson", FILE1, t(3, 13))
    counts = run_pass(spark, landing, lay.root, stages=("bronze", "silver")).counts
    assert (counts["silver"], counts["quarantine"]) == (2, 2)


def test_steps_end_before_an_error_among_them_is_raised(spark):
    ended, failed = [], threading.Event()

    def fail():
        failed.set()
        raise ValueError("first")

    def end():
        failed.wait(60)
        ended.append(spark.range(5).count())

    with pytest.raises(ValueError, match="first"):
        together(spark, fail, end)
    assert ended == [5]
    assert together(spark, lambda: 1, lambda: 2) == [1, 2]


def test_gold_holds_one_row_per_truck_of_a_batch(spark, scratch, monkeypatch):
    held, kind = [], type(spark.range(1))
    persist = kind.persist
    monkeypatch.setattr(kind, "persist", lambda df, *level: held.append(df.count()) or persist(df, *level))
    pings = spark.range(1000).selectExpr("concat('T', id % 4) truck_id", "41D latitude", "-87D longitude", "timestamp_seconds(id) event_ts")
    assert update_gold(pings, f"{scratch}/gold", f"{scratch}/dimension") == 1
    assert held == [4]
    assert {r.event_ts.timestamp() for r in read_snapshot(spark, f"{scratch}/gold", GOLD).collect()} == {996, 997, 998, 999}
    assert update_gold(pings, f"{scratch}/gold", f"{scratch}/dimension") is None
