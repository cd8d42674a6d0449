"""Compaction of silver, and undeclared fields that become columns, on a filled pipeline."""

from pyspark.sql import functions as F

from pingflow.sources.tables import SILVER, read_table
from pingflow.streaming.pipeline import run_pass
from pingflow.streaming.reshape import compact_silver, promote_field
from tests.helpers import ping
from tests.test_corrections import state
from tests.test_streams import land_file, register_df, t, ts


def data_files(table):
    return {r[0] for r in table.select(F.input_file_name()).distinct().collect()}


def test_compaction_leaves_rows_and_streams_alone(spark, scratch):
    landing, root = f"{scratch}/landing", f"{scratch}/lake"
    for day in range(3, 8):
        land_file(landing, f"/d{day}.json", [ping(truck_id=f'"T{k % 3}"', ts=ts(day - k % 2, k)) for k in range(9)], t(day, 13))
        result = run_pass(spark, landing, root, register_df(spark))
    before, files = state(spark, result), len(data_files(read_table(spark, result.layout.silver, SILVER)))
    assert compact_silver(spark, root)
    compacted = data_files(read_table(spark, result.layout.silver, SILVER))
    assert state(spark, result) == before and len(compacted) < files
    # in each file, a truck's rows lie together in time order
    for file in compacted:
        keys = [(r.truck_id, r.event_ts) for r in spark.read.parquet(file).collect()]
        assert keys == sorted(keys)
    assert not compact_silver(spark, root) and state(spark, result) == before

    # a stored key stays out, a new one comes in, and gold's stream reads that one only
    land_file(landing, "/e.json", [ping(truck_id='"T0"', ts=ts(3, 0), lat="1.0"), ping(truck_id='"T9"', ts=ts(8, 1))], t(8, 13))
    later = run_pass(spark, landing, root, register_df(spark), record_metrics=False)
    assert sum(p["numInputRows"] for p in later.progress["gold"]) == 1
    assert later.counts["silver"] == len(before["silver"]) + 1 and set(before["silver"]) < set(state(spark, later)["silver"])
    assert compact_silver(spark, root) and later.row_counts(spark) == later.counts
    replayed = run_pass(spark, landing, root, register_df(spark), generation="-2", stages=("silver", "gold"))
    assert replayed.counts == later.counts


def test_promoted_field_fills_old_and_new_rows(spark, scratch):
    landing, root = f"{scratch}/landing", f"{scratch}/lake"
    speed = lambda truck, hour, value, **more: ping(truck_id=f'"{truck}"', ts=ts(3, hour), extra=f'"speed_kph":{value}', **more)
    land_file(landing, "/a.json", [
        speed("T1", 9, "50.5"), speed("T1", 9, "99"), speed("T2", 9, '" 1e1 "'), speed("T3", 9, '"fast"'), speed("T4", 9, "null"),
        ping(truck_id='"T5"', ts=ts(3, 9), extra='"Speed_kph":1,"diag":{"speed_kph":2}'), ping(truck_id='"T1"', ts=ts(3, 10)),
    ], t(3, 13))
    result = run_pass(spark, landing, root, register_df(spark))
    old = {name: df.collect() for name, df in result.tables(spark).items()}
    assert promote_field(spark, root, "speed_kph", "speed_kmh")
    assert not promote_field(spark, root, "speed_kph", "speed_kmh")
    for name in ("silver", "gold"):
        new = result.tables(spark)[name]
        assert new.columns[-1] == "speed_kmh" and sorted(map(repr, new.drop("speed_kmh").collect())) == sorted(map(repr, old[name]))

    land_file(landing, "/b.json", [speed("T1", 9, "7"), speed("T1", 11, "61"), speed("T6", 9, "12"), speed("T2", 8, "3")], t(3, 14))
    tables = run_pass(spark, landing, root, register_df(spark)).tables(spark)
    assert {(r.truck_id, r.event_ts.hour): r.speed_kmh for r in tables["silver"].collect()} == {
        ("T1", 9): 50.5, ("T1", 10): None, ("T1", 11): 61.0, ("T2", 9): 10.0, ("T2", 8): 3.0, ("T3", 9): None, ("T4", 9): None, ("T5", 9): None, ("T6", 9): 12.0}
    assert {r.truck_id: r.speed_kmh for r in tables["gold"].collect()} == {"T1": 61.0, "T2": 10.0, "T3": None, "T4": None, "T5": None, "T6": 12.0}
