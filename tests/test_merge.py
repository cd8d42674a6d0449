from datetime import datetime

import pytest
from pyspark.sql import functions as F

from pingflow.operators import merge, register
from pingflow.sources.tables import ATTRIBUTES, DIMENSION, GOLD, conform, read_snapshot, write_snapshot

REG = "snapshot_id int, exported_at timestamp, truck_id string, make string, model string, capacity_lbs int, home_depot string, region string, driver string"


def exports(spark):
    e1, e2, e3 = datetime(2026, 2, 1), datetime(2026, 2, 10), datetime(2026, 2, 20)
    rows = [
        (1, e1, "T1", "Volvo", "VNL", 1, "Gary", "MW", "Ann"),
        (1, e1, "T1", "Volvo", "VNL", 1, "Gary", "MW", "Ann"),  # exact repeat counts once
        (1, e1, "T2", "Mack", "An", 2, "Joliet", "MW", None),
        (1, e1, "T3", "Kenworth", "T680", 3, "Westmere", "MW", "Bo"),
        (2, e2, "T1", "Volvo", "VNL", 1, "Gary", "MW", "Ann"),  # unchanged
        (2, e2, "T2", "Mack", "An", 2, "Joliet", "MW", "Cy"),  # NULL -> value is a change
        (2, e2, "T4", "Ford", "F", 4, None, None, None),  # inserted; T3 absent, kept
        (3, e3, "T1", "Volvo", "VNL", 1, "Gary ", "MW", "Ann"),  # trailing space is a change
        (3, e3, "T2", "Mack", "An", 2, "Joliet", "MW", None),  # value -> NULL is a change
        (3, e3, "T3", "Kenworth", "T680", 3, "Westmere", "MW", "Bo"),  # back, unchanged
    ]
    return spark.createDataFrame(rows, REG)


def sequential(spark, reg, path):
    """Apply exports one by one with the merge operator, as the pipeline does."""
    out = []
    for k in (1, 2, 3):
        target = read_snapshot(spark, path, DIMENSION)
        src = register.distinct_export_rows(reg.filter(F.col("snapshot_id") == k)).drop("snapshot_id")
        merged = merge.upsert_changed(target, src, ["truck_id"], ATTRIBUTES, {"_updated_at": F.lit(datetime(2026, 1, k)).cast("timestamp")})
        rows = merged.collect()
        out.append({r.truck_id: r._action for r in rows})
        write_snapshot(merged.drop("_action", "_changed"), path, DIMENSION)
    return out


def test_history_equals_sequential_merges(spark, scratch):
    reg = exports(spark)
    actions = sequential(spark, reg, f"{scratch}/dim")
    assert actions[1] == {"T1": "unchanged", "T2": "updated", "T3": "absent_kept", "T4": "inserted"}
    assert actions[2] == {"T1": "updated", "T2": "updated", "T3": "unchanged", "T4": "absent_kept"}
    hist = register.register_history(reg)
    final = {r.truck_id: r.asDict() for r in register.dimension_as_of_last(hist).collect()}
    table = {r.truck_id: r.asDict() for r in read_snapshot(spark, f"{scratch}/dim", DIMENSION).collect()}
    assert set(final) == set(table) == {"T1", "T2", "T3", "T4"}
    for t in final:
        assert {a: final[t][a] for a in ATTRIBUTES} == {a: table[t][a] for a in ATTRIBUTES}
        assert table[t]["_updated_at"].day == final[t]["changed_in"]
    summary = {r.snapshot_id: (r.inserted, r.updated, r.unchanged, r.absent_kept)
               for r in register.export_summary(hist).collect()}
    assert summary == {1: (3, 0, 0, 0), 2: (1, 1, 1, 1), 3: (0, 2, 1, 1)}
    log = {(r.snapshot_id, r.truck_id): r.changed for r in register.change_log(hist).collect()}
    assert log == {(2, "T2"): ["driver"], (3, "T1"): ["home_depot"], (3, "T2"): ["driver"]}
    as_of = register.dimension_as_of_each(hist)
    assert {k: n for k, n in as_of.groupBy("snapshot_id").count().collect()} == {1: 3, 2: 4, 3: 4}


def test_same_export_twice_is_a_no_op(spark, scratch):
    reg = exports(spark).filter("snapshot_id = 1")
    path = f"{scratch}/dim"
    src = register.distinct_export_rows(reg).drop("snapshot_id")
    stamp = {"_updated_at": F.current_timestamp()}
    first = merge.upsert_changed(read_snapshot(spark, path, DIMENSION), src, ["truck_id"], ATTRIBUTES, stamp)
    write_snapshot(first.drop("_action", "_changed"), path, DIMENSION)
    before = sorted(read_snapshot(spark, path, DIMENSION).collect())
    again = merge.upsert_changed(read_snapshot(spark, path, DIMENSION), src, ["truck_id"], ATTRIBUTES, stamp)
    assert {r._action for r in again.collect()} == {"unchanged"}
    write_snapshot(again.drop("_action", "_changed"), path, DIMENSION)
    assert sorted(read_snapshot(spark, path, DIMENSION).collect()) == before


def test_conflicting_register_copies_fail(spark):
    rows = [(1, datetime(2026, 1, 1), "T1", "A", None, None, None, None, "x"),
            (1, datetime(2026, 1, 1), "T1", "A", None, None, None, None, "y")]
    with pytest.raises(Exception, match="conflicting register rows"):
        register.register_history(spark.createDataFrame(rows, REG)).collect()


def test_insert_new_keeps_first_stored(spark):
    t = spark.createDataFrame([("A", 1, 1.0)], "k string, v int, x double")
    s = spark.createDataFrame([("A", 1, 2.0), ("B", 1, 3.0)], "k string, v int, x double")
    assert [r.k for r in merge.insert_new(t, s, ["k", "v"]).collect()] == ["B"]


def test_insert_new_null_safe(spark):
    schema = "a string, b string, c string"
    t = spark.createDataFrame([(None, "1", None)], schema)
    s = spark.createDataFrame([(None, "1", None), (None, "2", None)], schema)
    assert [r.b for r in merge.insert_new_null_safe(t, s, ["a", "b", "c"]).collect()] == ["2"]


def test_upsert_newer(spark):
    def ts(h):
        return datetime(2026, 3, 3, h)

    schema = "truck_id string, event_ts timestamp, v string"
    target = spark.createDataFrame(
        [("old", ts(9), "t"), ("same", ts(10), "t"), ("newer", ts(11), "t"), ("nullts", None, "t"), ("only_t", ts(1), "t")],
        schema)
    source = spark.createDataFrame(
        [("old", ts(10), "s"), ("same", ts(10), "s"), ("newer", ts(10), "s"), ("nullts", ts(10), "s"), ("new", ts(5), "s")],
        schema)
    got = {r.truck_id: (r.v, r._action) for r in merge.upsert_newer(target, source).collect()}
    assert got == {"old": ("s", "replaced"), "same": ("t", "kept"), "newer": ("t", "kept"),
                   "nullts": ("t", "kept"), "only_t": ("t", "kept"), "new": ("s", "inserted")}


def test_add_column_and_backfill(spark):
    df = spark.createDataFrame([(41.85, -87.65), (41.80, -87.60), (None, -87.65), (None, -80.0), (40.0, -87.65)],
                               "latitude double, longitude double")
    from pingflow.functions.pings import YARD

    added = merge.add_column(df, "in_geofence", "boolean")
    assert merge.add_column(added, "in_geofence", "boolean").columns == added.columns
    flag = merge.backfill_nulls(added, "in_geofence", YARD.contains(F.col("latitude"), F.col("longitude")))
    assert [r.in_geofence for r in flag.collect()] == [True, True, None, False, False]
    preset = added.withColumn("in_geofence", F.lit(False))
    assert {r.in_geofence for r in merge.backfill_nulls(preset, "in_geofence", F.lit(True)).collect()} == {False}


def test_conform_rejects_null_key(spark, scratch):
    df = spark.createDataFrame([(None, 1.0)], "truck_id string, latitude double")
    with pytest.raises(Exception, match="NOT NULL"):
        write_snapshot(df, f"{scratch}/gold", GOLD, "gold")
    assert read_snapshot(spark, f"{scratch}/gold", GOLD).count() == 0
    ok = conform(spark.createDataFrame([("T", 1.0)], "truck_id string, latitude double"), GOLD)
    assert ok.columns == [f.name for f in GOLD.fields] and ok.collect()[0].in_geofence is None
