from datetime import datetime, timezone

import pytest

from pingflow.operators import parse, quality
from tests.helpers import lines_df, ping

UTC = timezone.utc


def classify_one(spark, line):
    rows = quality.classify(parse.parse_pings(lines_df(spark, [line]))).collect()
    assert len(rows) == 1
    return rows[0]


@pytest.mark.parametrize("tid", ["null", '""', '"  "'])
def test_missing_id(spark, tid):
    assert classify_one(spark, ping(truck_id=tid)).reason == "missing truck_id"


def test_id_trims_spaces_only(spark):
    r = classify_one(spark, ping(truck_id='" A "'))
    assert (r.reason, r.id) == (None, "A")
    r = classify_one(spark, ping(truck_id='"\\tA\\t"'))
    assert (r.reason, r.id) == (None, "\tA\t")
    r = classify_one(spark, ping(truck_id='" A"'))
    assert (r.reason, r.id) == (None, " A")


@pytest.mark.parametrize("ts", ["null", '"1704096000"', "1704096000", '"2024-02-30T00:00:00Z"',
                                '"2024"', '"12:30:00"', '""', '"not-a-time"'])
def test_bad_time(spark, ts):
    assert classify_one(spark, ping(ts=ts)).reason == "missing or invalid event_ts"


def test_offsets_and_fractions(spark):
    a = classify_one(spark, ping(ts='"2024-01-01T10:00:00+02:00"')).ts
    b = classify_one(spark, ping(ts='"2024-01-01T08:00:00Z"')).ts
    c = classify_one(spark, ping(ts='"2024-01-01 08:00:00"')).ts
    assert a == b == c == datetime(2024, 1, 1, 8, 0)
    d = classify_one(spark, ping(ts='"2024-01-01T08:00:00.123456789Z"')).ts
    assert d == datetime(2024, 1, 1, 8, 0, 0, 123456)
    e = classify_one(spark, ping(ts='"2024-01-01T13:30:00+05:30"')).ts
    assert e == datetime(2024, 1, 1, 8, 0)


@pytest.mark.parametrize("lat", ["null", '""', '"41,8"', '"41.8d"', '"abc"'])
def test_bad_latitude(spark, lat):
    assert classify_one(spark, ping(lat=lat)).reason == "missing or invalid latitude"


@pytest.mark.parametrize("lat", ['" 41.8 "', '"1e1"', "41.850000", "4.18E1"])
def test_readable_latitude(spark, lat):
    r = classify_one(spark, ping(lat=lat))
    assert r.reason is None and r.lat in (41.8, 10.0, 41.85)


@pytest.mark.parametrize("lat", ['"90.000001"', '"NaN"', '"Infinity"', '"-Infinity"', "91.5"])
def test_latitude_out_of_range(spark, lat):
    assert classify_one(spark, ping(lat=lat)).reason == "latitude out of range"


def test_longitude_rules(spark):
    assert classify_one(spark, ping(lon='"abc"')).reason == "missing or invalid longitude"
    assert classify_one(spark, ping(lon='"-180.000001"')).reason == "longitude out of range"
    # rule 4 precedes rule 5
    assert classify_one(spark, ping(lat="999", lon="null")).reason == "missing or invalid longitude"


@pytest.mark.parametrize("lat,lon", [("90", "180"), ("-90", "-180"), ("0", "0")])
def test_bounds_are_valid(spark, lat, lon):
    assert classify_one(spark, ping(lat=lat, lon=lon)).reason is None


def test_undeclared_fields_never_reject(spark):
    assert classify_one(spark, ping(extra='"speed":7,"diag":{"a":[1]}')).reason is None


def test_valid_and_rejected_cover_every_ping(spark):
    # made-up lines, some deliberately not pings
    lines = [ping(), ping(truck_id="null"), "[1,2]", "gateway heartbeat", ping(lat='"NaN"'), ""]
    c = quality.classify(parse.parse_pings(lines_df(spark, lines)))
    valid = quality.valid_rows(c).count()
    rejected = quality.rejected_rows(c).collect()
    assert valid == 1 and len(rejected) == 4
    assert {r.reason for r in rejected} == {"missing truck_id", "latitude out of range"}
    # raw values stay untouched in the rejected branch
    nan_row = [r for r in rejected if r.reason == "latitude out of range"][0]
    assert nan_row.latitude == "NaN"


def test_whole_text_must_be_a_time_or_number(spark):
    from pyspark.sql import functions as F

    from pingflow.functions import pings

    texts = [("2026-03-03T10:00:00Z",), ("2026-03-03T10:00:00Z\n",), ("2026-03-03T10:00:00\n",), ("-Infinity",), ("+Infinity",)]
    got = spark.createDataFrame(texts, "t string").select(pings.clean_instant(F.col("t")).alias("ts"), pings.clean_number(F.col("t")).alias("n")).collect()
    assert [r.ts is not None for r in got] == [True, False, False, False, False]
    assert [r.n for r in got] == [None, None, None, float("-inf"), None]
