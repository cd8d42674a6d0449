from datetime import datetime, timezone

from pyspark.sql import functions as F

T0 = datetime(2026, 3, 3, 12, 0, tzinfo=timezone.utc)


def lines_df(spark, lines, source_file="/landing/gw-00/batch-1.ndjson", landed_at=T0):
    """A lines DataFrame (source_file, line_no, _landed_at, line) from texts."""
    rows = [(source_file, i + 1, landed_at, text) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, "source_file string, line_no int, _landed_at timestamp, line string")


def ping(truck_id='"TRK-1"', lat="41.85", lon="-87.65", ts='"2026-03-03T10:00:00Z"', extra=""):
    body = f'"truck_id":{truck_id},"latitude":{lat},"longitude":{lon},"event_ts":{ts}'
    return "{" + body + (("," + extra) if extra else "") + "}"


def as_dicts(df, order=("source_file", "line_no")):
    return [r.asDict() for r in df.orderBy(*order).collect()]


def fcol(name):
    return F.col(name)
