"""Visits, driver logs and lost pings against plain loops over made-up pings."""

import math
import random
import re
from datetime import datetime, timedelta, timezone
from itertools import groupby

from pingflow.operators import sequences
from tests.helpers import T0, lines_df, ping

START = datetime(2026, 3, 1, tzinfo=timezone.utc)


def made_up_silver(spark, trucks=4, pings=60):
    rng = random.Random(7)
    rows = []
    for t in range(trucks):
        for hour in rng.sample(range(24 * 8), pings):
            inside = rng.random() < 0.6
            rows.append((f"T{t}", 41.85 if inside else 42.5 + rng.random(), -87.65, START + timedelta(hours=hour)))
    rows.append(("once", 41.8, -87.6, START))
    return rows, spark.createDataFrame(rows, "truck_id string, latitude double, longitude double, event_ts timestamp")


def utc(ts):
    return ts.astimezone(timezone.utc)


def test_holes_lie_between_numbers_that_arrived(spark):
    top = 2**63 - 1
    seqs = ["5", '"0007"', "7", "20000", "-3", "8.5", '"x"', "null", str(top), str(top + 1), "20001"]
    lines = [ping(extra=f'"seq":{s}') for s in seqs] + [ping(lat="null", extra='"seq":9'), ping(truck_id='" "', extra='"seq":6'), ping(), "", "[1]"]
    got = sorted(tuple(r) for r in sequences.lost_pings(sequences.numbered_pings(lines_df(spark, lines))).collect())
    assert got == [("TRK-1", a, b, b - a + 1) for a, b in [(6, 6), (8, 8), (10, 19999), (20002, top - 1)]]


def test_a_ping_sent_again_counts_once_by_its_number(spark):
    lines = [
        ping(lat="999", extra='"seq":1'), ping(extra='"seq":1'), ping(ts='"2026-03-03T11:00:00Z"', extra='"seq":1'),
        ping(extra='"seq":2'), ping(), ping(), ping(ts='"2026-03-03T11:00:00Z"'),
    ]
    kept = sequences.dedupe_by_sequence(sequences.numbered_pings(lines_df(spark, lines, landed_at=T0)))
    assert sorted(r.line_no for r in kept.collect()) == [2, 4, 5, 6, 7]
