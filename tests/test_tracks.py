"""Reports on where trucks were, against plain loops over made-up pings."""

import math
import random
from datetime import datetime, timedelta, timezone

import pytest

from pingflow.operators import reports, tracks

START = datetime(2026, 3, 1, tzinfo=timezone.utc)
SILVER = "truck_id string, latitude double, longitude double, event_ts timestamp"


def km(a, b):
    (p, q), (r, s) = [tuple(map(math.radians, x)) for x in (a, b)]
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


def local(ts):
    return ts.replace(tzinfo=None)


def made_up(seed, trucks=6, pings=80, places=((41.85, -87.65), (0.0, 180.0), (90.0, 10.0)), spread=0.004):
    rng, rows = random.Random(seed), {}
    for _ in range(trucks * pings):
        lat, lon = rng.choice(places)
        lat, lon = min(90.0, lat + rng.uniform(-spread, spread)), lon + rng.uniform(-spread, spread)
        truck, at = f"T{rng.randrange(trucks)}", START + timedelta(minutes=5 * rng.randrange(900))
        rows[truck, at] = (truck, lat, lon - 360 if lon > 180 else lon, at)
    return list(rows.values())


def test_last_seen_by_the_other_feed(spark):
    device, gateway = made_up(1), made_up(2, pings=12) + [("T0", 1.0, 1.0, START - timedelta(days=40))]
    got = tracks.feed_cross_check(*(spark.createDataFrame(x, SILVER) for x in (device, gateway))).collect()
    want = {}
    for truck, lat, lon, at in device:
        before = max((g for g in gateway if g[0] == truck and g[3] <= at), key=lambda g: g[3], default=None)
        want[truck, local(at)] = (lat, lon, before and local(before[3]), before and km((lat, lon), before[1:3]))
    assert len(got) == len(want)
    for r in got:
        lat, lon, seen, apart = want[r.truck_id, r.event_ts]
        assert (r.latitude, r.longitude, r.gateway_ts) == (lat, lon, seen) and r.apart_km == (apart and pytest.approx(apart, abs=1e-6))


def test_encounters_equal_all_pairs(spark):
    rows, want = made_up(3), {}
    for a in rows:
        for b in rows:
            apart = km(a[1:3], b[1:3])
            if a[0] < b[0] and abs(a[3] - b[3]) <= timedelta(minutes=10) and apart <= 0.2:
                want.setdefault((a[0], b[0]), []).append((min(a[3], b[3]), max(a[3], b[3]), apart))
    got = {(r.truck_a, r.truck_b): r for r in tracks.encounters(spark.createDataFrame(rows, SILVER)).collect()}
    assert got.keys() == want.keys() and sum(map(len, want.values())) > 30
    for pair, met in want.items():
        r = got[pair]
        assert (r.meetings, r.first_at, r.last_at) == (len(met), local(min(m[0] for m in met)), local(max(m[1] for m in met)))
        assert r.closest_m == pytest.approx(1000 * min(m[2] for m in met), abs=1e-3)


def away(p, a, b):
    """Distance of a point from the segment from ``a`` to ``b``."""
    dx, dy = b[0] - a[0], b[1] - a[1]
    t = max(0, min(1, ((p[0] - a[0]) * dx + (p[1] - a[1]) * dy) / (dx * dx + dy * dy))) if dx or dy else 0
    return math.hypot(p[0] - a[0] - t * dx, p[1] - a[1] - t * dy)


def thinned(points):
    if len(points) < 3:
        return points
    distances = [away(p, points[0], points[-1]) for p in points[1:-1]]
    far = max(distances)
    if far <= 2:
        return [points[0], points[-1]]
    cut = distances.index(far) + 1
    return thinned(points[: cut + 1])[:-1] + thinned(points[cut:])


def test_outlines_stay_close_to_the_track(spark):
    rows, want, days = made_up(4, places=((41.8, -87.6), (42.0, -87.9)), spread=0.05), set(), {}
    for truck, lat, lon, at in sorted(rows, key=lambda r: r[3]):
        days.setdefault((truck, at.date()), []).append((lat, lon, at))
    for (truck, _), track in days.items():
        scale = 111.195 * math.cos(math.radians(track[0][0]))
        want |= {(truck, local(p[2])) for p in thinned([(scale * lon, 111.195 * lat, at) for lat, lon, at in track])}
    got = tracks.track_outlines(spark.createDataFrame(rows, SILVER)).collect()
    assert {(r.truck_id, r.event_ts) for r in got} == want and len(got) == len(want) < len(rows)


def test_fault_codes_by_hand(spark):
    diags = ['{"fw":"1","codes":["P1","P1","p1"]}', '{"fw":7,"codes":["P1",3,null]}', '{"codes":"P1"}', "text", "[1]", None, '{"fw":"2"}']
    rows = [("T1", START + timedelta(hours=i), d) for i, d in enumerate(diags)]
    got = reports.fault_log(spark.createDataFrame(rows, "truck_id string, event_ts timestamp, diag string")).collect()
    assert sorted((r.code, r.reports, r.first_ts.hour, r.last_ts.hour, r.fw) for r in got) == [("P1", 2, 0, 1, None), ("p1", 1, 0, 0, "1")]


def test_no_pings_no_rows(spark):
    none = spark.createDataFrame([], SILVER)
    assert [x.count() for x in (tracks.feed_cross_check(none, none), tracks.encounters(none), tracks.track_outlines(none))] == [0, 0, 0]
