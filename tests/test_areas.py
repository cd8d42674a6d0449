"""Areas dense with pings, against a comparison of all made-up pings with each other."""

import random
from datetime import timedelta

from pingflow.operators.areas import linked, operating_areas
from tests.test_tracks import SILVER, START, km, local


def made_up(seed):
    """Clusters of several densities, also across the date line and at a pole, a chain, and a busy yard."""
    rng, rows = random.Random(seed), []
    for lat, lon, spread, n in ((41.8, -87.6, 0.08, 140), (0.0, 179.99, 0.06, 90), (89.98, 0.0, 0.02, 60), (10.0, 10.0, 0.3, 120)):
        for _ in range(n):
            y, x = min(90.0, lat + rng.uniform(-spread, spread)), lon + rng.uniform(-spread, spread) * (500 if lat > 80 else 1)
            rows.append((y, (x + 180) % 360 - 180))
    rows += [(20.0, 20.0 + 0.026 * k) for k in range(30) for _ in range(rng.choice((3, 6)))]
    rows += [(30.0, 30.0)] * 40 + [(30.0, 30.031)] * 12 + [(30.0, 30.0624)] * 12
    return [(f"T{rng.randrange(9)}", y, x, START + timedelta(minutes=k)) for k, (y, x) in enumerate(rows)]


def expected(rows, within=3.0, least=10):
    near = [[j for j, b in enumerate(rows) if km(a[1:3], b[1:3]) <= within] for a in rows]
    dense = {i for i, js in enumerate(near) if len(js) >= least}
    want, seen = set(), set()
    for i in sorted(dense):
        if i in seen:
            continue
        area, todo = set(), [i]
        while todo:
            k = todo.pop()
            if k not in area:
                area.add(k)
                todo += [j for j in near[k] if j in dense]
        seen |= area
        own = [rows[k] for k in area]
        truck, at = min((r[3], r[0]) for r in own)[::-1]
        lat, lon = [r[1] for r in own], [r[2] for r in own]
        want.add((truck, local(at), len(own), len({r[0] for r in own}), min(lat), max(lat), min(lon), max(lon)))
    return want


def test_areas_equal_a_comparison_of_all_pings(spark):
    rows = made_up(4)
    want = expected(rows)
    assert len(want) > 6
    assert {tuple(r) for r in operating_areas(spark.createDataFrame(rows, SILVER)).collect()} == want


def test_no_pings_make_no_areas(spark):
    assert operating_areas(spark.createDataFrame([], SILVER)).count() == 0


def test_long_chains_are_linked(spark):
    ids = spark.range(400).select("id")
    links = spark.createDataFrame([(k, k + 1) for k in range(299)] + [(399, 350), (7, 7)], "a long, b long")
    got = {r.id: r.least for r in linked(ids, links).collect()}
    assert got == {k: 0 if k < 300 else 350 if k == 399 else k for k in range(400)}
