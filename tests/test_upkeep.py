"""Tables kept beside silver by their own streams: silences and daily figures."""

import random
from datetime import timedelta, timezone

from pingflow.sources.tables import read_snapshot
from pingflow.streaming.activity import FIGURES, keep_figures, trucks_by_range
from pingflow.streaming.bronze import drain
from pingflow.streaming.pipeline import run_pass
from pingflow.streaming.silence import ALERTS, heard, listen, raise_alerts, silences
from tests.helpers import ping
from tests.test_streams import land_file, t, ts


def utc(at):
    return at and at.replace(tzinfo=timezone.utc)


def test_silences_equal_a_plain_loop(spark):
    rng = random.Random(5)
    moments = {(f"T{rng.randrange(8)}", t(1, 0) + timedelta(hours=rng.randrange(600))) for _ in range(160)} | {("T9", t(1, 0)), ("T9", t(2, 0)), ("T9", t(3, 1))}
    now, want = t(26, 0), set()
    for truck in {m[0] for m in moments}:
        times = sorted(at for name, at in moments if name == truck)
        want |= {(truck, a, b) for a, b in zip(times, [*times[1:], None]) if (b or now) - a > timedelta(hours=24)}
    rows = spark.createDataFrame(sorted(moments) * 2, "truck_id string, _landed_at timestamp")
    assert {(r.truck_id, utc(r.silent_since), utc(r.heard_again_at)) for r in silences(heard(rows), now).collect()} == want


def test_alerts_are_raised_once_and_closed(spark, scratch):
    landing, root = f"{scratch}/landing", f"{scratch}/lake"
    stretches, alerts = f"{root}/stretches", f"{root}/alerts"

    def run(now):
        lay = run_pass(spark, landing, root, stages=("bronze", "silver")).layout
        drain(listen(spark, lay.silver, stretches, lay.checkpoint("silence")))
        return {r.truck_id for r in raise_alerts(spark, stretches, alerts, now).collect()}

    land_file(landing, "/a.json", [ping(truck_id='"T1"', ts=ts(3, 1)), ping(truck_id='"T2"', ts=ts(3, 1))], t(3, 12))
    assert run(t(4, 12)) == set()
    assert raise_alerts(spark, stretches, alerts, t(4, 13)).count() == 2
    assert run(t(4, 14)) == set()  # a restart doesn't raise them again
    land_file(landing, "/b.json", [ping(truck_id='"T1"', ts=ts(3, 2)), ping(truck_id='"T2"', ts=ts(3, 1))], t(5, 12))  # T2 only repeats itself
    assert run(t(5, 13)) == set()
    got = {(r.truck_id, r.silent_since.day, r.heard_again_at and r.heard_again_at.day, r._raised_at.hour) for r in read_snapshot(spark, alerts, ALERTS).collect()}
    assert got == {("T1", 3, 5, 13), ("T2", 3, None, 13)}


def test_figures_of_an_old_day_grow(spark, scratch):
    landing, root = f"{scratch}/landing", f"{scratch}/lake"
    land_file(landing, "/a.json", [ping(truck_id=f'"T{k}"', ts=ts(3 + k % 3, k % 24)) for k in range(60)], t(6, 1))
    land_file(landing, "/b.json", [ping(truck_id=f'"T{k}"', ts=ts(3, k % 24)) for k in range(50, 90)], t(6, 2))
    for limit in (1, None):
        result = run_pass(spark, landing, root, stages=("bronze", "silver"), max_files_per_trigger=limit)
        drain(keep_figures(spark, result.layout.silver, f"{root}/figures", result.layout.checkpoint("figures")))
    silver = [(r.event_date.day, r.truck_id) for r in result.tables(spark)["silver"].collect()]
    got = {(r.from_date.day, r.to_date.day): (round(r.trucks), r.pings) for r in trucks_by_range(read_snapshot(spark, f"{root}/figures", FIGURES)).collect()}
    within = lambda a, b: [truck for day, truck in silver if a <= day <= b]
    assert got == {(a, b): (len(set(within(a, b))), len(within(a, b))) for a in (3, 4, 5) for b in range(a, 6)}
