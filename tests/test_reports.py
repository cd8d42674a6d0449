"""Reports on the project's smallest tables against brute-force pandas versions."""

import pandas as pd
import pytest

from pingflow.plans import batch
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def small(spark):
    return data_dir("sf0.001")


def test_late_pings_brute_force(spark, small):
    silver = batch._silver(spark, small).toPandas()
    silver = silver.sort_values(["_landed_at", "source_file", "line_no"])
    expected = {}
    for truck, g in silver.groupby("truck_id"):
        seen = None
        for r in g.itertuples():
            if seen is not None and seen > r.event_ts:
                expected[(truck, r.event_ts)] = (seen - r.event_ts).total_seconds()
            seen = r.event_ts if seen is None else max(seen, r.event_ts)
    got = {(r.truck_id, pd.Timestamp(r.event_ts)): r.behind_seconds for r in batch.late_pings(spark, small).collect()}
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, abs=1e-6)


def test_silver_first_landed_brute_force(spark, small):
    valid = batch.quality.valid_rows(batch.classified_of(batch.lines(spark, small))).toPandas()
    first = valid.sort_values(["_landed_at", "source_file", "line_no"]).drop_duplicates(["truck_id", "event_ts"])
    got = batch.silver_batch(spark, small).toPandas()
    key = ["truck_id", "event_ts"]
    m = first.merge(got, on=key, suffixes=("_e", "_g"))
    assert len(m) == len(first) == len(got)
    assert (m.source_file_e == m.source_file_g).all()
    assert (m.latitude_e == m.latitude_g).all()


def test_layers_balance(spark, small):
    bal = batch.validation_balance(spark, small).toPandas()
    assert (bal.pings == bal.valid + bal.rejected).all()
    assert bal.silver_kept.sum() == batch.silver_batch(spark, small).count()
    assert bal.quarantined.sum() == batch.quarantine_batch(spark, small).count()


def test_quantiles_within_rank_error(spark, small):
    valid = batch.quality.valid_rows(batch.classified_of(batch.lines(spark, small))).toPandas()
    valid["lag"] = (valid._landed_at - valid.event_ts).dt.total_seconds()
    valid["day"] = valid._landed_at.dt.date
    for r in batch.arrival_lag_quantiles(spark, small).collect():
        lags = sorted(valid[valid.day == r.landing_date].lag)
        n = len(lags)
        assert n == r.pings
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(lags) if abs(x - v) < 1e-6]
            assert ranks and min(abs(k / n - q) for k in ranks) <= 0.01 + 1.0 / n
