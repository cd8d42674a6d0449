"""Withdrawing landed files, mending quarantined pings, and the lock that guards both."""

import os
import time

import pytest
from pingflow.streaming.lock import PassInProgress, RootLock
from tests.test_streams import  ts


def state(spark, result):
    """Every table's rows, audit times included."""
    return {name: sorted(map(repr, df.collect())) for name, df in result.tables(spark).items()}


def test_lock_outlives_a_killed_job_only_until_stale(spark, scratch):
    folder = f"{scratch}/_locks"
    with RootLock(spark, folder):
        with pytest.raises(PassInProgress):
            RootLock(spark, folder).__enter__()
    os.makedirs(folder, exist_ok=True)
    left = f"{folder}/0000000001"  # as a killed job leaves it
    open(left, "w").close()
    with pytest.raises(PassInProgress):
        RootLock(spark, folder).__enter__()
    os.utime(left, (time.time() - 3600,) * 2)
    with RootLock(spark, folder) as lock:
        assert lock.path.endswith("2")
