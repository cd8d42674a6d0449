"""Duplicate removal with bounded state, as an alternative to the silver anti join.

``watermark_dedupe`` keeps per-key state only until the watermark passes it, so state no
longer grows with the whole history.  The watermark follows landing times: a ping stamped
far in the future does not move it, and late pings are kept.  The price: a duplicate that
lands over ``delay`` after the first one is not recognised.  The silver sink keeps the
exact anti join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pingflow.operators.quality import SILVER_KEYS


def watermark_dedupe(valid: DataFrame, delay: str = "2 hours", keys: Sequence[str] = SILVER_KEYS,
                     time_col: str = "_landed_at") -> DataFrame:
    return valid.withWatermark(time_col, delay).dropDuplicatesWithinWatermark(list(keys))
