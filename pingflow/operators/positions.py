"""Current positions: latest row per key, dimension enrichment and the geofence flag."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pingflow.functions.pings import YARD, GeoBox
from pingflow.sources.tables import ATTRIBUTES


def latest_per_key(df: DataFrame, keys: Sequence[str] = ("truck_id",), order: str = "event_ts") -> DataFrame:
    """Top 1 row per key by descending ``order``.

    ``row_number() ... = 1`` is planned as a partial ``WindowGroupLimit`` before the
    shuffle and a final one after it, so a truck that sends a large share of all pings
    contributes at most one row per input partition to the exchange.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def enrich(pings: DataFrame, dim: DataFrame, key: str = "truck_id", attrs: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Left equi-join on the exact key: unknown trucks stay, with NULL attributes.

    No broadcast hint: the planner broadcasts the dimension when its measured size is
    under ``spark.sql.autoBroadcastJoinThreshold`` (and AQE re-plans with runtime sizes),
    and falls back to a shuffle join when the fleet outgrows it.
    """
    return pings.join(dim.select(key, *attrs), on=key, how="left")


def flag_geofence(df: DataFrame, box: GeoBox = YARD, name: str = "in_geofence") -> DataFrame:
    """Add the yard flag; bounds inclusive; no row removed."""
    return df.withColumn(name, box.contains(F.col("latitude"), F.col("longitude")))
