"""Trucks in space and time: where another feed last saw them, whom they met, and their tracks.

A busy truck, or a busy yard, may hold a large share of all pings.  Pings are therefore put
together by truck and day, or by cells of space and time, and never by truck or place alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pingflow.functions.pings import utc_date
from pingflow.operators.journeys import EARTH_RADIUS_KM, great_circle_km

#: Kilometres per degree of latitude, and of longitude at the equator, on a map of a track.
KM_PER_DEGREE = 111.195


def last_seen(pings: DataFrame, other: DataFrame) -> DataFrame:
    """Each of ``pings`` (truck_id, event_ts, ...) with ``seen``: the row (event_ts, latitude,
    longitude) of ``other`` with the same truck's greatest event_ts at or before its own, or NULL.

    Found within the truck's day where that has one, else among the last of its earlier days.
    """
    day = utc_date(F.col("event_ts")).alias("_day")
    seen = F.struct("event_ts", "latitude", "longitude")
    own = [c for c in pings.columns if c != "truck_id"]
    asked = pings.select("truck_id", day, "event_ts", F.lit(1).alias("_asks"), F.struct(*own).alias("_ping"), F.lit(None).cast("struct<event_ts:timestamp,latitude:double,longitude:double>").alias("_seen"))
    known = other.select("truck_id", day, "event_ts", F.lit(0).alias("_asks"), F.lit(None).cast(asked.schema["_ping"].dataType).alias("_ping"), seen.alias("_seen"))
    # Of equal instants the other feed's come first, so that they count.
    so_far = Window.partitionBy("truck_id", "_day").orderBy("event_ts", "_asks").rowsBetween(Window.unboundedPreceding, 0)
    in_day = asked.unionByName(known).withColumn("_today", F.last("_seen", ignorenulls=True).over(so_far)).where("_asks = 1")
    earlier = Window.partitionBy("truck_id").orderBy(F.unix_date("_day")).rangeBetween(Window.unboundedPreceding, -1)
    days = pings.select("truck_id", day).distinct().join(known.groupBy("truck_id", "_day").agg(F.max("_seen").alias("_last")), ["truck_id", "_day"], "full")
    carried = days.withColumn("_before", F.max("_last").over(earlier)).drop("_last")
    found = in_day.join(carried, ["truck_id", "_day"])
    return found.select("truck_id", "_ping.*", F.coalesce("_today", "_before").alias("seen"))


def feed_cross_check(device: DataFrame, gateway: DataFrame) -> DataFrame:
    """How far each device ping is from where the truck's gateway last placed the truck.  Large
    distances throughout tell of a device fitted to the wrong truck."""
    rows = last_seen(device.select("truck_id", "event_ts", "latitude", "longitude"), gateway)
    here = F.struct("latitude", "longitude")
    return rows.select(
        "truck_id", "event_ts", "latitude", "longitude", F.col("seen.event_ts").alias("gateway_ts"),
        F.col("seen.latitude").alias("gateway_latitude"), F.col("seen.longitude").alias("gateway_longitude"), great_circle_km(here, F.col("seen")).alias("apart_km"),
    )


def in_space(km: float) -> list[Column]:
    """A position's three coordinates in space, in units of ``km``.  Distances through the earth are
    never longer than over its surface, and neither poles nor the date line matter."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return [EARTH_RADIUS_KM / km * c for c in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def encounters(silver: DataFrame, within_km: float = 0.2, within_seconds: int = 600, cell: int = 4) -> DataFrame:
    """Pairs of trucks with pings at most ``within_seconds`` and ``within_km`` apart.

    Space and time are cut into cells ``cell`` times as long as these bounds.  One ping of a pair
    lies in its own cell, the other in every cell that it could have a partner in, so that each
    pair meets once.
    """
    axes = [*in_space(within_km), F.unix_micros("event_ts") / (within_seconds * 1e6)]
    names = [f"_cell{k}" for k in range(len(axes))]
    # a little more than the bound, so that rounding loses no pair; the distance itself decides
    margin = 1.001
    ping = silver.select("truck_id", F.struct("event_ts", "latitude", "longitude").alias("at"), *(a.alias(f"_axis{k}") for k, a in enumerate(axes)))
    home = ping.select(F.col("truck_id").alias("truck_a"), F.col("at").alias("a"), *(F.floor(F.col(f"_axis{k}") / cell).alias(n) for k, n in enumerate(names)))
    around = ping.select(F.col("truck_id").alias("truck_b"), F.col("at").alias("b"), *(c for c in ping.columns if c.startswith("_axis")))
    for k, n in enumerate(names):
        edge = lambda shift: F.floor((F.col(f"_axis{k}") + shift) / cell)
        around = around.withColumn(n, F.explode(F.sequence(edge(-margin), edge(margin))))
    apart = F.abs(F.unix_micros("a.event_ts") - F.unix_micros("b.event_ts"))
    near = home.join(around, names).where((F.col("truck_a") < F.col("truck_b")) & (apart <= within_seconds * 1_000_000))
    near = near.withColumn("km", great_circle_km(F.col("a"), F.col("b"))).where(F.col("km") <= within_km)
    return near.groupBy("truck_a", "truck_b").agg(
        F.count("*").alias("meetings"), F.min(F.least("a.event_ts", "b.event_ts")).alias("first_at"),
        F.max(F.greatest("a.event_ts", "b.event_ts")).alias("last_at"), (F.min("km") * 1000).alias("closest_m"),
    )


def outline(x: np.ndarray, y: np.ndarray, within: float) -> np.ndarray:
    """Which points of a line to keep, so that no other lies over ``within`` from the line left.

    From the ends on, the point farthest from its segment is kept as long as that is too far.
    """
    keep = np.zeros(len(x), bool)
    keep[[0, -1]] = True
    open_ = [(0, len(x) - 1)]
    while open_:
        a, b = open_.pop()
        if b - a < 2:
            continue
        dx, dy = x[b] - x[a], y[b] - y[a]
        px, py = x[a + 1 : b] - x[a], y[a + 1 : b] - y[a]
        length = dx * dx + dy * dy
        along = np.clip((px * dx + py * dy) / length, 0, 1) if length else np.zeros(len(px))
        away = np.hypot(px - along * dx, py - along * dy)
        far = int(np.argmax(away))
        if away[far] > within:
            keep[a + 1 + far] = True
            open_ += [(a, a + 1 + far), (a + 1 + far, b)]
    return keep


def track_outlines(silver: DataFrame, within_km: float = 2.0) -> DataFrame:
    """Each truck's pings of a UTC day, thinned so that no dropped one lies over ``within_km`` from
    the line drawn.  A day's pings of one truck are thinned in one task."""

    def thinned(track: pa.Table) -> pa.Table:
        track = track.sort_by("event_ts")
        lat, lon = (track.column(c).to_numpy() for c in ("latitude", "longitude"))
        return track.filter(pa.array(outline(KM_PER_DEGREE * lon * np.cos(np.radians(lat[0])), KM_PER_DEGREE * lat, within_km)))

    tracks = silver.select("truck_id", utc_date(F.col("event_ts")).alias("track_date"), "event_ts", "latitude", "longitude")
    return tracks.groupBy("truck_id", "track_date").applyInArrow(thinned, tracks.schema)
