"""Areas where the fleet operates: connected regions dense with pings, found without any map.

A third of all pings may come from one depot.  Pings are first counted per truck and position, and
positions fall into cells so small that all within one are near each other: a cell with enough
pings is dense as a whole, and the dense positions of a cell always belong together.  Only thinly
filled cells, and what lies between cells, need distances.
"""

from __future__ import annotations

from itertools import product
from math import ceil, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pingflow.operators.journeys import EARTH_RADIUS_KM, great_circle_km
from pingflow.operators.tracks import in_space
from pingflow.sources.tables import written

#: Parts along each side of a cell; one position of each part is compared first.
PARTS = 4
#: A little less than the side of a cube whose corners are one unit apart.
SIDE = 0.999 / sqrt(3)


def _numbered(axes: list[Column], per_axis: int) -> Column:
    """One number for a cell of space, from its place along each axis."""
    number = F.lit(0).cast("long")
    for axis in axes:
        number = number * per_axis + F.floor(axis).cast("long") + per_axis // 2
    return number


def linked(members: DataFrame, links: DataFrame) -> DataFrame:
    """(id, least): for each id of ``members``, the least id that it reaches through ``links`` (a, b).

    Every id is tied to the least neighbour of its own neighbours until nothing changes, which
    takes about as many rounds as the longest chain has binary digits.
    """
    edges = links.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("to")).where("id > to").distinct()
    state = None
    while True:
        edges = written(edges, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("id", "to").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        both = edges.union(edges.select("to", "id"))
        least = both.groupBy("id").agg(F.least("id", F.min("to")).alias("least"))
        up = both.join(least, "id").where("to > id").select(F.col("to").alias("id"), F.col("least").alias("to")).distinct()
        least = up.groupBy("id").agg(F.min("to").alias("least"))
        down = up.join(least, "id").where("to > least").select(F.col("to").alias("id"), F.col("least").alias("to"))
        edges = down.union(least.select("id", "least")).distinct()
    return members.join(edges, "id", "left").select("id", F.coalesce("to", "id").alias("least"))


def _neighbours(cells: DataFrame, per_axis: int) -> DataFrame:
    """Pairs (a, b), a < b, of filled cells that may hold positions one unit apart."""
    steps = [(x * per_axis + y) * per_axis + z for x, y, z in product(range(-2, 3), repeat=3)]
    around = cells.select(F.col("cell").alias("a"), F.explode(F.array(*[F.col("cell") + s for s in steps if s > 0])).alias("b"))
    return around.join(cells.select(F.col("cell").alias("b")), "b").select("a", "b")


def _apart(pairs: DataFrame, places: DataFrame) -> DataFrame:
    """Positions of both cells of each pair, with the kilometres between them."""
    side = lambda s: places.select(F.col("cell").alias(s), F.col("part").alias(f"part_{s}"), F.struct("latitude", "longitude").alias(f"at_{s}"))
    keys = [c for c in ("a", "part_a") if c in pairs.columns], [c for c in ("b", "part_b") if c in pairs.columns]
    found = pairs.join(side("a"), keys[0]).join(side("b"), keys[1])
    return found.withColumn("km", great_circle_km(F.col("at_a"), F.col("at_b")))


def dense_places(places: DataFrame, pairs: DataFrame, within_km: float, least_pings: int) -> DataFrame:
    """Those of ``places`` (cell, part, latitude, longitude, pings) with ``least_pings`` around them."""
    filled = places.groupBy("cell").agg(F.sum("pings").alias("in_cell"))
    columns = ["cell", "part", "latitude", "longitude"]
    known = places.join(filled, "cell")
    thin = known.where(F.col("in_cell") < least_pings)
    other = places.select(F.col("cell").alias("b"), F.struct("latitude", "longitude").alias("near"), F.col("pings").alias("more"))
    both = pairs.union(pairs.select("b", "a")).withColumnRenamed("a", "cell")
    near = thin.join(both, "cell").join(other, "b").where(great_circle_km(F.struct("latitude", "longitude"), F.col("near")) <= within_km)
    enough = near.groupBy(*columns).agg((F.first("in_cell") + F.sum("more")).alias("around")).where(F.col("around") >= least_pings)
    return known.where(F.col("in_cell") >= least_pings).select(*columns).union(enough.select(*columns))


def operating_areas(silver: DataFrame, within_km: float = 3.0, least_pings: int = 10) -> DataFrame:
    """One row per area: its first ping, its pings and trucks, and the box around it.

    A ping is dense if ``least_pings`` pings, itself included, lie at most ``within_km`` from it.
    Dense pings that near to each other share an area, as do those that a chain of them links;
    other pings belong to none.
    """
    per_axis = 2 * (ceil(EARTH_RADIUS_KM / within_km / SIDE) + 4)
    axes = [a / SIDE for a in in_space(within_km)]
    visits = silver.groupBy("latitude", "longitude", "truck_id").agg(F.count("*").alias("pings"), F.min("event_ts").alias("first_ts"))
    visits = written(visits.withColumn("cell", _numbered(axes, per_axis)).withColumn("part", _numbered([a * PARTS for a in axes], per_axis * PARTS)), "visits")
    places = written(visits.groupBy("cell", "part", "latitude", "longitude").agg(F.sum("pings").alias("pings")), "places")
    pairs = written(_neighbours(places.select("cell").distinct(), per_axis), "neighbours")
    dense = written(dense_places(places, pairs, within_km, least_pings), "dense")

    # Most neighbouring cells are linked by one position of each part.
    samples = dense.groupBy("cell", "part").agg(F.min(F.struct("latitude", "longitude")).alias("at")).select("cell", "part", "at.*")
    cells = dense.select(F.col("cell").alias("id")).distinct()
    sure = written(linked(cells, _apart(pairs, samples).where(F.col("km") <= within_km).select("a", "b")), "areas")
    # Where such a link is missing, all positions count of parts that may still be near enough.
    area = lambda s: sure.select(F.col("id").alias(s), F.col("least").alias(f"area_{s}"))
    separate = pairs.join(area("a"), "a").join(area("b"), "b").where("area_a <> area_b")
    reach = within_km * (1 + 2 / PARTS)
    parts = _apart(separate, samples).where(F.col("km") <= reach).select("a", "b", "area_a", "area_b", "part_a", "part_b")
    late = _apart(parts, dense).where(F.col("km") <= within_km).select(F.col("area_a").alias("a"), F.col("area_b").alias("b"))
    joined = linked(sure.select(F.col("least").alias("id")).distinct(), late).select(F.col("id").alias("least"), F.col("least").alias("area"))

    areas = sure.join(joined, "least").select(F.col("id").alias("cell"), "area")
    inside = visits.join(dense.select("cell", "latitude", "longitude"), ["cell", "latitude", "longitude"]).join(areas, "cell")
    box = [F.min("latitude").alias("south"), F.max("latitude").alias("north"), F.min("longitude").alias("west"), F.max("longitude").alias("east")]
    trucks = inside.groupBy("area", "truck_id").agg(F.sum("pings").alias("pings"), F.min("first_ts").alias("first_ts"), *box)
    first = F.min(F.struct("first_ts", "truck_id"))
    whole = trucks.groupBy("area").agg(
        first.alias("first"), F.sum("pings").alias("pings"), F.count("*").alias("trucks"),
        F.min("south").alias("south"), F.max("north").alias("north"), F.min("west").alias("west"), F.max("east").alias("east"),
    )
    return whole.select(F.col("first.truck_id").alias("first_truck"), F.col("first.first_ts").alias("first_ts"), "pings", "trucks", "south", "north", "west", "east")
