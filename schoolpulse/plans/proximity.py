"""Which schools stand close together, and how far each is from a connected one.

Places are points in space, in a grid of cubes around the Earth, so distances
hold across borders, poles and the 180th meridian. Schools at one place count
as one point with a weight, however many they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schoolpulse.sources.sinks import cut_lineage

EARTH_KM = 6371.0
DEPTH = 12
"""Times the cube around the Earth is halved; the smallest cubes are 3.11 km wide."""
FINER = 2
"""Halvings from one step of the search to the next."""
RADII = (1, 2, 3)
"""Kilometres within which schools are counted; at most the width of the smallest cubes."""
REPORT_COLUMNS = ["school_id_global", *[f"schools_within_{km}km" for km in RADII], "nearest_connected_id", "nearest_connected_distance"]


def school_proximity(master: DataFrame) -> DataFrame:
    """For every school, how many others stand close by, and the nearest other school that is connected.

    Distances are great-circle kilometres. Of connected schools equally far
    away, the smallest id is the nearest. A school without valid coordinates
    has NULLs and is nobody's neighbour.
    """
    valid = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    # One place has one pair of coordinates, also on the 180th meridian and at the poles.
    longitude = F.when(F.abs("latitude") == 90, 0.0).when(F.col("longitude") == 180, -180.0).otherwise(F.col("longitude"))
    schools = master.select("school_id_global", F.when(valid, F.col("latitude") + 0.0).alias("lat"), F.when(valid, longitude + 0.0).alias("lon"),
                            (F.lower(F.trim("connectivity")) == "yes").alias("connected"))
    placed = schools.where("lat is not null")
    places = cut_lineage(placed.groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("schools")).withColumn("cell", _cell()))
    # A school needs two candidates of a place at most: itself and one other.
    by_id = Window.partitionBy("lat", "lon").orderBy("school_id_global")
    connected = cut_lineage(placed.where("connected").withColumn("_n", F.row_number().over(by_id)).where("_n <= 2")
                            .select(F.struct("lat", "lon").alias("there"), F.col("school_id_global").alias("id"), _cell().alias("other")))
    found = places.select("lat", "lon").join(_close_by(places), ["lat", "lon"]).join(_nearest(places, connected), ["lat", "lon"], "left")
    nearest = F.get(F.filter("nearest", lambda n: n["id"] != F.col("school_id_global")), F.lit(0))
    return (schools.join(found, ["lat", "lon"], "left").withColumn("_nearest", nearest)
            .select("school_id_global", *[(F.col(f"within_{km}") - 1).alias(f"schools_within_{km}km") for km in RADII],
                    F.col("_nearest.id").alias("nearest_connected_id"), F.col("_nearest.km").alias("nearest_connected_distance")))


def _cell() -> Column:
    """The smallest cube that holds the place (lat, lon)."""
    lat, lon = F.radians("lat"), F.radians("lon")
    point = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    last = (1 << DEPTH) - 1
    return F.struct(*[F.least(F.floor((v + 1) * (1 << (DEPTH - 1))), F.lit(last)).cast("int").alias(axis) for axis, v in point.items()])


def _around(cell: str, halvings: int) -> Column:
    """The larger cube around a cell."""
    return F.struct(*[F.shiftright(F.col(cell)[axis], halvings).alias(axis) for axis in "xyz"])


def _km(there: str) -> Column:
    """Great-circle distance from (lat, lon) to the place `there`, by the haversine formula."""
    lat, other = F.radians("lat"), F.radians(F.col(there)["lat"])
    half = lambda a: F.pow(F.sin(a / 2), F.lit(2))
    h = half(other - lat) + F.cos(lat) * F.cos(other) * half(F.radians(F.col(there)["lon"] - F.col("lon")))
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _close_by(places: DataFrame) -> DataFrame:
    """Schools within each radius of every place, its own included: (lat, lon, within_1, ...)."""
    steps = F.array(*[F.lit(n) for n in (-1, 0, 1)])
    around = places.select("lat", "lon", "cell")
    for axis in "xyz":
        around = around.withColumn(f"_{axis}", F.explode(steps))
    near = F.struct(*[(F.col("cell")[axis] + F.col(f"_{axis}")).alias(axis) for axis in "xyz"])
    others = places.select(F.struct("lat", "lon").alias("there"), "schools", F.col("cell").alias("near"))
    # Both sides grow with the schools, so neither is sent whole to every task.
    return (around.select("lat", "lon", near.alias("near")).join(others.hint("merge"), "near").withColumn("km", _km("there")).groupBy("lat", "lon")
            .agg(*[F.sum(F.when(F.col("km") <= r, F.col("schools")).otherwise(0)).alias(f"within_{r}") for r in RADII]))


def _nearest(places: DataFrame, connected: DataFrame) -> DataFrame:
    """The two nearest connected schools of every place, nearest first: (lat, lon, nearest).

    The search starts with one cube around everything and goes on to smaller
    ones. For each cube with places it keeps the cubes that may hold the nearest
    connected school: those not surely farther than another one that has some.
    How far that is at most is known from the step before, so most pairs of
    smaller cubes go before they are compared.
    """
    pairs = (connected.select(_around("other", DEPTH).alias("cell"), _around("other", DEPTH).alias("other")).distinct()
             .withColumn("reach", F.lit(None).cast("double")))
    for halvings in range(DEPTH - FINER, -1, -FINER):
        mine = places.select(_around("cell", halvings + FINER).alias("cell"), _around("cell", halvings).alias("near")).distinct()
        theirs = (connected.groupBy(_around("other", halvings + FINER).alias("other"), _around("other", halvings).alias("far"))
                  .agg(F.count(F.lit(1)).alias("schools")))
        gap = F.sqrt(sum(F.pow(F.col("near")[axis] - F.col("far")[axis], F.lit(2)) for axis in "xyz"))
        # The only connected school of a cube may be the one that searches.
        sure = F.min(F.when((F.col("near") != F.col("far")) | (F.col("schools") > 1), F.col("gap"))).over(Window.partitionBy("near"))
        # Two points lie up to a diagonal nearer or farther than the middles of their cubes.
        diagonal = 3**0.5
        pairs = (pairs.join(mine, "cell").join(theirs, "other").withColumn("gap", gap)
                 .where(F.col("reach").isNull() | (F.col("gap") <= F.col("reach") + diagonal + 0.01)).withColumn("sure", sure)
                 .where(F.col("sure").isNull() | (F.col("gap") <= F.col("sure") + 2 * diagonal + 0.01))
                 .select(F.col("near").alias("cell"), F.col("far").alias("other"), ((F.col("sure") + diagonal) * 2**FINER).alias("reach")))
    # Rounded to a micrometre, so that equal distances are equal whatever way they were computed.
    order = F.struct(F.round("km", 9), "id")
    met = places.join(pairs, "cell").join(connected, "other").select("lat", "lon", "id", _km("there").alias("km")).withColumn("order", order)
    first = F.row_number().over(Window.partitionBy("lat", "lon").orderBy("order"))
    return (met.withColumn("_n", first).where("_n <= 2").groupBy("lat", "lon")
            .agg(F.array_sort(F.collect_list(F.struct("order", "id", "km"))).alias("nearest")))
