"""The nearest of many places to each of many points on the globe.

Places lie in grids of cubes around the unit sphere, so there is no seam at the
date line or the poles. The places of a point's surrounding cubes, one for each
cube and size, first give a distance within which the nearest one must be. Only
places in the few cubes that reach so far are then compared with the point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
#: Sizes of cubes: sides halve from 4, which holds half the sphere and more, to about 390 m on the ground.
SIZES = 17
_CUBE = ["size", "cx", "cy", "cz"]


def distance_m(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Great-circle distance in metres between two positions in degrees (haversine formula)."""
    half = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2) + \
        F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.pow(F.sin(F.radians(lng_b - lng_a) / 2), 2)
    return F.asin(F.sqrt(F.least(half, F.lit(1.0)))) * (2 * EARTH_RADIUS_M)


def _in_cubes() -> list[Column]:
    """Position on the unit sphere in sides of the cubes of the row's ``size``."""
    lat, lng, scale = F.radians("lat"), F.radians("lng"), F.pow(F.lit(2.0), F.col("size") - 2)
    return [F.cos(lat) * F.cos(lng) * scale, F.cos(lat) * F.sin(lng) * scale, F.sin(lat) * scale]


def _surrounding(points: DataFrame) -> DataFrame:
    """A row for each of the eight cubes next to a point; they hold all within half a side of it."""
    low = [F.floor(p - 0.5) for p in _in_cubes()]
    cubes = [F.struct(*[(axis + (i >> n & 1)).alias(name) for n, (axis, name) in enumerate(zip(low, _CUBE[1:]))]) for i in range(8)]
    return points.select("*", F.inline(F.array(*cubes)))


def with_nearest(points: DataFrame, places: DataFrame) -> DataFrame:
    """``lat, lng, place_id, distance_m`` for every distinct position of ``points`` (``lat, lng``).

    ``distance_m`` is the distance to the nearest of ``places`` (``place_id, lat, lng``)
    in whole metres; of several at that distance, the least id is named. Both are
    null if there are no places. Points and places have no null positions.
    """
    points = points.select("lat", "lng").distinct()
    sizes = F.explode(F.sequence(F.lit(0), F.lit(SIZES - 1))).alias("size")
    placed = places.select("place_id", "lat", "lng", sizes).select(
        "size", *[F.floor(p).alias(name) for p, name in zip(_in_cubes(), _CUBE[1:])],
        "place_id", F.col("lat").alias("to_lat"), F.col("lng").alias("to_lng"))
    apart = distance_m(F.col("lat"), F.col("lng"), F.col("to_lat"), F.col("to_lng"))

    one_each = placed.groupBy(_CUBE).agg(F.min(F.struct("to_lat", "to_lng")).alias("one")).select(*_CUBE, "one.*")
    within = _surrounding(points.select("*", sizes)).join(one_each, _CUBE).groupBy("lat", "lng").agg(F.min(apart).alias("within"))
    # The cubes' half side must reach that far, and two metres further because distances are rounded.
    size = F.floor(1 - F.log2((F.col("within") + 2) / EARTH_RADIUS_M))
    near = _surrounding(within.select("lat", "lng", F.greatest(F.lit(0), F.least(F.lit(SIZES - 1), size)).cast("int").alias("size")))
    found = (near.join(placed, _CUBE).groupBy("lat", "lng")
             .agg(F.min(F.struct(F.round(apart).try_cast("long").alias("distance_m"), "place_id")).alias("best")))
    return points.join(found, ["lat", "lng"], "left").select("lat", "lng", "best.place_id", "best.distance_m")
