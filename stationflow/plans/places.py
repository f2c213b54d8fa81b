"""Where stations are, and bikes that were left away from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.operators.nearest import with_nearest
from stationflow.plans.trip_csv import classified_lines
from stationflow.session import stored
from stationflow.sources.trip_csv import typed_trips, undocked_ends


def station_locations(trips: DataFrame) -> DataFrame:
    """``station_id, lat, lng``: the mean position of the starts and ends of typed ``trips`` at each station.

    A start or end without a full position does not count; a station without any has no row.
    """
    ends = F.array(*[F.struct(F.col(f"{end}_station_id").alias("station_id"), F.col(f"{end}_lat").alias("lat"),
                              F.col(f"{end}_lng").alias("lng")) for end in ("start", "end")])
    return (trips.select(F.inline(ends)).filter("lat is not null and lng is not null")
            .groupBy("station_id").agg(F.avg("lat").alias("lat"), F.avg("lng").alias("lng")))


def undocked_trip_ends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bikes left away from a dock, which the ingest drops, each with the nearest station.

    Tells a crew where to collect them. Repeated lines stay separate rows.
    """
    lines = classified_lines(spark, tables_dir)
    # Both are read several times in the search, and are small beside the lines.
    left = stored(undocked_ends(lines), "undocked-ends")
    stations = stored(station_locations(typed_trips(lines)).withColumnRenamed("station_id", "place_id"), "station-locations")
    nearest = with_nearest(left.select(F.col("end_lat").alias("lat"), F.col("end_lng").alias("lng")), stations)
    return left.join(nearest.withColumnsRenamed({"lat": "end_lat", "lng": "end_lng"}), ["end_lat", "end_lng"]).select(
        *left.columns, F.col("place_id").alias("nearest_station_id"), "distance_m")
