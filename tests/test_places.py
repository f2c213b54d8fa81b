"""Nearest places equal a comparison with all of them, and bikes left away from docks are found."""

from __future__ import annotations

import math
import random

from stationflow.operators.nearest import with_nearest
from stationflow.plans.places import station_locations, undocked_trip_ends


def _metres(a, b):
    (lat_a, lng_a), (lat_b, lng_b) = [tuple(map(math.radians, p)) for p in (a, b)]
    h = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lng_b - lng_a) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(h)))


def _nearest(point, places):
    return min((math.floor(_metres(point, at) + 0.5), key.encode()) for key, at in places)


def test_nearest_equals_a_comparison_with_all(spark):
    rng = random.Random(5)
    centres = [(40.7, -74.0), (0.0, 0.0), (51.5, 0.0), (-17.8, 180.0), (90.0, 0.0)]
    places = [(f"P{i}", (min(90.0, lat + rng.gauss(0, 0.02)), lng + rng.gauss(0, 0.02)))
              for i, (lat, lng) in enumerate(centres * 30)]
    places += [("Q1", places[0][1]), ("A1", places[0][1])]  # ties
    points = [(min(90.0, lat + rng.gauss(0, s)), lng + rng.gauss(0, s)) for lat, lng in centres for s in (0.001, 0.02, 1, 30)
              for _ in range(8)] + [places[0][1], (-90.0, 7.0), (-17.8, -179.99)]
    found = with_nearest(spark.createDataFrame(points + points[:3], "lat double, lng double"),
                         spark.createDataFrame([(k, *at) for k, at in places], "place_id string, lat double, lng double"))
    rows = {(r.lat, r.lng): (r.distance_m, r.place_id.encode()) for r in found.collect()}
    assert rows == {p: _nearest(p, places) for p in points}


def test_no_places(spark):
    found = with_nearest(spark.createDataFrame([(1.0, 2.0)], "lat double, lng double"),
                         spark.createDataFrame([], "place_id string, lat double, lng double"))
    assert [tuple(r) for r in found.collect()] == [(1.0, 2.0, None, None)]


def test_bikes_left_away_from_a_dock(spark, scratch):
    header = ("ride_id,rideable_type,started_at,ended_at,start_station_name,start_station_id,end_station_name,end_station_id,"
              "start_lat,start_lng,end_lat,end_lng,member_casual")
    times = "2026-04-01 08:00:00,2026-04-01 08:12:00"
    lines = [header,  # made-up trips
             f"R1,classic_bike,{times},A,S1,B,S2,40.0,-74.0,40.1,-74.0,member",
             f"R2,classic_bike,{times},A,S1,B,S2,40.002,-74.0,,-74.0,member",
             f"R3,classic_bike,{times},A,S1,,,40,-74,40.09,-74.0,member",
             f"R3,classic_bike,{times},A,S1,,,40,-74,40.09,-74.0,member",
             f"R4,classic_bike,{times},A,S1,,,40,-74,40.09,,member",
             f"R5,classic_bike,{times},,,,,40,-74,40.09,-74,member",
             "R6,classic_bike,2026-04-01 08:00:00,late,A,S1,,,40,-74,40.09,-74,member"]
    spark.createDataFrame([("a.csv", i, x) for i, x in enumerate(lines, 1)], "file_name string, line_no long, line string") \
        .write.parquet(f"{scratch}/trip_csv_lines.parquet")
    rows = sorted((r.line_no, r.ride_id, r.nearest_station_id, r.distance_m) for r in undocked_trip_ends(spark, scratch).collect())
    assert rows == [(4, "R3", "S2", 1112), (5, "R3", "S2", 1112)]


def test_station_location_is_the_mean_of_full_positions(spark):
    trips = spark.createDataFrame([("S1", 1.0, 2.0, "S2", 5.0, None), ("S2", 3.0, 4.0, "S1", 2.0, 4.0)],
                                  "start_station_id string, start_lat double, start_lng double, "
                                  "end_station_id string, end_lat double, end_lng double")
    assert sorted(map(tuple, station_locations(trips).collect())) == [("S1", 1.5, 3.0), ("S2", 3.0, 4.0)]


def test_search_reads_stored_positions(spark, scratch, plan_of):
    header = "ride_id,rideable_type,started_at,ended_at,start_station_name,start_station_id,end_station_name,end_station_id,member_casual"
    spark.createDataFrame([("a.csv", 1, header)], "file_name string, line_no long, line string") \
        .write.parquet(f"{scratch}/trip_csv_lines.parquet")
    assert "from_csv" not in plan_of(undocked_trip_ends(spark, scratch))
