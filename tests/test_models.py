"""Trained queries read their input once, whatever the training does with it."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from stationflow.plans.models import member_casual_model
from stationflow.plans.network import station_hourly_profile_clusters
from stationflow.sources.event_log import LOG_SCHEMA

HEADER = ("ride_id,rideable_type,started_at,ended_at,start_station_name,start_station_id,"
          "end_station_name,end_station_id,start_lat,start_lng,end_lat,end_lng,member_casual")


def test_rider_model_scores_later_trips_from_stored_features(spark, scratch, plan_of):
    # Trips made up for the test: one every six hours of April, members on electric bikes.
    times = [datetime(2026, 4, 1) + timedelta(hours=6 * i) for i in range(120)]
    lines = [HEADER] + [f"R{i},{'electric' if i % 2 else 'classic'}_bike,{t},{t + timedelta(minutes=9)},A,1,B,2,,,,,"
                        f"{'member' if i % 2 else 'casual'}" for i, t in enumerate(times)]
    spark.createDataFrame([("a.csv", i + 1, line) for i, line in enumerate(lines)],
                          "file_name string, line_no long, line string").write.parquet(f"{scratch}/trip_csv_lines.parquet")
    scored = member_casual_model(spark, scratch)
    assert "from_csv" not in plan_of(scored)
    chances = {r.line_no - 2: r.p_member for r in scored.collect()}
    assert sorted(chances) == [i for i, t in enumerate(times) if t >= datetime(2026, 4, 24)]
    assert all((p > 0.5) == (i % 2 == 1) for i, p in chances.items())


def test_profile_clusters_tell_commuters_from_stored_profiles(spark, scratch, plan_of):
    # Events made up for the test: stations used at 8, at 13 or at 22 o'clock.
    hours = {"C1": 8, "C2": 8, "M1": 13, "M2": 13, "L1": 22, "L2": 22}
    records = [("bike-events", 0, 10 * i + n, station.encode(), json.dumps(
        {"ride_id": f"{station}{n}", "event_type": kind, "station_id": station, "timestamp": f"2026-04-01T{hour:02d}:00:00Z"}).encode(),
        datetime(2026, 4, 1, hour)) for i, (station, hour) in enumerate(hours.items()) for n, kind in enumerate(["trip_start", "trip_end"])]
    spark.createDataFrame(records, LOG_SCHEMA).write.parquet(f"{scratch}/event_log.parquet")
    clusters = station_hourly_profile_clusters(spark, scratch)
    assert "try_parse_json" not in plan_of(clusters)
    found = {r.station_id: r for r in clusters.collect()}
    assert sorted(found) == sorted(hours)
    assert {s for s, r in found.items() if r.profile == "commuter"} == {"C1", "C2"}
