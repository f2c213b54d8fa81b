"""Reports over small made-up logs and trip files, against answers worked out by hand or in plain Python."""

from __future__ import annotations

import json
import math
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from stationflow.plans import log_reports, network, stations, trip_csv, trips, views
from stationflow.sources.event_log import LOG_SCHEMA

NOON = datetime(2026, 4, 1, 12)
NAMES = ("ride_id,rideable_type,started_at,ended_at,start_station_name,start_station_id,end_station_name,end_station_id,"
         "start_lat,start_lng,end_lat,end_lng,member_casual")


def _record(offset, ride, kind, station, minute, **extra):
    event = {"ride_id": ride, "event_type": kind, "station_id": station, "timestamp": f"2026-04-01T12:{minute:02}:00Z"} | extra
    return "bike-events", 0, offset, station.encode(), json.dumps(event, ensure_ascii=False).encode(), NOON + timedelta(seconds=offset)


@pytest.fixture(scope="module")
def log_dir(spark, tmp_path_factory):
    """Trips a-b, b-a and c-c, a lone start at d, a value sent twice and one whole record twice."""
    rows = [_record(1, "R1", "trip_start", "a", 0), _record(2, "R1", "trip_end", "b", 10),
            _record(3, "R2", "trip_end", "a", 30, note="é!"), _record(4, "R2", "trip_start", "b", 25, note=[1, 2]),
            _record(5, "R3", "trip_start", "c", 1), _record(6, "R3", "trip_end", "c", 2, Note=None), _record(7, "R4", "trip_start", "d", 3)]
    again = (*rows[0][:2], 9, *rows[0][3:5], NOON + timedelta(seconds=61))
    folder = str(tmp_path_factory.mktemp("log"))
    spark.createDataFrame([*rows, rows[4], again], LOG_SCHEMA).write.parquet(f"{folder}/event_log.parquet")
    return folder


@pytest.fixture(scope="module")
def csv_dir(spark, tmp_path_factory):
    """Two made-up files that share a ride, in one case with another rider type."""
    a = ["R1,bike,2026-04-01 08:00:00,2026-04-01 08:10:00,Ünï \"\"x,s1,T,s2,,,,,member".replace('Ünï ""x', '"Ünï ""x"""'),
         "R2,bike,2026-04-01 07:00:00,2026-04-01 09:00:00,S,s1,S,s1,,,,,casual", "R2,bike,2026-04-01 07:00:00,2026-04-01 09:00:00,S,s1,S,s1,,,,,member"]
    b = ["R1, bike ,2026-04-01 08:00:00,2026-04-01 08:10:00,Ünï \"\"x,s1,T,s2,,,,,member".replace('Ünï ""x', '"Ünï ""x"""')]
    rows = [(name, i + 1, line) for name, lines in (("a.csv", [NAMES, *a]), ("b.csv", [NAMES, *b])) for i, line in enumerate(lines)]
    folder = str(tmp_path_factory.mktemp("csv"))
    spark.createDataFrame(rows, "file_name string, line_no long, line string").write.parquet(f"{folder}/trip_csv_lines.parquet")
    return folder


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_update_stream_carries_text_fields_of_both_views(spark, log_dir):
    found = {(r.kind, r.ref): r for r in views.view_update_stream(spark, log_dir).collect()}
    assert len(found) == 8 + 6
    start = found["station_state", "0:9"]
    assert (start.station_id, start.view_key, start.activity_score) == ("a", "station:a:state", 3)
    assert start.fields == {"last_timestamp": "2026-04-01T12:00:00Z", "last_event_type": "trip_start", "balance": "-1", "event_count": "3"}
    leg = found["trip_stats", "R2:1:arrive"]
    assert (leg.station_id, leg.view_key, leg.activity_score) == ("a", "station:a:trip_stats", None)
    assert leg.fields == {"depart_sum": "600", "depart_count": "1", "arrive_sum": "300", "arrive_count": "1"}


def test_redelivered_values_and_extra_fields(spark, log_dir):
    twice, = log_reports.redelivered_records(spark, log_dir).collect()
    assert json.loads(twice.value)["ride_id"] == "R1"
    assert (twice.copies, twice.first_partition, twice.first_offset, twice.span_seconds) == (2, 0, 1, 60.0)
    assert _rows(log_reports.schema_drift_report(spark, log_dir)) == [("Note", 1, 4), ("note", 2, 5)]
    kept = log_reports.deduplicated_event_log(spark, log_dir).collect()
    assert sorted((r.offset, r.copies) for r in kept) == [(1, 2), (2, 1), (3, 1), (4, 1), (5, 1), (6, 1), (7, 1)]


def test_components_of_the_flow_graph(spark, log_dir):
    assert _rows(network.station_flow_components(spark, log_dir)) == [("a", "a", 2), ("b", "a", 2), ("c", "c", 1)]


def test_exported_lines_hold_the_events(spark, csv_dir):
    events = {r.position: r.asDict() for r in trip_csv.trip_csv_ingest(spark, csv_dir).collect()}
    lines = trip_csv.event_jsonl_export(spark, csv_dir).collect()
    assert sorted(r.position for r in lines) == list(range(1, 9))
    for r in lines:
        assert {"position": r.position} | json.loads(r.json) == events[r.position]
    assert events[3]["station_name"] == 'Ünï "x"'


def test_views_from_files_and_rides_on_several_lines(spark, csv_dir):
    # R1 is on two equal lines (start, start, end, end: one trip), and so is R2.
    assert _rows(trip_csv.csv_station_views(spark, csv_dir)) == [
        ("s1", "2026-04-01T09:00:00+00:00", "trip_end", -2, 6, 600 + 7200, 2, 7200, 1),
        ("s2", "2026-04-01T08:10:00+00:00", "trip_end", 2, 2, 0, 0, 600, 1)]
    assert _rows(trip_csv.trip_csv_duplicate_rides(spark, csv_dir)) == [("R1", 2, 2, True, "a.csv", 2), ("R2", 2, 1, False, "a.csv", 3)]


def test_estimates_stay_within_their_error(spark, small_dir):
    rides, counts = defaultdict(set), defaultdict(int)
    for r in log_reports.decoded_events(spark, small_dir).select("station_id", "ride_id").collect():
        rides[r.station_id].add(r.ride_id)
        counts[r.station_id] += 1
    estimates = {r.station_id: r.rides_estimate for r in stations.approx_distinct_rides(spark, small_dir).collect()}
    assert estimates.keys() == rides.keys()
    assert all(abs(estimates[s] - len(x)) <= (2 if len(x) < 40 else 0.05 * len(x)) for s, x in rides.items())

    total, top = sum(counts.values()), stations.approx_top_stations(spark, small_dir).collect()
    assert len({r.station_id for r in top}) == 10
    assert all(abs(r.count_estimate - counts[r.station_id]) <= 0.001 * total for r in top)
    tenth = sorted(counts.values())[-10]
    assert {s for s, n in counts.items() if n > tenth + 0.002 * total} <= {r.station_id for r in top}

    durations, routes = defaultdict(list), defaultdict(list)
    for r in trips.paired_trips(spark, small_dir).filter("duration_seconds is not null").collect():
        durations[r.start_station_id].append(r.duration_seconds)
        started = datetime.fromisoformat(r.started_at)
        day = started.astimezone(timezone.utc).date() if started.tzinfo else started.date()
        routes[day].append((r.start_station_id, r.end_station_id))
    found = trips.approx_duration_quantiles(spark, small_dir).collect()
    assert len(found) == len(durations)
    for r in found:
        ordered = sorted(durations[r[0]])
        assert r.trips == len(ordered)
        for q, value in ((0.5, r.p50_seconds), (0.9, r.p90_seconds)):
            rank, slack = math.ceil(q * len(ordered)), math.ceil(0.01 * len(ordered))
            assert value in ordered[max(0, rank - slack - 1):rank + slack]
    days = {r.day: r for r in trips.approx_distinct_routes_per_day(spark, small_dir).collect()}
    assert days.keys() == routes.keys()
    for day, pairs in routes.items():
        exact = len(set(pairs))
        assert days[day].trips == len(pairs) and abs(days[day].routes_estimate - exact) <= (2 if exact < 40 else 0.05 * exact)
