"""Trip CSV parsing, cleaning, rejects, typed trips and ingest."""

from __future__ import annotations

import csv
import os
import re
from datetime import datetime, timezone

import pandas as pd
import pytest

from stationflow.operators.pairing import pair_rides, ride_halves
from stationflow.plans.trip_csv import ingest_trip_csv, ingest_trip_files, positioned_events
from stationflow.plans.trips import paired_trips
from stationflow.session import table
from stationflow.sources.event_log import LOG_SCHEMA, decode_events
from stationflow.sources.growing_log import GrowingLog
from stationflow.sources.trip_csv import (
    MissingColumnError,
    bound_lines,
    classify_lines,
    read_csv_lines,
    rejects,
    trip_events,
    typed_trips,
)

LINES_SCHEMA = "file_name string, line_no long, line string"
HEADER_A = ("ride_id,rideable_type,started_at,ended_at,start_station_name,start_station_id,"
            "end_station_name,end_station_id,start_lat,start_lng,end_lat,end_lng,member_casual")
HEADER_B = ("ride_id,started_at,ended_at,rideable_type,member_casual,start_station_id,start_station_name,"
            "end_station_id,end_station_name,start_lat,start_lng,end_lat,end_lng")

# Invented trip lines, including dirty ones.
FILE_A = [
    HEADER_A,
    'R1,classic_bike,2026-04-01 08:00:00,2026-04-01 08:12:00,"Main St, ""North""",\t6140.10 ,B Ave,6140.05,40.7,-73.9,,x,member',
    "R2,electric_bike,2026-04-01 09:00:00.5,2026-04-01 09:30:00,A,6140.05,B,   ,40.7,-73.9,40.8,-73.8,casual",
    "R3,classic_bike,2026-04-01T10:00:00,2026-04-01 10:30:00,A,6140.05,B,6140.10,,,,,member",
    "R4,classic_bike,2026-4-1 8:0:0,2026-02-30 08:00:00,A,6140.05,B,6140.10,,,,,",
    ",classic_bike,2026-04-01 08:00:00,2026-04-01 08:10:00,A,6140.05,B,6140.10,,,,,member",
    "R5,docked_bike,2026-04-01 07:59:59.999999,2026-04-01 07:59:59.999999,Ünïcode,6140.05,Ünïcode,6140.05,1,2,3,4,casual",
]
FILE_B = [
    HEADER_B,
    "R6,2026-04-01 08:00:00,2026-04-01 08:05:00,classic_bike,member,7000.01,Seven,7000.02,Eight,,,,",
    "R6,2026-04-01 08:00:00,2026-04-01 08:05:00,classic_bike,member,7000.01,Seven,7000.02,Eight,,,,",
]


def _lines(spark, files):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, LINES_SCHEMA)


@pytest.mark.parametrize("rows", [typed_trips, trip_events])
def test_lines_are_parsed_once(spark, plan_of, rows):
    plan = plan_of(rows(classify_lines(bound_lines(_lines(spark, {"a.csv": FILE_A})))))
    assert plan.count("from_csv(") == 2  # the header and the line


def test_binding_cleaning_and_rejects(spark):
    classified = classify_lines(bound_lines(_lines(spark, {"a.csv": FILE_A, "b.csv": FILE_B})))
    typed = {(r.file_name, r.line_no): r for r in typed_trips(classified).collect()}
    r1 = typed[("a.csv", 2)]
    assert r1.start_station_name == 'Main St, "North"'
    assert r1.start_station_id == "6140.10"
    assert (r1.start_lat, r1.end_lat, r1.end_lng) == (40.7, None, None)
    assert ("a.csv", 3) not in typed  # blank end station: dropped
    assert ("a.csv", 6) not in typed  # blank ride id: dropped
    assert typed[("b.csv", 2)].start_station_name == "Seven"
    assert typed[("a.csv", 7)].started_at.replace(tzinfo=timezone.utc) == datetime(
        2026, 4, 1, 7, 59, 59, 999999, tzinfo=timezone.utc)
    rej = sorted((r.file_name, r.line_no, r.reason, r.raw_value) for r in rejects(classified).collect())
    assert rej == [("a.csv", 4, "bad_started_at", "2026-04-01T10:00:00"),
                   ("a.csv", 5, "bad_ended_at", "2026-02-30 08:00:00")]


def test_events_in_position_order(spark):
    events = positioned_events(classify_lines(bound_lines(_lines(spark, {"a.csv": FILE_A, "b.csv": FILE_B}))))
    rows = sorted(events.collect(), key=lambda r: r.position)
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    stamps = [r.timestamp for r in rows]
    assert stamps == sorted(stamps)
    assert rows[0].ride_id == "R5" and rows[0].event_type == "trip_start"
    assert rows[1].ride_id == "R5" and rows[1].event_type == "trip_end"
    assert rows[0].timestamp == "2026-04-01T07:59:59.999999+00:00"
    r6 = [r for r in rows if r.ride_id == "R6"]
    assert len(r6) == 4  # repeated lines repeat events


def test_missing_used_column_fails_with_its_name(spark):
    header = HEADER_A.replace("end_station_name,", "")
    with pytest.raises(MissingColumnError, match="end_station_name"):
        bound_lines(_lines(spark, {"c.csv": [header, "R1"]}))


def test_ingest_writes_log_and_rejects(spark, scratch):
    out = ingest_trip_csv(_lines(spark, {"a.csv": FILE_A}), f"{scratch}/log", f"{scratch}/rejects")
    log = spark.read.parquet(f"{scratch}/log")
    assert log.count() == out.count()
    parts = {(bytes(r.key).decode(), r.partition) for r in log.select("key", "partition").collect()}
    assert len({k for k, _ in parts}) == len(parts)  # one partition per station
    assert spark.read.parquet(f"{scratch}/rejects").count() == 2


def test_reading_files_numbers_lines(spark, scratch):
    path = os.path.join(scratch, "trips.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(FILE_A) + "\n")
    lines = read_csv_lines(spark, path).orderBy("line_no").collect()
    assert [r.line_no for r in lines] == list(range(1, len(FILE_A) + 1))
    assert [r.line for r in lines] == FILE_A


def test_files_of_one_name_in_two_folders_are_two_files(spark, scratch):
    for folder, rows in (("2026-04", FILE_A), ("2026-05", FILE_B)):
        os.makedirs(f"{scratch}/{folder}")
        with open(f"{scratch}/{folder}/trips.csv", "w", encoding="utf-8") as f:
            f.write("\n".join(rows))
    events = ingest_trip_files(spark, [f"{scratch}/2026-04", f"{scratch}/2026-05"], f"{scratch}/log", f"{scratch}/rejects")
    assert events.count() == 8
    bad = spark.read.parquet(f"{scratch}/rejects").collect()
    assert {(r.file_name.rsplit("/", 2)[1], r.line_no) for r in bad} == {("2026-04", 4), ("2026-04", 5)}


def test_lines_are_not_shuffled_by_file(spark):
    plan = bound_lines(_lines(spark, {"a.csv": FILE_A, "b.csv": FILE_B}))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning(file_name" not in plan


def test_headers_too_large_to_send_are_joined(spark, monkeypatch):
    lines = _lines(spark, {"a.csv": FILE_A, "b.csv": FILE_B})
    sent = sorted(map(tuple, bound_lines(lines).collect()))
    monkeypatch.setattr("stationflow.sources.trip_csv.HEADER_BYTES", 10)
    assert sorted(map(tuple, bound_lines(lines).collect())) == sent


def test_months_are_added_to_one_log_once(spark, scratch):
    log = GrowingLog(f"{scratch}/log")
    old = spark.createDataFrame([("t", 2, 70, b"6140.05", b"{}", datetime(2090, 1, 1)), ("t", 0, 5, None, None, datetime(2026, 1, 1))],
                                LOG_SCHEMA)
    log.take_over(old)
    first = log.add(_lines(spark, {"a.csv": FILE_A})).orderBy("position").collect()
    assert [r.position for r in first] == [1, 2, 3, 4]
    assert log.add(_lines(spark, {"a.csv": FILE_A})).count() == 0
    second = log.add(_lines(spark, {"b.csv": FILE_B, "a.csv": FILE_A})).orderBy("position").collect()
    assert [(r.file_name, r.event_type) for r in second] == [("b.csv", "trip_start")] * 2 + [("b.csv", "trip_end")] * 2

    records = log.records(spark).orderBy("timestamp").collect()
    assert len(records) == 10 and {tuple(r) for r in old.collect()} <= {tuple(r) for r in records}
    assert {r.partition for r in records if r.key == b"6140.05"} == {2}
    assert len({(r.partition, r.offset) for r in records}) == len({r.timestamp for r in records}) == 10
    for partition in range(3):
        offsets = [r.offset for r in records if r.partition == partition]
        assert offsets == sorted(offsets)
    assert {(r.file_name, r.line_no) for r in log.rejected_lines(spark).collect()} == {("a.csv", 4), ("a.csv", 5)}
    trips = pair_rides(ride_halves(decode_events(log.records(spark)))).collect()
    assert sorted(t.ride_id for t in trips) == ["R1", "R5", "R6"]
    with pytest.raises(ValueError):
        log.take_over(old)


WALL = re.compile(r"^(\d{4})-(\d{1,2})-(\d{1,2}) +(\d{1,2}):(\d{1,2}):(\d{1,2})(?:\.(\d{1,6}))?$")


def _wall(text):
    m = WALL.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s, f = m.groups()
    try:
        return datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), int((f or "0").ljust(6, "0")),
                        tzinfo=timezone.utc)
    except ValueError:
        return None


def test_table_against_python_reading(spark, odd_dir):
    raw = pd.read_parquet(os.path.join(odd_dir, "trip_csv_lines.parquet")).sort_values(["file_name", "line_no"])
    headers, events, rejected = {}, [], []
    for r in raw.itertuples():
        vals = next(csv.reader([r.line]))
        if r.line_no == 1:
            headers[r.file_name] = [v.strip() for v in vals]
            continue
        rec = {k: (vals[i].strip() if i < len(vals) else "") for i, k in enumerate(headers[r.file_name])}
        if not rec["ride_id"] or not rec["start_station_id"] or not rec["end_station_id"]:
            continue
        s, e = _wall(rec["started_at"]), _wall(rec["ended_at"])
        if s is None or e is None:
            rejected.append((r.file_name, r.line_no))
            continue
        for half, (sid, t) in enumerate(((rec["start_station_id"], s), (rec["end_station_id"], e))):
            events.append((t.isoformat(), r.file_name, r.line_no, half, rec["ride_id"], sid))
    events.sort()
    want = [(i + 1, e[4], e[5], e[0]) for i, e in enumerate(events)]
    classified = classify_lines(bound_lines(table(spark, odd_dir, "trip_csv_lines")))
    got = sorted((r.position, r.ride_id, r.station_id, r.timestamp)
                 for r in positioned_events(classified).collect())
    assert got == want
    assert sorted((r.file_name, r.line_no) for r in rejects(classified).collect()) == sorted(rejected)


def test_wide_files_and_reused_rides_survive_publishing(spark, scratch):
    """A used column past 30 others binds, and the published log pairs as its order says."""
    names = [*(f"extra {i}" for i in range(30)), "ride_id", "rideable_type", "started_at", "ended_at", "start_station_name",
             "start_station_id", "end_station_name", "end_station_id", "member_casual"]
    lines = [("f.csv", 1, ",".join(names))] + [
        ("f.csv", i + 2, "," * 30 + f"ride {i % 8},bike,2026-04-02 {i:02d}:00:00,2026-04-02 {i:02d}:30:00,A,a{i % 3},B,b{i % 5},member")
        for i in range(16)]
    ingest_trip_csv(spark.createDataFrame(lines, "file_name string, line_no long, line string"), f"{scratch}/event_log.parquet",
                    f"{scratch}/rejects").count()
    trips = paired_trips(spark, scratch)
    assert [r.duration_seconds for r in trips.collect()] == [1800] * 16


def test_files_become_a_log_that_pairs_reused_ride_ids(spark, scratch):
    # Trips made up for the test: two files with different column orders, one ride id used by every trip.
    names = ["ride_id", "rideable_type", "started_at", "ended_at", "start_station_name", "start_station_id",
             "end_station_name", "end_station_id", "member_casual"]
    trips = [["R", "bike", f"2026-04-01 {h:02}:00:00", f"2026-04-01 {h:02}:{h + 1:02}:00", "A, north", "a", "B", "b", "member"]
             for h in range(8)]
    os.makedirs(f"{scratch}/files")
    for name, order, rows in (("1.csv", 1, trips[::2]), ("2.csv", -1, trips[1::2] + [["R", "bike", "soon", *trips[0][3:]]])):
        with open(f"{scratch}/files/{name}", "w", encoding="utf-8", newline="") as out:
            csv.writer(out).writerows(row[::order] for row in [names, *rows])
    events = ingest_trip_files(spark, f"{scratch}/files", f"{scratch}/log", f"{scratch}/rejects")
    assert [r.event_type for r in events.orderBy("position").collect()] == ["trip_start", "trip_end"] * 8
    bad, = spark.read.parquet(f"{scratch}/rejects").collect()
    assert bad.file_name.endswith(f"{scratch}/files/2.csv") and tuple(bad)[1:] == (6, "bad_started_at", "soon")
    paired = pair_rides(ride_halves(decode_events(spark.read.parquet(f"{scratch}/log")))).collect()
    assert sorted(t.duration_seconds for t in paired) == [60 * (h + 1) for h in range(8)]
