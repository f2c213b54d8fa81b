"""Station views, station questions and the update changelogs."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from stationflow.plans import stations, trips, views
from stationflow.plans.views import views_from_events
from stationflow.sources.event_log import LOG_SCHEMA, decode_events

T0 = datetime(2026, 4, 1, 8, 0)


def _write_log(spark, path, events):
    """events: (station_id, ride_id, event_type, iso time); one record each, in arrival order."""
    rows = []
    for i, (sid, ride, et, ts) in enumerate(events):
        value = json.dumps({"ride_id": ride, "event_type": et, "station_id": sid, "timestamp": ts})
        rows.append(("bike-events", 0, i, sid.encode(), value.encode(), T0 + timedelta(seconds=i)))
    spark.createDataFrame(rows, LOG_SCHEMA).write.parquet(f"{path}/event_log.parquet")
    return path


def _t(h, m=0, s=0):
    return f"2026-04-01T{h:02d}:{m:02d}:{s:02d}+00:00"


def test_station_cases(spark, scratch):
    d = _write_log(spark, scratch, [
        ("S1", "R1", "trip_start", _t(8)), ("S1", "R1", "trip_start", _t(8)), ("S1", "R2", "TRIP_START", _t(8)),
        ("S1", "R6", "trip_end", _t(8)), ("S2", "R1", "trip_end", _t(7, 59, 30)),
        ("S3", "R4", "trip_end", _t(9)), ("S3", "R5", "trip_start", _t(8)),
        ("S4", "M1", "maintenance", _t(7)),
        ("10", "X1", "trip_start", _t(7)), ("10", "X2", "trip_end", _t(7)), ("9", "X3", "trip_start", _t(7)),
        ("9", "X4", "trip_end", _t(7)),
    ])
    bal = {r.station_id: r.balance for r in stations.bike_balance(spark, d).collect()}
    assert bal["S1"] == -1 and bal["S2"] == 1 and bal["S4"] == 0
    last = {r.station_id: (r.timestamp, r.event_type) for r in stations.last_activity(spark, d).collect()}
    assert last["S3"] == (_t(8), "trip_start")  # last to arrive, not the latest time
    assert last["S4"] == (_t(7), "maintenance")
    assert stations.last_activity(spark, d, station_id="NOPE").count() == 0
    busiest = stations.busiest_station(spark, d).first()
    assert (busiest.station_id, busiest.event_count) == ("S1", 4)
    stats = {r.station_id: r for r in trips.trip_stats(spark, d).collect()}
    assert (stats["S1"].departure_trips, stats["S1"].avg_departure_seconds, stats["S1"].arrival_trips) == (1, -30.0, 0)
    assert stats["S2"].avg_departure_seconds is None and stats["S2"].avg_arrival_seconds == -30.0
    assert "S3" not in stats and "S4" not in stats


def test_busiest_ties_go_to_greatest_id(spark, scratch):
    d = _write_log(spark, scratch, [("10", "A", "trip_start", _t(7)), ("9", "B", "trip_start", _t(7))])
    assert stations.busiest_station(spark, d).first().station_id == "9"
    top = stations.busiest_stations_top10(spark, d).orderBy("rank").collect()
    assert [(r.rank, r.station_id) for r in top] == [(1, "9"), (2, "10")]


def test_view_laws_on_table(spark, odd_dir):
    v = views.station_views_rebuild(spark, odd_dir)
    ev = decode_events(spark.read.parquet(f"{odd_dir}/event_log.parquet"))
    totals = v.agg(F.sum("balance"), F.sum("event_count"), F.sum("depart_count"), F.sum("arrive_count")).first()
    ends = ev.filter("event_type = 'trip_end'").count()
    starts = ev.filter("event_type = 'trip_start'").count()
    assert totals[0] == ends - starts
    assert totals[1] == ev.count()
    assert totals[2] == totals[3]
    assert sorted(v.collect()) == sorted(views_from_events(ev).collect())


def test_changelog_last_rows_equal_views(spark, odd_dir):
    v = {r.station_id: r for r in views.station_views_rebuild(spark, odd_dir).collect()}
    state = views.station_state_changelog(spark, odd_dir)
    last = state.groupBy("station_id").agg(F.max_by(F.struct("balance", "event_count", "last_timestamp",
                                                             "last_event_type"),
                                                    F.struct("offset", "partition")).alias("l")).collect()
    for r in last:
        want = v[r.station_id]
        assert (r.l.balance, r.l.event_count, r.l.last_timestamp, r.l.last_event_type) == (
            want.balance, want.event_count, want.last_timestamp, want.last_event_type)
    tot = views.trip_totals_changelog(spark, odd_dir)
    ends = tot.groupBy("station_id").agg(F.max("depart_count").alias("dc"), F.max("arrive_count").alias("ac"),
                                         F.max("depart_sum").alias("ds")).collect()
    for r in ends:
        assert (r.dc, r.ac) == (v[r.station_id].depart_count, v[r.station_id].arrive_count)


def test_running_totals_match_cumulative_sums(spark, odd_dir):
    got = views.station_state_changelog(spark, odd_dir).toPandas()
    got = got.sort_values(["station_id", "offset", "partition"])
    ev = decode_events(spark.read.parquet(f"{odd_dir}/event_log.parquet")).toPandas()
    ev["d"] = ev["event_type"].map({"trip_end": 1, "trip_start": -1}).fillna(0).astype(int)
    ev = ev.sort_values(["station_id", "offset", "partition"])
    ev["balance"] = ev.groupby("station_id")["d"].cumsum()
    ev["event_count"] = ev.groupby("station_id").cumcount() + 1
    merged = ev.merge(got, on=["partition", "offset"], suffixes=("", "_got"))
    assert len(merged) == len(ev)
    assert (merged["balance"] == merged["balance_got"]).all()
    assert (merged["event_count"] == merged["event_count_got"]).all()


def test_sessions_match_sequential_split(spark, odd_dir):
    import pandas as pd
    from stationflow.plans import timeseries

    got = sorted(tuple(r) for r in timeseries.station_activity_sessions(spark, odd_dir).collect())
    ev = timeseries.timed_events(spark, odd_dir).select("station_id", "t").toPandas().sort_values(["station_id", "t"])
    want = []
    for sid, g in ev.groupby("station_id"):
        ts = list(g.t)
        start, last, n = ts[0], ts[0], 1
        for x in ts[1:]:
            if (x - last).total_seconds() > 1800:
                want.append((sid, start, last + pd.Timedelta(minutes=30), n))
                start, n = x, 0
            last, n = x, n + 1
        want.append((sid, start, last + pd.Timedelta(minutes=30), n))
    assert got == sorted((s, a.to_pydatetime(), b.to_pydatetime(), n) for s, a, b, n in want)
