"""Pairing ride halves by the one-slot rule, with and without expiry."""

from __future__ import annotations

import itertools
from datetime import datetime, timedelta

from stationflow.operators.pairing import (
    pair_rides,
    pair_rides_with_ttl,
    ride_half_join,
    ride_halves,
    trip_legs,
    unmatched_halves,
)
from stationflow.plans.inputs import halves as table_halves

T0 = datetime(2026, 4, 1, 8, 0)
HALF_SCHEMA = ("ride_id string, event_type string, station_id string, timestamp string, log_time timestamp, "
               "partition int, offset long, rideable_type string, member_casual string")


def _halves(spark, seqs, gap=timedelta(minutes=1)):
    """Rides given as strings of S and E in arrival order."""
    rows = []
    n = 0
    for ride, seq in seqs.items():
        seen = {"S": 0, "E": 0}
        for c in seq:
            n += 1
            et = "trip_start" if c == "S" else "trip_end"
            # Each half's time depends only on its type and its rank among
            # halves of that type, not on the arrival order.
            ts = (T0 + timedelta(minutes=7 * (c == "E") + seen[c])).strftime("%Y-%m-%dT%H:%M:%S+00:00")
            seen[c] += 1
            rows.append((ride, et, f"{ride}-{c}", ts, T0 + gap * n, 0, n, "classic_bike", "member"))
    return spark.createDataFrame(rows, HALF_SCHEMA)


def _fold(rows, ttl=None):
    """Reference fold of the slot rule over rows sorted by arrival."""
    out, slots, counts = [], {}, {}
    for r in sorted(rows, key=lambda r: (r.log_time, r.partition, r.offset)):
        slot = slots.get(r.ride_id)
        if slot is not None and ttl is not None and (r.log_time - slot.log_time).total_seconds() > ttl:
            slot = None
        if slot is None:
            slots[r.ride_id] = r
        elif slot.event_type == r.event_type:
            pass
        else:
            counts[r.ride_id] = counts.get(r.ride_id, 0) + 1
            s, e = (slot, r) if slot.event_type == "trip_start" else (r, slot)
            out.append((r.ride_id, counts[r.ride_id], s.station_id, e.station_id, s.timestamp, e.timestamp))
            slots[r.ride_id] = None
    pending = {k: (v.partition, v.offset) for k, v in slots.items() if v is not None}
    return sorted(out), pending


def _trips(df):
    return sorted((r.ride_id, r.trip_no, r.start_station_id, r.end_station_id, r.started_at, r.ended_at)
                  for r in df.collect())


def test_documented_sequences(spark):
    seqs = {"a": "SE", "b": "ES", "c": "SSE", "d": "SSEE", "e": "SESE", "f": "SEES", "g": "SEE", "h": "S", "i": "EE"}
    trips = pair_rides(_halves(spark, seqs))
    per_ride = {}
    for r in trips.collect():
        per_ride[r.ride_id] = per_ride.get(r.ride_id, 0) + 1
    assert per_ride == {"a": 1, "b": 1, "c": 1, "d": 1, "e": 2, "f": 2, "g": 1}
    first = {r.ride_id: r for r in trips.filter("trip_no = 1").collect()}
    assert first["b"].duration_seconds == first["a"].duration_seconds
    assert first["c"].started_at.startswith("2026-04-01T08:00:00")


def test_all_short_sequences_match_the_fold(spark):
    seqs = {}
    for n in range(1, 7):
        for combo in itertools.product("SE", repeat=n):
            seqs["r" + "".join(combo)] = "".join(combo)
    df = _halves(spark, seqs)
    want, pending = _fold(df.collect())
    assert _trips(pair_rides(df)) == want
    got_pending = {r.ride_id: (r.partition, r.offset) for r in unmatched_halves(df).collect()}
    assert got_pending == pending


def test_expiry(spark):
    seqs = {"late": "SE", "dup": "SSE", "ok": "SE"}
    rows = []
    for ride, gaps in (("late", [0, 25]), ("dup", [0, 20, 30]), ("ok", [0, 23])):
        for k, (c, h) in enumerate(zip(seqs[ride], gaps)):
            et = "trip_start" if c == "S" else "trip_end"
            rows.append((ride, et, f"{ride}{k}", "2026-04-01T08:00:00+00:00", T0 + timedelta(hours=h),
                         0, len(rows), None, None))
    df = spark.createDataFrame(rows, HALF_SCHEMA)
    got = {r.ride_id for r in pair_rides_with_ttl(df, 24 * 3600).collect()}
    # The start waited 25 h: forgotten. The duplicate at 20 h does not
    # refresh the first start, so the end at 30 h finds an expired slot.
    assert got == {"ok"}
    want, _ = _fold(df.collect(), ttl=24 * 3600)
    assert _trips(pair_rides_with_ttl(df, 24 * 3600)) == want


def test_table_against_fold(spark, odd_dir):
    h = table_halves(spark, odd_dir).cache()
    rows = h.collect()
    want, pending = _fold(rows)
    assert _trips(pair_rides(h)) == want
    got_pending = {r.ride_id: (r.partition, r.offset) for r in unmatched_halves(h).collect()}
    assert got_pending == pending
    want_ttl, _ = _fold(rows, ttl=24 * 3600)
    assert _trips(pair_rides_with_ttl(h, 24 * 3600)) == want_ttl


def test_legs_and_equi_join(spark):
    df = _halves(spark, {"a": "SE", "b": "SSEE"})
    legs = trip_legs(pair_rides(df)).collect()
    assert sorted((r.ride_id, r.role, r.station_id, r.duration_seconds) for r in legs) == [
        ("a", "arrive", "a-E", 420), ("a", "depart", "a-S", 420),
        ("b", "arrive", "b-E", 420), ("b", "depart", "b-S", 420)]
    assert ride_half_join(df).filter("ride_id = 'b'").count() == 4


def test_half_filter_keeps_exact_types(spark):
    rows = [("R", t, "S", "2026-04-01T08:00:00+00:00", T0, 0, i, None, None)
            for i, t in enumerate(["TRIP_START", "maintenance", "trip_end"])]
    df = spark.createDataFrame(rows, HALF_SCHEMA)
    assert ride_halves(df).count() == 1
