"""The streaming jobs equal the batch replay, survive restarts and repeated
records, and forget waiting halves after the expiry."""

from __future__ import annotations

import json
import random
from collections import Counter
from datetime import datetime, timedelta
from types import SimpleNamespace

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stationflow.functions.times import parse_event_time
from stationflow.operators.pairing import TRIP_COLUMNS, pair_rides, ride_halves
from stationflow.plans.timeseries import hourly_counts
from stationflow.plans.views import views_from_events
from stationflow.sources import event_log
from stationflow.sources.event_log import LOG_SCHEMA, decode_events, quarantine
from stationflow.streaming import jobs
from stationflow.streaming.hourly import HourlyActivityJob, read_hourly
from stationflow.streaming.log_stream import land_in_log_order, read_log_files
from stationflow.sources.view_tables import IncrementalTables
from stationflow.streaming.ride_state import (
    _HALVES,
    HALVES_SCHEMA,
    RIDE_STATES,
    RidePairing,
    halves_to_keep,
    paired_in_log_order,
    trip_changes,
    with_new_halves,
    _packed,
)
from stationflow.streaming.station_views import (
    read_ranking,
    read_skipped,
    read_trip_changes,
    read_trips,
    read_views,
    replay_log,
    start_station_views,
)

NOON = datetime(2026, 4, 1, 12)


def _record(offset, event_type="trip_start", ride="R1", station="S1", at=NOON, value=None, partition=0):
    """A log record made up for the tests."""
    event = {"ride_id": ride, "event_type": event_type, "station_id": station, "timestamp": at.isoformat() + "Z"}
    return "bike-events", partition, offset, station.encode(), value or json.dumps(event).encode(), at


def _log(spark, *records):
    return spark.createDataFrame(list(records), LOG_SCHEMA)


def _rows(df, cols=None):
    return sorted(tuple(r) for r in (df.select(*cols) if cols else df).collect())


def _stream(spark, scratch, *batches, ttl_seconds=86400):
    """Run the view job anew for every batch of records, as each lands in the log."""
    for i, records in enumerate(batches):
        _log(spark, *records).write.parquet(f"{scratch}/log/{i}")
        start_station_views(read_log_files(spark, f"{scratch}/log/*"), f"{scratch}/checkpoint", f"{scratch}/views",
                            ttl_seconds=ttl_seconds).awaitTermination()
    return f"{scratch}/views"


def test_stream_in_several_batches_equals_batch(spark, odd_dir, scratch):
    log, root = spark.read.parquet(f"{odd_dir}/event_log.parquet"), f"{scratch}/views"
    for _ in land_in_log_order(log, f"{scratch}/log", 2):
        start_station_views(read_log_files(spark, f"{scratch}/log/*"), f"{scratch}/checkpoint", root).awaitTermination()
    events = decode_events(log)
    assert _rows(read_views(spark, root)) == _rows(views_from_events(events))
    assert _rows(read_trips(spark, root)) == _rows(pair_rides(ride_halves(events)), list(TRIP_COLUMNS))
    bad = ["partition", "offset", "reason"]
    assert _rows(read_skipped(spark, root), bad) == _rows(quarantine(log), bad)


def test_batches_delivered_again_change_nothing(spark, odd_dir):
    events = decode_events(spark.read.parquet(f"{odd_dir}/event_log.parquet"))
    assert _rows(jobs.station_views_restart(spark, odd_dir, parts=2)) == _rows(views_from_events(events))


@pytest.mark.parametrize("first", [0, 1])
def test_log_partitions_may_arrive_one_after_the_other(spark, scratch, first):
    """Two starts in one partition and two ends in the other, in turn by log time, make two trips."""
    partitions = [[_record(i, kind, station=f"S{i}{kind}", at=NOON + timedelta(minutes=10 * i + 5 * part), partition=part)
                   for i in range(2)] for part, kind in enumerate(["trip_start", "trip_end"])]
    root = _stream(spark, scratch, partitions[first], partitions[1 - first])
    events = decode_events(_log(spark, *partitions[0], *partitions[1]))
    trips = _rows(pair_rides(ride_halves(events)), list(TRIP_COLUMNS))
    assert len(trips) == 2 and _rows(read_trips(spark, root)) == trips
    assert _rows(read_views(spark, root)) == _rows(views_from_events(events))


def test_trip_is_taken_back_when_an_earlier_half_comes_late(spark, scratch):
    late, start, end = _record(0, station="A"), _record(1, at=NOON + timedelta(minutes=5), station="B"), _record(
        2, "trip_end", at=NOON + timedelta(minutes=9), station="C")
    root = _stream(spark, scratch, [start, end], [late])
    assert _rows(read_trip_changes(spark, root), ["start_station_id", "sign"]) == [("A", 1), ("B", -1), ("B", 1)]
    assert _rows(read_views(spark, root), ["station_id", "depart_sum", "depart_count", "arrive_sum", "arrive_count"]) == [
        ("A", 540, 1, 0, 0), ("B", 0, 0, 0, 0), ("C", 0, 0, 540, 1)]


def test_record_repeated_in_a_later_batch_counts_once(spark, scratch):
    start, end, other = _record(0), _record(40000, "trip_end"), _record(32768, ride="R2")
    broken = _record(7, value=b"{")
    batches = [(start, end, broken), (start, end, broken, other), (end,)]
    hourly = HourlyActivityJob(f"{scratch}/hourly")
    for i, batch in enumerate(batches):
        hourly.process_batch(_log(spark, *batch), i)
    root = _stream(spark, scratch, *batches)
    view = read_views(spark, root).first()
    assert (view.event_count, view.balance, view.depart_count, view.arrive_count) == (3, -1, 1, 1)
    assert [(r.offset, r.batch_id) for r in read_skipped(spark, root).collect()] == [(7, 0)]
    assert _rows(read_ranking(spark, root)) == [("S1", 3.0)]
    assert [(r.starts, r.ends) for r in read_hourly(spark, f"{scratch}/hourly").collect()] == [(2, 1)]


def test_a_state_of_a_large_log_stays_small():
    """A call holds the halves of one state, some kilobytes for each; an executor runs several."""
    assert 100_000_000 / RIDE_STATES < 50_000


@pytest.fixture()
def decoded(monkeypatch):
    """Grows by one whenever records are decoded."""
    calls, parsed = [], event_log._parsed
    monkeypatch.setattr(event_log, "_parsed", lambda log: calls.append(log) or parsed(log))
    return calls


def test_stream_decodes_a_batch_once(spark, scratch, decoded):
    root = _stream(spark, scratch, [_record(0), _record(1, "trip_end")])
    assert len(decoded) == 1
    assert read_trips(spark, root).count() == 1


def test_batch_delivered_again_is_not_decoded_again(spark, scratch, decoded):
    _log(spark, _record(0), _record(1, "trip_end")).write.parquet(f"{scratch}/event_log.parquet")
    assert jobs.station_views_restart(spark, scratch, parts=1).first().depart_count == 1
    assert len(decoded) == 1


def test_only_rides_with_more_than_two_halves_need_their_order(spark):
    log = _log(spark, _record(0), _record(1, "trip_end"), *[_record(i, kind, ride="R2") for i, kind in (
        (2, "trip_start"), (3, "trip_start"), (4, "trip_end"))])
    rides = with_new_halves(spark.createDataFrame([], HALVES_SCHEMA), decode_events(log), 3600, 0)
    ordered = paired_in_log_order(rides, 3600, 0)
    assert {r.ride_id for r in ordered.collect()} == {"R2"}
    assert _rows(trip_changes(rides, ordered), ["ride_id", "sign"]) == [("R1", 1), ("R2", 1)]


def _as_pairing_does(halves, kept, now, ttl):
    """Changes and kept halves of :class:`RidePairing` for new ``halves`` that come at ``now``."""
    columns = [c.split(" ")[0] for c in HALVES_SCHEMA.split(", ")]
    state = SimpleNamespace(value=(_packed(pa.Table.from_pylist([dict(zip(columns, h)) for h in kept], _HALVES)),))
    job = RidePairing(ttl)
    job.init(SimpleNamespace(getValueState=lambda *_: SimpleNamespace(
        exists=lambda: True, get=lambda: state.value, update=lambda value: setattr(state, "value", value))))
    clock = SimpleNamespace(getCurrentProcessingTimeInMs=lambda: now)
    rows = pd.DataFrame(halves, columns=["log_micros", "partition", "offset", "is_start", "station_id", "timestamp", "ride_id"])
    changes = [tuple(c) for found in job.handleInputRows((0,), iter([rows]), clock) for c in found.itertuples(index=False)]
    return sorted(changes), sorted(tuple(h.values()) for h in pa.ipc.open_stream(state.value[0]).read_all().to_pylist())


def test_columns_pair_rides_as_the_keyed_state_does(spark, plan_of):
    """Halves of made-up rides come in any order, some so late that earlier trips are settled or forgotten."""
    rng, ttl, kept = random.Random(7), 3600, []
    halves = [(at, at % 3, at, rng.random() < 0.5, f"S{at}", str(at), f"R{rng.randrange(12)}") for at in range(90)]
    halves = [h for i in range(0, 90, 30) for h in rng.sample(halves[i:i + 30], 30)]
    for turn in range(5):
        now, new = 10_000_000 + turn * 1_500_000, halves[turn * 18:turn * 18 + 18]
        events = spark.createDataFrame([(h[6], "trip_start" if h[3] else "trip_end", h[4], h[5], h[0], h[1], h[2]) for h in new],
                                       "ride_id STRING, event_type STRING, station_id STRING, timestamp STRING, at BIGINT, "
                                       "partition INT, offset BIGINT").withColumn("log_time", F.timestamp_micros("at"))
        rides = with_new_halves(spark.createDataFrame(kept, HALVES_SCHEMA), events, ttl, now)
        ordered = paired_in_log_order(rides, ttl, now)
        assert "Python" not in plan_of(ordered) and "InArrow" not in plan_of(ordered)
        changes, expected = _as_pairing_does(new, kept, now, ttl)
        found = halves_to_keep(rides, ordered)
        assert _rows(trip_changes(rides, ordered)) == changes
        kept = _rows(found)
        assert [h for h in kept if h[9] >= now] == [h for h in expected if h[9] >= now]


def test_replay_decodes_the_log_once(spark, scratch, plan_of, monkeypatch):
    plans, commit = [], IncrementalTables.commit

    def noting(self, spark, last, stream, batch, changed, added):
        plans.extend(map(plan_of, changed.values()))
        commit(self, spark, last, stream, batch, changed, added)

    monkeypatch.setattr(IncrementalTables, "commit", noting)
    replay_log(_log(spark, _record(0), _record(1, "trip_end")), f"{scratch}/views")
    assert len(plans) == 2 and not any("parse_json" in plan for plan in plans)
    assert read_views(spark, f"{scratch}/views").first().depart_count == 1


def test_stream_continues_on_replayed_views(spark, scratch):
    root = f"{scratch}/views"
    replay_log(_log(spark, _record(0)), root)
    _log(spark, _record(0), _record(1, "trip_end", station="S2")).write.parquet(f"{scratch}/log")
    start_station_views(read_log_files(spark, f"{scratch}/log"), f"{scratch}/checkpoint", root).awaitTermination()
    assert _rows(read_views(spark, root), ["station_id", "event_count", "depart_count", "arrive_count"]) == [
        ("S1", 1, 1, 0), ("S2", 1, 0, 1)]


def test_streams_over_an_empty_log_give_empty_results(spark, scratch):
    _log(spark).write.parquet(f"{scratch}/event_log.parquet")
    for query in (jobs.station_views_stream, jobs.station_views_restart, jobs.stream_busiest_station,
                  jobs.stream_hourly_station_activity, jobs.watermark_late_drop):
        assert query(spark, scratch).count() == 0


def test_watermark_drops_late_events_only(spark, scratch):
    hours = [_record(i, ride=f"R{i}", at=NOON + timedelta(hours=i)) for i in range(9)]
    arrived = NOON + timedelta(hours=7)
    late = (*_record(20, ride="late", at=NOON)[:5], arrived)
    in_time = (*_record(21, ride="in time", at=NOON + timedelta(hours=5, minutes=30))[:5], arrived)
    _log(spark, *hours, late, in_time).write.parquet(f"{scratch}/event_log.parquet")
    found = {r.window_start.hour: r.total for r in jobs.watermark_late_drop(spark, scratch).collect()}
    assert found == {12: 1, 13: 1, 14: 1, 15: 1, 16: 1, 17: 2}


def test_hourly_stream_equals_batch(spark, odd_dir):
    events = decode_events(spark.read.parquet(f"{odd_dir}/event_log.parquet"))
    timed = events.withColumn("t", parse_event_time(F.col("timestamp"))).filter(F.col("t").isNotNull())
    assert _rows(jobs.stream_hourly_station_activity(spark, odd_dir)) == _rows(hourly_counts(timed))


class _Pairing:
    """The ride pairing with a state and a clock of its own."""

    def __init__(self, ttl_seconds=3600):
        self.value, self.now, self.trips, self.places = None, 1_000_000, Counter(), 0
        self.job = RidePairing(ttl_seconds)
        self.job.init(SimpleNamespace(getValueState=lambda *_: SimpleNamespace(
            exists=lambda: self.value is not None, get=lambda: self.value, update=lambda value: setattr(self, "value", value))))

    def feed(self, halves):
        """``halves``: ride, place in the log, and whether it is a start."""
        rows = pd.DataFrame([(at, at % 3, at, start, f"S{at}", str(at), ride) for ride, at, start in halves], columns=[
            "log_micros", "partition", "offset", "is_start", "station_id", "timestamp", "ride_id"])
        clock = SimpleNamespace(getCurrentProcessingTimeInMs=lambda: self.now)
        for changes in self.job.handleInputRows((0,), iter([rows]), clock):
            for *trip, sign in changes.itertuples(index=False):
                self.trips[tuple(trip)] += sign
        assert set(self.trips.values()) <= {0, 1}
        return {trip for trip, n in self.trips.items() if n}


def test_any_order_of_halves_gives_the_same_trips():
    rng = random.Random(5)
    for _ in range(200):
        halves = [(f"R{rng.randrange(4)}", at, rng.random() < 0.5) for at in range(rng.randrange(1, 25))]
        expected = _Pairing().feed(halves)
        rng.shuffle(halves)
        cut = _Pairing()
        while halves:
            n = rng.randrange(1, 6)
            found = cut.feed(halves[:n] + rng.sample(halves[:n], 1))
            halves = halves[n:]
        assert found == expected


def test_waiting_half_expires_by_processing_time():
    pairing = _Pairing(ttl_seconds=3600)
    pairing.feed([("R", 0, True)])
    pairing.now += 1_800_000
    pairing.feed([("R", 1, True)])  # does not renew the one that waits
    pairing.now += 1_800_001
    assert not pairing.feed([("R", 2, False)])  # both starts were forgotten
    pairing.now += 10_000
    assert [trip[2:4] for trip in pairing.feed([("R", 3, True)])] == [("S3", "S2")]  # the waiting end pairs


def test_old_trips_of_a_busy_ride_leave_the_state():
    pairing = _Pairing(ttl_seconds=3600)
    for i in range(200):
        pairing.feed([("R", i, i % 2 == 0)])
        pairing.now += 600_000
        assert len(pairing.value[0]) < 4000
    assert sorted(trip[1] for trip, n in pairing.trips.items() if n) == list(range(1, 101))


def test_expiry_reaches_the_stream(spark, scratch):
    root = _stream(spark, scratch, [_record(0)], [_record(1, "trip_end")], ttl_seconds=0.001)
    assert read_trips(spark, root).count() == 0
    assert read_views(spark, root).first().event_count == 2
