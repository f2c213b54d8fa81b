"""Pairing ride halves on a stream, whatever order they come in.

A trip depends on the order in which the log took a ride's halves. A stream can
meet them in another one: it may read one log partition before the next. So the
halves of recent rides are kept, and when more of a ride's halves come, all of them
are paired again in log order. What that changes goes out as corrections: a trip
found is a row with sign 1, and one taken back a row with -1.

A half that waits is forgotten a day after it came, by the clock, and its ride
with it; halves of its own type do not renew it. A ride without a waiting half is
forgotten a day after its last half came. The numbers of its trips then start anew.

The halves kept are a table, which the stream commits together with its results.
Nearly all rides have one start and one end. Their order decides nothing, so plain
columns pair them; only rides with more halves are paired in log order, by windows.
No ride is held in Python. :class:`RidePairing`
is the same rule for streams that keep rides in Spark's keyed state.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from stationflow.operators.pairing import ARRIVAL, END, START, marked_halves

#: Into how many keyed states a stream with :class:`RidePairing` deals its rides.
RIDE_STATES = 4096
CHANGES_SCHEMA = ("ride_id STRING, trip_no BIGINT, start_station_id STRING, end_station_id STRING, "
                  "started_at STRING, ended_at STRING, sign INT")
#: A half: its place in the log, what it is, and when it came; ``settled`` counts the trips
#: of its ride before those still open to correction, and ``until`` says when to forget it.
_HALVES = pa.schema([("log_micros", pa.int64()), ("partition", pa.int32()), ("offset", pa.int64()), ("is_start", pa.bool_()),
                     ("station_id", pa.string()), ("timestamp", pa.string()), ("came", pa.int64()), ("ride_id", pa.string()),
                     ("settled", pa.int64()), ("until", pa.int64())])
HALVES_SCHEMA = ("log_micros BIGINT, partition INT, offset BIGINT, is_start BOOLEAN, station_id STRING, timestamp STRING, "
                 "came BIGINT, ride_id STRING, settled BIGINT, until BIGINT")
_LOG, _PARTITION, _OFFSET, _IS_START, _STATION, _TIME, _CAME, _RIDE, _SETTLED = range(9)


def pair_in_order(halves: list[tuple], old: int) -> tuple[list[tuple], tuple | None, int, int]:
    """Pair one ride's halves, given in log order, by the one-slot rule.

    Returns the pairs, the half that waits, and how many of the first halves and
    pairs are done with for good: they all came before ``old``.
    """
    waiting, pairs, newest, done = None, [], 0, (0, 0)
    for i, half in enumerate(halves):
        newest = max(newest, half[_CAME])
        if waiting is None:
            waiting = half
        elif waiting[_IS_START] != half[_IS_START]:
            pairs.append((waiting, half) if waiting[_IS_START] else (half, waiting))
            waiting = None
            if newest < old:
                done = (i + 1, len(pairs))
    return pairs, waiting, *done


def _trips(pairs: list[tuple], settled: int) -> set[tuple]:
    return {(start[_RIDE], settled + i + 1, start[_STATION], end[_STATION], start[_TIME], end[_TIME])
            for i, (start, end) in enumerate(pairs)}


def _by_ride(halves: pa.Table) -> dict[str, list[tuple]]:
    rides = defaultdict(list)
    for half in zip(*[halves.column(name).to_pylist() for name in _HALVES.names[:_SETTLED + 1]]):
        rides[half[_RIDE]].append(half)
    return rides


def _packed(halves: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, _HALVES) as writer:
        writer.write_table(halves)
    return sink.getvalue().to_pybytes()


class RidePairing(StatefulProcessor):
    """Keeps the halves of recent rides and emits what new ones change."""

    def __init__(self, ttl_seconds: int):
        self.ttl = int(ttl_seconds * 1000)

    def init(self, handle: StatefulProcessorHandle) -> None:
        # Spark drops a state that was not written for as long as a half may wait.
        self.halves = handle.getValueState("halves", "halves binary", self.ttl)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        now = timerValues.getCurrentProcessingTimeInMs()
        new = pa.concat_tables([pa.Table.from_pandas(r, preserve_index=False) for r in rows])
        new = new.append_column("came", pa.array([now] * len(new), pa.int64()))
        new = new.append_column("settled", pa.array([0] * len(new), pa.int64()))
        kept = _HALVES.empty_table()
        if self.halves.exists():
            kept = pa.ipc.open_stream(self.halves.get()[0]).read_all()
            kept = kept.filter(pc.greater_equal(kept["until"], now))
        again = pc.is_in(kept["ride_id"], pc.unique(new["ride_id"]))
        known, columns, changes = _by_ride(kept.filter(again)), [[] for _ in _HALVES], []
        for ride, halves in _by_ride(new).items():
            before = known.get(ride, [])
            settled = before[0][_SETTLED] if before else 0
            places = {(h[_PARTITION], h[_OFFSET]): h for h in halves} | {(h[_PARTITION], h[_OFFSET]): h for h in before}
            ordered = sorted(places.values(), key=lambda h: h[:_IS_START])
            pairs, waiting, closed, closed_pairs = pair_in_order(ordered, now - self.ttl)
            was, is_now = _trips(pair_in_order(before, 0)[0], settled), _trips(pairs, settled)
            changes += [(*trip, -1) for trip in was - is_now] + [(*trip, 1) for trip in is_now - was]
            until = (waiting[_CAME] if waiting else max(h[_CAME] for h in ordered)) + self.ttl
            for half in ordered[closed:]:
                for column, value in zip(columns, (*half[:_SETTLED], settled + closed_pairs, until)):
                    column.append(value)
        kept = pa.concat_tables([kept.filter(pc.invert(again)), pa.table(columns, schema=_HALVES)])
        self.halves.update((_packed(kept),))
        if changes:
            yield pd.DataFrame(changes, columns=[c.split(" ")[0] for c in CHANGES_SCHEMA.split(", ")])

    def close(self) -> None:
        pass


def with_new_halves(kept: DataFrame, events: DataFrame, ttl_seconds: float, now: int) -> DataFrame:
    """The halves ``kept`` and those among new ``events`` that come at the time ``now`` (in ms), by ride."""
    until = now + int(ttl_seconds * 1000)
    new = events.filter(F.col("event_type").isin(START, END)).select(
        F.unix_micros("log_time").alias("log_micros"), "partition", "offset", (F.col("event_type") == START).alias("is_start"),
        "station_id", "timestamp", F.lit(now).cast("long").alias("came"), "ride_id", F.lit(0).cast("long").alias("settled"),
        F.lit(until).cast("long").alias("until"), F.lit(True).alias("new"))
    halves = kept.filter(F.col("until") >= now).withColumn("new", F.lit(False)).unionByName(new)
    simple = (F.count_if("is_start") <= 1) & (F.count_if(~F.col("is_start")) <= 1) & (F.max("settled") == 0)
    return halves.groupBy("ride_id").agg(F.collect_list(F.struct(*halves.columns)).alias("halves"), F.bool_or("new").alias("new"),
                                         F.max("until").alias("until"), simple.alias("simple"))


def _signed_trips(marked: DataFrame, sign: int) -> DataFrame:
    def half(kind: str, field: str) -> Column:
        return F.when(F.col("event_type") == kind, F.col(field)).otherwise(F.col("_pending")[field])

    return marked.filter("_completes").select(
        "ride_id", (F.col("settled") + F.col("trip_no")).alias("trip_no"), half(START, "station_id").alias("start_station_id"),
        half(END, "station_id").alias("end_station_id"), half(START, "timestamp").alias("started_at"),
        half(END, "timestamp").alias("ended_at"), F.lit(sign).alias("sign"))


def _still_open(marked: DataFrame, ttl: int, now: int) -> DataFrame:
    """The halves after the last trip that is settled: it and all before came more than ``ttl`` ago."""
    in_order = Window.partitionBy("ride_id").orderBy(*ARRIVAL)
    newest = F.max("came").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ride = Window.partitionBy("ride_id")
    stored = F.max(F.when(F.col("_stored"), F.struct(*ARRIVAL, "came"))).over(ride)
    waits = F.count_if("_stored").over(ride) > F.count_if("_completes").over(ride)
    halves = marked.withColumn("closes", F.col("_completes") & (newest < now - ttl)).select(
        "*", F.max(F.when(F.col("closes"), F.struct(*ARRIVAL))).over(ride).alias("closed"),
        F.coalesce(F.max(F.when(F.col("closes"), F.col("trip_no"))).over(ride), F.lit(0)).alias("closed_trips"),
        (F.when(waits, stored["came"]).otherwise(F.max("came").over(ride)) + ttl).alias("until"))
    return halves.filter(F.col("closed").isNull() | (F.struct(*ARRIVAL) > F.col("closed"))).select(
        "log_micros", "partition", "offset", "is_start", "station_id", "timestamp", "came", "ride_id",
        (F.col("settled") + F.col("closed_trips")).alias("settled"), "until")


def paired_in_log_order(rides: DataFrame, ttl_seconds: float, now: int) -> DataFrame:
    """Pair those ``rides`` of :func:`with_new_halves` whose order matters, as :class:`RidePairing` does.

    A row is a trip that is added (``sign`` 1) or taken back (-1), or a half to keep (``sign`` is null).
    """
    nothing = F.lit(None).cast("string")
    halves = rides.filter("new and not simple").select(F.inline("halves")).select(
        "ride_id", F.when(F.col("is_start"), START).otherwise(END).alias("event_type"), "station_id", "timestamp",
        F.timestamp_micros("log_micros").alias("log_time"), "partition", "offset", nothing.alias("rideable_type"),
        nothing.alias("member_casual"), "log_micros", "is_start", "came",
        F.max("settled").over(Window.partitionBy("ride_id")).alias("settled"), "new")
    marked = marked_halves(halves)
    trips = _signed_trips(marked, 1).union(_signed_trips(marked_halves(halves.filter("not new")), -1))
    fields = [c for c in trips.columns if c != "sign"]
    changes = trips.groupBy(*fields).agg(F.sum("sign").cast("int").alias("sign")).filter("sign != 0")
    return changes.unionByName(_still_open(marked, int(ttl_seconds * 1000), now), allowMissingColumns=True)


def trip_changes(rides: DataFrame, ordered: DataFrame) -> DataFrame:
    """Trips that new halves add (``sign`` 1) or take back (-1); ``ordered`` is from :func:`paired_in_log_order`."""
    start, end = (F.get(F.filter("halves", kind), F.lit(0)) for kind in (lambda h: h["is_start"], lambda h: ~h["is_start"]))
    trips = rides.filter("simple and new and size(halves) = 2").select("ride_id", start.alias("s"), end.alias("e")).select(
        "ride_id", F.lit(1).cast("long").alias("trip_no"), F.col("s.station_id").alias("start_station_id"),
        F.col("e.station_id").alias("end_station_id"), F.col("s.timestamp").alias("started_at"),
        F.col("e.timestamp").alias("ended_at"), F.lit(1).alias("sign"))
    return trips.union(ordered.filter("sign is not null").select(*trips.columns))


def halves_to_keep(rides: DataFrame, ordered: DataFrame) -> DataFrame:
    """The halves that later ones may pair with, or change the trips of."""
    halves = rides.filter("simple or not new").select(F.col("until").alias("latest"), F.inline("halves"))
    columns = [c for c in _HALVES.names if c != "until"]
    return (halves.select(*columns, F.col("latest").alias("until"))
            .union(ordered.filter("sign is null").select(*columns, "until")))
