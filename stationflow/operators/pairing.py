"""Pairing the start and end halves of each ride.

A ride's halves are keyed by different stations, so they travel through
different log partitions and either may arrive first. Pairing is a one-slot
state machine per ride, applied in arrival order ``(log_time, partition,
offset)``:

* empty slot: store the incoming half;
* slot holds a half of the same type: ignore the incoming one (first wins);
* slot holds the other type: emit a trip from both halves, empty the slot.

So SE, ES, SSE and SSEE give one trip, while SESE and SEES give two.

The batch operator needs no per-ride collection. Split a ride's halves into
*runs* of equal type. From an empty slot any run leaves its first half
stored; from a full slot a run completes a trip with its first half and then
stores its second half if it has one. So the slot is full after run 1 and
after every run of length two or more, and each run of length one toggles
it. With ``j`` the last run (counting run 1) of length two or more, the slot
before run ``r`` is full exactly when ``r - 1 - j`` is even. Everything is
a lag, a running sum or max, or a last-non-null over one window ordered by
arrival, so the whole operator is one shuffle by ride and one sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.times import duration_seconds, parse_event_time

START = "trip_start"
END = "trip_end"
ARRIVAL = ("log_time", "partition", "offset")
# Fields of a half carried through pairing.
HALF_FIELDS = ("event_type", "station_id", "timestamp", "log_time", "partition",
               "offset", "rideable_type", "member_casual")
# Pending halves are forgotten this long after they were stored.
PENDING_TTL_SECONDS = 24 * 3600

TRIP_COLUMNS = ("ride_id", "trip_no", "start_station_id", "end_station_id",
                "started_at", "ended_at", "duration_seconds")


def ride_halves(events: DataFrame) -> DataFrame:
    """Starts and ends among valid events, narrowed to what pairing needs."""
    return (events
            .filter(F.col("event_type").isin(START, END))
            .select("ride_id", *HALF_FIELDS))


def _half_struct() -> Column:
    return F.struct(*[F.col(c) for c in HALF_FIELDS])


def marked_halves(halves: DataFrame) -> DataFrame:
    """Mark each half as stored, completing, or ignored (neither)."""
    w = Window.partitionBy("ride_id").orderBy(*ARRIVAL)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    t = F.col("event_type")
    prev1 = F.lag(t, 1).over(w)
    prev2 = F.lag(t, 2).over(w)
    df = (halves
          .withColumn("_first", F.coalesce(prev1 != t, F.lit(True)))
          .withColumn("_second", F.coalesce(prev1 == t, F.lit(False))
                      & F.coalesce(prev2 != t, F.lit(True))))
    df = df.withColumn("_run", F.sum(F.col("_first").cast("long")).over(upto))
    last_long_run = F.max(F.when(F.col("_second"), F.col("_run"))).over(before)
    df = df.withColumn("_j", F.greatest(F.lit(1).cast("long"), F.coalesce(last_long_run, F.lit(1).cast("long"))))
    slot_full = (F.col("_run") > 1) & (((F.col("_run") - 1 - F.col("_j")) % 2) == 0)
    df = (df
          .withColumn("_completes", F.col("_first") & slot_full)
          .withColumn("_stored", (F.col("_first") & ~slot_full) | (F.col("_second") & slot_full)))
    df = df.withColumn("_pending", F.last(F.when(F.col("_stored"), _half_struct()), ignorenulls=True).over(before))
    df = df.withColumn("trip_no", F.sum(F.col("_completes").cast("long")).over(upto))
    return df


def _trips_from_pairs(df: DataFrame) -> DataFrame:
    """Build trip rows from ``stored`` and ``incoming`` half structs."""
    stored, incoming = F.col("stored"), F.col("incoming")
    stored_is_start = stored["event_type"] == F.lit(START)
    start = F.when(stored_is_start, stored).otherwise(incoming)
    end = F.when(stored_is_start, incoming).otherwise(stored)
    df = df.select("ride_id", "trip_no", start.alias("s"), end.alias("e"),
                   stored["event_type"].alias("first_half"),
                   stored["log_time"].alias("stored_log_time"),
                   incoming["log_time"].alias("done_log_time"),
                   incoming["partition"].alias("done_partition"),
                   incoming["offset"].alias("done_offset"))
    started = parse_event_time(F.col("s.timestamp"))
    ended = parse_event_time(F.col("e.timestamp"))
    return df.select(
        "ride_id", "trip_no",
        F.col("s.station_id").alias("start_station_id"),
        F.col("e.station_id").alias("end_station_id"),
        F.col("s.timestamp").alias("started_at"),
        F.col("e.timestamp").alias("ended_at"),
        duration_seconds(started, ended).alias("duration_seconds"),
        F.col("s.rideable_type").alias("bike"),
        F.col("s.member_casual").alias("rider"),
        "first_half",
        ((F.unix_micros("done_log_time") - F.unix_micros("stored_log_time")) / F.lit(1e6)).alias("lag_seconds"),
        "done_log_time", "done_partition", "done_offset",
        started.alias("start_time"),
    )


def pair_rides(halves: DataFrame) -> DataFrame:
    """Trips from ride halves by the one-slot rule, with no expiry.

    Columns: ``ride_id, trip_no`` (1, 2, ... in completion order),
    ``start_station_id, end_station_id, started_at, ended_at`` (verbatim from
    the halves), ``duration_seconds`` (end minus start, truncated toward zero;
    null when either time does not parse), ``bike`` and ``rider`` (the start
    half's bike and rider types), ``first_half`` (type of the stored half),
    ``lag_seconds`` (log time from the stored to the completing half),
    ``done_log_time, done_partition, done_offset`` (arrival of the completing
    half) and ``start_time`` (parsed start).
    """
    df = marked_halves(halves).filter(F.col("_completes"))
    df = df.select("ride_id", "trip_no", F.col("_pending").alias("stored"),
                   _half_struct().alias("incoming"))
    return _trips_from_pairs(df)


def unmatched_halves(halves: DataFrame) -> DataFrame:
    """Per ride, the half still waiting in the slot after all its halves.

    Columns: ``ride_id, partition, offset, event_type, station_id,
    timestamp``. A ride whose slot ends empty has no row.
    """
    df = marked_halves(halves)
    arrival = F.struct(*[F.col(c) for c in ARRIVAL])
    per_ride = df.groupBy("ride_id").agg(
        F.max_by(F.when(F.col("_stored"), _half_struct()), F.when(F.col("_stored"), arrival)).alias("h"),
        F.max(F.when(F.col("_stored"), arrival)).alias("last_stored"),
        F.max(F.when(F.col("_completes"), arrival)).alias("last_done"),
    )
    waiting = per_ride.filter(F.col("last_stored").isNotNull()
                              & (F.col("last_done").isNull() | (F.col("last_stored") > F.col("last_done"))))
    return waiting.select("ride_id", F.col("h.partition").alias("partition"), F.col("h.offset").alias("offset"),
                          F.col("h.event_type").alias("event_type"), F.col("h.station_id").alias("station_id"),
                          F.col("h.timestamp").alias("timestamp"))


_HALF_TYPE = ("struct<event_type:string,station_id:string,timestamp:string,log_time:timestamp,"
              "partition:int,offset:bigint,rideable_type:string,member_casual:string>")
_PAIR_TYPE = f"struct<stored:{_HALF_TYPE},incoming:{_HALF_TYPE}>"


def _fold_with_ttl(halves: DataFrame, ttl_seconds: int) -> DataFrame:
    """Exact sequential fold of the slot rule with expiry, one ride per row.

    Used only for rides whose halves span more than the TTL, where expiry
    can change the outcome.
    """
    ttl_micros = F.lit(int(ttl_seconds) * 1_000_000)
    items = F.array_sort(F.collect_list(
        F.struct(*[F.col(c) for c in ARRIVAL], _half_struct().alias("h"))))
    per_ride = halves.groupBy("ride_id").agg(items.alias("items"))
    init = F.struct(F.lit(None).cast(_HALF_TYPE).alias("slot"),
                    F.array().cast(f"array<{_PAIR_TYPE}>").alias("pairs"))

    def step(acc: Column, item: Column) -> Column:
        h, slot = item["h"], acc["slot"]
        expired = slot.isNotNull() & (
            (F.unix_micros(h["log_time"]) - F.unix_micros(slot["log_time"])) > ttl_micros)
        empty = slot.isNull() | expired
        same = ~empty & (slot["event_type"] == h["event_type"])
        completes = ~empty & ~same
        new_slot = F.when(empty, h).when(same, slot)
        new_pairs = F.when(completes, F.concat(
            acc["pairs"], F.array(F.struct(slot.alias("stored"), h.alias("incoming"))))
        ).otherwise(acc["pairs"])
        return F.struct(new_slot.alias("slot"), new_pairs.alias("pairs"))

    folded = per_ride.select("ride_id", F.aggregate("items", init, step)["pairs"].alias("pairs"))
    pairs = folded.select("ride_id", F.posexplode("pairs").alias("i", "p"))
    return pairs.select("ride_id", (F.col("i") + 1).cast("long").alias("trip_no"),
                        F.col("p.stored").alias("stored"), F.col("p.incoming").alias("incoming"))


def pair_rides_with_ttl(halves: DataFrame, ttl_seconds: int = PENDING_TTL_SECONDS) -> DataFrame:
    """Trips by the one-slot rule where a stored half expires ``ttl_seconds``
    of log time after it was stored.

    A half arriving more than the TTL after the stored one finds the slot
    empty and is stored itself; an ignored duplicate does not refresh the
    stored time. Rides whose halves all arrive within the TTL of each other
    cannot expire and take the window path of :func:`pair_rides`; only rides
    spanning longer are folded sequentially, one ride per row. Same columns
    as :func:`pair_rides`.
    """
    w = Window.partitionBy("ride_id")
    span = F.unix_micros(F.max("log_time").over(w)) - F.unix_micros(F.min("log_time").over(w))
    tagged = halves.withColumn("_long", span > F.lit(int(ttl_seconds) * 1_000_000))
    short = tagged.filter(~F.col("_long")).drop("_long")
    long = tagged.filter(F.col("_long")).drop("_long")
    short_pairs = (marked_halves(short).filter(F.col("_completes"))
                   .select("ride_id", "trip_no", F.col("_pending").alias("stored"),
                           _half_struct().alias("incoming")))
    long_pairs = _fold_with_ttl(long, ttl_seconds)
    return _trips_from_pairs(short_pairs.unionByName(long_pairs))


def ride_half_join(halves: DataFrame) -> DataFrame:
    """Every start half joined with every end half of the same ride.

    A ride with ``a`` starts and ``b`` ends gives ``a * b`` rows: the plain
    equi-join, with no time bound and no slot rule.
    """
    starts = halves.filter(F.col("event_type") == START).select(
        "ride_id", F.col("partition").alias("start_partition"), F.col("offset").alias("start_offset"),
        F.col("station_id").alias("start_station_id"), F.col("timestamp").alias("started_at"))
    ends = halves.filter(F.col("event_type") == END).select(
        "ride_id", F.col("partition").alias("end_partition"), F.col("offset").alias("end_offset"),
        F.col("station_id").alias("end_station_id"), F.col("timestamp").alias("ended_at"))
    joined = starts.join(ends, "ride_id", "inner")
    return joined.select(
        "ride_id", "start_partition", "start_offset", "end_partition", "end_offset",
        "start_station_id", "end_station_id",
        duration_seconds(parse_event_time(F.col("started_at")),
                         parse_event_time(F.col("ended_at"))).alias("duration_seconds"))


def trip_legs(trips: DataFrame) -> DataFrame:
    """Two legs per trip with a duration: ``depart`` at the start station and
    ``arrive`` at the end station, both carrying the trip's duration."""
    legs = F.array(
        F.struct(F.lit("depart").alias("role"), F.col("start_station_id").alias("station_id")),
        F.struct(F.lit("arrive").alias("role"), F.col("end_station_id").alias("station_id")))
    return (trips.filter(F.col("duration_seconds").isNotNull())
            .select("*", F.inline(legs)))
