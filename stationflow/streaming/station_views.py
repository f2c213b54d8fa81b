"""The streaming view job: event log in, upserted station views out.

Each micro-batch holds the log's new records. Those that the views already hold are
left out, whether they are repeated within the batch or come again in a later one,
and the others are decoded, once. Invalid records are logged and kept with the
reason. The rest is merged into the views:

* station state: counts and balances add up, and the last event is the one
  with the greatest ``(offset, partition)`` seen so far;
* trip totals: the legs of new trips add to their stations, and those of trips
  taken back are subtracted (see :mod:`stationflow.streaming.ride_state`).

So the views do not depend on how the log is cut into micro-batches. The views lie in
buckets of stations, and the ride halves that may still change a trip in buckets of
rides. A micro-batch rewrites the buckets that it changes, with one commit for all
tables. A batch that is delivered again after a crash, before or after that commit,
is therefore applied once. A stream with a new checkpoint reads the log from its
start; its first commit replaces the views that it finds, such as those of
:func:`replay_log`.
"""

from __future__ import annotations

import json
import logging
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationflow.functions.times import duration_seconds, parse_event_time
from stationflow.operators.pairing import pair_rides, ride_halves, trip_legs
from stationflow.operators.station_state import VIEW_COLUMNS, balance_delta, station_views, trip_totals
from stationflow.session import configure, stored
from stationflow.sources.event_log import REQUIRED_FIELDS, classify, decode_events
from stationflow.sources.view_tables import IncrementalTables, read_text
from stationflow.streaming.applied import APPLIED_SCHEMA, not_applied, positions, with_applied
from stationflow.streaming.ride_state import (
    CHANGES_SCHEMA,
    HALVES_SCHEMA,
    halves_to_keep,
    paired_in_log_order,
    trip_changes,
    with_new_halves,
)

log = logging.getLogger(__name__)

PENDING_TTL_SECONDS = 24 * 3600
STATION_BUCKETS = 8
RIDE_BUCKETS = 64

STATE_SCHEMA = ("station_id STRING, last_timestamp STRING, last_event_type STRING, balance BIGINT, "
                "event_count BIGINT, last_offset BIGINT, last_partition INT")
TOTALS_SCHEMA = ("station_id STRING, depart_sum BIGINT, depart_count BIGINT, arrive_sum BIGINT, "
                 "arrive_count BIGINT")
TRIP_FIELDS = ("ride_id", "trip_no", "start_station_id", "end_station_id", "started_at", "ended_at")
SKIPPED_SCHEMA = ("partition INT, offset BIGINT, log_time TIMESTAMP, reason STRING, field STRING, raw STRING, "
                  "batch_id BIGINT")


def _checked_records(log_rows: DataFrame) -> DataFrame:
    """Of every valid record the event fields that the views need; of others the reason and their text."""
    invalid = F.col("reason").isNotNull()
    row = F.struct("reason", "field", F.when(invalid, F.col("raw")).alias("raw"),
                   *[F.when(~invalid, F.col("vals")[f]).alias(f) for f in REQUIRED_FIELDS])
    return classify(log_rows).select("partition", "offset", F.col("timestamp").alias("log_time"), F.inline(F.array(row)))


def _station_bucket() -> Column:
    return F.pmod(F.xxhash64("station_id"), F.lit(STATION_BUCKETS)).alias("bucket")


def _ride_bucket() -> Column:
    return F.pmod(F.xxhash64("ride_id"), F.lit(RIDE_BUCKETS)).alias("bucket")


def _timed(trips: DataFrame) -> DataFrame:
    return trips.withColumn("duration_seconds", duration_seconds(parse_event_time(F.col("started_at")),
                                                                 parse_event_time(F.col("ended_at"))))


def _station_state(events: DataFrame) -> DataFrame:
    last = F.max_by(F.struct("timestamp", "event_type", "offset", "partition"), F.struct("offset", "partition"))
    return events.groupBy("station_id").agg(
        last.alias("l"), F.sum(balance_delta()).alias("balance"), F.count(F.lit(1)).alias("event_count")).select(
        "station_id", F.col("l.timestamp").alias("last_timestamp"), F.col("l.event_type").alias("last_event_type"), "balance",
        "event_count", F.col("l.offset").alias("last_offset"), F.col("l.partition").alias("last_partition"))


def _merged_state(old: DataFrame, new: DataFrame) -> DataFrame:
    last = F.max_by(F.struct("last_timestamp", "last_event_type", "last_offset", "last_partition"),
                    F.struct("last_offset", "last_partition"))
    return old.unionByName(new).groupBy("station_id").agg(
        last.alias("l"), F.sum("balance").alias("balance"), F.sum("event_count").alias("event_count")).select(
        "station_id", "l.last_timestamp", "l.last_event_type", "balance", "event_count", "l.last_offset", "l.last_partition",
        _station_bucket())


def _merged_totals(old: DataFrame, new: DataFrame) -> DataFrame:
    return (old.unionByName(new).groupBy("station_id")
            .agg(*[F.sum(c).alias(c) for c in new.columns if c != "station_id"]).select("*", _station_bucket()))


class StationViewsJob:
    """Merges the micro-batches of one stream into the station views under ``views_root``."""

    def __init__(self, views_root: str, checkpoint_dir: str, ttl_seconds: float = PENDING_TTL_SECONDS):
        self.tables = IncrementalTables(views_root)
        self.checkpoint_dir = checkpoint_dir
        self.ttl_seconds = ttl_seconds
        self.stream = None

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = configure(batch.sparkSession)
        # The id that Spark gives a stream with its checkpoint.
        self.stream = self.stream or json.loads(read_text(spark, f"{self.checkpoint_dir}/metadata"))["id"]
        last = self.tables.last(spark)
        if last["stream"] != self.stream:
            last = {**last, "folders": {}}
        elif batch_id <= last["batch"]:
            log.info("batch %d is in the views already", batch_id)
            return
        kept = []
        try:
            self._merge(spark, last, batch, batch_id, kept)
        finally:
            for cached in kept:
                cached.unpersist()

    def _merge(self, spark: SparkSession, last: dict, batch: DataFrame, batch_id: int, kept: list[DataFrame]) -> None:
        def keep(df: DataFrame) -> DataFrame:
            kept.append(df.persist())
            return df

        def previous(name: str, schema: str, changes: DataFrame, bucket: Column | str) -> DataFrame:
            touched = [str(r[0]) for r in changes.select(bucket).distinct().collect()]
            return self.tables.read(spark, last, name, schema, touched)

        found = keep(positions(batch))
        applied = previous("applied", APPLIED_SCHEMA, found, "bucket")
        # Dealt out by position, all cores decode, and copies of a record meet.
        new = not_applied(batch.select("partition", "offset", "timestamp", "value"), applied).repartition("partition", "offset")
        records = keep(_checked_records(new).distinct())
        skipped = records.filter("reason is not null")
        for row in skipped.groupBy("reason").count().collect():
            log.warning("batch %d: skipped %d records (%s)", batch_id, row["count"], row["reason"])
        events = records.filter("reason is null")
        state = keep(_station_state(events))
        waiting = previous("ride_halves", HALVES_SCHEMA, events, _ride_bucket())
        now = int(time.time() * 1000)
        rides = keep(with_new_halves(waiting, events, self.ttl_seconds, now))
        ordered = keep(paired_in_log_order(rides, self.ttl_seconds, now))
        changes = trip_changes(rides, ordered)
        totals = keep(trip_totals(trip_legs(_timed(changes)), F.col("sign")))
        self.tables.commit(spark, last, self.stream, batch_id, {
            "station_state": _merged_state(previous("station_state", STATE_SCHEMA, state, _station_bucket()), state),
            "trip_totals": _merged_totals(previous("trip_totals", TOTALS_SCHEMA, totals, _station_bucket()), totals),
            "ride_halves": halves_to_keep(rides, ordered).select("*", _ride_bucket()),
            "applied": with_applied(found, applied),
        }, {
            "trip_changes": changes,
            "skipped": skipped.select("partition", "offset", "log_time", "reason", "field", "raw",
                                      F.lit(batch_id).cast("long").alias("batch_id")),
        })


def start_station_views(log_stream: DataFrame, checkpoint_dir: str, views_root: str, available_now: bool = True,
                        ttl_seconds: float = PENDING_TTL_SECONDS) -> StreamingQuery:
    """Start the view job on a stream of log records, from files or a topic.

    It goes on from the checkpointed offsets, or from the stream's earliest
    records without any, and upserts the station views, trip totals and ranking
    after every batch. ``available_now`` stops it once it has caught up.
    """
    return start_job(log_stream, StationViewsJob(views_root, checkpoint_dir, ttl_seconds).process_batch, checkpoint_dir,
                     available_now)


def start_job(log_stream: DataFrame, process_batch, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Run ``process_batch`` on the micro-batches of :func:`start_station_views`."""
    configure(log_stream.sparkSession)
    writer = log_stream.writeStream.foreachBatch(process_batch).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def replay_log(log_rows: DataFrame, views_root: str) -> None:
    """Make the views under ``views_root`` anew from a stored log, in one go.

    Readers see the former views until all buckets of the new ones are written.
    """
    spark = configure(log_rows.sparkSession)
    tables = IncrementalTables(views_root)
    # Decoded once, then read for the states and for the trips.
    events = stored(decode_events(log_rows), "replayed-events")
    tables.commit(spark, {**tables.last(spark), "folders": {}}, None, 0, {
        "station_state": _station_state(events).select("*", _station_bucket()),
        "trip_totals": trip_totals(trip_legs(pair_rides(ride_halves(events)))).select("*", _station_bucket()),
    }, {})


def read_views(spark: SparkSession, views_root: str) -> DataFrame:
    """The committed views as one row per station with a valid event."""
    tables = IncrementalTables(views_root)
    last = tables.last(spark)
    return station_views(tables.read(spark, last, "station_state", STATE_SCHEMA),
                         tables.read(spark, last, "trip_totals", TOTALS_SCHEMA)).select(*VIEW_COLUMNS)


def read_ranking(spark: SparkSession, views_root: str) -> DataFrame:
    """The activity ranking: ``station_id, score``, as of the same commit as the views."""
    return read_views(spark, views_root).select("station_id", F.col("event_count").cast("double").alias("score"))


def read_trip_changes(spark: SparkSession, views_root: str) -> DataFrame:
    """Every trip added (``sign`` 1) or taken back (-1) so far."""
    return IncrementalTables(views_root).read_added(spark, "trip_changes", CHANGES_SCHEMA)


def read_trips(spark: SparkSession, views_root: str) -> DataFrame:
    """The trips that stand after all changes, each once."""
    standing = (read_trip_changes(spark, views_root).groupBy(*TRIP_FIELDS).agg(F.sum("sign").alias("sign")).filter("sign > 0"))
    return _timed(standing).select(*TRIP_FIELDS, "duration_seconds")


def read_skipped(spark: SparkSession, views_root: str) -> DataFrame:
    """Every record that the job could not use, with the reason and its first batch."""
    return IncrementalTables(views_root).read_added(spark, "skipped", SKIPPED_SCHEMA)
