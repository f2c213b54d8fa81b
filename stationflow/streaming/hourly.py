"""Hourly station activity on the event log stream.

Two flavours:

* :func:`start_hourly_activity` keeps every hour open: each micro-batch's
  counts per (station, hour) are added into the committed hourly table, so a
  late event updates its old hour and nothing is dropped. The table is the
  window state. It is committed with the positions of the events it counts, so a
  repeated record or batch is not counted twice; a batch rewrites only its days.
* :func:`start_watermarked_hourly` uses Spark's event-time watermark: events
  more than the allowed lateness behind the latest event time seen are
  dropped, and an hour is emitted once, when the watermark passes its end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationflow.functions.times import parse_event_time
from stationflow.operators.station_state import END, START
from stationflow.session import configure
from stationflow.sources.event_log import decode_events
from stationflow.sources.view_tables import IncrementalTables
from stationflow.streaming.applied import APPLIED_SCHEMA, not_applied, positions, with_applied

HOURLY_SCHEMA = ("station_id STRING, window_start TIMESTAMP, starts BIGINT, ends BIGINT, "
                 "others BIGINT, total BIGINT")
COUNTS = ("starts", "ends", "others", "total")


def _counts(events: DataFrame) -> DataFrame:
    t = F.col("event_type")
    timed = events.withColumn("t", parse_event_time(F.col("timestamp"))).filter(F.col("t").isNotNull())
    return (timed.groupBy("station_id", F.date_trunc("hour", "t").alias("window_start"))
            .agg(F.count_if(t == START).cast("long").alias("starts"),
                 F.count_if(t == END).cast("long").alias("ends"),
                 F.count_if(~t.isin(START, END)).cast("long").alias("others"),
                 F.count(F.lit(1)).alias("total")))


class HourlyActivityJob:
    """Adds each micro-batch's hourly counts into an hourly table, in buckets of a day.

    Records are recognised by their log position, so a batch may come twice.
    """

    def __init__(self, table_root: str):
        self.tables = IncrementalTables(table_root)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = configure(batch.sparkSession)
        last = self.tables.last(spark)
        decoded = decode_events(batch).persist()
        found = positions(decoded).persist()
        applied = self._previous(spark, last, "applied", APPLIED_SCHEMA, found)
        events = not_applied(decoded, applied).persist()
        changed = _counts(events).withColumn("bucket", F.to_date("window_start").cast("string")).persist()
        try:
            if not events.isEmpty():
                hourly = self._previous(spark, last, "hourly", HOURLY_SCHEMA, changed)
                merged = (hourly.unionByName(changed.drop("bucket")).groupBy("station_id", "window_start")
                          .agg(*[F.sum(c).alias(c) for c in COUNTS])
                          .withColumn("bucket", F.to_date("window_start").cast("string")))
                self.tables.commit(spark, last, None, batch_id, {"hourly": merged, "applied": with_applied(found, applied)}, {})
        finally:
            for cached in (changed, events, found, decoded):
                cached.unpersist()

    def _previous(self, spark: SparkSession, last: dict, name: str, schema: str, changes: DataFrame) -> DataFrame:
        touched = [r["bucket"] for r in changes.select("bucket").distinct().collect()]
        return self.tables.read(spark, last, name, schema, touched)


def start_hourly_activity(log_stream: DataFrame, checkpoint_dir: str, table_root: str) -> StreamingQuery:
    """Maintain hourly per-station counts, updating earlier hours on late events."""
    configure(log_stream.sparkSession)
    job = HourlyActivityJob(table_root)
    return (log_stream.writeStream
            .foreachBatch(job.process_batch)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


def read_hourly(spark: SparkSession, table_root: str) -> DataFrame:
    tables = IncrementalTables(table_root)
    return tables.read(spark, tables.last(spark), "hourly", HOURLY_SCHEMA)


def watermarked_hourly(stream: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Hourly per-station counts that finalize hours behind an event-time
    watermark; events later than ``lateness`` are dropped. Repeated rows of a
    log position are dropped within the same watermark, so that state is
    bounded too."""
    ev = decode_events(stream, distinct=False)
    timed = (ev.withColumn("t", parse_event_time(F.col("timestamp"))).filter(F.col("t").isNotNull())
             .withWatermark("t", lateness)
             .dropDuplicatesWithinWatermark(["partition", "offset"]))
    t = F.col("event_type")
    return (timed.groupBy("station_id", F.window("t", "1 hour").alias("w"))
            .agg(F.count_if(t == START).cast("long").alias("starts"),
                 F.count_if(t == END).cast("long").alias("ends"),
                 F.count_if(~t.isin(START, END)).cast("long").alias("others"),
                 F.count(F.lit(1)).alias("total"))
            .select("station_id", F.col("w.start").alias("window_start"), *COUNTS))


def start_watermarked_hourly(log_stream: DataFrame, checkpoint_dir: str, output_dir: str,
                             lateness: str = "2 hours") -> StreamingQuery:
    """Append finalized hourly counts to Parquet as the watermark passes them."""
    configure(log_stream.sparkSession)
    out = watermarked_hourly(log_stream, lateness)
    return (out.writeStream.outputMode("append").format("parquet")
            .option("path", output_dir).option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())
