"""Trip CSV jobs: ingest to the event log, rejects, JSON-lines export, the
typed trip table, duplicate rides and station views built straight from CSV.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.operators.positions import with_positions
from stationflow.plans.views import views_from_events
from stationflow.session import configure, table, work_dir
from stationflow.sources.event_log import EVENT_FIELDS
from stationflow.sources.growing_log import GrowingLog
from stationflow.sources.trip_csv import (
    EVENT_ORDER,
    HEADER_FIELDS,
    bound_lines,
    classify_lines,
    read_csv_lines,
    rejects,
    trip_events,
    typed_trips,
)

DEFAULT_TOPIC = "bike-events"
DEFAULT_LOG_PARTITIONS = 3


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table of lines, dealt out so that the lines of one file are parsed on every core."""
    return table(configure(spark), tables_dir, "trip_csv_lines").repartition("file_name", "line_no")


def classified_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines of the trip files with their fields bound, times parsed and faults named."""
    return classify_lines(bound_lines(_lines(spark, tables_dir)))


def positioned_events(classified: DataFrame) -> DataFrame:
    """Trip events numbered 1, 2, ... in chronological order: by time text,
    then file, line, and start before end. Repeated lines repeat events."""
    return with_positions(trip_events(classified), list(EVENT_ORDER))


def event_json(events: DataFrame):
    """The event's seven fields as one JSON object, in the documented order."""
    return F.to_json(F.struct(*[F.col(f) for f in EVENT_FIELDS]))


def publish_events(events: DataFrame, log_path: str, topic: str = DEFAULT_TOPIC,
                   partitions: int = DEFAULT_LOG_PARTITIONS) -> None:
    """Write positioned events as a keyed JSON log.

    Each event is keyed by its station id and lands in the log partition the
    key hashes to, so a station's events stay in one partition; offsets are
    the event positions, which increase in publishing order within every
    partition (gaps are allowed, as in any log). Log times rise with the
    position too, by a microsecond, so the order holds across partitions.
    """
    log = events.select(
        F.lit(topic).alias("topic"),
        F.pmod(F.xxhash64("station_id"), F.lit(partitions)).cast("int").alias("partition"),
        F.col("position").alias("offset"),
        F.col("station_id").cast("binary").alias("key"),
        event_json(events).cast("binary").alias("value"),
        F.timestamp_micros(F.unix_micros(F.current_timestamp()) + F.col("position")).alias("timestamp"))
    log.sortWithinPartitions("partition", "offset").write.mode("errorifexists").parquet(log_path)


def ingest_trip_csv(lines: DataFrame, log_path: str, rejects_path: str, topic: str = DEFAULT_TOPIC,
                    partitions: int = DEFAULT_LOG_PARTITIONS) -> DataFrame:
    """Ingest trip CSV lines into an event log.

    Binds every file's fields by its header (failing on a missing used
    column), writes rejected lines with their reason to ``rejects_path``,
    publishes the events to ``log_path`` and returns the positioned events.
    """
    # Parsed once, then used for the rejects and for the events.
    classified = classify_lines(bound_lines(lines)).persist()
    try:
        rejects(classified).write.mode("errorifexists").parquet(rejects_path)
        events = positioned_events(classified)
        publish_events(events, log_path, topic, partitions)
    finally:
        classified.unpersist()
    return events.select("position", *EVENT_FIELDS)


def ingest_trip_files(spark: SparkSession, paths: str | list[str], log_path: str, rejects_path: str,
                      topic: str = DEFAULT_TOPIC, partitions: int = DEFAULT_LOG_PARTITIONS) -> DataFrame:
    """:func:`ingest_trip_csv` straight from CSV files, each with its own header."""
    return ingest_trip_csv(read_csv_lines(configure(spark), paths), log_path, rejects_path, topic, partitions)


def trip_csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turn the trip CSV lines into chronological start and end events and
    publish them to a keyed event log."""
    configure(spark)
    out = work_dir(spark, "ingest")
    return ingest_trip_csv(_lines(spark, tables_dir), f"{out}/log", f"{out}/rejects")


def trip_log_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the trip files to a log that holds records already, then add them
    again, which changes nothing. Returns the records added."""
    log = GrowingLog(work_dir(configure(spark), "growing-log"), DEFAULT_TOPIC, DEFAULT_LOG_PARTITIONS)
    log.take_over(table(spark, tables_dir, "event_log"))
    lines = _lines(spark, tables_dir)
    return log.add(lines).unionByName(log.add(lines))


def trip_csv_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept trip lines whose start or end time does not parse, with the reason."""
    return rejects(classified_lines(spark, tables_dir))


def export_jsonl(events: DataFrame, path: str) -> DataFrame:
    """Write positioned events as JSON lines, in position order; returns
    ``position, json``. Part files are numbered in position order.

    ``events`` come from :func:`positioned_events`, whose partitions follow each
    other in position order already.
    """
    out = events.select("position", event_json(events).alias("json"))
    out.sortWithinPartitions("position").select("json").write.mode("errorifexists").text(path)
    return out


def event_jsonl_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ingested events as JSON lines instead of a published log."""
    events = positioned_events(classified_lines(spark, tables_dir))
    return export_jsonl(events, work_dir(spark, "jsonl") + "/events")


def trip_csv_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept trip lines as a typed table, written out and read back."""
    path = work_dir(spark, "typed-trips") + "/trips"
    typed_trips(classified_lines(spark, tables_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def trip_csv_duplicate_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ride ids on two or more kept lines, and whether the copies match.

    Copies are identical when all thirteen stripped header fields agree; the
    check compares the least and greatest field tuple per ride, so it needs
    no per-ride collection.
    """
    classified = classified_lines(spark, tables_dir)
    k = classified.filter(~F.col("dropped") & F.col("reason").isNull())
    fields = F.struct(*[F.col(f) for f in HEADER_FIELDS])
    g = k.groupBy("ride_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("file_name").alias("files"),
        (F.min(fields) == F.max(fields)).alias("identical"),
        F.min(F.struct("file_name", "line_no")).alias("first"))
    return (g.filter(F.col("lines") >= 2)
            .select("ride_id", "lines", "files", "identical",
                    F.col("first.file_name").alias("first_file"), F.col("first.line_no").alias("first_line")))


def csv_station_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station views built straight from the trip CSV lines in one batch.

    Events arrive in position order: the position stands in for the log
    offset, so the same view operators apply.
    """
    events = positioned_events(classified_lines(spark, tables_dir))
    as_log = events.select(
        F.timestamp_seconds(F.lit(0)).alias("log_time"), F.lit(0).alias("partition"),
        F.col("position").alias("offset"), *EVENT_FIELDS)
    return views_from_events(as_log)
