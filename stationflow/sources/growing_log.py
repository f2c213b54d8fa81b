"""An event log in storage to which trip files are added, month after month.

The log lies in segments, and one commit adds a segment together with the rejected
lines and the names of the files it came from. So a file is in the log completely or
not at all, and is not added twice. Records keep their place; new ones get offsets
above all others in their log partition and later times than any record before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.operators.positions import with_positions
from stationflow.session import configure
from stationflow.sources.event_log import EVENT_FIELDS, LOG_SCHEMA
from stationflow.sources.trip_csv import bound_lines, classify_lines, rejects, trip_events
from stationflow.sources.view_tables import IncrementalTables

FILES_SCHEMA = "file_name STRING"
REJECTS_SCHEMA = "file_name STRING, line_no BIGINT, reason STRING, raw_value STRING"
LOG_COLUMNS = ("topic", "partition", "offset", "key", "value", "timestamp")
#: Files by name, then events in chronological order, and a start before its end.
ADDING_ORDER = ("file_name", "timestamp", "line_no", "half")


class GrowingLog:
    """The log under ``root``."""

    def __init__(self, root: str, topic: str = "bike-events", partitions: int = 3):
        self.tables = IncrementalTables(root)
        self.topic, self.partitions = topic, partitions

    def records(self, spark: SparkSession) -> DataFrame:
        """All records, with the columns of any event log."""
        return self.tables.read_added(configure(spark), "log", LOG_SCHEMA)

    def rejected_lines(self, spark: SparkSession) -> DataFrame:
        """Lines of the added files that gave no events because of a bad time."""
        return self.tables.read_added(spark, "rejects", REJECTS_SCHEMA)

    def take_over(self, log: DataFrame) -> None:
        """Begin with the records of another log, unchanged. The log must be new."""
        last = self.tables.last(log.sparkSession)
        if last["seq"] >= 0:
            raise ValueError("the log holds records already")
        self.tables.commit(log.sparkSession, last, None, 0, {}, {"log": log.select(*LOG_COLUMNS)})

    def add(self, lines: DataFrame) -> DataFrame:
        """Add the trip files of ``lines`` (``file_name, line_no, line``) that the log does not hold yet.

        Files are added in the order of their names. A station whose records lie in
        one log partition stays there. Returns the new records: ``position`` (1, 2, ...
        in the order added), ``file_name, partition, offset, log_time, key`` and the event fields.
        """
        spark = configure(lines.sparkSession)
        last = self.tables.last(spark)
        known = self.tables.read_added(spark, "files", FILES_SCHEMA)
        files = lines.select("file_name").distinct().join(known, "file_name", "left_anti").checkpoint()
        # Parsed once, then used for the rejects and for the events.
        classified = classify_lines(bound_lines(lines.join(files, "file_name", "left_semi"))).persist()
        try:
            added = self._placed(with_positions(trip_events(classified), list(ADDING_ORDER)), self.records(spark)).checkpoint()
            if not files.isEmpty():
                value = F.to_json(F.struct(*EVENT_FIELDS)).cast("binary").alias("value")
                self.tables.commit(spark, last, None, 0, {}, {
                    "log": added.select(F.lit(self.topic).alias("topic"), "partition", "offset",
                                        F.col("key").cast("binary").alias("key"), value, F.col("log_time").alias("timestamp"))
                    .sortWithinPartitions("partition", "offset"),
                    "rejects": rejects(classified), "files": files})
        finally:
            classified.unpersist()
        return added

    def _placed(self, events: DataFrame, log: DataFrame) -> DataFrame:
        """``events`` with their key, log partition, offset and time, given the ``log`` so far."""
        homes = (log.filter("key is not null").groupBy("key").agg(F.min("partition").alias("home"), F.max("partition").alias("other"))
                 .filter("home = other").select(F.col("key").alias("known_key"), "home"))
        # One row for each log partition.
        ends = log.groupBy("partition").agg(F.max("offset").alias("end")).withColumnRenamed("partition", "ended")
        latest = F.coalesce(log.agg(F.max(F.unix_micros("timestamp"))).scalar(), F.lit(0))
        now = F.unix_micros(F.current_timestamp())
        placed = (events.join(homes, F.col("station_id").cast("binary") == F.col("known_key"), "left")
                  .withColumn("partition", F.coalesce("home", F.pmod(F.xxhash64("station_id"), F.lit(self.partitions)).cast("int"))))
        return placed.join(F.broadcast(ends), F.col("partition") == F.col("ended"), "left").select(
            "position", "file_name", "partition", (F.coalesce("end", F.lit(-1)) + F.col("position")).alias("offset"),
            F.timestamp_micros(F.greatest(latest, now) + F.col("position")).alias("log_time"),
            F.col("station_id").alias("key"), *EVENT_FIELDS)
