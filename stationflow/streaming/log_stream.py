"""Streaming sources for the event log.

The log is either a Kafka topic or a folder of Parquet log segments with the
same columns (``topic, partition, offset, key, value, timestamp``). Both
start from the earliest records on a fresh checkpoint and from the
checkpointed offsets after a restart.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.sources.event_log import LOG_SCHEMA
from stationflow.sources.view_tables import _fs


def file_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder as is, and a single
    file as a one-file glob (the source needs a folder or a pattern)."""
    fs, p, _ = _fs(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_log_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a Parquet log (a folder of segments, or one file)."""
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(file_source_path(spark, path))


def read_log_kafka(spark: SparkSession, brokers: str, topic: str, group: str | None = None,
                   max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Stream a Kafka topic from its earliest offsets (needs the Kafka connector)."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", brokers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest"))
    if group:
        reader = reader.option("kafka.group.id", group)
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select("topic", "partition", "offset", "key", "value", "timestamp")


def land_in_log_order(log: DataFrame, folder: str, parts: int) -> Iterator[str]:
    """Write a stored log into ``folder`` as ``parts`` equal spans of log time.

    Yields each span's path once it is written, before the next one is, so that
    a stream over ``folder/*`` can take it as a micro-batch of its own.
    """
    first, last = log.agg(F.min("timestamp"), F.max("timestamp")).first()
    edges = [first + (last - first) * i / parts for i in range(1, parts)] if first else []
    for i, (low, high) in enumerate(zip([None, *edges], [*edges, None])):
        rows = log if low is None else log.filter(F.col("timestamp") >= F.lit(low))
        rows = rows if high is None else rows.filter(F.col("timestamp") < F.lit(high))
        rows.write.parquet(f"{folder}/part-{i:04d}")
        yield f"{folder}/part-{i:04d}"
