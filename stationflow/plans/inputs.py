"""Shared inputs of the queries: valid events, ride halves and trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.operators.pairing import pair_rides, ride_halves
from stationflow.session import configure, table
from stationflow.sources.event_log import decode_events


def event_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(configure(spark), tables_dir, "event_log")


def records_to_decode(log: DataFrame) -> DataFrame:
    """The columns of ``log`` that decoding needs, dealt out by log position.

    Decoding is the costliest step per record, and copies of a record must meet
    anyway. Dealt out first, records are decoded on every core, however the log is
    stored, and their copies collapse without another shuffle.
    """
    return log.select("partition", "offset", "timestamp", "value").repartition("partition", "offset")


def valid_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid events, one row per distinct ``(partition, offset)``."""
    return decode_events(records_to_decode(event_log(spark, tables_dir)))


def halves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ride_halves(valid_events(spark, tables_dir))


def trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All paired trips (no expiry), including those with a null duration."""
    return pair_rides(halves(spark, tables_dir))


def timed_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paired trips whose duration is known."""
    return trips(spark, tables_dir).filter(F.col("duration_seconds").isNotNull())
