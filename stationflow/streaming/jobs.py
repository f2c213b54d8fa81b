"""The streaming queries run to completion over a stored log.

Each starts its stream with an ``availableNow`` trigger over the log table,
waits until the stream has consumed everything, and returns the resulting
view. Checkpoints and outputs go to a fresh folder under the session's
checkpoint root.
"""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.session import configure, table, work_dir
from stationflow.streaming.archive import read_archive, start_archive
from stationflow.streaming.hourly import HOURLY_SCHEMA, read_hourly, start_hourly_activity, start_watermarked_hourly
from stationflow.streaming.log_stream import land_in_log_order, read_log_files
from stationflow.streaming.station_views import (
    StationViewsJob,
    read_ranking,
    read_skipped,
    read_trips,
    read_views,
    start_job,
    start_station_views,
)


def _log_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_log_files(configure(spark), f"{tables_dir.rstrip('/')}/event_log.parquet")


def _caught_up_views(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Run the view job over the log until it has caught up; returns the views root."""
    root = work_dir(spark, name)
    start_station_views(_log_stream(spark, tables_dir), f"{root}/checkpoint", f"{root}/views").awaitTermination()
    return f"{root}/views"


def station_views_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station views kept by the streaming job after reading the whole log."""
    return read_views(spark, _caught_up_views(spark, tables_dir, "stream-views"))


class _Stopped(Exception):
    """Stops a stream after its views are written and before Spark notes the batch as done."""


def _stopping(job: StationViewsJob):
    def process_batch(batch: DataFrame, batch_id: int) -> None:
        job.process_batch(batch, batch_id)
        raise _Stopped
    return process_batch


def station_views_restart(spark: SparkSession, tables_dir: str, parts: int = 3) -> DataFrame:
    """Station views of a job that is stopped in every micro-batch and restarts.

    The log arrives in ``parts``. For each, the job stops between the write of the
    views and the commit of the stream; started again from its checkpoint, it is
    given the same micro-batch once more.
    """
    root = work_dir(configure(spark), "stream-restart")
    checkpoint, views = f"{root}/checkpoint", f"{root}/views"
    for _ in land_in_log_order(table(spark, tables_dir, "event_log"), f"{root}/log", parts):
        stream = read_log_files(spark, f"{root}/log/*")
        try:
            start_job(stream, _stopping(StationViewsJob(views, checkpoint)), checkpoint).awaitTermination()
        except StreamingQueryException as stopped:
            if _Stopped.__name__ not in str(stopped):
                raise
        start_station_views(stream, checkpoint, views).awaitTermination()
    return read_views(spark, views)


def event_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw record of the log, copied to dated storage by a stream."""
    root = work_dir(spark, "event-archive")
    start_archive(_log_stream(spark, tables_dir), f"{root}/checkpoint", f"{root}/archive").awaitTermination()
    return read_archive(spark, f"{root}/archive")


def stream_event_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that the streaming job skipped, each once, with the reason."""
    return read_skipped(spark, _caught_up_views(spark, tables_dir, "stream-skipped"))


def stream_paired_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips found by the streaming job as their halves meet, each once."""
    return read_trips(spark, _caught_up_views(spark, tables_dir, "stream-trips"))


def stream_busiest_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest station of the ranking kept by the streaming job; of several, the greatest id."""
    ranking = read_ranking(spark, _caught_up_views(spark, tables_dir, "stream-busiest"))
    return (ranking.orderBy(F.desc("score"), F.col("station_id").cast("binary").desc()).limit(1)
            .select("station_id", F.col("score").cast("long").alias("event_count")))


def stream_hourly_station_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly per-station counts kept by the stream, with late events
    updating earlier hours."""
    root = work_dir(spark, "stream-hourly")
    start_hourly_activity(_log_stream(spark, tables_dir), f"{root}/checkpoint", f"{root}/hourly").awaitTermination()
    return read_hourly(spark, f"{root}/hourly")


def watermark_late_drop(spark: SparkSession, tables_dir: str, lateness: str = "2 hours", parts: int = 8) -> DataFrame:
    """Hourly per-station counts finalized behind a two-hour watermark.

    The log arrives in ``parts`` in the order of log time. An event more than
    ``lateness`` older than the latest one of the parts before is dropped, and
    hours that no watermark has passed yet are not in the result.
    """
    root = work_dir(configure(spark), "stream-watermark")
    for _ in land_in_log_order(table(spark, tables_dir, "event_log"), f"{root}/log", parts):
        start_watermarked_hourly(read_log_files(spark, f"{root}/log/*"), f"{root}/checkpoint", f"{root}/out",
                                 lateness).awaitTermination()
    return spark.read.schema(HOURLY_SCHEMA).parquet(f"{root}/out")
