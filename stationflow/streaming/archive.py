"""An archive of the raw event log in dated storage.

Every record is copied as it is, valid or not, into the folder of its UTC day, so
that history stays available for reports and replays after the log has expired.
Records that the archive holds already are recognised by their log position among
those of the same days. So a batch that is applied again, also one that was
stopped halfway, adds only what is missing.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationflow.session import configure
from stationflow.sources.view_tables import list_names

ARCHIVE_SCHEMA = "topic STRING, partition INT, offset BIGINT, log_date DATE, log_time TIMESTAMP, key BINARY, value BINARY"
POSITION = ["topic", "partition", "offset"]


def read_archive(spark: SparkSession, path: str, first: date | None = None, last: date | None = None) -> DataFrame:
    """Archived records, of the days from ``first`` to ``last`` only if these are given.

    Other days' folders are not read.
    """
    if not list_names(configure(spark), path):
        return spark.createDataFrame([], ARCHIVE_SCHEMA)
    days = spark.read.schema(ARCHIVE_SCHEMA).parquet(path)
    days = days if first is None else days.filter(F.col("log_date") >= F.lit(first))
    days = days if last is None else days.filter(F.col("log_date") <= F.lit(last))
    return days.select(*POSITION, "log_date", "log_time", "key", "value")


def as_log(archive: DataFrame) -> DataFrame:
    """Archived records with the columns of an event log, for a replay."""
    return archive.select(*POSITION, "key", "value", F.col("log_time").alias("timestamp"))


def archive_records(records: DataFrame, path: str) -> None:
    """Add those ``records`` of an event log to the archive that it does not hold yet."""
    rows = records.select(*POSITION, F.to_date("timestamp").alias("log_date"), F.col("timestamp").alias("log_time"), "key", "value")
    span = rows.agg(F.min("log_date").alias("first"), F.max("log_date").alias("last"),
                    F.min("offset").alias("low"), F.max("offset").alias("high")).first()
    if span["first"] is None:
        return
    held = (read_archive(records.sparkSession, path, span["first"], span["last"])
            .filter(F.col("offset").between(span["low"], span["high"])).select(*POSITION))
    # Rebalanced, so that a day gets few files in a small batch and many tasks in a large one.
    (rows.dropDuplicates(POSITION).join(held, POSITION, "left_anti").hint("rebalance", "log_date")
     .write.mode("append").partitionBy("log_date").parquet(path))


def start_archive(log_stream: DataFrame, checkpoint_dir: str, path: str) -> StreamingQuery:
    """Archive all records that the log holds now and that the checkpoint has not seen."""
    configure(log_stream.sparkSession)
    return (log_stream.writeStream.foreachBatch(lambda batch, _: archive_records(batch, path))
            .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
