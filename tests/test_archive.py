"""The archive holds every raw record once, however often it comes."""

from __future__ import annotations

from stationflow.streaming.archive import archive_records, as_log, read_archive, start_archive
from stationflow.streaming.log_stream import land_in_log_order, read_log_files


def _rows(df):
    return sorted(df.collect(), key=repr)


def test_archive_of_a_stream_that_restarts(spark, odd_dir, scratch):
    log, path = spark.read.parquet(f"{odd_dir}/event_log.parquet"), f"{scratch}/archive"
    for part in land_in_log_order(log, f"{scratch}/log", 2):
        start_archive(read_log_files(spark, f"{scratch}/log/*"), f"{scratch}/checkpoint", path).awaitTermination()
        archive_records(spark.read.parquet(part), path)  # the same batch once more
    archive = read_archive(spark, path)
    once = log.dropDuplicates(["topic", "partition", "offset"])
    assert _rows(as_log(archive)) == _rows(once.select("topic", "partition", "offset", "key", "value", "timestamp"))


def test_one_day_is_read_alone(spark, odd_dir, scratch):
    log, path = spark.read.parquet(f"{odd_dir}/event_log.parquet"), f"{scratch}/archive"
    archive_records(log.limit(0), path)
    assert read_archive(spark, path).isEmpty()
    archive_records(log, path)
    day = read_archive(spark, path).selectExpr("min(log_date)").first()[0]
    one = read_archive(spark, path, day, day)
    assert one.count() == log.filter(f"to_date(timestamp) = '{day}'").select("topic", "partition", "offset").distinct().count() > 0
    assert "PartitionFilters: [isnotnull(log_date" in one._jdf.queryExecution().toString()
