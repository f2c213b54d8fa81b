"""Reports on the event log itself: decoding, quarantine, redelivery, skew,
offset gaps, schema drift and delivery lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationflow.functions.times import parse_event_time
from stationflow.plans.inputs import event_log, records_to_decode, valid_events
from stationflow.session import work_dir
from stationflow.sources.event_log import (
    EVENT_FIELDS,
    REQUIRED_FIELDS,
    VALID_EVENTS_SQL,
    classify,
    distinct_records,
    quarantine,
)

# Reference statements (DuckDB, over the tables as views of the same names).
DECODED_EVENTS_SQL = "WITH " + VALID_EVENTS_SQL + """
SELECT "partition", "offset", log_time, ride_id, event_type, station_id, station_name, rideable_type,
       member_casual, "timestamp" FROM valid
"""

EVENT_QUARANTINE_SQL = """
WITH records AS (
  SELECT DISTINCT ON ("partition", "offset") "partition", "offset", "timestamp" AS log_time, value FROM event_log
),
texts AS (SELECT *, try(decode(value)) AS raw FROM records),
checked AS (SELECT *, raw IS NOT NULL AND json_valid(raw) AS ok FROM texts),
typed AS (
  SELECT *,
    CASE WHEN ok THEN json_type(raw) END AS top,
    CASE WHEN ok AND json_type(raw) = 'OBJECT' THEN
      CASE WHEN NOT coalesce(json_type(raw, '$.ride_id') = 'VARCHAR' AND json_extract_string(raw, '$.ride_id') <> '', false) THEN 'ride_id'
           WHEN NOT coalesce(json_type(raw, '$.event_type') = 'VARCHAR' AND json_extract_string(raw, '$.event_type') <> '', false) THEN 'event_type'
           WHEN NOT coalesce(json_type(raw, '$.station_id') = 'VARCHAR' AND json_extract_string(raw, '$.station_id') <> '', false) THEN 'station_id'
           WHEN NOT coalesce(json_type(raw, '$.timestamp') = 'VARCHAR' AND json_extract_string(raw, '$.timestamp') <> '', false) THEN 'timestamp'
      END END AS bad_field
  FROM checked
)
SELECT "partition", "offset", log_time,
       CASE WHEN NOT ok THEN 'not_json' WHEN top <> 'OBJECT' THEN 'not_object' ELSE 'missing_field' END AS reason,
       bad_field AS field, raw
FROM typed WHERE NOT ok OR top <> 'OBJECT' OR bad_field IS NOT NULL
"""

LOG_DELIVERY_LAG_SQL = "WITH " + VALID_EVENTS_SQL + """,
timed AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp",
                   '\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}(:\\d{2}(\\.\\d{1,6})?)?(Z|[+-]\\d{2}:?\\d{2})?')
            THEN TRY_CAST("timestamp" AS TIMESTAMPTZ) END AS t
  FROM valid
),
lags AS (SELECT CAST(t AS DATE) AS event_date, (epoch_us(log_time) - epoch_us(t)) / 1e6 AS lag
         FROM timed WHERE t IS NOT NULL)
SELECT event_date, COUNT(*) AS events, AVG(lag) AS mean_lag_seconds, MAX(lag) AS max_lag_seconds,
       COUNT(*) FILTER (WHERE lag > 3600) AS late_1h, COUNT(*) FILTER (WHERE lag > 86400) AS late_24h
FROM lags GROUP BY event_date
"""

KEY_SKEW_REPORT_SQL = """
WITH records AS (SELECT DISTINCT ON ("partition", "offset") key FROM event_log),
counts AS (SELECT decode(key) AS key, COUNT(*) AS records FROM records GROUP BY decode(key))
SELECT CAST(row_number() OVER (ORDER BY records DESC, key ASC NULLS LAST) AS INTEGER) AS rank, key, records,
       records / SUM(records) OVER () AS share
FROM counts QUALIFY rank <= 20
"""

OFFSET_GAP_REPORT_SQL = """
WITH records AS (
  SELECT "partition", "offset", COUNT(*) AS n, MIN("timestamp") AS t0, MAX("timestamp") AS t1
  FROM event_log GROUP BY "partition", "offset"
)
SELECT "partition", MIN("offset") AS min_offset, MAX("offset") AS max_offset, COUNT(*) AS records,
       MAX("offset") - MIN("offset") + 1 - COUNT(*) AS missing,
       CAST(SUM(n) - COUNT(*) AS BIGINT) AS repeated_rows, MIN(t0) AS first_time, MAX(t1) AS last_time
FROM records GROUP BY "partition"
"""


def decoded_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid events decoded from the log, one row per record."""
    return valid_events(spark, tables_dir)


def write_quarantine(log: DataFrame, path: str) -> DataFrame:
    """Write the records that are not valid events to a dead-letter table."""
    quarantine(log).write.mode("errorifexists").parquet(path)
    return log.sparkSession.read.parquet(path)


def event_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that cannot be decoded or lack a required field, with the
    reason, written to a dead-letter table and read back."""
    path = work_dir(spark, "quarantine") + "/records"
    return write_quarantine(records_to_decode(event_log(spark, tables_dir)), path)


def deduplicate_log(log: DataFrame) -> DataFrame:
    """Collapse redelivered copies: one row per distinct (topic, key, value).

    Keeps the copy with the smallest ``(timestamp, partition, offset)`` and
    counts the copies. Grouping is a partial aggregation, so a value
    redelivered very many times is combined before the shuffle.
    """
    records = distinct_records(log)
    first = F.min(F.struct("timestamp", "partition", "offset"))
    g = records.groupBy("topic", "key", "value").agg(first.alias("f"), F.count(F.lit(1)).alias("copies"))
    return g.select("topic", F.col("f.partition").alias("partition"), F.col("f.offset").alias("offset"),
                    "key", "value", F.col("f.timestamp").alias("timestamp"), "copies")


def deduplicated_event_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log without redelivered copies, written out and read back."""
    path = work_dir(spark, "dedup-log") + "/log"
    deduplicate_log(event_log(spark, tables_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def redelivered_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values seen at two or more log positions, with the first delivery and
    the time between the first and last copy."""
    records = distinct_records(event_log(spark, tables_dir)).filter(F.col("value").isNotNull())
    g = records.groupBy("value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("timestamp", "partition", "offset")).alias("f"),
        F.max("timestamp").alias("last"))
    return (g.filter(F.col("copies") >= 2)
            .select(F.make_valid_utf8(F.col("value").cast("string")).alias("value"), "copies",
                    F.col("f.partition").alias("first_partition"), F.col("f.offset").alias("first_offset"),
                    ((F.unix_micros("last") - F.unix_micros(F.col("f.timestamp"))) / F.lit(1e6))
                    .alias("span_seconds")))


def key_skew_report(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` hottest log keys and their share of all records."""
    records = distinct_records(event_log(spark, tables_dir)).select(F.col("key").cast("string").alias("key"))
    counts = records.groupBy("key").agg(F.count(F.lit(1)).alias("records"))
    total = counts.agg(F.sum("records")).scalar()
    order = [F.col("records").desc(), F.col("key").asc_nulls_last()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "key", "records", (F.col("records") / total).alias("share"))


def offset_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log partition: offset range, records, missing offsets and repeats."""
    log = event_log(spark, tables_dir)
    per_offset = log.groupBy("partition", "offset").agg(
        F.count(F.lit(1)).alias("rows"), F.min("timestamp").alias("t0"), F.max("timestamp").alias("t1"))
    g = per_offset.groupBy("partition").agg(
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("records"), F.sum("rows").alias("rows"),
        F.min("t0").alias("first_time"), F.max("t1").alias("last_time"))
    return g.select("partition", "min_offset", "max_offset", "records",
                    (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing"),
                    (F.col("rows") - F.col("records")).cast("long").alias("repeated_rows"),
                    "first_time", "last_time")


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undocumented top-level fields in valid events: how many records carry
    each and the longest value, measured as compact JSON text."""
    valid = classify(records_to_decode(event_log(spark, tables_dir))).filter(F.col("reason").isNull())
    as_map = F.variant_get(F.col("json"), "$", "map<string,variant>")
    fields = (valid.select("partition", "offset", F.explode(as_map).alias("field", "v"))
              .filter(~F.col("field").isin(*EVENT_FIELDS))
              .select("partition", "offset", "field", F.length(F.to_json("v")).alias("len")))
    per_record = fields.groupBy("partition", "offset", "field").agg(F.max("len").alias("len"))
    return (per_record.groupBy("field")
            .agg(F.count(F.lit(1)).alias("records"), F.max("len").cast("long").alias("max_length")))


def log_delivery_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC event date: events, mean and max delivery lag, and how many
    arrived over an hour or a day after their event time."""
    ev = valid_events(spark, tables_dir).withColumn("t", parse_event_time(F.col("timestamp")))
    ev = ev.filter(F.col("t").isNotNull()).withColumn(
        "lag", (F.unix_micros("log_time") - F.unix_micros("t")) / F.lit(1e6))
    return (ev.groupBy(F.to_date("t").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.avg("lag").alias("mean_lag_seconds"),
                 F.max("lag").alias("max_lag_seconds"),
                 F.count_if(F.col("lag") > 3600).cast("long").alias("late_1h"),
                 F.count_if(F.col("lag") > 86400).cast("long").alias("late_24h")))


def log_health(log: DataFrame) -> DataFrame:
    """Per log partition and hour: records, invalid ones, greatest delivery lag and longest wait.

    A wait is the time since the partition's record before, in whatever hour
    that was. Waits are found within each minute first and then between
    minutes, so no task sorts a whole log partition.
    """
    event_time = parse_event_time(F.when(F.col("reason").isNull(), F.col("vals.timestamp")))
    records = (classify(log).select("partition", "offset", F.unix_micros("timestamp").alias("at"),
                                    F.col("reason").isNotNull().alias("bad"), F.unix_micros(event_time).alias("event_at"))
               .distinct().withColumn("minute", F.floor(F.col("at") / 60_000_000)))
    within = Window.partitionBy("partition", "minute").orderBy("at")
    minutes = (records.withColumn("wait", F.col("at") - F.lag("at").over(within)).groupBy("partition", "minute")
               .agg(F.count(F.lit(1)).alias("records"), F.count_if("bad").alias("invalid"), F.max("wait").alias("wait"),
                    F.max(F.col("at") - F.col("event_at")).alias("lag"), F.min("at").alias("first"), F.max("at").alias("last")))
    before = F.lag("last").over(Window.partitionBy("partition").orderBy("minute"))
    return (minutes.withColumn("wait", F.greatest("wait", F.col("first") - before))
            .groupBy("partition", F.timestamp_seconds(F.floor(F.col("minute") / 60) * 3600).alias("hour_start"))
            .agg(F.sum("records").alias("records"), F.sum("invalid").alias("invalid"),
                 (F.max("lag") / 1e6).alias("max_lag_seconds"), (F.max("wait") / 1e6).alias("idle_seconds")))


def log_health_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Is the log keeping up, are there errors, did a partition stand still: hour by hour."""
    return log_health(event_log(spark, tables_dir))


def schema_versions(log: DataFrame) -> DataFrame:
    """Every set of top-level field names and types among the log's JSON objects,
    with its number of records, first and last time, and whether the view job can
    read such events."""
    objects = classify(log).filter("reason is null or reason = 'missing_field'")
    members = F.map_entries(F.variant_get("json", "$", "map<string,variant>"))

    def typed(member):
        kind = F.schema_of_variant(member["value"])
        name = (F.when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null")
                .when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").otherwise("number"))
        return F.struct(member["key"].alias("name"), name.alias("type"))

    shapes = objects.select("partition", "offset", "timestamp", F.array_sort(F.transform(members, typed)).alias("shape")).distinct()
    readable = F.lit(True)
    for field in REQUIRED_FIELDS:
        readable &= F.array_contains("shape", F.struct(F.lit(field).alias("name"), F.lit("string").alias("type")))
    text = F.array_join(F.transform("shape", lambda m: F.concat(m["name"], F.lit(":"), m["type"])), ",")
    return (shapes.groupBy(text.alias("schema"), readable.alias("readable"))
            .agg(F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"))
            .select("schema", "records", "first_time", "last_time", "readable"))


def event_schema_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every shape of event that producers have sent, since when, and whether it is readable."""
    return schema_versions(event_log(spark, tables_dir))
