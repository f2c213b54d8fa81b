"""Station views in batch: rebuild, as-of, and the update changelogs.

The views are two tables keyed by station -- station state (last event,
balance, event count) and trip totals (duration sums and counts per
direction) -- plus the activity ranking, which is the state view's event
count. A rebuild replays the whole log as one batch and publishes all three
as one new version, so readers switch over atomically.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.operators.pairing import pair_rides, ride_halves, trip_legs
from stationflow.operators.running import hour_chunk, offset_chunk, running_totals
from stationflow.operators.station_state import (
    VIEW_COLUMNS,
    balance_delta,
    station_state,
    station_views,
    trip_totals,
)
from stationflow.plans.inputs import event_log, records_to_decode, valid_events
from stationflow.session import work_dir
from stationflow.sources.event_log import decode_events
from stationflow.streaming.station_views import read_views, replay_log
from stationflow.plans.trips import PAIRED_TRIPS_CTE
from stationflow.sources.event_log import VALID_EVENTS_SQL

# Reference statements (DuckDB, over the tables as views of the same names).
STATION_VIEWS_REBUILD_SQL = "WITH RECURSIVE " + PAIRED_TRIPS_CTE + """,
state AS (
  SELECT station_id,
         arg_max("timestamp", "offset" * 1000000 + "partition") AS last_timestamp,
         arg_max(event_type, "offset" * 1000000 + "partition") AS last_event_type,
         CAST(SUM(CASE event_type WHEN 'trip_end' THEN 1 WHEN 'trip_start' THEN -1 ELSE 0 END) AS BIGINT) AS balance,
         COUNT(*) AS event_count
  FROM valid GROUP BY station_id
),
legs AS (
  SELECT start_station_id AS station_id, 'depart' AS role, duration_seconds FROM timed
  WHERE duration_seconds IS NOT NULL
  UNION ALL
  SELECT end_station_id, 'arrive', duration_seconds FROM timed WHERE duration_seconds IS NOT NULL
),
totals AS (
  SELECT station_id,
         CAST(coalesce(SUM(duration_seconds) FILTER (WHERE role = 'depart'), 0) AS BIGINT) AS depart_sum,
         COUNT(*) FILTER (WHERE role = 'depart') AS depart_count,
         CAST(coalesce(SUM(duration_seconds) FILTER (WHERE role = 'arrive'), 0) AS BIGINT) AS arrive_sum,
         COUNT(*) FILTER (WHERE role = 'arrive') AS arrive_count
  FROM legs GROUP BY station_id
)
SELECT s.station_id, s.last_timestamp, s.last_event_type, s.balance, s.event_count,
       coalesce(t.depart_sum, 0) AS depart_sum, coalesce(t.depart_count, 0) AS depart_count,
       coalesce(t.arrive_sum, 0) AS arrive_sum, coalesce(t.arrive_count, 0) AS arrive_count
FROM state s LEFT JOIN totals t ON s.station_id = t.station_id
"""

TRIP_TOTALS_CHANGELOG_SQL = "WITH RECURSIVE " + PAIRED_TRIPS_CTE + """,
legs AS (
  SELECT start_station_id AS station_id, ride_id, trip_no, 'depart' AS role, 0 AS role_order, duration_seconds,
         done_lt, done_part, done_off FROM timed WHERE duration_seconds IS NOT NULL
  UNION ALL
  SELECT end_station_id, ride_id, trip_no, 'arrive', 1, duration_seconds, done_lt, done_part, done_off
  FROM timed WHERE duration_seconds IS NOT NULL
)
SELECT station_id, ride_id, trip_no, role,
       CAST(SUM(CASE WHEN role = 'depart' THEN duration_seconds ELSE 0 END) OVER w AS BIGINT) AS depart_sum,
       CAST(SUM(CASE WHEN role = 'depart' THEN 1 ELSE 0 END) OVER w AS BIGINT) AS depart_count,
       CAST(SUM(CASE WHEN role = 'arrive' THEN duration_seconds ELSE 0 END) OVER w AS BIGINT) AS arrive_sum,
       CAST(SUM(CASE WHEN role = 'arrive' THEN 1 ELSE 0 END) OVER w AS BIGINT) AS arrive_count
FROM legs
WINDOW w AS (PARTITION BY station_id ORDER BY done_lt, done_part, done_off, role_order
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

VIEWS_AS_OF_TIME_SQL = STATION_VIEWS_REBUILD_SQL.replace(
    "FROM event_log", "FROM (SELECT * FROM event_log WHERE \"timestamp\" <= TIMESTAMPTZ '2026-04-15 00:00:00+00')")

STATION_STATE_CHANGELOG_SQL = "WITH " + VALID_EVENTS_SQL + """
SELECT station_id, "partition", "offset",
       CAST(SUM(CASE event_type WHEN 'trip_end' THEN 1 WHEN 'trip_start' THEN -1 ELSE 0 END)
            OVER w AS BIGINT) AS balance,
       COUNT(*) OVER w AS event_count,
       "timestamp" AS last_timestamp, event_type AS last_event_type
FROM valid
WINDOW w AS (PARTITION BY station_id ORDER BY "offset", "partition"
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def views_from_events(events: DataFrame) -> DataFrame:
    """Both station views from valid events, one row per station."""
    legs = trip_legs(pair_rides(ride_halves(events)))
    return station_views(station_state(events), trip_totals(legs)).select(*VIEW_COLUMNS)


def station_views_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild lost views by replaying the whole log as one batch.

    The views are those of the streaming job, which can continue on them.
    """
    root = work_dir(spark, "views-rebuild")
    replay_log(records_to_decode(event_log(spark, tables_dir)), root)
    return read_views(spark, root)


def views_as_of_time(spark: SparkSession, tables_dir: str,
                     cutoff: str | datetime = "2026-04-15T00:00:00Z") -> DataFrame:
    """The views as they stood once the log was read up to log time ``cutoff``.

    The cutoff filter is on the raw log's timestamp column, so it reaches the
    Parquet scan as a pushed filter.
    """
    log = event_log(spark, tables_dir)
    cut = F.lit(cutoff).cast("timestamp") if isinstance(cutoff, str) else F.lit(cutoff)
    return views_from_events(decode_events(records_to_decode(log.filter(F.col("timestamp") <= cut))))


def station_state_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid event, its station's running balance and count so far.

    Events are ordered per station by ``(offset, partition)``; the running
    sums are computed chunk-wise over offset ranges so a hot station is spread
    across tasks.
    """
    ev = valid_events(spark, tables_dir)
    out = running_totals(
        ev, ["station_id"], ["offset", "partition"], offset_chunk("offset"),
        {"balance": balance_delta(), "event_count": F.lit(1).cast("long")})
    return out.select("station_id", "partition", "offset", "balance", "event_count",
                      F.col("timestamp").alias("last_timestamp"),
                      F.col("event_type").alias("last_event_type"))


def trip_totals_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trip leg, its station's running departure and arrival totals.

    Legs are ordered per station by the arrival of the half that completed
    the trip, the depart leg first; chunks are hours of that arrival.
    """
    legs = trip_legs(pair_rides(ride_halves(valid_events(spark, tables_dir))))
    legs = legs.withColumn("_role_order", F.when(F.col("role") == "depart", 0).otherwise(1))
    dep = F.col("role") == "depart"
    arr = F.col("role") == "arrive"
    out = running_totals(
        legs, ["station_id"], ["done_log_time", "done_partition", "done_offset", "_role_order"],
        hour_chunk("done_log_time"),
        {"depart_sum": F.when(dep, F.col("duration_seconds")).otherwise(0),
         "depart_count": F.when(dep, 1).otherwise(0),
         "arrive_sum": F.when(arr, F.col("duration_seconds")).otherwise(0),
         "arrive_count": F.when(arr, 1).otherwise(0)})
    return out.select("station_id", "ride_id", "trip_no", "role",
                      "depart_sum", "depart_count", "arrive_sum", "arrive_count")


def _as_text(col: str):
    return F.col(col).cast("string")


def view_update_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both changelogs as one tagged stream of absolute view updates.

    Each row names its store key and carries its fields as text, ready for a
    key-value store; ``activity_score`` feeds the ranking.
    """
    state = station_state_changelog(spark, tables_dir).select(
        F.lit("station_state").alias("kind"),
        F.concat_ws(":", _as_text("partition"), _as_text("offset")).alias("ref"),
        "station_id",
        F.concat(F.lit("station:"), F.col("station_id"), F.lit(":state")).alias("view_key"),
        F.create_map(F.lit("last_timestamp"), F.col("last_timestamp"),
                     F.lit("last_event_type"), F.col("last_event_type"),
                     F.lit("balance"), _as_text("balance"),
                     F.lit("event_count"), _as_text("event_count")).alias("fields"),
        F.col("event_count").alias("activity_score"))
    totals = trip_totals_changelog(spark, tables_dir).select(
        F.lit("trip_stats").alias("kind"),
        F.concat_ws(":", F.col("ride_id"), _as_text("trip_no"), F.col("role")).alias("ref"),
        "station_id",
        F.concat(F.lit("station:"), F.col("station_id"), F.lit(":trip_stats")).alias("view_key"),
        F.create_map(F.lit("depart_sum"), _as_text("depart_sum"),
                     F.lit("depart_count"), _as_text("depart_count"),
                     F.lit("arrive_sum"), _as_text("arrive_sum"),
                     F.lit("arrive_count"), _as_text("arrive_count")).alias("fields"),
        F.lit(None).cast("long").alias("activity_score"))
    return state.unionByName(totals)
