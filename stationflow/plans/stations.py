"""Station questions answered straight from the event log.

These are the four questions the views serve -- last activity, bike balance,
busiest station and trip stats -- plus rankings and breakdowns built the
same way. Each is a partial aggregation by station, so the shuffle carries
one row per station per input partition however skewed the stations are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationflow.operators.station_state import balance_delta, last_arrival_key
from stationflow.plans.inputs import valid_events
from stationflow.sources.event_log import VALID_EVENTS_SQL

# Reference statements (DuckDB, over the tables as views of the same names).
BIKE_BALANCE_SQL = "WITH " + VALID_EVENTS_SQL + """
SELECT station_id,
       CAST(SUM(CASE event_type WHEN 'trip_end' THEN 1 WHEN 'trip_start' THEN -1 ELSE 0 END) AS BIGINT) AS balance
FROM valid GROUP BY station_id
"""

LAST_ACTIVITY_SQL = "WITH " + VALID_EVENTS_SQL + """
SELECT station_id, "timestamp", event_type FROM valid
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY "offset" DESC, "partition" DESC) = 1
"""

BUSIEST_STATION_SQL = "WITH " + VALID_EVENTS_SQL + """
SELECT station_id, COUNT(*) AS event_count FROM valid GROUP BY station_id
ORDER BY event_count DESC, encode(station_id) DESC LIMIT 1
"""

STATION_NAME_DIRECTORY_SQL = "WITH " + VALID_EVENTS_SQL + """
SELECT station_id,
       arg_max(station_name, "offset" * 1000000 + "partition")
         FILTER (WHERE coalesce(station_name, '') <> '') AS station_name,
       COUNT(DISTINCT station_name) FILTER (WHERE coalesce(station_name, '') <> '') AS distinct_names,
       COUNT(*) AS events
FROM valid GROUP BY station_id
"""

BUSIEST_STATIONS_TOP10_SQL = "WITH " + VALID_EVENTS_SQL + """,
counts AS (SELECT station_id, COUNT(*) AS event_count FROM valid GROUP BY station_id)
SELECT CAST(row_number() OVER (ORDER BY event_count DESC, encode(station_id) DESC) AS INTEGER) AS rank,
       station_id, event_count
FROM counts QUALIFY rank <= 10
"""

BALANCE_EXTREMES_SQL = "WITH " + VALID_EVENTS_SQL + """,
bal AS (
  SELECT station_id,
         CAST(SUM(CASE event_type WHEN 'trip_end' THEN 1 WHEN 'trip_start' THEN -1 ELSE 0 END) AS BIGINT) AS balance
  FROM valid GROUP BY station_id
)
SELECT * FROM (
  SELECT 'deficit' AS side, CAST(row_number() OVER (ORDER BY balance, encode(station_id)) AS INTEGER) AS rank,
         station_id, balance FROM bal QUALIFY rank <= 10)
UNION ALL
SELECT * FROM (
  SELECT 'surplus', CAST(row_number() OVER (ORDER BY balance DESC, encode(station_id)) AS INTEGER) AS rank,
         station_id, balance FROM bal QUALIFY rank <= 10)
"""

EVENT_TYPE_MIX_SQL = "WITH " + VALID_EVENTS_SQL + """
SELECT station_id, event_type, COUNT(*) AS events FROM valid GROUP BY station_id, event_type
"""


def _only(df: DataFrame, station_id: str | None) -> DataFrame:
    return df if station_id is None else df.filter(F.col("station_id") == F.lit(station_id))


def last_activity(spark: SparkSession, tables_dir: str, station_id: str | None = None) -> DataFrame:
    """Timestamp and type of the last event to arrive at each station.

    "Last" is by arrival (greatest offset, then partition), not by event
    time. With ``station_id``, only that station's row (or none).
    """
    ev = _only(valid_events(spark, tables_dir), station_id)
    last = F.max_by(F.struct("timestamp", "event_type"), last_arrival_key())
    return (ev.groupBy("station_id").agg(last.alias("l"))
            .select("station_id", F.col("l.timestamp").alias("timestamp"),
                    F.col("l.event_type").alias("event_type")))


def _balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (valid_events(spark, tables_dir).groupBy("station_id")
            .agg(F.sum(balance_delta()).alias("balance")))


def bike_balance(spark: SparkSession, tables_dir: str, station_id: str | None = None) -> DataFrame:
    """Arrivals minus departures per station since the log began.

    Only exact ``trip_end`` (+1) and ``trip_start`` (-1) move the balance;
    zero is a value and negative balances are kept.
    """
    ev = _only(valid_events(spark, tables_dir), station_id)
    return ev.groupBy("station_id").agg(F.sum(balance_delta()).alias("balance"))


def _event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (valid_events(spark, tables_dir).groupBy("station_id")
            .agg(F.count(F.lit(1)).alias("event_count")))


def _utf8_key(col: str):
    """Sort key comparing text as UTF-8 bytes."""
    return F.col(col).cast("binary")


def busiest_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The station with the most valid events; ties go to the greatest id.

    A top-1 over per-station counts, planned as a bounded take-ordered, not
    a global sort. No row when there is no valid event.
    """
    counts = _event_counts(spark, tables_dir)
    return (counts.orderBy(F.col("event_count").desc(), _utf8_key("station_id").desc())
            .limit(1).select("station_id", "event_count"))


def busiest_stations_top10(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` stations with most valid events, ranked from 1."""
    counts = _event_counts(spark, tables_dir)
    top = counts.orderBy(F.col("event_count").desc(), _utf8_key("station_id").desc()).limit(k)
    w = Window.orderBy(F.col("event_count").desc(), _utf8_key("station_id").desc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "station_id", "event_count")


def balance_extremes(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` largest deficits and the ``k`` largest surpluses.

    Each side is a bounded top-k over per-station balances; ties go to the
    smaller station id by UTF-8 bytes.
    """
    bal = _balances(spark, tables_dir)
    sides = []
    for side, order in (("deficit", F.col("balance").asc()), ("surplus", F.col("balance").desc())):
        top = bal.orderBy(order, _utf8_key("station_id").asc()).limit(k)
        w = Window.orderBy(order, _utf8_key("station_id").asc())
        sides.append(top.select(F.lit(side).alias("side"), F.row_number().over(w).cast("int").alias("rank"),
                                "station_id", F.col("balance").cast("long").alias("balance")))
    return sides[0].unionByName(sides[1])


def event_type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid events per station and exact event type (case kept)."""
    return (valid_events(spark, tables_dir).groupBy("station_id", "event_type")
            .agg(F.count(F.lit(1)).alias("events")))


def station_name_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current display name of each station and how many names it has used.

    The current name is the one on the station's last-arriving event that
    has a non-empty name. Names are compared exactly.
    """
    ev = valid_events(spark, tables_dir)
    named = F.coalesce(F.col("station_name"), F.lit("")) != ""
    per_name = ev.groupBy("station_id", "station_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.when(named, last_arrival_key())).alias("last_at"))
    # Pre-aggregating by (station, name) keeps the second step one row per name.
    return per_name.groupBy("station_id").agg(
        F.max_by(F.col("station_name"), F.col("last_at")).alias("station_name"),
        F.count_if(F.coalesce(F.col("station_name"), F.lit("")) != "").cast("long").alias("distinct_names"),
        F.sum("n").cast("long").alias("events"))


def approx_distinct_rides(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct ride ids per station (HyperLogLog++, ``rsd`` error)."""
    return (valid_events(spark, tables_dir).groupBy("station_id")
            .agg(F.approx_count_distinct("ride_id", rsd).cast("double").alias("rides_estimate")))


def approx_top_stations(spark: SparkSession, tables_dir: str, k: int = 10, tracked: int = 10_000) -> DataFrame:
    """The ``k`` busiest stations by event count, from frequent-item sketches.

    Every task keeps at most ``tracked`` counters, however many stations there
    are, and the sketches merge. Estimates are off by less than 0.05 % of all
    events with the default, and exact while all stations fit.
    """
    top = valid_events(spark, tables_dir).agg(F.expr(f"approx_top_k(station_id, {k}, {tracked})").alias("top"))
    return top.select(F.inline("top").alias("station_id", "count_estimate"))
