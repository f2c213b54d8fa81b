"""Event-time views of station activity: hourly and sliding windows,
sessions, daily balance timelines, anomalies and a demand forecast.

Event time is the event's ``timestamp`` parsed as ISO-8601 ('Z' or an
offset; no zone means UTC). Events whose time does not parse are left out.
Windowed counts are partial aggregations, so a busy station costs one
combined row per window per task before the shuffle.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationflow.functions.times import parse_event_time
from stationflow.operators.running import hour_chunk, running_totals
from stationflow.operators.station_state import END, START, balance_delta
from stationflow.plans.inputs import valid_events
from stationflow.sources.event_log import VALID_EVENTS_SQL

# Reference statements (DuckDB, over the tables as views of the same names).
_TIMED_EVENTS_SQL = VALID_EVENTS_SQL + """,
timed AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp",
                   '\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}(:\\d{2}(\\.\\d{1,6})?)?(Z|[+-]\\d{2}:?\\d{2})?')
            THEN TRY_CAST("timestamp" AS TIMESTAMPTZ) END AS t
  FROM valid
)
"""

HOURLY_STATION_ACTIVITY_SQL = "WITH " + _TIMED_EVENTS_SQL + """
SELECT station_id, date_trunc('hour', t) AS window_start,
       COUNT(*) FILTER (WHERE event_type = 'trip_start') AS starts,
       COUNT(*) FILTER (WHERE event_type = 'trip_end') AS ends,
       COUNT(*) FILTER (WHERE event_type NOT IN ('trip_start', 'trip_end')) AS others,
       COUNT(*) AS total
FROM timed WHERE t IS NOT NULL GROUP BY station_id, date_trunc('hour', t)
"""

HOURLY_DEPARTURE_PROFILE_SQL = "WITH " + _TIMED_EVENTS_SQL + """
SELECT station_id, CAST(hour(t) AS INTEGER) AS hour_of_day, COUNT(*) AS departures, COUNT(*) / 30.0 AS avg_per_day
FROM timed
WHERE event_type = 'trip_start' AND t >= TIMESTAMPTZ '2026-04-01 00:00:00+00' AND t < TIMESTAMPTZ '2026-05-01 00:00:00+00'
GROUP BY station_id, hour(t)
"""

SLIDING_STATION_ACTIVITY_SQL = "WITH " + _TIMED_EVENTS_SQL + """,
windows AS (
  SELECT station_id, event_type,
         time_bucket(INTERVAL 15 MINUTES, t) - INTERVAL 15 MINUTES * k AS window_start
  FROM timed, range(4) r(k) WHERE t IS NOT NULL
)
SELECT station_id, window_start, COUNT(*) AS events,
       CAST(SUM(CASE event_type WHEN 'trip_end' THEN 1 WHEN 'trip_start' THEN -1 ELSE 0 END) AS BIGINT) AS net
FROM windows GROUP BY station_id, window_start
"""

STATION_BALANCE_TIMELINE_SQL = "WITH " + _TIMED_EVENTS_SQL + """,
daily AS (
  SELECT station_id, CAST(t AS DATE) AS day, COUNT(*) AS events_day,
         SUM(CASE event_type WHEN 'trip_end' THEN 1 WHEN 'trip_start' THEN -1 ELSE 0 END) AS delta
  FROM timed WHERE t IS NOT NULL GROUP BY station_id, CAST(t AS DATE)
),
span AS (SELECT station_id, MIN(day) AS d0, MAX(day) AS d1 FROM daily GROUP BY station_id),
days AS (
  SELECT station_id, CAST(g.day AS DATE) AS day
  FROM span, generate_series(CAST(d0 AS TIMESTAMP), CAST(d1 AS TIMESTAMP), INTERVAL 1 DAY) g(day)
)
SELECT d.station_id, d.day,
       CAST(SUM(coalesce(x.delta, 0)) OVER (PARTITION BY d.station_id ORDER BY d.day) AS BIGINT) AS balance_end,
       coalesce(x.events_day, 0) AS events_day
FROM days d LEFT JOIN daily x ON x.station_id = d.station_id AND x.day = d.day
"""

DAILY_REBALANCING_NEED_SQL = "WITH " + _TIMED_EVENTS_SQL + """,
running AS (
  SELECT station_id, CAST(t AS DATE) AS day,
         SUM(CASE event_type WHEN 'trip_end' THEN 1 WHEN 'trip_start' THEN -1 ELSE 0 END)
           OVER (PARTITION BY station_id, CAST(t AS DATE) ORDER BY t, "offset", "partition"
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS r,
         CASE event_type WHEN 'trip_end' THEN 1 WHEN 'trip_start' THEN -1 ELSE 0 END AS d
  FROM timed WHERE t IS NOT NULL
)
SELECT station_id, day, CAST(least(MIN(r), 0) AS BIGINT) AS min_running,
       CAST(greatest(MAX(r), 0) AS BIGINT) AS max_running, CAST(SUM(d) AS BIGINT) AS net
FROM running GROUP BY station_id, day
"""

STATION_ACTIVITY_SESSIONS_SQL = "WITH " + _TIMED_EVENTS_SQL + """,
gaps AS (
  SELECT station_id, t,
         CASE WHEN lag(t) OVER (PARTITION BY station_id ORDER BY t) IS NULL
                OR epoch_us(t) - epoch_us(lag(t) OVER (PARTITION BY station_id ORDER BY t)) > 1800000000
              THEN 1 ELSE 0 END AS new_session
  FROM timed WHERE t IS NOT NULL
),
numbered AS (
  SELECT *, SUM(new_session) OVER (PARTITION BY station_id ORDER BY t
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM gaps
)
SELECT station_id, MIN(t) AS session_start, MAX(t) + INTERVAL 30 MINUTES AS session_end, COUNT(*) AS events
FROM numbered GROUP BY station_id, session
"""

HOURLY_NET_FLOW_SQL = "WITH " + _TIMED_EVENTS_SQL + """
SELECT station_id, date_trunc('hour', t) AS hour_start,
       COUNT(*) FILTER (WHERE event_type = 'trip_start') AS departures,
       COUNT(*) FILTER (WHERE event_type = 'trip_end') AS arrivals,
       COUNT(*) FILTER (WHERE event_type = 'trip_end') - COUNT(*) FILTER (WHERE event_type = 'trip_start') AS net
FROM timed WHERE t IS NOT NULL AND event_type IN ('trip_start', 'trip_end')
GROUP BY station_id, date_trunc('hour', t)
"""

# The month the trip data covers: April 2026, UTC.
MONTH_START = datetime(2026, 4, 1, tzinfo=timezone.utc)
MONTH_END = datetime(2026, 5, 1, tzinfo=timezone.utc)
MONTH_DAYS = 30
MONTH_HOURS = MONTH_DAYS * 24
# Forecasts cover the month's last week; earlier weeks are history.
FORECAST_START = datetime(2026, 4, 24, tzinfo=timezone.utc)
FORECAST_HOURS = 7 * 24


def timed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid events with a parseable event time ``t``."""
    ev = valid_events(spark, tables_dir).withColumn("t", parse_event_time(F.col("timestamp")))
    return ev.filter(F.col("t").isNotNull())


def _type_counts():
    t = F.col("event_type")
    return [F.count_if(t == START).cast("long").alias("starts"),
            F.count_if(t == END).cast("long").alias("ends"),
            F.count_if(~t.isin(START, END)).cast("long").alias("others"),
            F.count(F.lit(1)).alias("total")]


def hourly_counts(events: DataFrame) -> DataFrame:
    """Starts, ends, others and total per station and UTC hour ``window_start``."""
    return (events.groupBy("station_id", F.date_trunc("hour", "t").alias("window_start"))
            .agg(*_type_counts()))


def hourly_station_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Starts, ends and other events per station in tumbling UTC hours."""
    return hourly_counts(timed_events(spark, tables_dir))


def sliding_station_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and net flow per station in one-hour windows sliding every 15
    minutes; each event falls in four windows."""
    ev = timed_events(spark, tables_dir)
    return (ev.groupBy("station_id", F.window("t", "60 minutes", "15 minutes").alias("w"))
            .agg(F.count(F.lit(1)).alias("events"), F.sum(balance_delta()).alias("net"))
            .select("station_id", F.col("w.start").alias("window_start"), "events", "net"))


def station_activity_sessions(spark: SparkSession, tables_dir: str, idle_minutes: int = 30) -> DataFrame:
    """Activity sessions per station, split where events are more than
    ``idle_minutes`` apart; a session ends ``idle_minutes`` after its last
    event.

    Sessions are found in two steps so a busy station never sits in one
    task: first within each (station, hour) chunk with Spark's session
    windows, then the chunk sessions of a station -- at most a few per hour
    -- are chained in time order, starting a new session where a chunk
    session begins more than ``idle_minutes`` after the previous one ended.
    A gap of exactly ``idle_minutes`` stays in the session.
    """
    gap_micros = idle_minutes * 60 * 1_000_000
    ev = timed_events(spark, tables_dir).withColumn("_chunk", hour_chunk("t"))
    local = (ev.groupBy("station_id", "_chunk", F.session_window("t", f"{gap_micros} microseconds").alias("s"))
             .agg(F.min("t").alias("first"), F.max("t").alias("last"), F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("station_id").orderBy("first", "last")
    prev_last = F.max("last").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = local.withColumn(
        "_new", F.coalesce((F.unix_micros("first") - F.unix_micros(prev_last)) > F.lit(gap_micros), F.lit(True)))
    numbered = starts.withColumn("_session", F.sum(F.col("_new").cast("long")).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    s = numbered.groupBy("station_id", "_session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("last"), F.sum("n").alias("events"))
    return s.select("station_id", "session_start",
                    (F.col("last") + F.expr(f"INTERVAL {idle_minutes} MINUTES")).alias("session_end"),
                    F.col("events").cast("long").alias("events"))


def hourly_net_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals minus departures per station and UTC hour."""
    ev = timed_events(spark, tables_dir).filter(F.col("event_type").isin(START, END))
    return (ev.groupBy("station_id", F.date_trunc("hour", "t").alias("hour_start"))
            .agg(F.count_if(F.col("event_type") == START).cast("long").alias("departures"),
                 F.count_if(F.col("event_type") == END).cast("long").alias("arrivals"))
            .withColumn("net", F.col("arrivals") - F.col("departures")))


def station_balance_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running balance per station at the end of each UTC day, from its first
    to its last event day, days without events included."""
    ev = timed_events(spark, tables_dir).withColumn("day", F.to_date("t"))
    daily = ev.groupBy("station_id", "day").agg(
        F.sum(balance_delta()).alias("delta"), F.count(F.lit(1)).alias("events_day"))
    span = daily.groupBy("station_id").agg(F.min("day").alias("d0"), F.max("day").alias("d1"))
    days = span.select("station_id", F.explode(F.sequence("d0", "d1")).alias("day"))
    filled = days.join(daily, ["station_id", "day"], "left")
    w = Window.partitionBy("station_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.select(
        "station_id", "day",
        F.sum(F.coalesce(F.col("delta"), F.lit(0))).over(w).cast("long").alias("balance_end"),
        F.coalesce(F.col("events_day"), F.lit(0)).cast("long").alias("events_day"))


def daily_rebalancing_need(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest and highest running balance within each station's UTC day.

    The running sum restarts from 0 at midnight and follows event time, then
    offset, then partition. It is computed in hour chunks, so a busy
    station-day is spread over up to 24 tasks.
    """
    ev = timed_events(spark, tables_dir).withColumn("day", F.to_date("t"))
    run = running_totals(ev, ["station_id", "day"], ["t", "offset", "partition"], hour_chunk("t"),
                         {"running": balance_delta()})
    return (run.groupBy("station_id", "day")
            .agg(F.least(F.min("running"), F.lit(0)).cast("long").alias("min_running"),
                 F.greatest(F.max("running"), F.lit(0)).cast("long").alias("max_running"),
                 F.sum(balance_delta()).cast("long").alias("net")))


def _month_departures(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev = timed_events(spark, tables_dir).filter(F.col("event_type") == START)
    return ev.filter((F.col("t") >= F.lit(MONTH_START)) & (F.col("t") < F.lit(MONTH_END)))


def hourly_departure_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average trip starts per day for each station and hour of day in April."""
    ev = _month_departures(spark, tables_dir)
    return (ev.groupBy("station_id", F.hour("t").alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("departures"))
            .withColumn("avg_per_day", F.col("departures") / F.lit(float(MONTH_DAYS))))


def station_activity_anomalies(spark: SparkSession, tables_dir: str, threshold_sd: float = 4.0) -> DataFrame:
    """Station-hours of April whose event count exceeds the station's hourly
    mean by more than ``threshold_sd`` population standard deviations.

    Mean and deviation run over all 720 hours, zero hours included; only
    hours with events are stored, and the zero hours enter the sums through
    their number.
    """
    ev = timed_events(spark, tables_dir)
    in_month = ev.filter((F.col("t") >= F.lit(MONTH_START)) & (F.col("t") < F.lit(MONTH_END)))
    hourly = (in_month.groupBy("station_id", F.date_trunc("hour", "t").alias("hour_start"))
              .agg(F.count(F.lit(1)).alias("total")))
    stations = ev.select("station_id").distinct()
    n = float(MONTH_HOURS)
    sums = hourly.groupBy("station_id").agg(F.sum("total").alias("s"), F.count(F.lit(1)).alias("k"))
    stats = stations.join(sums, "station_id", "left").select(
        "station_id", (F.coalesce(F.col("s"), F.lit(0)) / F.lit(n)).alias("mean"),
        F.coalesce(F.col("k"), F.lit(0)).alias("k"))
    dev = hourly.join(stats, "station_id").groupBy("station_id").agg(
        F.sum((F.col("total") - F.col("mean")) ** 2).alias("ss"))
    stats = (stats.join(dev, "station_id", "left")
             .withColumn("sd", F.sqrt((F.coalesce(F.col("ss"), F.lit(0.0))
                                       + (F.lit(n) - F.col("k")) * F.col("mean") ** 2) / F.lit(n))))
    flagged = hourly.join(stats, "station_id").filter(
        F.col("total") > F.col("mean") + F.lit(threshold_sd) * F.col("sd"))
    return flagged.select("station_id", "hour_start", F.col("total").cast("long").alias("total"), "mean", "sd")


def station_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly trip starts per station for the month's last week.

    The forecast for an hour is the median of the counts at the same hour of
    the week in the three weeks before it (zeros included), which damps the
    one-week noise a same-hour-last-week forecast carries. Stations forecast
    are those with a start before the forecast week.
    """
    ev = timed_events(spark, tables_dir).filter(F.col("event_type") == START)
    counts = (ev.groupBy("station_id", F.date_trunc("hour", "t").alias("hour_start"))
              .agg(F.count(F.lit(1)).alias("n")))
    history = counts.filter(F.col("hour_start") < F.lit(FORECAST_START))
    stations = history.select("station_id").distinct()
    hours = stations.select("station_id", F.explode(F.sequence(
        F.lit(FORECAST_START), F.lit(FORECAST_START) + F.expr(f"INTERVAL {FORECAST_HOURS - 1} HOURS"),
        F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    lagged = [history.select("station_id",
                             (F.col("hour_start") + F.expr(f"INTERVAL {7 * w} DAYS")).alias("hour_start"),
                             F.col("n").alias(f"w{w}")) for w in (1, 2, 3)]
    out = hours
    for lag in lagged:
        out = out.join(lag, ["station_id", "hour_start"], "left")
    vals = [F.coalesce(F.col(f"w{w}"), F.lit(0)).cast("double") for w in (1, 2, 3)]
    median = F.greatest(F.least(vals[0], vals[1]), F.least(F.greatest(vals[0], vals[1]), vals[2]))
    return out.select("station_id", "hour_start", median.alias("forecast"))
