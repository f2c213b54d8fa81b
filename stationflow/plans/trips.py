"""Trip queries: pairing results, trip statistics and route breakdowns.

Trips come from :func:`stationflow.operators.pairing.pair_rides`, one shuffle
by ride. Everything after that aggregates by station, route or day with
partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationflow.functions.numbers import round_half_even_2
from stationflow.operators.pairing import (
    TRIP_COLUMNS,
    pair_rides_with_ttl,
    ride_half_join as join_halves,
    trip_legs as legs_of,
    unmatched_halves,
)
from stationflow.plans.inputs import halves, timed_trips, trips
from stationflow.sources.event_log import VALID_EVENTS_SQL

# Reference statement of the paired trips (DuckDB): the one-slot rule as a
# recursive fold over each ride's halves in arrival order. With an expiry,
# a stored half older than it (in log time) counts as an empty slot.
_FOLD_TEMPLATE = """,
halves AS (
  SELECT ride_id, event_type, station_id, "timestamp", rideable_type, member_casual,
         "partition" AS part, "offset" AS off, log_time AS lt,
         row_number() OVER (PARTITION BY ride_id ORDER BY log_time, "partition", "offset") AS k
  FROM valid WHERE event_type IN ('trip_start', 'trip_end')
),
fold AS (
  SELECT ride_id, k, event_type AS slot_type, station_id AS slot_station, "timestamp" AS slot_ts,
         rideable_type AS slot_bike, member_casual AS slot_rider,
         part AS slot_part, off AS slot_off, lt AS slot_lt,
         CAST(NULL AS TIMESTAMPTZ) AS in_lt, CAST(NULL AS TIMESTAMPTZ) AS out_lt,
         CAST(NULL AS INTEGER) AS in_part, CAST(NULL AS BIGINT) AS in_off,
         CAST(NULL AS VARCHAR) AS in_type, CAST(NULL AS VARCHAR) AS in_station, CAST(NULL AS VARCHAR) AS in_ts,
         CAST(NULL AS VARCHAR) AS in_bike, CAST(NULL AS VARCHAR) AS in_rider,
         CAST(NULL AS VARCHAR) AS out_type, CAST(NULL AS VARCHAR) AS out_station, CAST(NULL AS VARCHAR) AS out_ts,
         CAST(NULL AS VARCHAR) AS out_bike, CAST(NULL AS VARCHAR) AS out_rider
  FROM halves WHERE k = 1
  UNION ALL
  SELECT h.ride_id, h.k,
         CASE WHEN f.slot_type IS NULL OR f.gone THEN h.event_type WHEN f.slot_type = h.event_type THEN f.slot_type END,
         CASE WHEN f.slot_type IS NULL OR f.gone THEN h.station_id WHEN f.slot_type = h.event_type THEN f.slot_station END,
         CASE WHEN f.slot_type IS NULL OR f.gone THEN h."timestamp" WHEN f.slot_type = h.event_type THEN f.slot_ts END,
         CASE WHEN f.slot_type IS NULL OR f.gone THEN h.rideable_type WHEN f.slot_type = h.event_type THEN f.slot_bike END,
         CASE WHEN f.slot_type IS NULL OR f.gone THEN h.member_casual WHEN f.slot_type = h.event_type THEN f.slot_rider END,
         CASE WHEN f.slot_type IS NULL OR f.gone THEN h.part WHEN f.slot_type = h.event_type THEN f.slot_part END,
         CASE WHEN f.slot_type IS NULL OR f.gone THEN h.off WHEN f.slot_type = h.event_type THEN f.slot_off END,
         CASE WHEN f.slot_type IS NULL OR f.gone THEN h.lt WHEN f.slot_type = h.event_type THEN f.slot_lt END,
         h.lt, CASE WHEN NOT f.gone THEN f.slot_lt END, h.part, h.off,
         h.event_type, h.station_id, h."timestamp", h.rideable_type, h.member_casual,
         CASE WHEN NOT f.gone THEN f.slot_type END, CASE WHEN NOT f.gone THEN f.slot_station END,
         CASE WHEN NOT f.gone THEN f.slot_ts END, CASE WHEN NOT f.gone THEN f.slot_bike END,
         CASE WHEN NOT f.gone THEN f.slot_rider END
  FROM (SELECT f0.*, h0.ride_id AS h_ride, h0.k AS h_k,
               f0.slot_type IS NOT NULL AND __EXPIRED__ AS gone
        FROM fold f0 JOIN halves h0 ON h0.ride_id = f0.ride_id AND h0.k = f0.k + 1) f
  JOIN halves h ON h.ride_id = f.h_ride AND h.k = f.h_k
),
paired AS (
  SELECT ride_id,
         row_number() OVER (PARTITION BY ride_id ORDER BY k) AS trip_no,
         CASE WHEN out_type = 'trip_start' THEN out_station ELSE in_station END AS start_station_id,
         CASE WHEN out_type = 'trip_start' THEN in_station ELSE out_station END AS end_station_id,
         CASE WHEN out_type = 'trip_start' THEN out_ts ELSE in_ts END AS started_at,
         CASE WHEN out_type = 'trip_start' THEN in_ts ELSE out_ts END AS ended_at,
         CASE WHEN out_type = 'trip_start' THEN out_bike ELSE in_bike END AS bike,
         CASE WHEN out_type = 'trip_start' THEN out_rider ELSE in_rider END AS rider,
         out_type AS first_half, (epoch_us(in_lt) - epoch_us(out_lt)) / 1e6 AS lag_seconds,
         in_lt AS done_lt, in_part AS done_part, in_off AS done_off
  FROM fold WHERE out_type IS NOT NULL AND out_type <> in_type
),
timed AS (
  SELECT *, CASE WHEN regexp_full_match(started_at, '\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}(:\\d{2}(\\.\\d{1,6})?)?(Z|[+-]\\d{2}:?\\d{2})?')
                  AND regexp_full_match(ended_at, '\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}(:\\d{2}(\\.\\d{1,6})?)?(Z|[+-]\\d{2}:?\\d{2})?')
             THEN CAST(trunc((epoch_us(TRY_CAST(ended_at AS TIMESTAMPTZ))
                             - epoch_us(TRY_CAST(started_at AS TIMESTAMPTZ))) / 1000000) AS BIGINT) END
           AS duration_seconds
  FROM paired
)
"""


def _paired_trips_cte(expiry_seconds: int | None = None) -> str:
    expired = ("false" if expiry_seconds is None
               else f"(epoch_us(h0.lt) - epoch_us(f0.slot_lt)) > {int(expiry_seconds) * 1_000_000}")
    return VALID_EVENTS_SQL + _FOLD_TEMPLATE.replace("__EXPIRED__", expired)


PAIRED_TRIPS_CTE = _paired_trips_cte()

PAIRED_TRIPS_SQL = "WITH RECURSIVE " + PAIRED_TRIPS_CTE + """
SELECT ride_id, trip_no, start_station_id, end_station_id, started_at, ended_at, duration_seconds FROM timed
"""

OD_ROUTE_COUNTS_SQL = "WITH RECURSIVE " + PAIRED_TRIPS_CTE + """
SELECT start_station_id, end_station_id, COUNT(*) AS trips, CAST(SUM(duration_seconds) AS BIGINT) AS total_seconds,
       CAST(SUM(duration_seconds) AS DOUBLE) / COUNT(*) AS mean_seconds
FROM timed WHERE duration_seconds IS NOT NULL GROUP BY start_station_id, end_station_id
"""

ROUND_TRIP_SHARE_SQL = "WITH RECURSIVE " + PAIRED_TRIPS_CTE + """
SELECT start_station_id AS station_id, COUNT(*) AS trips,
       COUNT(*) FILTER (WHERE end_station_id = start_station_id) AS round_trips,
       CAST(COUNT(*) FILTER (WHERE end_station_id = start_station_id) AS DOUBLE) / COUNT(*) AS share
FROM timed WHERE duration_seconds IS NOT NULL GROUP BY start_station_id
"""

DURATION_HISTOGRAM_SQL = "WITH RECURSIVE " + PAIRED_TRIPS_CTE + """,
buckets(bucket, lo, hi) AS (VALUES ('negative', NULL, 0), ('0-5m', 0, 300), ('5-10m', 300, 600),
  ('10-15m', 600, 900), ('15-30m', 900, 1800), ('30-60m', 1800, 3600), ('1-24h', 3600, 86400),
  ('over-24h', 86400, NULL))
SELECT b.bucket, COUNT(t.duration_seconds) AS trips
FROM buckets b LEFT JOIN timed t
  ON t.duration_seconds IS NOT NULL AND (b.lo IS NULL OR t.duration_seconds >= b.lo)
  AND (b.hi IS NULL OR t.duration_seconds < b.hi)
GROUP BY b.bucket
"""

SUSPICIOUS_TRIPS_SQL = "WITH RECURSIVE " + PAIRED_TRIPS_CTE + """
SELECT ride_id, trip_no, start_station_id, end_station_id, duration_seconds,
       CASE WHEN duration_seconds <= 0 THEN 'non_positive' ELSE 'over_day' END AS flag
FROM timed WHERE duration_seconds <= 0 OR duration_seconds >= 86400
"""

TOP_ROUTES_SQL = "WITH RECURSIVE " + PAIRED_TRIPS_CTE + """,
routes AS (SELECT start_station_id, end_station_id, COUNT(*) AS trips FROM timed
           WHERE duration_seconds IS NOT NULL GROUP BY start_station_id, end_station_id)
SELECT CAST(row_number() OVER (ORDER BY trips DESC, encode(start_station_id), encode(end_station_id)) AS INTEGER)
         AS rank, start_station_id, end_station_id, trips
FROM routes QUALIFY rank <= 20
"""

TRIP_LEGS_SQL = "WITH RECURSIVE " + PAIRED_TRIPS_CTE + """
SELECT ride_id, trip_no, 'depart' AS role, start_station_id AS station_id, duration_seconds FROM timed
WHERE duration_seconds IS NOT NULL
UNION ALL
SELECT ride_id, trip_no, 'arrive', end_station_id, duration_seconds FROM timed WHERE duration_seconds IS NOT NULL
"""

RIDE_HALF_JOIN_SQL = "WITH " + VALID_EVENTS_SQL + """,
starts AS (SELECT * FROM valid WHERE event_type = 'trip_start'),
ends AS (SELECT * FROM valid WHERE event_type = 'trip_end'),
shaped AS (
  SELECT s.ride_id, s."partition" AS start_partition, s."offset" AS start_offset,
         e."partition" AS end_partition, e."offset" AS end_offset,
         s.station_id AS start_station_id, e.station_id AS end_station_id,
         s."timestamp" AS started_at, e."timestamp" AS ended_at
  FROM starts s JOIN ends e ON s.ride_id = e.ride_id
)
SELECT ride_id, start_partition, start_offset, end_partition, end_offset, start_station_id, end_station_id,
       CASE WHEN regexp_full_match(started_at, '\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}(:\\d{2}(\\.\\d{1,6})?)?(Z|[+-]\\d{2}:?\\d{2})?')
             AND regexp_full_match(ended_at, '\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}(:\\d{2}(\\.\\d{1,6})?)?(Z|[+-]\\d{2}:?\\d{2})?')
            THEN CAST(trunc((epoch_us(TRY_CAST(ended_at AS TIMESTAMPTZ))
                             - epoch_us(TRY_CAST(started_at AS TIMESTAMPTZ))) / 1000000) AS BIGINT) END
         AS duration_seconds
FROM shaped
"""

DAILY_TRIP_SUMMARY_SQL = "WITH RECURSIVE " + PAIRED_TRIPS_CTE + """
SELECT CAST(TRY_CAST(started_at AS TIMESTAMPTZ) AS DATE) AS day, bike, rider, COUNT(*) AS trips,
       CAST(SUM(duration_seconds) AS BIGINT) AS total_seconds,
       CAST(SUM(duration_seconds) AS DOUBLE) / COUNT(*) AS mean_seconds
FROM timed WHERE duration_seconds IS NOT NULL GROUP BY ALL
"""

TRIP_STATS_BY_BIKE_SQL = "WITH RECURSIVE " + PAIRED_TRIPS_CTE + """,
legs AS (
  SELECT start_station_id AS station_id, 'depart' AS role, bike, duration_seconds FROM timed
  WHERE duration_seconds IS NOT NULL
  UNION ALL
  SELECT end_station_id, 'arrive', bike, duration_seconds FROM timed WHERE duration_seconds IS NOT NULL
)
SELECT station_id, role, bike, COUNT(*) AS trips,
       CAST(printf('%.2f', CAST(SUM(duration_seconds) AS DOUBLE) / COUNT(*)) AS DOUBLE) AS avg_seconds
FROM legs GROUP BY ALL
"""

TRIP_STATS_BY_RIDER_SQL = "WITH RECURSIVE " + PAIRED_TRIPS_CTE + """,
legs AS (
  SELECT start_station_id AS station_id, 'depart' AS role, rider, duration_seconds FROM timed
  WHERE duration_seconds IS NOT NULL
  UNION ALL
  SELECT end_station_id, 'arrive', rider, duration_seconds FROM timed WHERE duration_seconds IS NOT NULL
)
SELECT station_id, role, rider, COUNT(*) AS trips,
       CAST(printf('%.2f', CAST(SUM(duration_seconds) AS DOUBLE) / COUNT(*)) AS DOUBLE) AS avg_seconds
FROM legs GROUP BY ALL
"""

STATION_DURATION_PERCENTILES_SQL = "WITH RECURSIVE " + PAIRED_TRIPS_CTE + """,
ranked AS (
  SELECT start_station_id AS station_id, duration_seconds,
         row_number() OVER (PARTITION BY start_station_id ORDER BY duration_seconds) AS pos,
         COUNT(*) OVER (PARTITION BY start_station_id) AS n
  FROM timed WHERE duration_seconds IS NOT NULL
)
SELECT station_id, MAX(n) AS trips,
       MAX(duration_seconds) FILTER (WHERE pos = CAST(ceil(0.5 * n) AS BIGINT)) AS p50_seconds,
       MAX(duration_seconds) FILTER (WHERE pos = CAST(ceil(0.9 * n) AS BIGINT)) AS p90_seconds,
       MIN(duration_seconds) AS min_seconds, MAX(duration_seconds) AS max_seconds
FROM ranked GROUP BY station_id
"""

RIDE_COMPLETION_LAG_SQL = "WITH RECURSIVE " + PAIRED_TRIPS_CTE + """
SELECT ride_id, trip_no, first_half, lag_seconds FROM timed
"""

UNMATCHED_RIDE_HALVES_SQL = "WITH RECURSIVE " + PAIRED_TRIPS_CTE + """
SELECT ride_id, slot_part AS "partition", slot_off AS "offset", slot_type AS event_type,
       slot_station AS station_id, slot_ts AS "timestamp"
FROM (SELECT *, MAX(k) OVER (PARTITION BY ride_id) AS last_k FROM fold)
WHERE k = last_k AND slot_type IS NOT NULL
"""

PENDING_HALVES_TTL_SQL = "WITH RECURSIVE " + _paired_trips_cte(24 * 3600) + """
SELECT ride_id, trip_no, start_station_id, end_station_id, started_at, ended_at, duration_seconds FROM timed
"""

TRIP_STATS_SQL = "WITH RECURSIVE " + PAIRED_TRIPS_CTE + """,
legs AS (
  SELECT start_station_id AS station_id, 'depart' AS role, duration_seconds FROM timed
  WHERE duration_seconds IS NOT NULL
  UNION ALL
  SELECT end_station_id, 'arrive', duration_seconds FROM timed WHERE duration_seconds IS NOT NULL
),
agg AS (
  SELECT station_id,
         SUM(CASE WHEN role = 'depart' THEN duration_seconds END) AS ds,
         COUNT(*) FILTER (WHERE role = 'depart') AS dc,
         SUM(CASE WHEN role = 'arrive' THEN duration_seconds END) AS asum,
         COUNT(*) FILTER (WHERE role = 'arrive') AS ac
  FROM legs GROUP BY station_id
)
SELECT station_id,
       CASE WHEN dc > 0 THEN CAST(printf('%.2f', CAST(ds AS DOUBLE) / dc) AS DOUBLE) END AS avg_departure_seconds,
       CASE WHEN ac > 0 THEN CAST(printf('%.2f', CAST(asum AS DOUBLE) / ac) AS DOUBLE) END AS avg_arrival_seconds,
       dc AS departure_trips, ac AS arrival_trips
FROM agg
"""


def paired_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ride's halves paired into trips by the one-slot rule, no expiry."""
    return trips(spark, tables_dir).select(*TRIP_COLUMNS)


def pending_halves_ttl(spark: SparkSession, tables_dir: str, ttl_seconds: int = 24 * 3600) -> DataFrame:
    """Pairing where a waiting half is forgotten ``ttl_seconds`` of log time
    after it was stored."""
    return pair_rides_with_ttl(halves(spark, tables_dir), ttl_seconds).select(*TRIP_COLUMNS)


def ride_half_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every start half with every end half of the same ride (plain equi-join)."""
    return join_halves(halves(spark, tables_dir))


def trip_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A depart leg and an arrive leg per trip with a known duration."""
    return legs_of(timed_trips(spark, tables_dir)).select(
        "ride_id", "trip_no", "role", "station_id", "duration_seconds")


def unmatched_ride_halves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Halves still waiting for their counterpart after the whole log."""
    return unmatched_halves(halves(spark, tables_dir))


def ride_completion_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log time between a trip's stored half and the half that completed it."""
    return trips(spark, tables_dir).select("ride_id", "trip_no", "first_half", "lag_seconds")


def trip_stats_from_legs(legs: DataFrame) -> DataFrame:
    """Mean duration (2 decimals, exact-binary half-even) and count per
    station for departures and arrivals; a null mean for an unused direction."""
    dep = F.col("role") == "depart"
    arr = F.col("role") == "arrive"
    agg = legs.groupBy("station_id").agg(
        F.sum(F.when(dep, F.col("duration_seconds"))).alias("ds"),
        F.count_if(dep).cast("long").alias("departure_trips"),
        F.sum(F.when(arr, F.col("duration_seconds"))).alias("as_"),
        F.count_if(arr).cast("long").alias("arrival_trips"))
    return agg.select(
        "station_id",
        round_half_even_2(F.try_divide(F.col("ds").cast("double"), F.col("departure_trips").cast("double"))
                          ).alias("avg_departure_seconds"),
        round_half_even_2(F.try_divide(F.col("as_").cast("double"), F.col("arrival_trips").cast("double"))
                          ).alias("avg_arrival_seconds"),
        "departure_trips", "arrival_trips")


def trip_stats(spark: SparkSession, tables_dir: str, station_id: str | None = None) -> DataFrame:
    """Average duration and count of trips departing from and arriving at
    each station. With ``station_id``, only that station's row (or none)."""
    legs = legs_of(timed_trips(spark, tables_dir))
    stats = trip_stats_from_legs(legs)
    if station_id is not None:
        stats = stats.filter(F.col("station_id") == F.lit(station_id))
    return stats


def od_route_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, total and mean duration per (start, end) station pair."""
    return (timed_trips(spark, tables_dir)
            .groupBy("start_station_id", "end_station_id")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.sum("duration_seconds").cast("long").alias("total_seconds"))
            .withColumn("mean_seconds", F.col("total_seconds") / F.col("trips")))


def top_routes(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most travelled routes, ranked; ties by ids as UTF-8 bytes."""
    routes = od_route_counts(spark, tables_dir)
    order = [F.col("trips").desc(), F.col("start_station_id").cast("binary").asc(),
             F.col("end_station_id").cast("binary").asc()]
    top = routes.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "start_station_id", "end_station_id", "trips")


def round_trip_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per start station: trips, trips returning there, and their share."""
    t = timed_trips(spark, tables_dir)
    return (t.groupBy(F.col("start_station_id").alias("station_id"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count_if(F.col("end_station_id") == F.col("start_station_id")).cast("long").alias("round_trips"))
            .withColumn("share", F.col("round_trips") / F.col("trips")))


def _stats_by(spark: SparkSession, tables_dir: str, attr: str, name: str) -> DataFrame:
    legs = legs_of(timed_trips(spark, tables_dir))
    agg = legs.groupBy("station_id", "role", F.col(attr).alias(name)).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("duration_seconds").alias("total"))
    return agg.select("station_id", "role", name, "trips",
                      round_half_even_2(F.col("total").cast("double") / F.col("trips").cast("double"))
                      .alias("avg_seconds"))


def trip_stats_by_rider(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip stats per station and direction, split by the start half's rider type."""
    return _stats_by(spark, tables_dir, "rider", "rider")


def trip_stats_by_bike(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip stats per station and direction, split by the start half's bike type."""
    return _stats_by(spark, tables_dir, "bike", "bike")


def daily_trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and mean duration per UTC start day, bike type and rider type."""
    t = timed_trips(spark, tables_dir)
    return (t.groupBy(F.to_date("start_time").alias("day"), "bike", "rider")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.sum("duration_seconds").cast("long").alias("total_seconds"))
            .withColumn("mean_seconds", F.col("total_seconds") / F.col("trips")))


# Duration buckets: label and lower bound in seconds; each runs to the next bound.
DURATION_BUCKETS = (
    ("negative", None),
    ("0-5m", 0),
    ("5-10m", 300),
    ("10-15m", 600),
    ("15-30m", 900),
    ("30-60m", 1800),
    ("1-24h", 3600),
    ("over-24h", 86400),
)


def duration_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per fixed duration bucket; every bucket appears, empty ones with 0."""
    d = F.col("duration_seconds")
    label = F.lit(DURATION_BUCKETS[0][0])
    for name, low in DURATION_BUCKETS[1:]:
        label = F.when(d >= low, F.lit(name)).otherwise(label)
    counts = timed_trips(spark, tables_dir).groupBy(label.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
    buckets = spark.createDataFrame([(name, i) for i, (name, _) in enumerate(DURATION_BUCKETS)],
                                    "bucket string, ord int")
    return (buckets.join(counts, "bucket", "left")
            .select("bucket", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("trips")))


def station_duration_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median and 90th percentile of duration per start station.

    The q-percentile is the value at 1-based position ceil(q*n) of the sorted
    durations. Durations are first counted per (station, duration), so the
    ordered scan per station runs over distinct values, not over trips.
    """
    t = timed_trips(spark, tables_dir)
    vc = t.groupBy(F.col("start_station_id").alias("station_id"), "duration_seconds").agg(
        F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("station_id").orderBy("duration_seconds")
    cum = vc.withColumn("cum", F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    cum = cum.withColumn("n", F.sum("c").over(Window.partitionBy("station_id")))

    def pick(q: float):
        rank = F.ceil(F.lit(q) * F.col("n"))
        return F.min(F.when(F.col("cum") >= rank, F.col("duration_seconds")))

    return cum.groupBy("station_id").agg(
        F.max("n").cast("long").alias("trips"),
        pick(0.5).cast("long").alias("p50_seconds"),
        pick(0.9).cast("long").alias("p90_seconds"),
        F.min("duration_seconds").cast("long").alias("min_seconds"),
        F.max("duration_seconds").cast("long").alias("max_seconds"))


def approx_duration_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile per start station.

    Uses Spark's mergeable quantile summary, whose rank error is at most
    n / ``accuracy``; each answer is one of the station's durations.
    """
    t = timed_trips(spark, tables_dir)
    return (t.groupBy(F.col("start_station_id").alias("station_id"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.percentile_approx("duration_seconds", [0.5, 0.9], accuracy).alias("q"))
            .select("station_id", "trips",
                    F.col("q")[0].cast("long").alias("p50_seconds"),
                    F.col("q")[1].cast("long").alias("p90_seconds")))


def approx_distinct_routes_per_day(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Trips and approximate distinct routes per UTC start day."""
    t = timed_trips(spark, tables_dir)
    route = F.concat_ws("\u0000", "start_station_id", "end_station_id")
    return (t.groupBy(F.to_date("start_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.approx_count_distinct(route, rsd).cast("double").alias("routes_estimate")))


def suspicious_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips lasting zero or fewer seconds, or a day or more, with a flag."""
    t = timed_trips(spark, tables_dir)
    d = F.col("duration_seconds")
    flag = F.when(d <= 0, F.lit("non_positive")).when(d >= 86400, F.lit("over_day"))
    return (t.withColumn("flag", flag).filter(F.col("flag").isNotNull())
            .select("ride_id", "trip_no", "start_station_id", "end_station_id", "duration_seconds", "flag"))
