"""The key-value view store: applying update batches, the activity ranking,
and answering station questions from the stored hashes.

The store holds one string-to-string hash per key (``station:{id}:state``,
``station:{id}:trip_stats`` and a few legacy keys). Updates carry absolute
field values, so applying them is a last-writer-wins merge per field in
``(batch_id, seq)`` order, and a redelivered batch changes nothing.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.functions.numbers import parse_decimal_long, round_half_even_2
from stationflow.plans.inputs import valid_events
from stationflow.plans.views import views_from_events
from stationflow.session import configure, table, work_dir
from stationflow.sources.view_tables import publish_version, read_table

log = logging.getLogger(__name__)

# Reference statement (DuckDB, over the tables as views of the same names).
ACTIVITY_RANKING_UPSERT_SQL = """
WITH updates AS (SELECT DISTINCT ON (batch_id, seq) * FROM view_updates),
latest AS (
  SELECT station_id, CAST(activity_score AS DOUBLE) AS score FROM updates
  WHERE kind = 'station_state' AND activity_score IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY batch_id DESC, seq DESC) = 1
)
SELECT coalesce(l.station_id, r.station_id) AS station_id, coalesce(l.score, r.score) AS score
FROM activity_ranking r FULL OUTER JOIN latest l ON r.station_id = l.station_id
"""

_STORE_CELLS_SQL = """
updates AS (SELECT DISTINCT ON (batch_id, seq) * FROM view_updates),
stored AS (SELECT key, unnest(map_entries(fields)) AS e FROM view_store),
updated AS (
  SELECT 'station:' || station_id || ':' || CASE kind WHEN 'station_state' THEN 'state' ELSE 'trip_stats' END AS key,
         batch_id, seq, unnest(map_entries(fields)) AS e
  FROM updates WHERE kind IN ('station_state', 'trip_stats')
),
cells AS (
  SELECT key, e.key AS field, e.value AS value, 0 AS src, 0 AS b, 0 AS s FROM stored
  UNION ALL
  SELECT key, e.key, e.value, 1, batch_id, seq FROM updated
),
latest AS (
  SELECT key, field, value FROM cells
  QUALIFY row_number() OVER (PARTITION BY key, field ORDER BY src DESC, b DESC, s DESC) = 1
),
all_keys AS (SELECT key FROM view_store UNION SELECT key FROM updated),
station_keys AS (
  SELECT key, regexp_extract(key, '^station:(.*):([^:]*)$', 1) AS station_id,
         regexp_extract(key, '^station:(.*):([^:]*)$', 2) AS suffix
  FROM all_keys WHERE regexp_full_match(key, 'station:(.*):([^:]*)')
),
typed AS (
  SELECT k.station_id,
    MAX(CASE WHEN k.suffix = 'state' AND l.field = 'last_timestamp' THEN l.value END) AS last_timestamp,
    MAX(CASE WHEN k.suffix = 'state' AND l.field = 'last_event_type' THEN l.value END) AS last_event_type,
    MAX(CASE WHEN k.suffix = 'state' AND l.field = 'balance' AND regexp_full_match(l.value, '[+-]?[0-9]+')
             THEN TRY_CAST(l.value AS BIGINT) END) AS balance,
    MAX(CASE WHEN k.suffix = 'state' AND l.field = 'event_count' AND regexp_full_match(l.value, '[+-]?[0-9]+')
             THEN TRY_CAST(l.value AS BIGINT) END) AS event_count,
    MAX(CASE WHEN k.suffix = 'trip_stats' AND l.field = 'depart_sum' AND regexp_full_match(l.value, '[+-]?[0-9]+')
             THEN TRY_CAST(l.value AS BIGINT) END) AS depart_sum,
    MAX(CASE WHEN k.suffix = 'trip_stats' AND l.field = 'depart_count' AND regexp_full_match(l.value, '[+-]?[0-9]+')
             THEN TRY_CAST(l.value AS BIGINT) END) AS depart_count,
    MAX(CASE WHEN k.suffix = 'trip_stats' AND l.field = 'arrive_sum' AND regexp_full_match(l.value, '[+-]?[0-9]+')
             THEN TRY_CAST(l.value AS BIGINT) END) AS arrive_sum,
    MAX(CASE WHEN k.suffix = 'trip_stats' AND l.field = 'arrive_count' AND regexp_full_match(l.value, '[+-]?[0-9]+')
             THEN TRY_CAST(l.value AS BIGINT) END) AS arrive_count
  FROM station_keys k LEFT JOIN latest l ON l.key = k.key
  WHERE k.suffix IN ('state', 'trip_stats')
  GROUP BY k.station_id
)
"""

VIEW_STORE_TYPED_SQL = "WITH " + _STORE_CELLS_SQL + """
SELECT station_id, last_timestamp, last_event_type, balance, event_count, depart_sum, depart_count,
       arrive_sum, arrive_count FROM typed
"""

STORE_STATION_ANSWERS_SQL = "WITH " + _STORE_CELLS_SQL + """
SELECT station_id, last_timestamp, last_event_type, balance,
       CASE WHEN depart_count <> 0 THEN CAST(printf('%.2f', CAST(depart_sum AS DOUBLE) / depart_count) AS DOUBLE)
            END AS avg_departure_seconds,
       CASE WHEN arrive_count <> 0 THEN CAST(printf('%.2f', CAST(arrive_sum AS DOUBLE) / arrive_count) AS DOUBLE)
            END AS avg_arrival_seconds,
       depart_count AS departure_trips, arrive_count AS arrival_trips
FROM typed
"""

STORE_BUSIEST_STATION_SQL = "SELECT station_id, CAST(score AS BIGINT) AS event_count FROM (" + \
    ACTIVITY_RANKING_UPSERT_SQL + ") ORDER BY score DESC, encode(station_id) DESC LIMIT 1"

RANKING_STORE_CONSISTENCY_SQL = "WITH " + _STORE_CELLS_SQL + """,
with_state AS (SELECT DISTINCT station_id FROM station_keys WHERE suffix = 'state'),
ranked AS (SELECT * FROM (""" + ACTIVITY_RANKING_UPSERT_SQL + """)),
joined AS (
  SELECT coalesce(r.station_id, w.station_id) AS station_id, r.score, w.station_id IS NOT NULL AS has_state
  FROM ranked r FULL OUTER JOIN with_state w ON r.station_id = w.station_id
),
checked AS (
  SELECT j.station_id, j.score, t.event_count,
         CASE WHEN NOT j.has_state THEN 'no_state' WHEN j.score IS NULL THEN 'no_score'
              WHEN t.event_count IS NULL THEN 'bad_count'
              WHEN j.score <> CAST(t.event_count AS DOUBLE) THEN 'mismatch' END AS issue
  FROM joined j LEFT JOIN typed t ON t.station_id = j.station_id
)
SELECT station_id, score, event_count, issue FROM checked WHERE issue IS NOT NULL
"""

# Update kinds and the store key each one targets.
KIND_SUFFIX = {"station_state": "state", "trip_stats": "trip_stats"}


def _distinct_updates(updates: DataFrame) -> DataFrame:
    """One row per ``(batch_id, seq)``: a redelivered row applies once."""
    return updates.dropDuplicates(["batch_id", "seq"])


def apply_updates(store: DataFrame, updates: DataFrame) -> DataFrame:
    """The store after applying ``updates`` field by field.

    For every (key, field) the value of the last update in ``(batch_id,
    seq)`` order wins; fields no update touches keep their stored value, keys
    never targeted keep their hash, and unknown kinds are skipped. Updates
    are exploded into (key, field) cells and reduced with a partial
    aggregation, so a station updated very often costs one cell per field.
    """
    upd = _distinct_updates(updates)
    known = upd.filter(F.col("kind").isin(*KIND_SUFFIX))
    suffix = F.when(F.col("kind") == "station_state", F.lit("state")).otherwise(F.lit("trip_stats"))
    cells = known.select(
        F.concat(F.lit("station:"), F.col("station_id"), F.lit(":"), suffix).alias("key"),
        F.struct(F.lit(1).alias("src"), F.col("batch_id"), F.col("seq")).alias("ver"),
        F.explode("fields").alias("field", "value"))
    old = store.select("key", F.struct(F.lit(0).alias("src"), F.lit(0).cast("long").alias("batch_id"),
                                       F.lit(0).cast("long").alias("seq")).alias("ver"),
                       F.explode("fields").alias("field", "value"))
    latest = (old.unionByName(cells).groupBy("key", "field")
              .agg(F.max_by("value", "ver").alias("value")))
    merged = latest.groupBy("key").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("field", "value")))).alias("fields"))
    # Keys with an empty stored hash and no updates have no cells; keep them.
    empty = store.filter(F.size("fields") == 0).select("key", "fields")
    return merged.unionByName(empty.join(merged.select("key"), "key", "left_anti"))


def unknown_kinds(updates: DataFrame) -> DataFrame:
    """Updates of a kind the store does not know, with how many were skipped."""
    return (_distinct_updates(updates).filter(~F.col("kind").isin(*KIND_SUFFIX))
            .groupBy("kind").agg(F.count(F.lit(1)).alias("skipped")))


def upserted_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return apply_updates(table(spark, tables_dir, "view_store"), table(spark, tables_dir, "view_updates"))


def publish_updates(spark: SparkSession, tables_dir: str, root: str) -> None:
    """Apply the delivered update batches to the store and to the activity
    ranking and publish both as one version under ``root``: a reader sees both
    with an update or both without it."""
    configure(spark)
    updates = table(spark, tables_dir, "view_updates")
    unknown = unknown_kinds(updates).agg(F.count("*").alias("kinds"), F.sum("skipped").alias("skipped")).first()
    if unknown.kinds:
        log.warning("skipped %d updates of %d unknown kinds", unknown.skipped, unknown.kinds)
    publish_version(spark, root, {"store": apply_updates(table(spark, tables_dir, "view_store"), updates),
                                  "activity_ranking": ranked(spark, tables_dir)})


def view_store_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The view store after all delivered update batches."""
    root = work_dir(spark, "store")
    publish_updates(spark, tables_dir, root)
    return read_table(spark, root, "store")


def apply_ranking(ranking: DataFrame, updates: DataFrame) -> DataFrame:
    """The ranking after setting each updated station's score to its latest
    ``station_state`` activity score; other members keep theirs."""
    upd = (_distinct_updates(updates)
           .filter((F.col("kind") == "station_state") & F.col("activity_score").isNotNull()))
    latest = upd.groupBy("station_id").agg(
        F.max_by("activity_score", F.struct("batch_id", "seq")).cast("double").alias("new_score"))
    return (ranking.join(latest, "station_id", "full")
            .select("station_id", F.coalesce("new_score", "score").alias("score")))


def ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return apply_ranking(table(spark, tables_dir, "activity_ranking"), table(spark, tables_dir, "view_updates"))


def activity_ranking_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The activity ranking after all delivered update batches, published with
    the store; scores are absolute, so replays converge."""
    root = work_dir(spark, "store")
    publish_updates(spark, tables_dir, root)
    return read_table(spark, root, "activity_ranking")


def _station_keys(store: DataFrame) -> DataFrame:
    """Split ``station:{id}:{suffix}`` keys; the id is the text between the
    first and the last colon."""
    pattern = r"(?s)^station:(.*):([^:]*)\z"
    return (store.filter(F.col("key").rlike(pattern))
            .select(F.regexp_extract("key", pattern, 1).alias("station_id"),
                    F.regexp_extract("key", pattern, 2).alias("suffix"), "fields")
            .filter(F.col("suffix").isin("state", "trip_stats")))


def typed_views(store: DataFrame) -> DataFrame:
    """One row per station with a state or trip_stats key, fields typed."""
    keys = _station_keys(store)
    state = keys.filter(F.col("suffix") == "state").select("station_id", F.col("fields").alias("sf"))
    trips = keys.filter(F.col("suffix") == "trip_stats").select("station_id", F.col("fields").alias("tf"))
    both = state.join(trips, "station_id", "full")

    def num(m: str, f: str):
        return parse_decimal_long(F.col(m).getItem(f))

    return both.select(
        "station_id",
        F.col("sf").getItem("last_timestamp").alias("last_timestamp"),
        F.col("sf").getItem("last_event_type").alias("last_event_type"),
        num("sf", "balance").alias("balance"), num("sf", "event_count").alias("event_count"),
        num("tf", "depart_sum").alias("depart_sum"), num("tf", "depart_count").alias("depart_count"),
        num("tf", "arrive_sum").alias("arrive_sum"), num("tf", "arrive_count").alias("arrive_count"))


def view_store_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The upserted store read back into typed per-station views."""
    return typed_views(upserted_store(spark, tables_dir))


def _mean(total: str, count: str):
    return round_half_even_2(F.when(F.col(count) != 0, F.col(total).cast("double") / F.col(count).cast("double")))


def store_station_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last activity, bike balance and trip stats per station, answered from
    the upserted store as the serving layer would."""
    v = view_store_typed(spark, tables_dir)
    return v.select("station_id", "last_timestamp", "last_event_type", "balance",
                    _mean("depart_sum", "depart_count").alias("avg_departure_seconds"),
                    _mean("arrive_sum", "arrive_count").alias("avg_arrival_seconds"),
                    F.col("depart_count").alias("departure_trips"),
                    F.col("arrive_count").alias("arrival_trips"))


def store_busiest_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranking member with the highest score; ties go to the greatest id."""
    r = ranked(spark, tables_dir)
    return (r.orderBy(F.col("score").desc(), F.col("station_id").cast("binary").desc()).limit(1)
            .select("station_id", F.col("score").cast("long").alias("event_count")))


def ranking_store_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations where the upserted ranking and the stored event count disagree."""
    r = ranked(spark, tables_dir)
    keys = _station_keys(upserted_store(spark, tables_dir)).filter(F.col("suffix") == "state")
    state = keys.select("station_id", F.lit(True).alias("has_state"),
                        F.col("fields").getItem("event_count").alias("count_text"))
    both = r.join(state, "station_id", "full")
    count = parse_decimal_long(F.col("count_text"))
    issue = (F.when(F.col("has_state").isNull(), F.lit("no_state"))
             .when(F.col("score").isNull(), F.lit("no_score"))
             .when(count.isNull(), F.lit("bad_count"))
             .when(F.col("score") != count.cast("double"), F.lit("mismatch")))
    return (both.select("station_id", "score", count.alias("event_count"), issue.alias("issue"))
            .filter(F.col("issue").isNotNull()))


_STATE_FIELDS = ("last_timestamp", "last_event_type", "balance", "event_count")
_TRIP_FIELDS = ("depart_sum", "depart_count", "arrive_sum", "arrive_count")


def differing_fields(store: DataFrame, views: DataFrame) -> DataFrame:
    """``station_id, field, stored, replayed`` where ``store`` differs from ``views``.

    Values are compared as text. What either side lacks is null, or 0 for the
    four trip fields, and stations that only one side knows are compared too.
    """
    keys = _station_keys(store)

    def stored_text(suffix: str, fields: tuple[str, ...]) -> list:
        return [F.max(F.when(F.col("suffix") == suffix, F.col("fields").getItem(f))).alias(f) for f in fields]

    held = keys.groupBy("station_id").agg(*stored_text("state", _STATE_FIELDS), *stored_text("trip_stats", _TRIP_FIELDS))
    both = held.alias("s").join(views.alias("v"), "station_id", "full")

    def text(side: str, f: str):
        value = F.col(f"{side}.{f}").cast("string")
        return F.coalesce(value, F.lit("0")) if f in _TRIP_FIELDS else value

    cells = F.array(*[F.struct(F.lit(f).alias("field"), text("s", f).alias("stored"), text("v", f).alias("replayed"))
                      for f in _STATE_FIELDS + _TRIP_FIELDS])
    return both.select("station_id", F.inline(cells)).filter(~F.col("stored").eqNullSafe(F.col("replayed")))


def station_views_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field of the upserted store that differs from a replay of the whole log."""
    return differing_fields(upserted_store(spark, tables_dir), views_from_events(valid_events(spark, tables_dir)))


def look_up_stations(store: DataFrame, ids: DataFrame) -> DataFrame:
    """Answers from ``store`` for each distinct ``station_id`` of ``ids``.

    ``has_`` columns tell a station without an answer from one whose answer is
    0. A null value, or a number that is not a decimal integer, is no answer.
    """
    def hashes(name: str) -> DataFrame:
        return store.select(F.col("key").alias(f"{name}_key"), F.col("fields").alias(name))

    def key(suffix: str):
        return F.concat(F.lit("station:"), F.col("station_id"), F.lit(f":{suffix}"))

    def number(name: str, f: str):
        return parse_decimal_long(F.col(name).getItem(f))

    found = (ids.select("station_id").distinct()
             .join(hashes("s"), key("state") == F.col("s_key"), "left")
             .join(hashes("t"), key("trip_stats") == F.col("t_key"), "left"))
    active = F.coalesce(F.col("s").getItem("last_timestamp") != "", F.lit(False))
    travelled = F.coalesce(F.exists(F.map_values("t"), lambda v: v.isNotNull()), F.lit(False))
    found = found.select(
        "station_id", active.alias("has_activity"), travelled.alias("has_trip_stats"), number("s", "balance").alias("balance"),
        *[F.when(active, F.col("s").getItem(f)).alias(f) for f in ("last_timestamp", "last_event_type")],
        *[number("t", f).alias(f) for f in ("depart_sum", "arrive_sum")],
        *[F.when(travelled, F.coalesce(number("t", f), F.lit(0))).alias(f) for f in ("depart_count", "arrive_count")])
    return found.select(
        "station_id", "has_activity", "last_timestamp", "last_event_type", F.col("balance").isNotNull().alias("has_balance"),
        "balance", "has_trip_stats", _mean("depart_sum", "depart_count").alias("avg_departure_seconds"),
        _mean("arrive_sum", "arrive_count").alias("avg_arrival_seconds"),
        F.col("depart_count").alias("departure_trips"), F.col("arrive_count").alias("arrival_trips"))


def station_answer_lookup(spark: SparkSession, tables_dir: str, station_ids: list[str] | None = None) -> DataFrame:
    """Answers from the stored views for ``station_ids``, by default for every
    station that the update batches name."""
    configure(spark)
    ids = (table(spark, tables_dir, "view_updates") if station_ids is None
           else spark.createDataFrame([(i,) for i in station_ids], "station_id string"))
    return look_up_stations(table(spark, tables_dir, "view_store"), ids)
