"""The keyed JSON event log: reading, decoding and validation.

A log record has the columns a Kafka source produces: ``topic, partition,
offset, key, value, timestamp``. Records are identified by
``(partition, offset)``; rows repeating a position are copies of one record.

A record is a *valid event* when its value is UTF-8 text holding exactly one
JSON object (white space only around it) whose ``ride_id``, ``event_type``,
``station_id`` and ``timestamp`` are each a non-empty JSON string. Anything
else goes to quarantine with a reason. Most records are plain: a flat object whose
members are all strings without escapes. One pattern tells them, and they are read
as text fields. The others go through Spark's VARIANT parser, which keeps the types
of their members, and a structural check for text after the object. No Python runs
per record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.session import configure

# The seven documented event fields, in the order producers write them.
EVENT_FIELDS = ("ride_id", "event_type", "station_id", "station_name",
                "rideable_type", "member_casual", "timestamp")
# Fields a valid event must carry as non-empty strings, in checking order.
REQUIRED_FIELDS = ("ride_id", "event_type", "station_id", "timestamp")
OPTIONAL_FIELDS = ("station_name", "rideable_type", "member_casual")

LOG_SCHEMA = ("topic STRING, partition INT, offset BIGINT, key BINARY, "
              "value BINARY, timestamp TIMESTAMP")

# A JSON string literal, written with possessive loops so long strings do not
# recurse in the regex engine.
_JSON_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_JSON_WS = r"[ \t\n\r]"
_JSON_SCALAR = r'^(""|true|false|null|-?(0|[1-9][0-9]*+)(\.[0-9]++)?([eE][+-]?[0-9]++)?)$'

# A plain record: an object of 4 to 12 string members with lower-case names, without
# escapes. Other records may be as valid, but need their members' types. The members
# are written out one by one, and each is told by few kinds of characters, because
# the regex engine is several times slower at repeated groups and wider classes.
_MEMBER = r' ?"[a-z_]++": ?"[^"\\\x00-\x1f]*+"'
_PLAIN = r"^\{" + ",".join([_MEMBER] * 4) + f"(?:,{_MEMBER}" * 8 + ")?" * 8 + r"\}\z"
_PLAIN_BYTES = 32_768


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a log stored as Parquet with the Kafka source's columns."""
    return spark.read.parquet(path)


def _single_value_check(text: Column) -> Column:
    """True when ``text`` holds nothing but one JSON value and white space.

    Assumes the text already parsed as JSON, so its first value is well
    formed. The common case -- a flat object whose only braces are its first
    and last characters -- needs no more than character counts. Otherwise
    string literals are blanked, which leaves a short skeleton: a flat object
    is checked with one pattern, any other container must close exactly at
    the end (found by scanning bracket depth), and a scalar must be one whole
    literal.
    """
    fast = (text.rlike(rf"^{_JSON_WS}*\{{[^{{}}]*\}}{_JSON_WS}*$"))
    skeleton = F.regexp_replace(F.regexp_replace(text, _JSON_STRING, '""'),
                                rf"^{_JSON_WS}+|{_JSON_WS}+$", "")
    flat_object = skeleton.rlike(r"^\{[^{}\[\]]*\}$")
    container = skeleton.rlike(r"^[\[{]")
    scalar_ok = skeleton.rlike(_JSON_SCALAR)
    depth_scan = F.aggregate(
        F.split(skeleton, ""),
        F.struct(F.lit(0).alias("d"), F.lit(False).alias("closed"), F.lit(True).alias("ok")),
        _depth_step,
        lambda acc: acc["closed"] & acc["ok"],
    )
    return (F.when(fast, F.lit(True))
            .when(flat_object, F.lit(True))
            .when(container, depth_scan)
            .otherwise(scalar_ok))


def _depth_step(acc: Column, c: Column) -> Column:
    """One character of the bracket-depth scan; anything after the close fails."""
    opens = c.isin("{", "[")
    closes = c.isin("}", "]")
    depth = acc["d"] + F.when(opens, 1).when(closes, -1).otherwise(0)
    return F.when(
        acc["closed"],
        F.struct(acc["d"].alias("d"), F.lit(True).alias("closed"), F.lit(False).alias("ok")),
    ).otherwise(
        F.struct(depth.alias("d"), ((depth == 0) & closes).alias("closed"), acc["ok"].alias("ok")))


def _text_field(name: str) -> Column:
    """A top-level member's value when it is a JSON string, else null."""
    member = F.try_variant_get("parsed", f"$.{name}", "variant")
    return F.when(F.schema_of_variant(member) == "STRING", F.try_variant_get("parsed", f"$.{name}", "string"))


def _parsed(log: DataFrame) -> DataFrame:
    """Add ``raw`` (UTF-8 text or null), whether it is ``plain``, ``parsed`` (the VARIANT
    of others, or null), ``vals`` (the seven event fields, null unless they are JSON
    strings) and ``json`` (the VARIANT of any record, parsed only where it is used)."""
    configure(log.sparkSession)
    text = F.col("value").cast("string")
    plain = (F.octet_length("value") < _PLAIN_BYTES) & F.col("raw").rlike(_PLAIN)
    fields = F.from_json("raw", ", ".join(f"{f} STRING" for f in EVENT_FIELDS))
    return (log.withColumn("raw", F.when(F.col("value").isNotNull() & F.is_valid_utf8(text), text))
            .withColumn("plain", F.coalesce(plain, F.lit(False)))
            .withColumn("parsed", F.try_parse_json(F.when(~F.col("plain"), F.col("raw"))))
            .withColumn("vals", F.when(F.col("plain"), fields).otherwise(F.struct(*[_text_field(f).alias(f) for f in EVENT_FIELDS])))
            .withColumn("json", F.when(F.col("plain"), F.try_parse_json("raw")).otherwise(F.col("parsed"))))


def _validity() -> tuple[Column, Column]:
    """``reason`` and ``field`` expressions over the columns of :func:`_parsed`."""
    plain = F.col("plain")
    single = plain | (F.col("parsed").isNotNull() & _single_value_check(F.col("raw")))
    # Of one valid JSON value the first character tells the kind.
    is_object = plain | F.ltrim(F.col("raw"), F.lit(" \t\n\r")).startswith("{")
    good = [F.coalesce(F.col("vals")[f] != F.lit(""), F.lit(False)) for f in REQUIRED_FIELDS]
    first_bad = F.coalesce(*[F.when(~g, F.lit(f)) for g, f in zip(good, REQUIRED_FIELDS)])
    reason = (F.when(~single, F.lit("not_json"))
              .when(~is_object, F.lit("not_object"))
              .when(first_bad.isNotNull(), F.lit("missing_field")))
    return reason, first_bad


_EVENTS_TYPE = "array<struct<" + ",".join(f"{f}:string" for f in EVENT_FIELDS) + ">>"


def _event_struct() -> Column:
    return F.struct(*[F.col("vals")[f].alias(f) for f in EVENT_FIELDS])


def classify(log: DataFrame) -> DataFrame:
    """Decode every row of ``log`` and attach its validity.

    Adds ``raw`` (the value as text when it is UTF-8), the parsed ``json``
    VARIANT, the fields ``vals``, ``reason`` (null when valid, else ``not_json``, ``not_object``
    or ``missing_field``) and ``field`` (for ``missing_field``, the first
    required field that is not a non-empty string).
    """
    reason, first_bad = _validity()
    return (_parsed(log).withColumn("reason", reason)
            .withColumn("field", F.when(F.col("reason") == "missing_field", first_bad)))


def decode_events(log: DataFrame, distinct: bool = True) -> DataFrame:
    """Valid events of ``log``, one row per record.

    Columns: ``partition, offset, log_time`` and the seven event fields as
    decoded text (escapes resolved; optional fields null when absent or not
    strings), whatever other members hold. The value is parsed once. Invalid records are
    dropped by a generator that emits the event only when the record is
    valid, so no check is evaluated twice. With ``distinct`` (the default)
    repeated rows of one ``(partition, offset)`` -- whole-record copies --
    collapse to one; that happens after decoding and projection, so only
    small decoded rows are shuffled, and the aggregation is partial, so a
    record repeated many times costs little.
    """
    one = F.when(F.col("reason").isNull(), F.array(_event_struct())).otherwise(F.array().cast(_EVENTS_TYPE))
    # The record's position passes through the generator unchanged, so a log
    # already partitioned by it needs no new shuffle to collapse copies.
    events = classify(log).select("partition", "offset", F.col("timestamp").alias("log_time"), F.inline(one))
    if distinct:
        events = events.distinct()
    return events


def quarantine(log: DataFrame) -> DataFrame:
    """Records of ``log`` that are not valid events, one row per record.

    Columns: ``partition, offset, log_time, reason, field, raw``.
    """
    df = classify(log).filter(F.col("reason").isNotNull())
    return (df.select("partition", "offset", F.col("timestamp").alias("log_time"),
                      "reason", "field", "raw")
            .distinct())


def distinct_records(log: DataFrame) -> DataFrame:
    """One row per ``(partition, offset)``: repeated rows are copies."""
    return log.dropDuplicates(["partition", "offset"])


# DuckDB statement of the valid events (one row per log position), used as
# the first step of the reference SQL for the station queries.
VALID_EVENTS_SQL = """
records AS (
  SELECT DISTINCT ON ("partition", "offset") "partition", "offset", "timestamp" AS log_time, value
  FROM event_log
),
texts AS (
  SELECT "partition", "offset", log_time, try(decode(value)) AS raw FROM records
),
checked AS (
  SELECT *, raw IS NOT NULL AND json_valid(raw) AS ok FROM texts
),
valid AS (
  SELECT "partition", "offset", log_time,
    json_extract_string(raw, '$.ride_id') AS ride_id,
    json_extract_string(raw, '$.event_type') AS event_type,
    json_extract_string(raw, '$.station_id') AS station_id,
    CASE WHEN json_type(raw, '$.station_name') = 'VARCHAR'
         THEN json_extract_string(raw, '$.station_name') END AS station_name,
    CASE WHEN json_type(raw, '$.rideable_type') = 'VARCHAR'
         THEN json_extract_string(raw, '$.rideable_type') END AS rideable_type,
    CASE WHEN json_type(raw, '$.member_casual') = 'VARCHAR'
         THEN json_extract_string(raw, '$.member_casual') END AS member_casual,
    json_extract_string(raw, '$.timestamp') AS "timestamp"
  FROM (SELECT * FROM checked WHERE ok)
  WHERE json_type(raw) = 'OBJECT'
    AND coalesce(json_type(raw, '$.ride_id') = 'VARCHAR' AND json_extract_string(raw, '$.ride_id') <> '', false)
    AND coalesce(json_type(raw, '$.event_type') = 'VARCHAR' AND json_extract_string(raw, '$.event_type') <> '', false)
    AND coalesce(json_type(raw, '$.station_id') = 'VARCHAR' AND json_extract_string(raw, '$.station_id') <> '', false)
    AND coalesce(json_type(raw, '$.timestamp') = 'VARCHAR' AND json_extract_string(raw, '$.timestamp') <> '', false)
)
"""
