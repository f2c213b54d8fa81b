"""Trip CSV files: parsing lines, cleaning fields and deriving events.

Input is a table of CSV lines, ``file_name, line_no, line``, where line 1 of
each file is its header; :func:`read_csv_lines` builds that table from files.
Fields bind by header name, because column order differs between files.
Quoted fields may hold commas and doubled quotes; parsing is Spark's CSV
parser applied per line, so lines from one file spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationflow.functions.text import py_strip
from stationflow.functions.times import parse_wall_time, render_utc_iso

# The thirteen header fields of a monthly trip file.
HEADER_FIELDS = ("ride_id", "rideable_type", "started_at", "ended_at",
                 "start_station_name", "start_station_id", "end_station_name", "end_station_id",
                 "start_lat", "start_lng", "end_lat", "end_lng", "member_casual")
# The fields events are built from; a file lacking one cannot be ingested.
USED_FIELDS = ("ride_id", "rideable_type", "started_at", "ended_at",
               "start_station_name", "start_station_id", "end_station_name", "end_station_id",
               "member_casual")
COORDINATES = ("start_lat", "start_lng", "end_lat", "end_lng")

#: Headers of all files together that a task can hold beside its lines.
HEADER_BYTES = 32 << 20

_CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}


class MissingColumnError(ValueError):
    """A trip file's header lacks a field the events need."""


def read_csv_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read CSV files as ``file_name, line_no, line``, where ``file_name`` is the
    file's whole path: files in different folders may have the same name.

    Line numbers come from each split's start offset and the row's place
    in its split, turned into per-file ranks through per-split counts, so no
    file has to be read by one task.
    """
    raw = (spark.read.text(paths)
           .select(F.col("_metadata.file_path").alias("file_name"),
                   F.col("_metadata.file_block_start").alias("block"),
                   F.monotonically_increasing_id().alias("_mid"),
                   F.col("value").alias("line")))
    # A split's rows are consecutive ids within one task, so a row's index in
    # its split is its id minus the split's smallest id.
    blocks = raw.groupBy("file_name", "block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_m0"))
    before = (Window.partitionBy("file_name").orderBy("block")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = blocks.select("file_name", "block", "_m0",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (raw.join(offsets, ["file_name", "block"])
            .select("file_name", (F.col("_off") + F.col("_mid") - F.col("_m0") + 1).cast("long").alias("line_no"),
                    "line"))


def _once(costly: Column) -> Column:
    """``costly`` as the output of a generator, so that it is evaluated once for each row.

    Filters and columns that use it would otherwise hold copies of the expression.
    """
    return F.explode(F.array(costly))


def _with_fields(lines: DataFrame, width: int) -> DataFrame:
    """``file_name, line_no`` and the fields of each line as an array ``v``."""
    parsed = F.from_csv(F.col("line"), ", ".join(f"c{i} STRING" for i in range(width)), _CSV_OPTIONS)
    return (lines.select("file_name", "line_no", _once(parsed).alias("c"))
            .select("file_name", "line_no", F.array(*[F.col("c")[f"c{i}"] for i in range(width)]).alias("v")))


def headers(lines: DataFrame) -> tuple[DataFrame, int]:
    """One row per file, ``file_name`` and its header names, stripped; and the most columns that a header has.

    Their size is measured first. Up to :data:`HEADER_BYTES` they are sent to every
    task, so that lines need no shuffle; the headers of some 100,000 files fit.
    """
    first = lines.filter(F.col("line_no") == 1)
    commas = F.length(F.regexp_replace("line", "[^,]+", ""))
    found = first.agg(F.max(commas).alias("commas"), F.sum(F.octet_length("line") + F.octet_length("file_name")).alias("bytes")).first()
    width = 1 + (found["commas"] or 0)
    names = _with_fields(first, width).select("file_name", F.transform("v", lambda c: py_strip(c)).alias("header"))
    return F.broadcast(names) if (found["bytes"] or 0) <= HEADER_BYTES else names, width


def check_headers(hdr: DataFrame, required=USED_FIELDS) -> None:
    """Fail, naming the file and column, when a header lacks a used field.

    Aggregates to one row per missing (file, column) pair at most, so only
    problems reach the Spark driver.
    """
    missing = hdr.select("file_name", F.explode(F.array(*[
        F.when(F.array_position("header", f) == 0, F.lit(f)) for f in required])).alias("column")
    ).filter(F.col("column").isNotNull())
    problem = missing.orderBy("file_name", "column").limit(1).collect()
    if problem:
        row = problem[0]
        raise MissingColumnError(f"trip file {row.file_name} has no column {row.column!r}")


def bound_lines(lines: DataFrame, check: bool = True) -> DataFrame:
    """Data lines with every header field bound by name and stripped.

    Columns: ``file_name, line_no`` and the thirteen header fields as text
    (blank or absent gives "").
    """
    hdr, width = headers(lines)
    if check:
        check_headers(hdr)
    # A field that the header lacks has place -1, where no array has an element.
    names = F.array(*[F.lit(f) for f in HEADER_FIELDS])
    places = hdr.select("file_name", F.transform(names, lambda f: (F.array_position("header", f) - 1).cast("int")).alias("places"))
    joined = _with_fields(lines.filter(F.col("line_no") != 1), width).join(places, "file_name", "inner")
    stripped = F.transform("places", lambda at: F.coalesce(py_strip(F.get("v", at)), F.lit("")))
    return (joined.select("file_name", "line_no", _once(stripped).alias("v"))
            .select("file_name", "line_no", *[F.col("v")[i].alias(f) for i, f in enumerate(HEADER_FIELDS)]))


def classify_lines(bound: DataFrame) -> DataFrame:
    """Add ``dropped`` (a blank ride or station id), parsed ``started_ts`` and
    ``ended_ts``, and ``reason`` (``bad_started_at``/``bad_ended_at``) with
    ``raw_value`` for kept lines whose time does not parse."""
    dropped = (F.col("ride_id") == "") | (F.col("start_station_id") == "") | (F.col("end_station_id") == "")
    # One small expression for both times, which compiles better than two long ones.
    times = F.transform(F.array("started_at", "ended_at"), parse_wall_time)
    df = (bound.select("*", dropped.alias("dropped"), _once(times).alias("_times"))
          .select(*bound.columns, "dropped", F.col("_times")[0].alias("started_ts"), F.col("_times")[1].alias("ended_ts")))
    reason = (F.when(F.col("dropped"), F.lit(None))
              .when(F.col("started_ts").isNull(), F.lit("bad_started_at"))
              .when(F.col("ended_ts").isNull(), F.lit("bad_ended_at")))
    raw = F.when(reason == "bad_started_at", F.col("started_at")).when(reason == "bad_ended_at", F.col("ended_at"))
    return df.withColumn("reason", reason).withColumn("raw_value", raw)


def rejects(classified: DataFrame) -> DataFrame:
    """Kept lines with an unparseable time: ``file_name, line_no, reason, raw_value``."""
    return classified.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "raw_value")


def kept(classified: DataFrame) -> DataFrame:
    """Lines neither dropped nor rejected."""
    return classified.filter(~F.col("dropped") & F.col("reason").isNull())


def _decimal(text: Column) -> Column:
    return F.when(text.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), text.try_cast("double"))


def typed_trips(classified: DataFrame) -> DataFrame:
    """Kept lines as a typed trip table (times as UTC timestamps, coordinates
    as doubles or null)."""
    k = kept(classified)
    return k.select(
        "file_name", "line_no", "ride_id", "rideable_type",
        F.col("started_ts").alias("started_at"), F.col("ended_ts").alias("ended_at"),
        "start_station_name", "start_station_id", "end_station_name", "end_station_id",
        *[_decimal(F.col(c)).alias(c) for c in COORDINATES],
        "member_casual")


def undocked_ends(classified: DataFrame) -> DataFrame:
    """Ends of trips at no station but at a known position:
    ``file_name, line_no, ride_id, ended_at, end_lat, end_lng``."""
    at_no_dock = (F.col("ride_id") != "") & (F.col("start_station_id") != "") & (F.col("end_station_id") == "")
    return (classified.filter(at_no_dock & F.col("started_ts").isNotNull() & F.col("ended_ts").isNotNull())
            .select("file_name", "line_no", "ride_id", F.col("ended_ts").alias("ended_at"),
                    *[_decimal(F.col(c)).alias(c) for c in ("end_lat", "end_lng")])
            .filter("end_lat is not null and end_lng is not null"))


def trip_events(classified: DataFrame) -> DataFrame:
    """Two events per kept line: ``trip_start`` at the start station and
    ``trip_end`` at the end station, each with the ISO UTC time text.

    Columns: ``file_name, line_no, half`` (0 start, 1 end), the seven event
    fields. Ordering by ``(timestamp, file_name, line_no, half)`` is
    chronological, since the time text sorts as time.
    """
    k = kept(classified)
    events = F.array(
        F.struct(F.lit(0).alias("half"), F.lit("trip_start").alias("event_type"),
                 F.col("start_station_id").alias("station_id"),
                 F.col("start_station_name").alias("station_name"),
                 render_utc_iso(F.col("started_ts")).alias("timestamp")),
        F.struct(F.lit(1).alias("half"), F.lit("trip_end").alias("event_type"),
                 F.col("end_station_id").alias("station_id"),
                 F.col("end_station_name").alias("station_name"),
                 render_utc_iso(F.col("ended_ts")).alias("timestamp")))
    return k.select("file_name", "line_no", "ride_id", "rideable_type", "member_casual",
                    F.inline(events)).select(
        "file_name", "line_no", "half", "ride_id", "event_type", "station_id", "station_name",
        "rideable_type", "member_casual", "timestamp")


EVENT_ORDER = ("timestamp", "file_name", "line_no", "half")
