"""Time expressions: event-time parsing, CSV wall times and ISO rendering.

Every expression here works on instants and is independent of the session
time zone, except where noted; ``stationflow.session.configure`` sets UTC so
that dates and hours are UTC ones.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time as most producers write it.
_COMMON_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})\z"
# Every other form: without separators, with a space for the 'T', without
# seconds, with a fraction of any length after a point or comma, with a short
# offset, or with none (meaning UTC).
_ISO_SHAPE = (r"^(\d{4})(?:-(\d{2})-(\d{2})|(\d{2})(\d{2}))[T ](\d{2})(?::?(\d{2})(?::?(\d{2})(?:[.,](\d+))?)?)?"
              r"(?:Z|([+-]\d{2})(?::?(\d{2}))?)?\z")


def parse_event_time(text: Column) -> Column:
    """Parse an event's ISO-8601 time to TIMESTAMP; null when it does not parse.

    'Z' and numeric offsets are honoured, and a time without a zone is read
    as UTC. Digits beyond microseconds are cut off. The shape is checked first
    because a plain cast would also accept fragments such as a bare year.
    """
    def part(i: int, default: str = "") -> Column:
        value = F.regexp_extract(text, _ISO_SHAPE, i)
        return F.when(value == "", F.lit(default)).otherwise(value) if default else value

    full = F.concat(part(1), F.lit("-"), part(2), part(4), F.lit("-"), part(3), part(5), F.lit("T"), part(6), F.lit(":"),
                    part(7, "00"), F.lit(":"), part(8, "00"), F.lit("."), F.substring(part(9, "0"), 1, 6),
                    part(10, "+00"), F.lit(":"), part(11, "00"))
    return F.when(text.rlike(_COMMON_SHAPE), text.try_cast("timestamp")).when(text.rlike(_ISO_SHAPE), full.try_cast("timestamp"))


def duration_seconds(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (timestamps), truncated toward zero.

    Works in integer microseconds: the remainder is dropped before dividing,
    so 00.9 s to 02.1 s gives 1 and the reverse gives -1.
    """
    micros = F.unix_micros(end) - F.unix_micros(start)
    return ((micros - micros % F.lit(1_000_000)) / F.lit(1_000_000)).cast("bigint")


# Trip CSV wall times: year-month-day, one or more spaces, then
# hour:minute:second with an optional 1 to 6 digit fraction; month, day,
# hour, minute and second may have one or two digits.
_WALL_SHAPE = (r"^(\d{4})-(\d{1,2})-(\d{1,2}) +(\d{1,2}):(\d{1,2}):(\d{1,2})"
               r"(?:\.(\d{1,6}))?\z")
# The same with all digits and one space, which a cast reads as it is.
_FULL_WALL_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"


def parse_wall_time(text: Column) -> Column:
    """Parse a trip CSV wall time, read as UTC, to TIMESTAMP.

    Null when the text does not have the expected shape or names a date or
    time that does not exist (February 30, hour 24, second 60).
    """
    def part(i: int, width: int) -> Column:
        return F.lpad(F.regexp_extract(text, _WALL_SHAPE, i), width, "0")

    frac = F.rpad(F.regexp_extract(text, _WALL_SHAPE, 7), 6, "0")
    canonical = F.concat(part(1, 4), F.lit("-"), part(2, 2), F.lit("-"), part(3, 2),
                         F.lit("T"), part(4, 2), F.lit(":"), part(5, 2), F.lit(":"),
                         part(6, 2), F.lit("."), frac, F.lit("Z"))
    return (F.when(text.rlike(_FULL_WALL_SHAPE), F.concat(text, F.lit("Z")).try_cast("timestamp"))
            .when(text.rlike(_WALL_SHAPE), canonical.try_cast("timestamp")))


def render_utc_iso(ts: Column) -> Column:
    """Render a TIMESTAMP as ``YYYY-MM-DDTHH:MM:SS[.ffffff]+00:00`` in UTC.

    The fraction is written with six digits, or left out when the
    microseconds are zero. Uses the session time zone, which must be UTC.
    """
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.unix_micros(ts) % 1_000_000
    frac = F.when(micros == 0, F.lit("")).otherwise(
        F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0")))
    return F.concat(base, frac, F.lit("+00:00"))
