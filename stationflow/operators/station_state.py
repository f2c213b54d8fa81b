"""Per-station aggregates over valid events and trip legs.

Each is one ``groupBy`` with partial aggregation, so a station holding a
large share of all events is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "trip_start"
END = "trip_end"


def balance_delta(event_type: Column | None = None) -> Column:
    """+1 for a trip end, -1 for a trip start, 0 for anything else (exact case)."""
    t = F.col("event_type") if event_type is None else event_type
    return F.when(t == END, F.lit(1)).when(t == START, F.lit(-1)).otherwise(F.lit(0)).cast("long")


def last_arrival_key() -> Column:
    """Order of arrival within a station: greatest ``(offset, partition)`` is last."""
    return F.struct(F.col("offset"), F.col("partition"))


def station_state(events: DataFrame) -> DataFrame:
    """Per station: ``last_timestamp, last_event_type, balance, event_count``.

    The last event is the last to arrive, which need not carry the latest
    time; every valid event counts, including repeats at other offsets and
    unknown types, which add 0 to the balance.
    """
    last = F.max_by(F.struct(F.col("timestamp"), F.col("event_type")), last_arrival_key())
    return (events.groupBy("station_id")
            .agg(last.alias("_last"),
                 F.sum(balance_delta()).alias("balance"),
                 F.count(F.lit(1)).alias("event_count"))
            .select("station_id",
                    F.col("_last.timestamp").alias("last_timestamp"),
                    F.col("_last.event_type").alias("last_event_type"),
                    "balance", "event_count"))


def trip_totals(legs: DataFrame, sign: Column | None = None) -> DataFrame:
    """Per station: ``depart_sum, depart_count, arrive_sum, arrive_count``.

    ``sign`` is -1 for legs to take back from earlier totals, and 1 for others.
    """
    sign = F.lit(1) if sign is None else sign

    def total(role: str, value: Column) -> Column:
        return F.sum(F.when(F.col("role") == role, value).otherwise(0)).cast("long")

    return legs.groupBy("station_id").agg(*[
        total(role, value).alias(f"{role}_{name}")
        for role in ("depart", "arrive") for name, value in (("sum", F.col("duration_seconds") * sign), ("count", sign))])


VIEW_COLUMNS = ("station_id", "last_timestamp", "last_event_type", "balance", "event_count",
                "depart_sum", "depart_count", "arrive_sum", "arrive_count")


def station_views(state: DataFrame, totals: DataFrame) -> DataFrame:
    """Both views side by side, one row per station with a valid event.

    Stations without trips get zero totals. Both inputs hold one row per
    station, so the join is between two small aggregates.
    """
    joined = state.join(totals, "station_id", "left")
    return joined.select(
        "station_id", "last_timestamp", "last_event_type", "balance", "event_count",
        *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c)
          for c in ("depart_sum", "depart_count", "arrive_sum", "arrive_count")])
