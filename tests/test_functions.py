"""Column expressions: rounding, durations, time parsing and rendering, strip."""

from __future__ import annotations

import random
from datetime import datetime, timezone

from pyspark.sql import functions as F

from stationflow.functions import (
    duration_seconds,
    parse_decimal_long,
    parse_event_time,
    parse_wall_time,
    py_strip,
    render_utc_iso,
    round_half_even_2,
)


def test_round_half_even_matches_exact_binary_rounding(spark):
    fractions = [(1, 8), (1, 40), (107, 40), (3, 8), (5, 8), (2, 3), (0, 5), (-1, 8), (1234567, 1000)]
    rng = random.Random(3)
    fractions += [(rng.randint(0, 10_000_000), rng.choice([8, 16, 40, 80, 200, 400, 1000, 7, 3]))
                  for _ in range(3000)]
    df = spark.createDataFrame(fractions, "s long, c long")
    got = df.select("s", "c", round_half_even_2(F.col("s") / F.col("c")).alias("r")).collect()
    for row in got:
        assert row.r == round(row.s / row.c, 2), (row.s, row.c, row.r)


def test_round_examples(spark):
    row = spark.range(1).select(
        round_half_even_2(F.lit(1.0) / F.lit(8.0)).alias("a"),
        round_half_even_2(F.lit(1.0) / F.lit(40.0)).alias("b"),
        round_half_even_2(F.lit(107.0) / F.lit(40.0)).alias("c"),
        round_half_even_2(F.lit(None).cast("double")).alias("d")).first()
    assert (row.a, row.b, row.c, row.d) == (0.12, 0.03, 2.67, None)


def test_durations_truncate_toward_zero(spark):
    cases = [
        ("2026-04-01T00:00:00.900000+00:00", "2026-04-01T00:00:02.100000+00:00", 1),
        ("2026-04-01T00:00:02.100000+00:00", "2026-04-01T00:00:00.900000+00:00", -1),
        ("2026-04-05T23:59:59.999999+00:00", "2026-04-06T00:00:01Z", 1),
        ("20260405T101112Z", "2026-04-05T10:11:13,99999999+00", 1),
        ("2026-04-05 10:11+0530", "2026-04-05T04:41:30.1234567Z", 30),
        ("2026-04-05T10-03", "2026-04-05T13:00:07Z", 7),
        ("2026-04-05T10:00:00Z\n", "2026-04-05T10:00:01Z", None),
        ("2026-04-05T10:00:00Z", "2026-0405T10:00:01Z", None),
        ("2026-04-01T08:00:00", "2026-04-01T09:00:00+01:00", 0),
        ("2026-04-01T08:00:00+00:00", "2026-04-02T14:00:00+00:00", 108000),
        ("2026-04-01T08:00:00+00:00", "2026", None),
        ("", "2026-04-01T08:00:00+00:00", None),
    ]
    df = spark.createDataFrame(cases, "s string, e string, want long")
    got = df.select("want", duration_seconds(parse_event_time(F.col("s")), parse_event_time(F.col("e"))).alias("d"))
    for row in got.collect():
        assert row.d == row.want


def test_wall_time_parsing(spark):
    cases = [
        ("2026-04-01 08:00:00.5", "2026-04-01T08:00:00.500000+00:00"),
        ("2026-04-01 08:00:00.000", "2026-04-01T08:00:00+00:00"),
        ("2026-4-1 8:0:0", "2026-04-01T08:00:00+00:00"),
        ("2026-04-01  08:00:00.123456", "2026-04-01T08:00:00.123456+00:00"),
        ("2026-04-01T08:00:00", None),
        ("2026-04-01", None),
        ("2026-02-30 08:00:00", None),
        ("2026-04-31 08:00:00", None),
        ("2026-04-01 08:00:00.1234567", None),
        ("NULL", None),
        ("", None),
        ("01-04-2026 08:00:00", None),
        ("2026-04-01 24:00:00", None),
    ]
    df = spark.createDataFrame(cases, "t string, want string")
    for row in df.select("want", render_utc_iso(parse_wall_time(F.col("t"))).alias("got")).collect():
        assert row.got == row.want


def test_event_time_parsing_reads_zones(spark):
    df = spark.createDataFrame([("2026-04-01T10:00:00+02:00",), ("2026-04-01T08:00:00Z",),
                                ("2026-04-01T08:00:00",), ("2026",), ("x",)], "t string")
    got = [r.p for r in df.select(parse_event_time(F.col("t")).alias("p")).collect()]
    want = datetime(2026, 4, 1, 8, tzinfo=timezone.utc)
    assert [g.replace(tzinfo=timezone.utc) if g else None for g in got][:3] == [want, want, want]
    assert got[3:] == [None, None]


def test_strip_unicode_white_space(spark):
    df = spark.createDataFrame([("\t6140.10 ",), (" a b ",), ("\x1cx\x1f",), (None,)], "s string")
    got = [r.s for r in df.select(py_strip(F.col("s")).alias("s")).collect()]
    assert got == ["6140.10", "a b", "x", None]


def test_decimal_integer_text(spark):
    df = spark.createDataFrame([("12",), ("-3",), ("1.0",), ("",), (" 4",), (None,), ("x",)], "s string")
    got = [r.v for r in df.select(parse_decimal_long(F.col("s")).alias("v")).collect()]
    assert got == [12, -3, None, None, None, None, None]
