"""Column expressions shared by the jobs. All are built-in Spark expressions."""

from stationflow.functions.numbers import parse_decimal_long, round_half_even_2
from stationflow.functions.text import py_strip
from stationflow.functions.times import (
    duration_seconds,
    parse_event_time,
    parse_wall_time,
    render_utc_iso,
)

__all__ = [
    "duration_seconds",
    "parse_decimal_long",
    "parse_event_time",
    "parse_wall_time",
    "py_strip",
    "render_utc_iso",
    "round_half_even_2",
]
