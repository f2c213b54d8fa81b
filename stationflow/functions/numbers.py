"""Numeric expressions: exact two-decimal rounding and integer parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**27 + 1, the splitting constant of Dekker's exact product (1971).
_SPLIT = 134217729.0


def _d(value: float) -> Column:
    return F.lit(float(value))


def round_half_even_2(x: Column) -> Column:
    """Round a double to 2 decimals from its exact binary value.

    The result is the double nearest to the decimal you get by rounding the
    exact value of ``x`` (not its shortest text) to two places, with exact
    ties going to the even digit: 1/8 gives 0.12, 1/40 gives 0.03 and 107/40
    gives 2.67. ``x * 100`` can round onto a .5 boundary, so the rounding
    error of that product is recovered exactly with Dekker's split and used to
    break the apparent tie. Null stays null.
    """
    y = x * _d(100)
    t = x * _d(_SPLIT)
    hi = t - (t - x)
    err = (hi * _d(100) - y) + (x - hi) * _d(100)
    fy = F.floor(y).cast("double")
    apparent_tie = (y - fy) == _d(0.5)
    rounded = (F.when(apparent_tie & (err != _d(0)),
                      fy + F.when(err > _d(0), _d(1)).otherwise(_d(0)))
               .otherwise(F.rint(y)))
    return rounded / _d(100)


def parse_decimal_long(text: Column) -> Column:
    """Parse plain decimal integer text (optional sign) to BIGINT, else null."""
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("bigint"))
