"""Running totals per key that stay balanced when one key is hot.

A running sum over ``Window.partitionBy(key)`` puts all of a key's rows in
one task; when one station carries a large share of the log, that task
carries it too. Here each key's rows are cut into *chunks* whose order agrees
with the row order (an offset range, an hour). Chunk totals are a partial
aggregation, a small window over chunks turns them into a base per chunk,
and the final running window is partitioned by ``(key, chunk)``. A hot key
is then spread over as many tasks as it has chunks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                   chunk: Column, values: Mapping[str, Column]) -> DataFrame:
    """Add, per row, the inclusive running sum of each of ``values``.

    ``chunk`` must never decrease along ``order`` within a key. Each new
    column ``name`` holds the sum of ``values[name]`` over the key's rows up
    to and including this one.
    """
    keys = list(keys)
    df = df.withColumn("_chunk", chunk)
    for name, expr in values.items():
        df = df.withColumn(f"_v_{name}", expr)
    totals = df.groupBy(*keys, "_chunk").agg(
        *[F.sum(f"_v_{name}").alias(f"_t_{name}") for name in values])
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    base = totals.select(*keys, "_chunk", *[
        F.coalesce(F.sum(f"_t_{name}").over(before), F.lit(0)).alias(f"_b_{name}") for name in values])
    df = df.join(base, [*keys, "_chunk"], "inner")
    upto = (Window.partitionBy(*keys, "_chunk").orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    for name in values:
        df = df.withColumn(name, (F.col(f"_b_{name}") + F.sum(f"_v_{name}").over(upto)).cast("long"))
    return df.drop("_chunk", *[f"_v_{n}" for n in values], *[f"_b_{n}" for n in values])


def offset_chunk(offset: str = "offset", width: int = 1 << 16) -> Column:
    """Chunk of a log offset: consecutive ranges of ``width`` offsets."""
    return F.floor(F.col(offset) / F.lit(width)).cast("long")


def hour_chunk(ts: str) -> Column:
    """Chunk of a timestamp: its UTC hour since the epoch."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(3_600_000_000)).cast("long")
