"""Dense 1-based positions in a global order, without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one
task. Instead the rows are range-partitioned and sorted, the sorted result
is checkpointed so its partition layout is fixed, each partition's row count
is taken (one small row per partition), and a row's position is its
partition's offset plus its index within the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.session import checkpoint_root


def with_positions(df: DataFrame, order: Sequence[Column | str], name: str = "position") -> DataFrame:
    """Add column ``name``: the row's 1-based rank in ``order`` (ties broken
    arbitrarily; make ``order`` total for a stable answer)."""
    checkpoint_root(df.sparkSession)
    stable = df.orderBy(*order).checkpoint(eager=True)
    indexed = (stable
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id()))
    counts = indexed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    # One row per partition: small by construction, so it is broadcast.
    joined = indexed.join(F.broadcast(offsets), "_pid")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return joined.withColumn(name, (F.col("_off") + local + 1).cast("long")).drop("_pid", "_mid", "_off")
