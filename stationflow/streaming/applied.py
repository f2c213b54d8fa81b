"""Which log records a streamed table already holds.

A log position is one bit, so remembering every record costs a gigabyte for eight
billion of them. The bits lie in buckets of two million positions. A micro-batch
reads and writes only the buckets of its own records, mostly the last of each log
partition, and commits them with its results. A record that comes again later is
recognised, whatever batch brings it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

APPLIED_SCHEMA = "partition INT, block BIGINT, bits BINARY"
_BLOCKS = 64


def positions(records: DataFrame) -> DataFrame:
    """The ``(partition, offset)`` of all ``records`` as bitmaps, with their ``bucket``."""
    return (records.groupBy("partition", F.bitmap_bucket_number("offset").alias("block"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("offset")).alias("bits"))
            .withColumn("bucket", F.concat_ws("-", "partition", F.expr(f"block div {_BLOCKS}"))))


def with_applied(found: DataFrame, applied: DataFrame) -> DataFrame:
    """The bitmaps ``found`` and those ``applied`` before, one for each block."""
    bucket = F.concat_ws("-", "partition", F.expr(f"block div {_BLOCKS}")).alias("bucket")
    return (found.select("partition", "block", "bits").union(applied).groupBy("partition", "block")
            .agg(F.bitmap_or_agg("bits").alias("bits")).select("*", bucket))


def not_applied(records: DataFrame, applied: DataFrame) -> DataFrame:
    """The rows of ``records`` whose position is not among ``applied``."""
    place = F.bitmap_bit_position("offset")
    byte = F.conv(F.hex(F.substring("bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    return (records.withColumn("block", F.bitmap_bucket_number("offset")).join(applied, ["partition", "block"], "left")
            .filter(F.coalesce(F.getbit(byte, (place % 8).cast("int")), F.lit(0)) == 0)
            .select(*records.columns))
