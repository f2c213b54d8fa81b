"""Union-find over link tables that no single machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.session import checkpoint_root


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def linked_groups(links: DataFrame) -> DataFrame:
    """Group nodes that ``links`` (``a``, ``b``: long) join directly or not.

    Returns ``node, root`` for every node that has a link to another one and
    is not itself the least of its group; ``root`` is the least node. Union
    by least root and path shortening are done for all nodes at once: a round
    hooks every larger neighbour, then every smaller one, to the least node
    around. Rounds grow with the logarithm of the longest chain, and each is
    two joins whose large side is only links. A node with very many links is
    pre-aggregated, and its side of a join can be split.
    """
    checkpoint_root(links.sparkSession)
    links = (links.filter(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
             .distinct().checkpoint())
    before = None
    while (now := _digest(links)) != before:
        before = now
        both = links.union(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy(F.col("node").alias("n")).agg(F.min("root").alias("m"))
        larger = (links.join(least, F.col("root") == F.col("n"))
                  .select("node", F.least("m", "root").alias("root")).distinct())
        low = larger.groupBy(F.col("node").alias("n")).agg(F.min("root").alias("m"))
        links = (larger.join(low, F.col("node") == F.col("n"))
                 .select(F.explode(F.array(F.struct("node", F.col("m").alias("root")),
                                           F.struct(F.col("root").alias("node"), F.col("m").alias("root")))).alias("l"))
                 .select("l.*").filter("node != root").distinct().checkpoint())
    return links
