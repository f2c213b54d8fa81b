"""Iterative graph algorithms on DataFrames of nodes and weighted edges.

Each round is a join of the edges with the current node values and a
``groupBy`` on the target node; the node table is checkpointed every round
so lineage stays one round long. The edge table is built once and reused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.session import checkpoint_root


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 5e-8,
             max_iter: int = 1000) -> DataFrame:
    """PageRank with weighted edges and dangling mass spread evenly.

    ``nodes``: ``id``; ``edges``: ``src, dst, w`` (one row per pair). Solves
    r(v) = (1-d)/N + d * (sum over u->v of r(u) w(u,v)/out(u) + sum over
    dangling u of r(u)/N) by power iteration until no rank moves by more
    than ``tol`` of itself in a round; the distance to the fixed point is
    then below ``tol * d / (1 - d)``. Each round's ranks (one row per node)
    are checkpointed, which keeps every round's plan one round deep; one
    small aggregate per round gives both the change and the next round's
    dangling mass. Returns ``id, rank``.
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(None).cast("double"))
    out = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    trans = (edges.join(out, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
             .checkpoint(eager=True))
    has_out = out.select(F.col("src").alias("id"), F.lit(True).alias("has_out"))
    flags = (nodes.join(has_out, "id", "left")
             .select("id", F.coalesce("has_out", F.lit(False)).alias("has_out")).checkpoint(eager=True))
    ranks = flags.select("id", "has_out", F.lit(1.0 / n).alias("rank"))
    base = (1.0 - damping) / n
    dangling = flags.agg(F.sum(F.when(~F.col("has_out"), F.lit(1.0 / n)).otherwise(F.lit(0.0)))).first()[0] or 0.0
    for _ in range(max_iter):
        flow = (trans.join(ranks.select(F.col("id").alias("src"), "rank"), "src")
                .groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("rank") * F.col("p")).alias("inflow")))
        spread = base + damping * float(dangling) / n
        new = (flags.join(flow, "id", "left")
               .select("id", "has_out",
                       (F.lit(spread) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("rank"))
               .checkpoint(eager=True))
        stats = (new.join(ranks.select("id", F.col("rank").alias("prev")), "id")
                 .agg(F.max(F.abs(F.col("rank") - F.col("prev")) / F.col("rank")).alias("moved"),
                      F.sum(F.when(~F.col("has_out"), F.col("rank")).otherwise(F.lit(0.0))).alias("dangling"))
                 .first())
        ranks = new
        dangling = stats["dangling"] or 0.0
        if stats["moved"] is None or stats["moved"] <= tol:
            break
    else:
        raise RuntimeError(f"ranks still move after {max_iter} rounds")
    return ranks.select("id", "rank")


def connected_components(nodes: DataFrame, edges: DataFrame, max_iter: int = 1000) -> DataFrame:
    """Label every node with the least node id (UTF-8 byte order) reachable
    from it through undirected ``edges`` (``src, dst``). Returns ``id, label``.

    Min-label propagation: each round every node takes the least label among
    itself and its neighbours, until no label changes.
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    und = (edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
           .filter(F.col("src") != F.col("dst")).distinct().checkpoint(eager=True))
    labels = nodes.select("id", F.col("id").alias("label")).checkpoint(eager=True)
    for _ in range(max_iter):
        offers = (und.join(labels.select(F.col("id").alias("src"), "label"), "src")
                  .groupBy(F.col("dst").alias("id")).agg(F.min("label").alias("offer")))
        new = (labels.join(offers, "id", "left")
               .select("id", F.least("label", F.coalesce("offer", "label")).alias("label"),
                       (F.coalesce("offer", "label") < F.col("label")).alias("changed"))
               .checkpoint(eager=True))
        changed = new.filter("changed").limit(1).count()
        labels = new.drop("changed")
        if changed == 0:
            break
    else:
        raise RuntimeError(f"labels still change after {max_iter} rounds")
    return labels


def label_propagation(nodes: DataFrame, edges: DataFrame, max_iter: int = 1000) -> DataFrame:
    """Weighted label propagation over undirected ``edges`` (``src, dst, w``).

    Every node starts with its own id and moves to the label that carries the
    most edge weight among its neighbours, ties to the least label, if that is
    more than its own label carries. In each round only the nodes picked by a
    hash of node and round may move, so that neighbours do not swap labels for
    ever. Ends when no node at all wants to move. Returns ``id, label``.
    """
    checkpoint_root(nodes.sparkSession)
    both = (edges.select("src", "dst", "w")
            .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "w"))
            .filter(F.col("src") != F.col("dst"))
            .groupBy("src", "dst").agg(F.sum("w").alias("w")).checkpoint(eager=True))
    labels = nodes.select("id", F.col("id").alias("label")).checkpoint(eager=True)
    for turn in range(max_iter):
        votes = (both.join(labels.select(F.col("id").alias("src"), "label"), "src")
                 .groupBy(F.col("dst").alias("id"), "label").agg(F.sum("w").alias("weight"))
                 .join(labels.select("id", F.col("label").alias("own")), "id"))
        best = votes.groupBy("id").agg(
            F.min(F.struct(-F.col("weight"), "label")).alias("best"),
            F.coalesce(F.max(F.when(F.col("label") == F.col("own"), F.col("weight"))), F.lit(0.0)).alias("held"))
        best = best.select("id", F.when(-F.col("best.col1") > F.col("held"), F.col("best.label")).alias("wanted"))
        picked = F.xxhash64("id", F.lit(turn)) % 2 == 0
        new = (labels.join(best, "id", "left")
               .select("id", F.when(picked, F.coalesce("wanted", "label")).otherwise(F.col("label")).alias("label"),
                       F.col("wanted").isNotNull().alias("unsettled"))
               .checkpoint(eager=True))
        labels = new.drop("unsettled")
        if new.filter("unsettled").isEmpty():
            return labels
    raise RuntimeError(f"labels still change after {max_iter} rounds")
