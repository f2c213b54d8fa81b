"""The trip flow network between stations: PageRank, connected components,
communities by label propagation, and clusters of hourly usage profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationflow.operators.graph import connected_components, label_propagation, pagerank
from stationflow.operators.station_state import END, START
from stationflow.plans.inputs import trips
from stationflow.plans.timeseries import timed_events
from stationflow.session import stored


def _flow(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Nodes (stations that start or end a trip) and directed edges weighted
    by trip counts, from all paired trips. The edges are stored, so the log is
    paired once however often they are read."""
    t = trips(spark, tables_dir)
    edges = stored(t.groupBy(F.col("start_station_id").alias("src"), F.col("end_station_id").alias("dst"))
                   .agg(F.count(F.lit(1)).cast("double").alias("w")), "flow-edges")
    nodes = (edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id")))
             .distinct())
    return nodes, edges


def _with_group_size(labels: DataFrame, group: str, size: str) -> DataFrame:
    """Stations with their group's name and size; a group of any size stays spread over tasks."""
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias(size))
    return labels.join(sizes, "label").select(F.col("id").alias("station_id"), F.col("label").alias(group), size)


def station_flow_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations ranked by PageRank over trips, edges weighted by trip counts."""
    nodes, edges = _flow(spark, tables_dir)
    return pagerank(nodes, edges).select(F.col("id").alias("station_id"), "rank")


def station_flow_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of the undirected flow graph, named by their
    least station id, with their size."""
    nodes, edges = _flow(spark, tables_dir)
    return _with_group_size(connected_components(nodes, edges), "component_id", "component_size")


def station_label_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Communities of stations that exchange many trips, by weighted label
    propagation; each named by the label it converged to."""
    nodes, edges = _flow(spark, tables_dir)
    return _with_group_size(label_propagation(nodes, edges), "community_id", "community_size")


# Hours counted as commuting peaks when labelling profile clusters.
PEAK_HOURS = (7, 8, 9, 16, 17, 18, 19)


def station_hourly_profile_clusters(spark: SparkSession, tables_dir: str, k: int = 3,
                                    seed: int = 7) -> DataFrame:
    """Cluster stations by their 24-hour departure and arrival profiles.

    Each station's profile is its share of departures per hour of day next to
    its share of arrivals per hour (48 values, each half summing to 1 when
    the station has any). K-means groups the profiles; clusters are labelled
    ``commuter``, ``mixed`` and ``leisure`` by how much of their centre's
    activity falls in peak hours. Returns ``station_id, cluster, profile,
    peak_share``.
    """
    ev = timed_events(spark, tables_dir).filter(F.col("event_type").isin(START, END))
    hourly = (ev.groupBy("station_id", "event_type", F.hour("t").alias("h"))
              .agg(F.count(F.lit(1)).alias("n")))
    # At most 24 rows for each station and type.
    total = F.sum("n").over(Window.partitionBy("station_id", "event_type"))
    shares = hourly.select(
        "station_id", (F.when(F.col("event_type") == START, 0).otherwise(24) + F.col("h")).alias("slot"),
        (F.col("n") / total).alias("share"))
    vec = shares.groupBy("station_id").agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "share"))).alias("m"))
    # Stored, one row for each station, so that the log is decoded once for training and labelling.
    vec = stored(vec.select("station_id", F.array(*[F.coalesce(F.col("m")[i], F.lit(0.0)) for i in range(48)]).alias("p")),
                 "hourly-profiles")
    data = vec.select("station_id", "p", array_to_vector("p").alias("features"))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(data)
    centers = model.clusterCenters()
    peak = [float(sum(c[h] + c[24 + h] for h in PEAK_HOURS) / 2.0) for c in centers]
    order = sorted(range(len(centers)), key=lambda i: -peak[i])
    names = {order[0]: "commuter", order[-1]: "leisure"}
    labels = spark.createDataFrame(
        [(i, names.get(i, "mixed"), peak[i]) for i in range(len(centers))],
        "cluster INT, profile STRING, peak_share DOUBLE")
    return model.transform(data).select("station_id", F.col("cluster").cast("int")).join(
        F.broadcast(labels), "cluster").select("station_id", "cluster", "profile", "peak_share")
