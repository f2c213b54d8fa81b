"""Predictive queries: trip duration and rider type.

Both train on trips that start before the month's last week and predict the
rest, so the answers can be checked against what actually happened.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.plans.inputs import timed_trips
from stationflow.plans.trip_csv import classified_lines
from stationflow.session import stored
from stationflow.sources.trip_csv import typed_trips

SPLIT_AT = datetime(2026, 4, 24, tzinfo=timezone.utc)
# The last training week is held out to choose between candidate models.
VALIDATE_FROM = datetime(2026, 4, 17, tzinfo=timezone.utc)
# Trips at the overall median that each group counts on top of its own, so that small groups stay close to it.
OVERALL_TRIPS = 5
# Candidate groupings for the duration model; the empty one is the overall median.
DURATION_GROUPINGS = (
    (),
    ("bike",),
    ("rider",),
    ("bike", "rider"),
    ("hod",),
    ("start_station_id",),
    ("start_station_id", "end_station_id"),
)


def _log_duration() -> F.Column:
    return F.log(F.greatest(F.col("duration_seconds").cast("double"), F.lit(1.0)))


def _median_model(fit: DataFrame, keys: tuple[str, ...]) -> tuple[DataFrame | None, F.Column]:
    """Median log duration per group of ``keys``, drawn toward the overall
    median the more the fewer trips it has, and that median for other groups."""
    overall = fit.agg(F.percentile_approx("ld", 0.5, 10000)).scalar()
    if not keys:
        return None, overall
    groups = fit.groupBy(*keys).agg(F.percentile_approx("ld", 0.5, 10000).alias("m"), F.count(F.lit(1)).alias("n"))
    return groups.select(*keys, ((F.col("n") * F.col("m") + OVERALL_TRIPS * overall) / (F.col("n") + OVERALL_TRIPS)).alias("m")), overall


def _predict(rows: DataFrame, model: tuple[DataFrame | None, F.Column], keys: tuple[str, ...]) -> DataFrame:
    groups, overall = model
    if groups is None:
        return rows.withColumn("pred", overall)
    return rows.join(groups, list(keys), "left").withColumn("pred", F.coalesce("m", overall)).drop("m")


def _log_error(scored: DataFrame) -> float:
    return scored.agg(F.avg(F.abs(F.col("pred") - F.col("ld")))).first()[0]


def trip_duration_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each later trip's duration.

    The error measure is the absolute difference of log durations, which a
    median minimises, so each candidate model is a table of median log
    durations per group (bike type, rider type, hour, start station, route,
    or none), with the overall median for small groups. The candidate with
    the lowest error on the last training week, when fit on the weeks before
    it, is refit on all training trips and used for the later trips.
    """
    # Paired once, then read by every candidate.
    t = stored(timed_trips(spark, tables_dir).select(
        "ride_id", "trip_no", "start_station_id", "end_station_id", "bike", "rider", "start_time", F.hour("start_time").alias("hod"),
        "duration_seconds", _log_duration().alias("ld")), "trip-features")
    train = t.filter(F.col("start_time") < F.lit(SPLIT_AT))
    test = t.filter(F.col("start_time") >= F.lit(SPLIT_AT))
    fit = train.filter(F.col("start_time") < F.lit(VALIDATE_FROM))
    valid = train.filter(F.col("start_time") >= F.lit(VALIDATE_FROM))
    scores = [(_log_error(_predict(valid, _median_model(fit, keys), keys)), i, keys)
              for i, keys in enumerate(DURATION_GROUPINGS)]
    best = min(s for s in scores if s[0] is not None)[2] if any(s[0] is not None for s in scores) else ()
    pred = _predict(test, _median_model(train, best), best)
    return pred.select("ride_id", "trip_no", F.greatest(F.exp("pred"), F.lit(1.0)).alias("predicted_seconds"))


def _rider_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    typed = typed_trips(classified_lines(spark, tables_dir)).filter(F.col("member_casual").isin("member", "casual"))
    return typed.select(
        "file_name", "line_no", "rideable_type", "started_at",
        (F.col("member_casual") == "member").cast("double").alias("label"),
        F.hour("started_at").alias("hod"), F.dayofweek("started_at").alias("dow"),
        F.log1p(F.greatest((F.unix_micros("ended_at") - F.unix_micros("started_at")) / F.lit(1e6), F.lit(0.0)))
        .alias("log_dur"),
        (F.col("start_station_id") == F.col("end_station_id")).cast("double").alias("round_trip"))


def _rider_pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCols=["rideable_type", "hod", "dow"], outputCols=["bike_i", "hod_i", "dow_i"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["bike_i", "hod_i", "dow_i"], outputCols=["bike_v", "hod_v", "dow_v"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=["bike_v", "hod_v", "dow_v", "log_dur", "round_trip"], outputCol="features"),
        LogisticRegression(labelCol="label", featuresCol="features", regParam=0.01, maxIter=50),
    ])


def _log_loss(p: F.Column) -> F.Column:
    q = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return -(F.col("label") * F.log(q) + (1 - F.col("label")) * F.log(1 - q))


def member_casual_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the probability that a later trip was by a member.

    Candidates are a logistic regression on the trip's own fields (bike
    type, hour of day, day of week, log duration, round trip) and the
    training share of members. Whichever has the lower log loss on the last
    training week, when fit on the weeks before it, is refit on all training
    trips and scores the later ones.
    """
    # Parsed once, then read by every step of the training.
    df = stored(_rider_features(spark, tables_dir), "rider-features")
    train = df.filter(F.col("started_at") < F.lit(SPLIT_AT))
    test = df.filter(F.col("started_at") >= F.lit(SPLIT_AT))
    fit = train.filter(F.col("started_at") < F.lit(VALIDATE_FROM))
    valid = train.filter(F.col("started_at") >= F.lit(VALIDATE_FROM))
    prior_fit = fit.agg(F.avg("label")).first()[0]
    use_model = False
    if prior_fit is not None and valid.limit(1).count() > 0 and fit.select("label").distinct().count() > 1:
        scored = _rider_pipeline().fit(fit).transform(valid)
        model_loss = scored.agg(F.avg(_log_loss(vector_to_array("probability")[1]))).first()[0]
        prior_loss = valid.agg(F.avg(_log_loss(F.lit(prior_fit)))).first()[0]
        use_model = model_loss < prior_loss
    if use_model:
        scored = _rider_pipeline().fit(train).transform(test)
        return scored.select("file_name", "line_no", vector_to_array("probability")[1].alias("p_member"))
    prior = train.agg(F.avg("label")).scalar()
    return test.select("file_name", "line_no", F.coalesce(prior, F.lit(0.5)).alias("p_member"))
