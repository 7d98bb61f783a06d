"""Chance that a flight leaves more than 15 minutes late, learnt from past departures.

Features are only what is known before departure: carrier, route, aircraft
type, and the UTC hour and weekday of the planned departure.  Categorical
columns are indexed and one-hot encoded, then a logistic regression is fit.
Training and scoring are Spark ML jobs: the index is a distributed count
per category and the optimiser aggregates gradients across partitions.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, functions as F

from contrail.functions.columns import asc_nulls_last, instant, utc_day, whole_minutes
from contrail.operators.latest import first_per_key
from contrail.session import enable_checkpoints

CATEGORICAL = ["airline_code", "origin", "destination", "aircraft_type", "dep_hour", "dep_weekday"]


def departures(flights: DataFrame, threshold: int = 15) -> DataFrame:
    """One labelled departure per flight: its earliest DEPARTED event with both times."""
    rows = flights.where((F.col("status") == "DEPARTED") & F.col("scheduled_departure").isNotNull()
                         & F.col("actual_departure").isNotNull())
    first = first_per_key(rows, ["flight_id"], asc_nulls_last(
        "event_time", "actual_departure", "scheduled_departure", "airline_code", "origin", "destination",
        "aircraft_type"))
    late = whole_minutes(F.col("scheduled_departure"), F.col("actual_departure")) > threshold
    return first.withColumn("label", F.when(late, F.lit(1.0)).otherwise(F.lit(0.0)))


def features(df: DataFrame) -> DataFrame:
    """Columns known before departure, as strings ready for indexing."""
    return df.select(
        "flight_id", *[c for c in ("label",) if c in df.columns],
        *[F.coalesce(F.col(c), F.lit("?")).alias(c)
          for c in ("airline_code", "origin", "destination", "aircraft_type")],
        F.floor(F.pmod(F.unix_seconds("scheduled_departure"), F.lit(86400)) / F.lit(3600))
        .cast("int").cast("string").alias("dep_hour"),
        F.dayofweek(utc_day(F.col("scheduled_departure"))).cast("string").alias("dep_weekday"))


def delay_pipeline(reg_param: float = 0.01) -> Pipeline:
    idx = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_idx" for c in CATEGORICAL],
                        handleInvalid="keep")
    enc = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                        outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                            maxIter=50)
    return Pipeline(stages=[idx, enc, vec, lr])


def train_delay_model(flights: DataFrame, train_before: datetime | str, model_path: str) -> PipelineModel:
    """Fit on departures planned before ``train_before`` and save the model at ``model_path``.

    The training rows are written to the shared folder once, as every pass of
    the fit reads them.
    """
    enable_checkpoints(flights.sparkSession)
    train = features(departures(flights).where(F.col("scheduled_departure") < instant(train_before)))
    model = delay_pipeline().fit(train.checkpoint())
    model.write().overwrite().save(model_path)
    return model


def score_delays(flights: DataFrame, score_from: datetime | str, model_path: str) -> DataFrame:
    """Score departures planned at or after ``score_from`` with the saved model."""
    model = PipelineModel.load(model_path)
    todo = features(departures(flights).where(F.col("scheduled_departure") >= instant(score_from))
                    .drop("label"))
    return model.transform(todo).select(
        "flight_id", vector_to_array("probability")[1].alias("delay_probability"))


def scored_with_labels(flights: DataFrame, score_from: datetime | str, model_path: str) -> DataFrame:
    """Scores joined to the true labels, for measuring held-out quality."""
    labels = departures(flights).select("flight_id", "label")
    return score_delays(flights, score_from, model_path).join(labels, "flight_id")
