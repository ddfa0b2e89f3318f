"""Predict trip duration from pickup time, pickup zone and distance.

Traffic has a multiplicative effect on duration, so the model is linear in log minutes. One scan
averages the trips by hour, zone and distance band, and the regression runs on those weighted means,
so its cost doesn't grow with the number of trips. Zone ids are hashed into a fixed number of
features, so unseen ids can be scored.
"""

from __future__ import annotations

from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    percentile,
)

from meterlake.functions.rules import MAX_MINUTES, MIN_MINUTES, is_plausible
from meterlake.functions.times import is_weekend
from meterlake.models.holdout import Evaluation
from meterlake.operators.matching import union_all
from meterlake.schemas import DURATION_COL, PICKUP_COL, ROUTE_COLUMNS
from meterlake.session import run_concurrently
from meterlake.sources.scratch import checkpoint_eagerly
from meterlake.sources.tables import create_local_df

_CATEGORICAL_FEATURES = ["time_slot", "pulocationid"]
_NUMERIC_FEATURES = ["log_miles", "log_miles_squared"]
_NUM_HASHED_FEATURES = 512
_MIN_MILES = 0.1

# One synthetic trip of a mile in e^2 (about 7) minutes, so that a model can be fitted in the
# lake's first month, when there is no training data.
_PRIOR_ROWS = [(0.0, 0.0, 2.0, 1.0)]
_PRIOR_SCHEMA = (
    "log_miles double, log_miles_squared double, label double, weight double"
)


def train(trips: DataFrame) -> PipelineModel:
    """Fit the model to the plausible rows of the enriched ``trips``.

    Each group mean is weighted by its log trip count, so that duplicates can't dominate the fit.
    """
    means_df = (
        _with_features(trips.filter(is_plausible()))
        .groupBy(
            *_CATEGORICAL_FEATURES, floor(col("log_miles") * 2).alias("distance_band")
        )
        .agg(
            *(avg(name).alias(name) for name in _NUMERIC_FEATURES),
            avg(log(DURATION_COL)).alias("label"),
            log1p(count("*")).alias("weight"),
        )
    )
    prior_df = create_local_df(trips.sparkSession, _PRIOR_ROWS, _PRIOR_SCHEMA)
    training_df = union_all([checkpoint_eagerly(means_df), prior_df])
    hasher = FeatureHasher(
        inputCols=[*_NUMERIC_FEATURES, *_CATEGORICAL_FEATURES],
        categoricalCols=_CATEGORICAL_FEATURES,
        numFeatures=_NUM_HASHED_FEATURES,
        outputCol="features",
    )
    regression = LinearRegression(
        solver="normal", weightCol="weight", regParam=1e-4, standardization=False
    )
    return Pipeline(stages=[hasher, regression]).fit(training_df)


def predict(model: PipelineModel, trips: DataFrame) -> DataFrame:
    """Add ``predicted_minutes``, clamped to the plausible range used for training."""
    minutes = greatest(least(exp("prediction"), lit(MAX_MINUTES)), lit(MIN_MINUTES))
    scored_df = model.transform(_with_features(trips))
    return scored_df.select(*trips.columns, minutes.alias("predicted_minutes"))


def evaluate(training: DataFrame, held_out: DataFrame, model_path: str) -> Evaluation:
    """Train the model, save it to the new ``model_path``, then reload it to predict ``held_out``.

    Reports the mean absolute error of the model and of a baseline predicting the training median.
    """
    model, median = run_concurrently(
        training.sparkSession,
        [partial(train, training), partial(_median_duration_minutes, training)],
    )
    model.save(model_path)
    predictions_df = predict(
        PipelineModel.load(model_path), held_out.filter(is_plausible())
    ).select(
        PICKUP_COL,
        *ROUTE_COLUMNS,
        "trip_distance",
        col(DURATION_COL).alias("actual_minutes"),
        "predicted_minutes",
    )
    actual = col("actual_minutes")
    metrics_df = predictions_df.agg(
        avg(F.abs(actual - col("predicted_minutes"))).alias("model_mae"),
        avg(F.abs(actual - lit(median))).alias("baseline_mae"),
    )
    return Evaluation(predictions_df, metrics_df.first().asDict()).logged(
        "The duration model"
    )


def _median_duration_minutes(trips: DataFrame) -> float | None:
    """Return the exact median duration of the plausible trips.

    Memory use is bounded because plausible durations have fewer than 18,000 distinct values.
    """
    counts_df = trips.filter(is_plausible()).groupBy(DURATION_COL).count()
    return counts_df.agg(percentile(DURATION_COL, 0.5, col("count"))).first()[0]


def _with_features(trips: DataFrame) -> DataFrame:
    log_miles = log(greatest("trip_distance", lit(_MIN_MILES)))
    weekend = is_weekend(col("pickup_dayofweek")).cast("int")
    return trips.withColumns(
        {
            "log_miles": log_miles,
            "log_miles_squared": log_miles * log_miles,
            "time_slot": weekend * 24 + col("pickup_hour"),
        }
    )
