"""Predict whether a card trip is tipped, without using any monetary amount as a feature.

All features are coarse categories. Trips are pre-aggregated by feature combination and the logistic
regression is fitted on the weighted counts, so its cost doesn't grow with the number of trips.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, floor, lit, log1p, sqrt, stack

from meterlake.functions.numbers import finite, is_finite
from meterlake.models.holdout import Evaluation
from meterlake.operators.matching import union_all
from meterlake.schemas import PICKUP_COL, ROUTE_COLUMNS
from meterlake.sources.scratch import checkpoint_eagerly
from meterlake.sources.tables import create_local_df

CARD_PAYMENT = 1

_CATEGORICAL_COLUMNS = [
    "vendorid",
    "pickup_hour",
    "distance_band",
    "pickup_district",
    "pickup_area",
    "dropoff_area",
]


def label_card_trips(trips: DataFrame) -> DataFrame:
    """Filter to trips with a known tip and add a ``tipped`` label. Only card tips are recorded."""
    paid_by_card = (col("payment_type") == CARD_PAYMENT) & is_finite("tip_amount")
    return trips.filter(paid_by_card).withColumn("tipped", col("tip_amount") > 0)


def train(trips: DataFrame, zones: DataFrame) -> PipelineModel:
    """Fit the model to the card trips among the enriched ``trips``.

    Each feature combination is weighted by the square root of its trip count, so that heavily
    duplicated trips can't dominate the fit. Its proportion of tipped trips is preserved.
    """
    counts = checkpoint_eagerly(
        _count_by_features_and_label(
            _with_categorical_features(label_card_trips(trips), zones)
        )
    )
    # One pseudo-observation per class, so the model predicts 0.5 when there is no training data.
    prior = create_local_df(
        trips.sparkSession, [(0.0, 1.0), (1.0, 1.0)], "label double, weight double"
    )
    examples = union_all(
        [counts.withColumn("weight", col("trips") / sqrt("alike")), prior]
    )
    hasher = FeatureHasher(
        inputCols=_CATEGORICAL_COLUMNS,
        categoricalCols=_CATEGORICAL_COLUMNS,
        numFeatures=4096,
        outputCol="features",
    )
    regression = LogisticRegression(
        family="binomial", weightCol="weight", regParam=1e-3, tol=1e-4
    )
    return Pipeline(stages=[hasher, regression]).fit(examples)


def predict(model: PipelineModel, trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``tip_probability``. Null or unseen feature values don't contribute to the score."""
    scored = _with_probability(model, _with_categorical_features(trips, zones))
    return scored.select(*trips.columns, "tip_probability")


def evaluate(
    training_trips: DataFrame, holdout_trips: DataFrame, zones: DataFrame
) -> Evaluation:
    """Train on ``training_trips`` and score the card trips in ``holdout_trips``.

    The ``auc`` metric is the probability that a tipped trip scores higher than an untipped one.
    """
    model = train(training_trips, zones)
    trips = label_card_trips(holdout_trips)
    scored_counts = checkpoint_eagerly(
        _with_probability(
            model,
            _count_by_features_and_label(_with_categorical_features(trips, zones)),
        )
    )
    auc = None
    if scored_counts.select("label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(
            rawPredictionCol="tip_probability", weightCol="trips", numBins=0
        ).evaluate(scored_counts)
    predictions = predict(model, trips, zones).select(
        "vendorid",
        PICKUP_COL,
        *ROUTE_COLUMNS,
        "trip_distance",
        "tipped",
        "tip_probability",
    )
    return Evaluation(predictions, {"auc": auc}).logged("The tipping model")


def _with_categorical_features(trips: DataFrame, zones: DataFrame) -> DataFrame:
    pickup_zones = zones.select("locationid", "district", "service_area")
    dropoff_zones = zones.select("locationid", "service_area")
    return (
        trips.join(
            pickup_zones.toDF(ROUTE_COLUMNS[0], "pickup_district", "pickup_area"),
            ROUTE_COLUMNS[0],
            "left",
        )
        .join(
            dropoff_zones.toDF(ROUTE_COLUMNS[1], "dropoff_area"),
            ROUTE_COLUMNS[1],
            "left",
        )
        .withColumn("distance_band", floor(log1p(finite("trip_distance")) * 3))
    )


def _count_by_features_and_label(trips: DataFrame) -> DataFrame:
    """Count ``trips`` per feature combination and ``label``; ``alike`` totals both labels."""
    tipped = col("tipped")
    total_count = col("alike")
    label_counts = stack(lit(2), lit(1.0), tipped, lit(0.0), total_count - tipped)
    return (
        trips.groupBy(*_CATEGORICAL_COLUMNS)
        .agg(count_if(tipped).alias("tipped"), count("*").alias("alike"))
        .select(
            *_CATEGORICAL_COLUMNS, total_count, label_counts.alias("label", "trips")
        )
        .filter(col("trips") > 0)
    )


def _with_probability(model: PipelineModel, df: DataFrame) -> DataFrame:
    probability = vector_to_array(col("probability"))[1]
    return model.transform(df).select(*df.columns, probability.alias("tip_probability"))
