"""Queries that run the models on a folder of input tables. Evaluation metrics are logged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlake.models import anomalies, demand, duration, tariff, tipping, zone_types
from meterlake.models.holdout import split_train_test
from meterlake.sources.scratch import new_scratch_path
from meterlake.sources.tables import read_table
from meterlake.sources.trips import read_clean_trips


def fare_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's base fare and per-mile and per-minute rates from metered trips."""
    return tariff.monthly_tariffs(read_clean_trips(spark, data_dir))


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the latest month's trip durations with a model trained on earlier months."""
    train_split, test_split = split_train_test(read_table(spark, data_dir, "raw_trips"))
    model_path = new_scratch_path(spark, "duration-model")
    return duration.evaluate(
        train_split.trips, test_split.trips, model_path
    ).predictions


def tip_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict tip probability for the latest month's card trips, training on earlier months."""
    train_split, test_split = split_train_test(read_table(spark, data_dir, "raw_trips"))
    zones_df = read_table(spark, data_dir, "zones")
    return tipping.evaluate(train_split.trips, test_split.trips, zones_df).predictions


def hourly_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and forecast pickups per district for every hour of the latest month."""
    train_split, test_split = split_train_test(read_table(spark, data_dir, "raw_trips"))
    return demand.evaluate(
        train_split, test_split, read_table(spark, data_dir, "zones")
    ).predictions


def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into four clusters by their distribution of pickups over the day."""
    return zone_types.cluster_zones(read_clean_trips(spark, data_dir))


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record with its anomaly score and the signal with the largest deviation."""
    return anomalies.learn_and_score(read_table(spark, data_dir, "raw_trips"))
