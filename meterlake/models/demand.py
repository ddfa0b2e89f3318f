"""Forecast each district's pickups for every hour of a month.

The forecast is a weekly profile: a district's mean hourly pickups, scaled by increasingly granular
seasonal factors. Factors based on few trips are shrunk towards 1, so low-volume districts follow
the citywide seasonality while high-volume districts get their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    date_trunc,
    dayofweek,
    explode,
    expr,
    hour,
    least,
    lit,
    percentile,
    sequence,
)

from meterlake.functions.times import is_weekend
from meterlake.models.holdout import Evaluation, DataSplit
from meterlake.months import Month
from meterlake.schemas import PICKUP_COL
from meterlake.sources.scratch import checkpoint_eagerly

_WEEK_SLOT_COLUMNS = ["district", "weekday", "hour"]

_SEASONAL_GROUPINGS = (
    ("hour",),
    ("weekend", "hour"),
    ("weekday", "hour"),
    ("district", "weekend", "hour"),
    ("district", "weekday", "hour"),
)

# Smoothing pseudo-count: a seasonal factor gets half weight at this many expected trips.
_PRIOR_TRIPS = 30

_RUSH_FACTOR = 3


def count_hourly_pickups(split: DataSplit, zones: DataFrame) -> DataFrame:
    """Count ``actual_trips`` per district and hour of ``split``, including hours with no trips."""
    districts_df = zones.dropna(subset="district").select("locationid", "district")
    hours = concat(
        array().cast("array<timestamp>"), *map(_hours_in_month, split.months)
    )
    grid_df = (
        districts_df.select("district")
        .distinct()
        .withColumn("hour_start", explode(hours))
    )
    counts_df = (
        split.trips.groupBy(
            "pulocationid", date_trunc("hour", PICKUP_COL).alias("hour_start")
        )
        .count()
        .join(districts_df, col("pulocationid") == col("locationid"))
    )
    return (
        grid_df.withColumn("count", lit(0))
        .unionByName(counts_df.select("district", "hour_start", "count"))
        .groupBy("district", "hour_start")
        .agg(F.sum("count").alias("actual_trips"))
    )


def train(pickups: DataFrame) -> DataFrame:
    """Fit ``predicted_trips`` and a flat ``baseline`` for each weekly slot.

    ``pickups`` is the output of ``count_hourly_pickups``. One-off spikes and duplicate meter
    records aren't predictive, so hourly counts are capped at ``_RUSH_FACTOR * (Q3 + 1)``, where Q3
    is the slot's upper quartile.
    """
    upper_quartile = percentile("actual_trips", 0.75).over(
        Window.partitionBy(*_WEEK_SLOT_COLUMNS)
    )
    capped_trips = least("actual_trips", (upper_quartile + 1) * _RUSH_FACTOR)

    def compute_district_mean(count_col: str) -> Column:
        district_window = Window.partitionBy("district")
        return F.sum(count_col).over(district_window) / F.sum("hours").over(
            district_window
        )

    profile_df = (
        _with_week_slot(pickups)
        .withColumn("believed", capped_trips)
        .groupBy(*_WEEK_SLOT_COLUMNS)
        .agg(
            F.sum("believed").alias("trips"),
            F.sum("actual_trips").alias("all_trips"),
            count("*").alias("hours"),
        )
        .withColumns(
            {
                "weekend": is_weekend(col("weekday")),
                "rate": compute_district_mean("trips"),
                "baseline": compute_district_mean("all_trips"),
            }
        )
    )
    for group_cols in _SEASONAL_GROUPINGS:
        group_window = Window.partitionBy(*group_cols)
        observed = F.sum("trips").over(group_window)
        expected = F.sum(col("rate") * col("hours")).over(group_window)
        factor = (observed + _PRIOR_TRIPS) / (expected + _PRIOR_TRIPS)
        profile_df = profile_df.withColumn("rate", col("rate") * factor)
    return profile_df.select(
        *_WEEK_SLOT_COLUMNS, col("rate").alias("predicted_trips"), "baseline"
    )


def predict(profile: DataFrame, hours: DataFrame) -> DataFrame:
    """Add the forecast to rows of ``district`` and ``hour_start``, using 0 for unseen slots."""
    forecast_df = _with_week_slot(hours).join(profile, _WEEK_SLOT_COLUMNS, "left")
    return forecast_df.select(*hours.columns, "predicted_trips", "baseline").fillna(0)


def evaluate(training: DataSplit, held_out: DataSplit, zones: DataFrame) -> Evaluation:
    """Forecast ``held_out`` and report the sum of squared errors of the model and the baseline."""
    profile_df = train(count_hourly_pickups(training, zones))
    forecast_df = checkpoint_eagerly(
        predict(profile_df, count_hourly_pickups(held_out, zones))
    )
    metrics_df = forecast_df.agg(
        F.sum((col("actual_trips") - col("predicted_trips")) ** 2).alias("model_sse"),
        F.sum((col("actual_trips") - col("baseline")) ** 2).alias("baseline_sse"),
    )
    return Evaluation(forecast_df.drop("baseline"), metrics_df.first().asDict()).logged(
        "The forecast"
    )


def _hours_in_month(month: Month) -> Column:
    first_hour = lit(f"{month}-01").cast("timestamp")
    last_hour = first_hour + expr("INTERVAL 1 MONTH") - expr("INTERVAL 1 HOUR")
    return sequence(first_hour, last_hour, expr("INTERVAL 1 HOUR"))


def _with_week_slot(hours: DataFrame) -> DataFrame:
    return hours.withColumns(
        {"weekday": dayofweek("hour_start"), "hour": hour("hour_start")}
    )
