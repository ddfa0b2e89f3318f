"""Aggregate expressions shared across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import avg, count

from meterlake.functions.numbers import finite_sum
from meterlake.schemas import DURATION_COL


def trips_and_revenue() -> list[Column]:
    """Return the trip count and total revenue aggregates.

    Unlike Gold, reports exclude NaN amounts so one faulty meter can't turn a zone's total into NaN.
    """
    return [
        count("*").alias("total_trips"),
        finite_sum("total_amount").alias("total_revenue"),
    ]


def mean_duration() -> Column:
    """Return the average duration in minutes of trips that have a dropoff, consistent with Gold."""
    return avg(DURATION_COL).alias("avg_trip_duration_min")
