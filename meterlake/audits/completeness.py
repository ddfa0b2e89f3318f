"""Completeness audits for late-arriving trips and zones missing from the lookup table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    greatest,
    lit,
    month,
    stack,
    year,
)

from meterlake.functions import rules
from meterlake.functions.times import month_index
from meterlake.operators.cleaning import standardize
from meterlake.schemas import (
    FILE_MONTH_COLUMNS,
    PICKUP_COL,
    PICKUP_MONTH_COLUMNS,
    ROUTE_COLUMNS,
    SOURCE_COLUMNS,
)


def arrival_delays(source: DataFrame) -> DataFrame:
    """Count distinct valid trips by pickup month and first-arrival delay.

    ``known_share`` is the cumulative share of the month's trips received within ``months_late``
    months, which indicates how long to wait before closing a month. Resent duplicates do not count
    as late, and early arrivals count as on time. Months that appear only because of incorrect
    timestamps are excluded.
    """
    months_late = greatest(
        col("first_file") - month_index(*PICKUP_MONTH_COLUMNS), lit(0)
    )
    delays = (
        standardize(source)
        .filter(rules.is_valid_trip() & col(PICKUP_COL).isNotNull())
        .groupBy(*SOURCE_COLUMNS)
        .agg(
            F.min(month_index(*FILE_MONTH_COLUMNS)).alias("first_file"),
            bool_or(rules.in_file_month()).alias("in_own_file"),
        )
        .withColumns(
            {"pickup_year": year(PICKUP_COL), "pickup_month": month(PICKUP_COL)}
        )
        .groupBy(*PICKUP_MONTH_COLUMNS, months_late.alias("months_late"))
        .agg(count("*").alias("new_trips"), bool_or("in_own_file").alias("in_own_file"))
    )
    month_window = Window.partitionBy(*PICKUP_MONTH_COLUMNS)
    cumulative_trips = F.sum("new_trips").over(month_window.orderBy("months_late"))
    return (
        delays.withColumns(
            {
                "known_trips": cumulative_trips,
                "known_share": cumulative_trips / F.sum("new_trips").over(month_window),
                "has_file": bool_or("in_own_file").over(month_window),
            }
        )
        .filter("has_file")
        .select(
            *PICKUP_MONTH_COLUMNS,
            "months_late",
            "new_trips",
            "known_trips",
            "known_share",
        )
    )


def unlisted_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Find location ids missing from ``zones``, per month. These have no zone name in reports."""
    endpoints = stack(lit(2), ROUTE_COLUMNS[0], lit(True), ROUTE_COLUMNS[1], lit(False))
    return (
        trips.select(*PICKUP_MONTH_COLUMNS, endpoints.alias("locationid", "is_pickup"))
        .dropna(subset="locationid")
        .groupBy(*PICKUP_MONTH_COLUMNS, "locationid")
        .agg(
            count_if("is_pickup").alias("pickups"),
            count_if(~col("is_pickup")).alias("dropoffs"),
        )
        .join(zones, "locationid", "left_anti")
        .select(*PICKUP_MONTH_COLUMNS, "locationid", "pickups", "dropoffs")
    )
