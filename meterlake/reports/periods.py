"""Time-series demand reports. Trips are pre-aggregated by hour or day before any window function."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    collect_list,
    date_add,
    dayofmonth,
    dayofweek,
    desc,
    explode,
    get,
    grouping_id,
    last_day,
    least,
    lit,
    map_from_entries,
    pmod,
    posexplode,
    sequence,
    struct,
    trunc,
    try_element_at,
    when,
)

from meterlake.functions.numbers import finite
from meterlake.functions.times import first_day
from meterlake.operators.ranking import top_n_per_group
from meterlake.operators.summaries import (
    DAILY_SUMMARY,
    HOURLY_DEMAND,
    rollup_aggregates,
    measure_columns,
    aggregate_totals,
)
from meterlake.reports.measures import trips_and_revenue
from meterlake.schemas import PICKUP_MONTH_COLUMNS
from meterlake.sources.scratch import checkpoint_eagerly

# Ordered by pickup_dayofweek, which is 1-based.
WEEKDAYS = (
    "sunday",
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
)

# Indexed by the number of hourly grouping keys that are rolled up in a row.
GRAINS = ("hour", "weekday", "month", "year", "total")

WEEK_DAYS = len(WEEKDAYS)


def rollup(trips: DataFrame) -> DataFrame:
    """Compute the Gold measures at all five ``GRAINS``, over finite values and weighted by trip count."""
    sanitized_df = trips.withColumns(
        {name: finite(name) for name in ("total_amount", "tip_amount")}
    )
    grain = get(lit(list(GRAINS)), bit_count(grouping_id()))
    return (
        aggregate_totals(sanitized_df, HOURLY_DEMAND.keys)
        .rollup(*HOURLY_DEMAND.keys)
        .agg(grain.alias("grain"), *rollup_aggregates())
        .select("grain", *HOURLY_DEMAND.keys, *measure_columns())
    )


def busiest_hours(trips: DataFrame, count: int = 3) -> DataFrame:
    """Return the ``count`` busiest hours per month and weekday, with their share of the group's trips."""
    share = col("total_trips") / F.sum("total_trips").over(
        Window.partitionBy(*DAILY_SUMMARY.keys)
    )
    hourly_df = trips.groupBy(*HOURLY_DEMAND.keys).agg(
        F.count("*").alias("total_trips")
    )
    hourly_df = hourly_df.withColumn("trip_share", share)
    order_by = [desc("total_trips"), "pickup_hour"]
    peaks = top_n_per_group(hourly_df, DAILY_SUMMARY.keys, order_by, count, "peak_rank")
    return peaks.select(
        *DAILY_SUMMARY.keys, "peak_rank", "pickup_hour", "total_trips", "trip_share"
    )


def typical_week(trips: DataFrame) -> DataFrame:
    """Return trip counts per month and hour, averaged over each weekday's four or five occurrences."""
    hour_of_week = (col("pickup_dayofweek") - 1) * 24 + col("pickup_hour")
    hourly_df = (
        trips.groupBy(*PICKUP_MONTH_COLUMNS, hour_of_week.alias("slot"))
        .count()
        .groupBy(*PICKUP_MONTH_COLUMNS)
        .agg(map_from_entries(collect_list(struct("slot", "count"))).alias("slots"))
        .withColumn("pickup_hour", explode(sequence(lit(0), lit(23))))
    )
    month_start = first_day(*PICKUP_MONTH_COLUMNS)
    extra_days = dayofmonth(last_day(month_start)) - 4 * WEEK_DAYS
    weekday_columns = []
    for index, weekday in enumerate(WEEKDAYS):
        weekday_offset = pmod(index + 1 - dayofweek(month_start), lit(WEEK_DAYS))
        occurrences = when(weekday_offset < extra_days, 5).otherwise(4)
        trip_count = try_element_at("slots", col("pickup_hour") + index * 24)
        weekday_columns.append(
            (coalesce(trip_count, lit(0)) / occurrences).alias(f"{weekday}_trips")
        )
    return hourly_df.select(*PICKUP_MONTH_COLUMNS, "pickup_hour", *weekday_columns)


def daily_trend(trips: DataFrame) -> DataFrame:
    """Return daily totals with a 7-day moving average of trips and month-to-date revenue.

    Includes every date from the first trip to the last. Each day's count is exploded across that
    day and the next six, so the moving average doesn't need an unpartitioned window.
    """
    daily_df = checkpoint_eagerly(
        trips.groupBy("pickup_date").agg(*trips_and_revenue())
    )
    date_spine = daily_df.agg(
        sequence(F.min("pickup_date"), F.max("pickup_date")).alias("dates")
    ).select(posexplode("dates").alias("days_before", "pickup_date"))
    is_same_day = col("later") == 0
    metrics_df = (
        daily_df.withColumn("later", explode(sequence(lit(0), lit(WEEK_DAYS - 1))))
        .groupBy(date_add("pickup_date", "later").alias("pickup_date"))
        .agg(
            F.sum(when(is_same_day, col("total_trips"))).alias("total_trips"),
            F.sum(when(is_same_day, col("total_revenue"))).alias("total_revenue"),
            F.sum("total_trips").alias("week_trips"),
        )
    )
    days_in_window = least(col("days_before") + 1, lit(WEEK_DAYS))
    month_to_date_window = Window.partitionBy(trunc("pickup_date", "month")).orderBy(
        "pickup_date"
    )
    return (
        date_spine.join(metrics_df, "pickup_date", "left")
        .fillna(0)
        .select(
            "pickup_date",
            "total_trips",
            "total_revenue",
            (col("week_trips") / days_in_window).alias("avg_trips_7d"),
            F.sum("total_revenue")
            .over(month_to_date_window)
            .alias("month_to_date_revenue"),
        )
    )
