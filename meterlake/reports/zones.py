"""Zone demand reports. Trips are aggregated before joins and windows to avoid data skew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    dayofmonth,
    dayofweek,
    first,
    inline,
    isnull,
    last_day,
    lit,
    struct,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from meterlake.functions.times import first_day, month_index, utc_date, utc_hour
from meterlake.reports.measures import mean_duration, trips_and_revenue
from meterlake.schemas import (
    DROPOFF_COL,
    PICKUP_COL,
    PICKUP_MONTH_COLUMNS,
    ROUTE_COLUMNS,
)
from meterlake.sources.scratch import checkpoint_eagerly

_ZONE_MONTH_KEYS = (*PICKUP_MONTH_COLUMNS, "pulocationid")


def monthly_summary(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Summarize each pickup zone by month, with its name and its share of district trips.

    Unmatched and null zone IDs are kept and grouped under a null district.
    """
    zone_lookup = zones.select(
        col("locationid").alias("pulocationid"), "zone_name", "district"
    )
    district_trips = F.sum("total_trips").over(
        Window.partitionBy(*PICKUP_MONTH_COLUMNS, "district")
    )
    return (
        trips.groupBy(*_ZONE_MONTH_KEYS)
        .agg(*trips_and_revenue(), mean_duration())
        .join(zone_lookup, "pulocationid", "left")
        .select(
            *_ZONE_MONTH_KEYS,
            *(
                "zone_name",
                "district",
                "total_trips",
                "total_revenue",
                "avg_trip_duration_min",
            ),
            (col("total_trips") / district_trips).alias("district_share"),
        )
    )


def month_over_month(trips: DataFrame) -> DataFrame:
    """Compare each pickup zone's trips and revenue per day with the previous calendar month."""
    previous_month_window = (
        Window.partitionBy("pulocationid")
        .orderBy(month_index(*PICKUP_MONTH_COLUMNS))
        .rangeBetween(-1, -1)
    )
    month_start = first_day(*PICKUP_MONTH_COLUMNS)
    days = dayofmonth(last_day(month_start))
    previous_days = dayofmonth(date_sub(month_start, 1))

    def previous_value(name: str) -> Column:
        return coalesce(first(name).over(previous_month_window), lit(0))

    def daily_avg_ratio(name: str) -> Column:
        return try_divide(col(name) / days, previous_value(name) / previous_days)

    return (
        trips.groupBy(*_ZONE_MONTH_KEYS)
        .agg(*trips_and_revenue())
        .withColumns(
            {
                "previous_trips": previous_value("total_trips"),
                "trips_ratio": daily_avg_ratio("total_trips"),
                "revenue_ratio": daily_avg_ratio("total_revenue"),
            }
        )
    )


def revenue_bridge(trips: DataFrame) -> DataFrame:
    """Decompose the revenue change from the previous calendar month into volume, mix and price.

    The three effects sum to the total change. Price is the average revenue per trip.
    ``volume_effect`` values the change in trip count at the previous overall price, ``mix_effect``
    values the shift between pickup zones at each zone's previous price, and ``price_effect`` is
    the remainder. Zones with no trips in the previous month use that month's overall price.
    """
    trip_count = col("total_trips")
    revenue = col("total_revenue")
    zone_totals = trips.groupBy(*_ZONE_MONTH_KEYS).agg(*trips_and_revenue())
    month_idx = month_index(*PICKUP_MONTH_COLUMNS)
    previous_zone_month_window = (
        Window.partitionBy("pulocationid").orderBy(month_idx).rangeBetween(-1, -1)
    )
    monthly_totals = (
        zone_totals.withColumn(
            "old_price", first(revenue / trip_count).over(previous_zone_month_window)
        )
        .groupBy(*PICKUP_MONTH_COLUMNS)
        .agg(
            F.sum(trip_count).alias("total_trips"),
            F.sum(revenue).alias("total_revenue"),
            F.sum(trip_count * zeroifnull("old_price")).alias("repriced"),
            F.sum(when(isnull("old_price"), trip_count).otherwise(0)).alias(
                "in_new_zones"
            ),
        )
    )
    previous_month_window = Window.orderBy(month_idx).rangeBetween(-1, -1)
    previous_revenue = first(revenue).over(previous_month_window)
    previous_price = previous_revenue / first(trip_count).over(previous_month_window)
    revenue_at_previous_prices = col("repriced") + col("in_new_zones") * previous_price
    return monthly_totals.select(
        *PICKUP_MONTH_COLUMNS,
        previous_revenue.alias("previous_revenue"),
        (trip_count * previous_price - previous_revenue).alias("volume_effect"),
        (revenue_at_previous_prices - trip_count * previous_price).alias("mix_effect"),
        (revenue - revenue_at_previous_prices).alias("price_effect"),
        revenue,
    ).dropna(subset="previous_revenue")


def hourly_balance(trips: DataFrame) -> DataFrame:
    """Compare arrivals and departures per zone, day of week and hour to show supply imbalances."""

    def build_event(zone_col: str, time_col: str, is_arrival: bool) -> Column:
        return struct(
            col(zone_col).alias("locationid"),
            dayofweek(utc_date(time_col)).alias("day_of_week"),
            utc_hour(time_col).alias("hour_of_day"),
            lit(is_arrival).alias("is_arrival"),
        )

    events = array(
        build_event("pulocationid", PICKUP_COL, False),
        build_event("dolocationid", DROPOFF_COL, True),
    )
    departures = count_if(~col("is_arrival"))
    arrivals = count_if("is_arrival")
    return (
        trips.dropna(subset=[*ROUTE_COLUMNS, DROPOFF_COL])
        .select(inline(events))
        .groupBy("locationid", "day_of_week", "hour_of_day")
        .agg(
            departures.alias("departures"),
            arrivals.alias("arrivals"),
            (arrivals - departures).alias("net_arrivals"),
        )
    )


def spikes(
    trips: DataFrame, weeks: int = 4, factor: float = 3.0, min_trips: int = 5
) -> DataFrame:
    """Find the days on which a zone's pickups exceeded ``factor`` times its baseline.

    The baseline is the average for the same day of week over the preceding ``weeks`` weeks, so the
    first ``weeks`` weeks of data are never flagged.
    """
    lookback_days = 7 * weeks
    daily_counts = checkpoint_eagerly(
        trips.groupBy("pulocationid", "pickup_date").agg(
            count("*").alias("total_trips")
        )
    )
    first_eligible_day = daily_counts.agg(
        F.min(unix_date("pickup_date")) + lookback_days
    ).scalar()
    baseline_window = (
        Window.partitionBy("pulocationid", dayofweek("pickup_date"))
        .orderBy(unix_date("pickup_date"))
        .rangeBetween(-lookback_days, -1)
    )
    baseline = coalesce(F.sum("total_trips").over(baseline_window), lit(0)) / weeks
    trip_count = col("total_trips")
    return (
        daily_counts.dropna(subset="pulocationid")
        .withColumn("usual_trips", baseline)
        .filter(unix_date("pickup_date") >= first_eligible_day)
        .filter((trip_count >= min_trips) & (trip_count > col("usual_trips") * factor))
    )
