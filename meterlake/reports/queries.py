"""Report queries that run against a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators.cleaning import clean_trips
from meterlake.reports import estimates, fleet, periods, routes, tips, zones
from meterlake.sources.lake import Lake
from meterlake.sources.tables import collect_distinct_months, read_table
from meterlake.sources.trips import read_clean_trips


def gold_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the Gold measures at every level from hourly to the grand total."""
    return periods.rollup(read_clean_trips(spark, data_dir))


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three busiest hours per month and day of week."""
    return periods.busiest_hours(read_clean_trips(spark, data_dir))


def typical_week_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's average trip counts by hour, pivoted by day of week."""
    return periods.typical_week(read_clean_trips(spark, data_dir))


def calendar_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily trips and revenue with a seven-day moving average, including empty dates."""
    return periods.daily_trend(read_clean_trips(spark, data_dir))


def zone_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trips, revenue, duration and district share per named pickup zone and month."""
    zone_lookup = read_table(spark, data_dir, "zones")
    return zones.monthly_summary(read_clean_trips(spark, data_dir), zone_lookup)


def zone_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month growth per pickup zone, normalized for month length."""
    return zones.month_over_month(read_clean_trips(spark, data_dir))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each month's revenue change into volume, zone mix and price effects."""
    return zones.revenue_bridge(read_clean_trips(spark, data_dir))


def zone_hourly_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare arrivals and departures per zone, day of week and hour."""
    return zones.hourly_balance(read_clean_trips(spark, data_dir))


def demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a zone's pickups exceeded three times its baseline."""
    return zones.spikes(read_clean_trips(spark, data_dir))


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 routes by trip count for each month."""
    return routes.busiest(
        read_clean_trips(spark, data_dir), read_table(spark, data_dir, "zones")
    )


def route_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact p50, p90 and p99 trip duration for each route."""
    return routes.duration_percentiles(read_clean_trips(spark, data_dir))


def zone_fastest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fastest path over observed routes between each pair of connected zones."""
    return routes.fastest_paths(read_clean_trips(spark, data_dir))


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's PageRank in the route graph, weighted by trip count."""
    return routes.flow_rank(read_clean_trips(spark, data_dir))


def zone_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into monthly catchments by linking each zone to its top destination."""
    return routes.catchments(read_clean_trips(spark, data_dir))


def tip_rates_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tip metrics per month and payment type."""
    return tips.rates_by_payment(read_clean_trips(spark, data_dir))


def peak_trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent trips in each clock hour."""
    return fleet.peak_in_progress(read_clean_trips(spark, data_dir))


def minimum_fleet_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of cabs needed to serve each day's trips."""
    return fleet.minimum_fleet(read_clean_trips(spark, data_dir))


def approx_trip_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly medians and tail percentiles of distance, total amount and duration."""
    return estimates.percentiles(read_clean_trips(spark, data_dir))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly route sketches and use them to estimate distinct routes per period."""
    lake = Lake.scratch(spark)
    raw_trips = read_table(spark, data_dir, "raw_trips")
    estimates.store_route_sketches(
        lake, clean_trips(raw_trips), collect_distinct_months(raw_trips)
    )
    return estimates.estimate_distinct_routes(
        estimates.route_sketches_table(lake).read()
    )


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the routes that account for at least 0.2% of trips, using bounded memory."""
    return estimates.frequent_routes(read_clean_trips(spark, data_dir))


def approx_gold_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each file's trip count and revenue from a 10% sample."""
    return estimates.estimate_file_totals(read_table(spark, data_dir, "raw_trips"))
