"""Read-only cleaning, data quality and summary queries over a directory of input tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from meterlake.operators import quality
from meterlake.operators.cleaning import to_silver_schema, filter_valid_trips
from meterlake.operators.summaries import DAILY_SUMMARY, HOURLY_DEMAND
from meterlake.schemas import CHECK_TYPES, DROPOFF_COL, FILE_MONTH_COLUMNS, PICKUP_COL
from meterlake.sources.tables import read_table
from meterlake.sources.trips import read_clean_trips

# The columns that qc_custom_columns checks by default, per layer; None uses its critical columns.
COLUMN_LISTS = {
    "Bronze": (
        "tip_amount",
        "pulocationid",
        "offline_flag",
        DROPOFF_COL,
        "driver_rating",
    ),
    "Gold": ("total_trips", "total_revenue"),
    "Landing": None,
}

# The conditions that qc_business_rules checks by default. A null result is not a violation.
BUSINESS_RULES = {
    "dropoff_after_pickup": f"{DROPOFF_COL} > {PICKUP_COL}",
    "ends_within_a_day": f"{DROPOFF_COL} <= {PICKUP_COL} + INTERVAL 24 HOURS",
    "whole_passengers": "passenger_count = rint(passenger_count)",
    "fare_within_total": "abs(fare_amount) <= abs(total_amount)",
    "no_tip_on_cash": "payment_type <> 2 OR tip_amount = 0",
    "flag_is_y_or_n": "offline_flag IN ('Y', 'N')",
}


def silver_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid trips in the Silver schema, regardless of pickup month."""
    return to_silver_schema(
        filter_valid_trips(read_table(spark, data_dir, "raw_trips"))
    )


def silver_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``silver_trips``, but for the older files whose values were all written as strings."""
    return to_silver_schema(
        filter_valid_trips(read_table(spark, data_dir, "text_trips"))
    )


def gold_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips, revenue and mean duration, tip and passengers by month and day of week."""
    return DAILY_SUMMARY.of_trips(read_clean_trips(spark, data_dir))


def gold_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips, revenue and mean duration by month, day of week and hour."""
    return HOURLY_DEMAND.of_trips(read_clean_trips(spark, data_dir))


def qc_bronze_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the null and range checks on every raw file."""
    raw = read_table(spark, data_dir, "raw_trips")
    return quality.check_results(raw, quality.BRONZE, by=FILE_MONTH_COLUMNS).select(
        *CHECK_TYPES
    )


def qc_silver_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the null and range checks on every file's valid rows, including out-of-month trips."""
    raw = read_table(spark, data_dir, "raw_trips")
    return quality.run_file_checks(raw, [quality.SILVER]).select(*CHECK_TYPES)


def qc_custom_columns(
    spark: SparkSession,
    data_dir: str,
    column_lists: Mapping[str, Sequence[str] | None] = COLUMN_LISTS,
) -> DataFrame:
    """Run null checks on the given columns of ``raw_trips``, also reporting absent columns."""
    raw = read_table(spark, data_dir, "raw_trips")
    suites = [
        quality.CheckSuite(
            layer, quality.build_layer_checks(raw.schema, layer, columns)
        )
        for layer, columns in column_lists.items()
    ]
    return (
        quality.run_suites(raw, suites)
        .filter(col("check_name") == quality.NULL_OR_NAN)
        .withColumn("present", col("bad_rows").isNotNull())
        .select("layer", "column_name", "present", "bad_rows", "total_rows", "status")
    )


def qc_business_rules(
    spark: SparkSession, data_dir: str, conditions: Mapping[str, str] = BUSINESS_RULES
) -> DataFrame:
    """Count the rows that violate each named SQL condition, per raw file."""
    suite = quality.CheckSuite(quality.BRONZE, quality.build_rule_checks(conditions))
    results = quality.run_suites(
        read_table(spark, data_dir, "raw_trips"), [suite], FILE_MONTH_COLUMNS
    )
    rule_name = col("column_name").alias("rule_name")
    return results.select(*FILE_MONTH_COLUMNS, rule_name, "bad_rows", "total_rows")


def qc_bad_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that can't be cast to their Silver type, per text file and column."""
    return quality.count_cast_failures(read_table(spark, data_dir, "text_trips"))
