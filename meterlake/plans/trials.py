"""Create dry-run lakes in the shared working directory, populated up to the layer a job needs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from meterlake.months import Month
from meterlake.operators.cleaning import clean_trips
from meterlake.operators.summaries import DAILY_SUMMARY
from meterlake.plans import gold, silver, warehouse
from meterlake.sources.feeds import TableFeed
from meterlake.sources.lake import Lake
from meterlake.sources.tables import (
    collect_distinct_months,
    read_as_published,
    read_table,
)

# Default month for single-month dry runs.
SAMPLE_MONTH = Month(2024, 2)


def create_table_feed(
    spark: SparkSession, data_dir: str, table: str = "raw_trips"
) -> TableFeed:
    """Create a feed of the files in ``table``, defaulting to the original files for all months."""
    return TableFeed(read_as_published(spark, data_dir, table))


def create_silver_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake containing only the clean trips from the original files."""
    lake = Lake.scratch(spark)
    raw_df = read_table(spark, data_dir, "raw_trips")
    silver.store_clean_trips(lake, raw_df, collect_distinct_months(raw_df))
    return lake


def create_gold_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake containing only the Gold summaries of the original files."""
    lake = Lake.scratch(spark)
    raw_df = read_table(spark, data_dir, "raw_trips")
    gold.store_summaries(lake, clean_trips(raw_df), collect_distinct_months(raw_df))
    return lake


def create_warehouse_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Create a lake with ``create_gold_lake`` and load all months into the warehouse."""
    lake = create_gold_lake(spark, data_dir)
    warehouse.load_warehouse(lake, lake.gold(DAILY_SUMMARY).months())
    return lake


def create_lake_with_stale_warehouse(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake with the latest revisions in Silver but the originals in the warehouse."""
    lake = create_silver_lake(spark, data_dir)
    months = lake.silver.months()
    gold.build_gold(lake, months)
    warehouse.load_warehouse(lake, months)
    silver.build_silver(lake, land_reissues(lake, data_dir))
    return lake


def land_reissues(
    lake: Lake, data_dir: str, months: list[Month] | None = None
) -> list[Month]:
    """Ingest reissued files into Bronze, optionally only for ``months``; return the affected months."""
    feed = create_table_feed(lake.spark, data_dir, "reissued_trips")
    files = feed.files(months)
    lake.bronze.land(feed, files)
    return sorted({file.month for file in files})


def restate_gold(
    lake: Lake, data_dir: str, months: list[Month] | None = None
) -> list[Month]:
    """Ingest reissued files, rebuild Silver and Gold, and return the rebuilt months."""
    reissued_months = land_reissues(lake, data_dir, months)
    silver.build_silver(lake, reissued_months)
    gold.build_gold(lake, reissued_months)
    return reissued_months
