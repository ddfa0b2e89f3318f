"""Query entry points that run the audits on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlake.audits import (
    alerts,
    completeness,
    copies,
    distributions,
    feed,
    listing,
    storage,
    vendors,
)
from meterlake.operators import quality
from meterlake.schemas import FILE_MONTH_COLUMNS
from meterlake.sources.tables import read_table
from meterlake.sources.trips import read_clean_trips


def bronze_new_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requested months that are missing from the object listing and must be fetched."""
    requests = read_table(spark, data_dir, "run_requests")
    return listing.find_missing_months(
        requests, read_table(spark, data_dir, "lake_objects")
    )


def crawl_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table partitions in the object listing, marked as new, kept or deprecated."""
    return listing.partitions(read_table(spark, data_dir, "lake_objects"))


def crawl_merged_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed table's merged schema, including type conflicts and dropped columns."""
    return listing.merge_schemas(read_table(spark, data_dir, "lake_objects"))


def stale_month_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first layer that is missing or older than its input for each listed month."""
    return listing.audit_month_staleness(read_table(spark, data_dir, "lake_objects"))


def storage_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize storage used by data, corrupt files, orphaned temporary files and other objects."""
    return storage.summarize_usage_by_kind(read_table(spark, data_dir, "lake_objects"))


def compaction_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month partitions that have too many files for their size."""
    return storage.find_fragmented_months(read_table(spark, data_dir, "lake_objects"))


def qc_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each Bronze check's failure rate and flag spikes relative to previous months."""
    raw = read_table(spark, data_dir, "raw_trips")
    return alerts.compute_rate_alerts(
        quality.check_results(raw, quality.BRONZE, by=FILE_MONTH_COLUMNS)
    )


def late_arrival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of each month's trips received, by delay in months."""
    return completeness.arrival_delays(read_table(spark, data_dir, "raw_trips"))


def unlisted_zone_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return location ids referenced by trips but missing from the zone lookup table."""
    zones = read_table(spark, data_dir, "zones")
    return completeness.unlisted_zones(read_clean_trips(spark, data_dir), zones)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, range, mean and standard deviation of numeric source columns per raw file."""
    return distributions.profile(read_table(spark, data_dir, "raw_trips"))


def monthly_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in trip distance, total amount and duration."""
    return distributions.monthly_drift(read_clean_trips(spark, data_dir))


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose fare is more than twice their route's median."""
    return distributions.fare_outliers(read_clean_trips(spark, data_dir))


def duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that are duplicated within a file or across files."""
    return copies.duplicates(read_table(spark, data_dir, "raw_trips"))


def reversed_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue before and after deducting reversed charges."""
    return copies.voided_revenue(read_table(spark, data_dir, "raw_trips"))


def reissue_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records added, removed or changed in count by each month's latest revision."""
    raw, reissued = (
        read_table(spark, data_dir, name) for name in ("raw_trips", "reissued_trips")
    )
    return copies.diff_revisions(raw, reissued)


def vendor_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pass rate and rule violation counts per file and meter vendor."""
    return vendors.scorecard(read_table(spark, data_dir, "raw_trips"))


def vendor_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's ten longest reporting gaps, which suggest missing data."""
    return vendors.longest_gaps(read_clean_trips(spark, data_dir))


def silent_vendor_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a vendor reported no trips and estimate how many are missing."""
    return vendors.silent_days(read_clean_trips(spark, data_dir))


def feed_vendor_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feed latency and counts of resent and clock-skewed records per vendor."""
    return feed.compute_vendor_delays(read_table(spark, data_dir, "trip_feed"))


def feed_lateness_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of feed trips that would miss a window for each allowed lateness."""
    return feed.compute_lateness_curve(read_table(spark, data_dir, "trip_feed"))
