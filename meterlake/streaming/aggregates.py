"""Streaming aggregations that maintain summaries. State is one row per group, never per trip."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from meterlake.functions import rules
from meterlake.months import FIRST_REVISION
from meterlake.operators import quality
from meterlake.operators.cleaning import clean_trips, enrich, standardize
from meterlake.operators.summaries import (
    DAILY_SUMMARY,
    HOURLY_DEMAND,
    measure_columns,
    aggregate_totals,
)
from meterlake.plans import warehouse
from meterlake.schemas import (
    DROPOFF_COL,
    FILE_MONTH_COLUMNS,
    PICKUP_COL,
    PICKUP_MONTH_COLUMNS,
    SOURCE_COLUMNS,
)
from meterlake.sources.lake import Lake
from meterlake.sources.month_table import MonthTable
from meterlake.sources.scratch import cached
from meterlake.sources.tables import collect_distinct_months
from meterlake.streaming.sinks import StreamJob, upsert

LIVE_DAILY_SUMMARY = f"live_{DAILY_SUMMARY.name}"

# Enough for a few hundred groups a month, as rows are partially aggregated before the state store.
# The partition count is fixed when a job first starts, for the lifetime of its checkpoint.
STATE_PARTITIONS = 2

# Data quality counters, each mapped to the source column it checks.
_MISSING_COUNTERS = {
    "missing_pickups": PICKUP_COL,
    "missing_dropoffs": DROPOFF_COL,
    "missing_passengers": "passenger_count",
    "missing_distances": "trip_distance",
    "missing_fares": "fare_amount",
    "missing_totals": "total_amount",
}
_RANGE_COUNTERS = {
    "negative_totals": "total_amount",
    "nonpositive_distances": "trip_distance",
}


def live_demand_table(lake: Lake) -> MonthTable:
    """Return the streaming hourly demand table, kept separate from the batch-only Gold table."""
    path = f"{lake.folder('gold')}/live_{HOURLY_DEMAND.name}"
    return MonthTable(lake.spark, path, HOURLY_DEMAND.types, PICKUP_MONTH_COLUMNS)


def track_hourly_demand(
    lake: Lake, source: DataFrame, state_partitions: int = STATE_PARTITIONS
) -> StreamJob:
    """Create a job that upserts streaming hourly demand without modifying batch-loaded data.

    There are only 168 groups a month, so no watermark is needed.
    """
    hourly_df = HOURLY_DEMAND.of_trips(clean_trips(source))
    table = live_demand_table(lake)
    return _create_upsert_job(
        lake,
        f"live_{HOURLY_DEMAND.name}",
        hourly_df,
        table,
        HOURLY_DEMAND.keys,
        state_partitions,
    )


def read_combined_demand(lake: Lake) -> DataFrame:
    """Sum hourly trips and revenue across Gold and the stream. Assumes no trip is in both."""
    combined_df = (
        lake.gold(HOURLY_DEMAND).read().unionByName(live_demand_table(lake).read())
    )
    sums = (F.sum(name).alias(name) for name in ("total_trips", "total_revenue"))
    return combined_df.groupBy(*HOURLY_DEMAND.keys).agg(*sums)


def vendor_monitor_table(lake: Lake) -> MonthTable:
    """Return the table of running Bronze quality check counts per file and vendor."""
    bigint_columns = ("vendorid", "total_rows", *_MISSING_COUNTERS, *_RANGE_COUNTERS)
    types = {
        **dict.fromkeys(FILE_MONTH_COLUMNS, "int"),
        **dict.fromkeys(bigint_columns, "bigint"),
    }
    path = f"{lake.folder('quality')}/vendor_monitor"
    return MonthTable(
        lake.spark, path, {**types, "status": "string"}, FILE_MONTH_COLUMNS
    )


def monitor_quality(
    lake: Lake, source: DataFrame, state_partitions: int = STATE_PARTITIONS
) -> StreamJob:
    """Create a job that runs the Bronze checks on all incoming rows to detect a bad feed early."""
    standardized_df = standardize(source)
    keys = (*FILE_MONTH_COLUMNS, "vendorid")
    missing_counts = (
        count_if(
            quality.is_missing(column, standardized_df.schema[column].dataType)
        ).alias(counter)
        for counter, column in _MISSING_COUNTERS.items()
    )
    out_of_range_counts = (
        count_if(quality.OUT_OF_RANGE_PREDICATES[column](col(column))).alias(counter)
        for counter, column in _RANGE_COUNTERS.items()
    )
    counts_df = (
        standardized_df.groupBy(*keys)
        .agg(count("*").alias("total_rows"), *missing_counts, *out_of_range_counts)
        .withColumn("status", quality.status_from_missing_counts(_MISSING_COUNTERS))
    )
    table = vendor_monitor_table(lake)
    return _create_upsert_job(
        lake, "vendor_monitor", counts_df, table, keys, state_partitions
    )


def follow_revisions(
    lake: Lake, source: DataFrame, state_partitions: int = STATE_PARTITIONS
) -> StreamJob:
    """Create a job that syncs the warehouse's ``LIVE_DAILY_SUMMARY`` to each month's top revision.

    A missing ``revision`` defaults to ``FIRST_REVISION``. The state holds up to eight rows per
    file: one per weekday and one for rows that aren't clean trips, so a revision with no clean
    trips still supersedes the previous one. Each batch rewrites only the months that changed.
    """
    weekday = when(rules.is_clean(), col("pickup_dayofweek"))
    enriched_df = enrich(_with_revision(source)).withColumns(
        {
            "pickup_year": col("file_year"),
            "pickup_month": col("file_month"),
            "pickup_dayofweek": weekday,
        }
    )
    keys = (*DAILY_SUMMARY.keys, "revision")
    revision_totals_df = aggregate_totals(enriched_df, keys).select(
        *keys, *measure_columns()
    )
    warehouse.ensure_tables(lake, {LIVE_DAILY_SUMMARY: dict(revision_totals_df.dtypes)})

    def publish_batch(batch_df: DataFrame, _token: str) -> None:
        with cached(batch_df):
            _publish_latest_revisions(lake, batch_df)

    return StreamJob(
        lake,
        LIVE_DAILY_SUMMARY,
        revision_totals_df,
        "complete",
        publish_batch,
        state_partitions,
    )


def _publish_latest_revisions(lake: Lake, revision_totals_df: DataFrame) -> None:
    latest_revision = F.max("revision").over(Window.partitionBy(*PICKUP_MONTH_COLUMNS))
    summary_df = (
        revision_totals_df.withColumn("newest", latest_revision)
        .filter(
            (col("revision") == col("newest")) & col("pickup_dayofweek").isNotNull()
        )
        .drop("newest")
    )
    existing_df = warehouse.read_warehouse(lake, LIVE_DAILY_SUMMARY)
    diff_df = (
        summary_df.unionByName(existing_df)
        .groupBy(*summary_df.columns)
        .count()
        .filter("count = 1")
    )
    sorted_df = summary_df.sortWithinPartitions(*DAILY_SUMMARY.keys)
    warehouse.replace_months(
        lake,
        LIVE_DAILY_SUMMARY,
        sorted_df,
        collect_distinct_months(diff_df, PICKUP_MONTH_COLUMNS),
    )


def _with_revision(source: DataFrame) -> DataFrame:
    source_revision = col("revision") if "revision" in source.columns else lit(None)
    revision = coalesce(source_revision, lit(FIRST_REVISION)).alias("revision")
    return standardize(source).select(*FILE_MONTH_COLUMNS, *SOURCE_COLUMNS, revision)


def _create_upsert_job(
    lake: Lake,
    name: str,
    aggregated_df: DataFrame,
    table: MonthTable,
    keys: Sequence[str],
    state_partitions: int,
) -> StreamJob:
    """Create an upsert job. Batches hold full aggregates, not deltas, so replays are idempotent."""

    def upsert_batch(updates_df: DataFrame, token: str) -> None:
        upsert(table, updates_df, keys, token)

    return StreamJob(
        lake, name, aggregated_df, "update", upsert_batch, state_partitions
    )
