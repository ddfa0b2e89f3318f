"""Stateless streaming jobs that write trip records. Only their progress is checkpointed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_micros, unix_micros

from meterlake.functions import rules
from meterlake.functions.times import utc_date_parts
from meterlake.operators.cleaning import (
    to_silver_schema,
    clean_trips,
    rejects,
    standardize,
    strays,
)
from meterlake.operators.matching import find_distinct_new_rows
from meterlake.schemas import (
    FILE_MONTH_COLUMNS,
    PICKUP_COL,
    PICKUP_DAY_COLUMNS,
    RAW_TYPES,
    SOURCE_COLUMNS,
)
from meterlake.session import run_concurrently
from meterlake.sources.lake import Lake
from meterlake.sources.partitioned import PartitionedTable
from meterlake.streaming.sinks import StreamJob


def ingest_silver(lake: Lake, source: DataFrame) -> StreamJob:
    """Create a job that appends clean trips to Silver and quarantines other rows, exactly once.

    It writes the same tables as the batch load, so Gold builds, merges and compaction work on them.
    """

    def write_batch(batch_df: DataFrame, token: str) -> None:
        dfs_by_table = {
            lake.silver: to_silver_schema(clean_trips(batch_df)),
            lake.strays: strays(batch_df).hint("rebalance", *FILE_MONTH_COLUMNS),
            lake.rejected: rejects(batch_df).hint("rebalance", *FILE_MONTH_COLUMNS),
        }
        append_tasks = [
            partial(table.append_once, df, token) for table, df in dfs_by_table.items()
        ]
        run_concurrently(lake.spark, append_tasks)

    standardized_df = standardize(source).select(*FILE_MONTH_COLUMNS, *SOURCE_COLUMNS)
    return StreamJob(lake, "silver", standardized_df, "append", write_batch)


def distinct_trips_table(lake: Lake) -> PartitionedTable:
    """Return the table of deduplicated trips with their raw values, partitioned by pickup day."""
    types = {**RAW_TYPES, **dict.fromkeys(PICKUP_DAY_COLUMNS, "int")}
    return PartitionedTable(
        lake.spark, f"{lake.folder('silver')}_distinct", types, PICKUP_DAY_COLUMNS
    )


def keep_distinct_trips(lake: Lake, source: DataFrame) -> StreamJob:
    """Create a job that deduplicates valid trips with a pickup time, however late they arrive.

    Without a watermark, ``dropDuplicates`` would keep every trip in the state store indefinitely.
    Instead, each batch is deduplicated against the target table. Only the batch's pickup-day
    partitions are read, and their sorted files limit the scan to the batch's time range.
    """
    table = distinct_trips_table(lake)

    def write_batch(batch_df: DataFrame, token: str) -> None:
        pickup_micros = unix_micros(PICKUP_COL)
        agg_exprs = (
            count("*").alias("trips"),
            F.min(pickup_micros).alias("first"),
            F.max(pickup_micros).alias("last"),
        )
        daily_stats = batch_df.groupBy(*PICKUP_DAY_COLUMNS).agg(*agg_exprs).collect()
        if not daily_stats:
            return
        time_range = min(day.first for day in daily_stats), max(
            day.last for day in daily_stats
        )
        in_time_range = col(PICKUP_COL).between(
            *(timestamp_micros(lit(bound)) for bound in time_range)
        )
        existing_df = table.read(
            [day[: len(PICKUP_DAY_COLUMNS)] for day in daily_stats]
        ).filter(in_time_range)
        new_df = find_distinct_new_rows(
            batch_df, existing_df, sum(day.trips for day in daily_stats)
        )
        sorted_df = new_df.hint("rebalance", *PICKUP_DAY_COLUMNS).sortWithinPartitions(
            *PICKUP_DAY_COLUMNS, PICKUP_COL
        )
        table.append_once(sorted_df, token)

    trips_df = (
        standardize(source)
        .filter(rules.is_valid_trip() & col(PICKUP_COL).isNotNull())
        .withColumns(utc_date_parts(PICKUP_COL, PICKUP_DAY_COLUMNS))
        .select(*table.types)
    )
    return StreamJob(lake, "distinct_trips", trips_df, "append", write_batch)
