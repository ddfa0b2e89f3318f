"""Compact the small files that streaming writes and merges leave in Silver month partitions."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, lit, xxhash64

from meterlake.functions.times import in_months, month_index
from meterlake.months import Month
from meterlake.operators.runs import PartitionedRuns, concatenate_runs
from meterlake.schemas import PICKUP_COL, PICKUP_MONTH_COLUMNS
from meterlake.session import use_unsorted_writes
from meterlake.sources.lake import Lake
from meterlake.sources.scratch import checkpoint_eagerly
from meterlake.sources.tables import count_rows_per_month, create_local_df

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 256 * 1024 * 1024

# Input bytes per compaction pass. An interruption loses at most one pass of work.
PASS_BYTES = 1024**4

# Approximate number of trips sorted per task, which needs 100 to 150 MB of memory.
SORT_ROWS = 500_000


def compact_silver(
    lake: Lake,
    target_file_bytes: int = TARGET_FILE_BYTES,
    pass_bytes: int = PASS_BYTES,
    sort_rows: int = SORT_ROWS,
) -> DataFrame:
    """Rewrite each month into as few files as the target size allows, without changing any rows.

    The new files are sorted by pickup time and cover consecutive ranges, so time filters skip most
    of them. A month is skipped only if it contains exactly the files written by an earlier
    compaction with the same target size. An interrupted rewrite is rolled back by the next write
    to those months, or by the next call.

    A file with more than ``sort_rows`` trips is sorted in runs by several tasks, and the writing
    task buffers those runs only in compressed form.

    Returns one row per non-empty month, with trip statistics read back after compaction and the
    file counts before and after.
    """
    if target_file_bytes <= 0:
        raise ValueError("The target file size must be positive")
    if sort_rows <= 0:
        raise ValueError("The number of rows that a task sorts must be positive")
    lake.silver.recover()
    stats_before = checkpoint_eagerly(get_silver_file_stats(lake))

    def build_metadata(_month: Month, files: list[str]) -> dict:
        return {"target_file_bytes": target_file_bytes, "files": files}

    def is_compacted(month: Month) -> bool:
        metadata = lake.silver.note(month)
        return metadata is not None and metadata == build_metadata(
            month, lake.silver.file_names(month)
        )

    month_stats = {
        Month(year, month): stats
        for year, month, *stats in sorted(stats_before.collect())
    }
    pending_stats = {
        month: stats for month, stats in month_stats.items() if not is_compacted(month)
    }
    for files_per_month in _plan_compaction_passes(
        pending_stats, target_file_bytes, pass_bytes
    ):
        lake.silver.rewrite(
            list(files_per_month),
            partial(_repartition_for_files, files_per_month, sort_rows),
            note=build_metadata,
        )
        log.info(
            "Compacted %d months into %d files",
            len(files_per_month),
            sum(files_per_month.values()),
        )

    trips = lake.silver.read()
    report = trips.groupBy(*PICKUP_MONTH_COLUMNS).agg(
        count("*").alias("total_trips"),
        F.sum("total_amount").alias("total_revenue"),
        F.min(PICKUP_COL).alias("first_pickup"),
        F.max(PICKUP_COL).alias("last_pickup"),
    )
    for name, file_stats in (
        ("files_before", stats_before),
        ("files_after", get_silver_file_stats(lake)),
    ):
        file_counts = file_stats.select(
            *PICKUP_MONTH_COLUMNS, col("data_files").alias(name)
        )
        report = report.join(file_counts, list(PICKUP_MONTH_COLUMNS))
    return report


def get_silver_file_stats(lake: Lake) -> DataFrame:
    """Return ``data_files`` and ``total_bytes`` per Silver month, using only a file listing."""
    if not lake.silver.months():
        schema = (
            "pickup_year int, pickup_month int, data_files bigint, total_bytes bigint"
        )
        return create_local_df(lake.spark, [], schema)
    listing = lake.spark.read.format("binaryFile").load(lake.silver.path)
    partition_files = listing.dropna(subset=PICKUP_MONTH_COLUMNS)
    return partition_files.groupBy(*PICKUP_MONTH_COLUMNS).agg(
        count("*").alias("data_files"), F.sum("length").alias("total_bytes")
    )


def _plan_compaction_passes(
    month_stats: Mapping[Month, Sequence[int]], target_file_bytes: int, pass_bytes: int
) -> Iterator[dict[Month, int]]:
    """Yield the target file count for each month, batched into passes of about ``pass_bytes``."""
    files_per_month, planned_bytes = {}, 0
    for month, (data_files, total_bytes) in month_stats.items():
        if files_per_month and planned_bytes + total_bytes > pass_bytes:
            yield files_per_month
            files_per_month, planned_bytes = {}, 0
        files_per_month[month] = max(
            1, min(data_files, math.ceil(total_bytes / target_file_bytes))
        )
        planned_bytes += total_bytes
    if files_per_month:
        yield files_per_month


def _repartition_for_files(
    wanted: Mapping[Month, int], sort_rows: int, trips: DataFrame
) -> DataFrame:
    """Repartition ``trips`` so that each month is written with the file count in ``wanted``."""
    row_counts = count_rows_per_month(trips, PICKUP_MONTH_COLUMNS)
    runs_per_file = {
        month: math.ceil(row_counts.get(month, 1) / wanted[month] / sort_rows)
        for month in wanted
    }
    small_months = [
        month for month in wanted if wanted[month] == runs_per_file[month] == 1
    ]
    run_sets = []
    if small_months:
        # Hash partitioning would send several months to one task and leave another empty.
        month_indexes = lit([month.number for month in small_months])
        partition_id = (
            array_position(month_indexes, month_index(*PICKUP_MONTH_COLUMNS)).cast(
                "int"
            )
            - 1
        )
        df = trips.filter(
            in_months(PICKUP_MONTH_COLUMNS, small_months)
        ).repartitionById(len(small_months), partition_id)
        run_sets.append(
            PartitionedRuns(df.sortWithinPartitions(PICKUP_COL), len(small_months), 1)
        )
    # Break ties on a hash of the file name and row index, so that even heavily duplicated trips
    # are split evenly, and deterministically across task retries.
    tiebreaker = xxhash64("_metadata.file_name", "_metadata.row_index")
    for month in sorted(set(wanted) - set(small_months)):
        df = trips.filter(in_months(PICKUP_MONTH_COLUMNS, [month])).withColumn(
            "place", tiebreaker
        )
        df = df.repartitionByRange(
            wanted[month] * runs_per_file[month], PICKUP_COL, "place"
        ).drop("place")
        run_sets.append(
            PartitionedRuns(
                df.sortWithinPartitions(PICKUP_COL), wanted[month], runs_per_file[month]
            )
        )
    output_df = concatenate_runs(run_sets)
    if use_unsorted_writes(trips.sparkSession):
        return output_df
    # The writer's own sort is by month only and may not preserve pickup order.
    return output_df.sortWithinPartitions(*PICKUP_MONTH_COLUMNS, PICKUP_COL)
