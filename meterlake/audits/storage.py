"""Read-only storage usage reports based on the object store listing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, greatest, lit, substring_index, when

from meterlake.audits.listing import (
    PARTITION_COLUMNS,
    is_latest_snapshot,
    is_data_file,
    partitions,
)
from meterlake.plans.compaction import TARGET_FILE_BYTES

# A partition is fragmented if its ratio of actual to target file count exceeds this value.
FRAGMENTATION_THRESHOLD = 1.5


def summarize_usage_by_kind(listing: DataFrame) -> DataFrame:
    """Count objects and bytes in the latest snapshot by top-level folder and ``kind``.

    ``data`` files are read by tables, and ``broken_data`` files would make those reads fail.
    ``marker`` objects are harmless. ``leftover`` objects come from incomplete writes, and ``other``
    objects, such as misspelled keys, are not read by any table.
    """
    key = col("object_key")
    size = col("size_bytes")
    is_corrupt = (size == 0) | col("file_columns").isNull()
    kind = (
        when(is_data_file(key), when(is_corrupt, "broken_data").otherwise("data"))
        .when(
            key.contains("/_temporary/") | key.contains("/.spark-staging-"), "leftover"
        )
        .when(
            key.endswith("/") | key.endswith("/_SUCCESS") | key.endswith(".crc"),
            "marker",
        )
        .otherwise("other")
    )
    return (
        listing.filter(is_latest_snapshot(listing))
        .select(key, size, "modified_at", kind.alias("kind"))
        .distinct()
        .groupBy(substring_index(key, "/", 1).alias("top_folder"), "kind")
        .agg(
            count("*").alias("objects"),
            F.sum(size).alias("total_bytes"),
            F.min("modified_at").cast("timestamp").alias("oldest_write"),
        )
    )


def find_fragmented_months(
    listing: DataFrame, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Return month partitions, across all tables, that have too many files for their size."""
    target_file_count = greatest(ceil(col("total_bytes") / target_file_bytes), lit(1))
    return (
        partitions(listing)
        .select(
            "table_path",
            *PARTITION_COLUMNS,
            "data_files",
            "total_bytes",
            target_file_count.alias("needed_files"),
        )
        .filter(col("data_files") > col("needed_files") * FRAGMENTATION_THRESHOLD)
    )
