"""Crawl object store listings, which are large tables themselves at data lake scale.

A listing has ``object_key``, ``listed_on``, ``size_bytes``, ``modified_at`` and ``file_columns``.
It may contain several daily snapshots and duplicate rows; the latest snapshot is the current state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_and,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    format_string,
    left,
    length,
    lit,
    lower,
    posexplode,
    split_part,
    struct,
    substring_index,
    transform,
    when,
)

from meterlake.operators.summaries import DAILY_SUMMARY, HOURLY_DEMAND
from meterlake.plans.requests import RUN_MONTH
from meterlake.sources.bronze import MONTH_KEY_TEMPLATE

PARTITION_COLUMNS = ("partition_year", "partition_month")

_PARTITION_VALUE_PATTERN = "(?:[0-9]{1,4}|__HIVE_DEFAULT_PARTITION__)"
_DATA_FILE_PATTERN = rf"(?s)\A(?:bronze|silver|gold)/.*/(pickup_|)year={_PARTITION_VALUE_PATTERN}/\1month={_PARTITION_VALUE_PATTERN}/[^/]*\.parquet\z"


def is_data_file(key: Column) -> Column:
    """Check whether a key is a Parquet file in a month partition of a Bronze, Silver or Gold table.

    As in Spark's own readers, paths with a segment starting with ``_`` or ``.`` are ignored.
    """
    return ~key.contains("/_") & ~key.contains("/.") & key.rlike(_DATA_FILE_PATTERN)


def data_files(listing: DataFrame) -> DataFrame:
    """Filter to data files and add the table path, partition values and ``is_live`` flag."""
    key = col("object_key")
    relative_path = substring_index(key, "/", -3)

    def parse_partition_value(position: int) -> Column:
        raw_value = substring_index(
            substring_index(relative_path, "/", position), "=", -1
        )
        return when(~raw_value.startswith("_"), raw_value.try_cast("int"))

    return listing.filter(is_data_file(key)).withColumns(
        {
            "table_path": left(key, length(key) - length(relative_path) - 1),
            "partition_year": parse_partition_value(1),
            "partition_month": parse_partition_value(2),
            "is_live": is_latest_snapshot(listing),
        }
    )


def find_missing_months(
    requests: DataFrame, listing: DataFrame, dataset: str = "trips"
) -> DataFrame:
    """Return the requested months whose exact Bronze key is missing from the latest snapshot."""
    prefix = f"bronze/{dataset}/"
    bronze_key = concat(
        lit(prefix), format_string(MONTH_KEY_TEMPLATE, *RUN_MONTH, *RUN_MONTH)
    )
    requested_months = (
        requests.filter(
            col("run_year").between(1000, 9999) & col("run_month").between(1, 12)
        )
        .groupBy(*RUN_MONTH)
        .agg(
            bronze_key.alias("bronze_key"),
            count("*").alias("requests"),
            F.min("requested_at").cast("timestamp").alias("first_requested_at"),
        )
    )
    bronze_objects = listing.filter(
        col("object_key").startswith(prefix) & is_latest_snapshot(listing)
    )
    existing_keys = bronze_objects.select("object_key").distinct()
    return requested_months.join(
        existing_keys, col("bronze_key") == col("object_key"), "left_anti"
    )


def partitions(listing: DataFrame) -> DataFrame:
    """List each table's partitions as ``new``, ``kept`` or ``deprecated``, with current sizes."""
    files = (
        data_files(listing)
        .groupBy(
            "table_path",
            *PARTITION_COLUMNS,
            "is_live",
            # Older snapshots only need to show that a partition existed, so collapse their keys.
            when(col("is_live"), col("object_key")),
        )
        .agg(F.max(when(col("is_live"), col("size_bytes"))).alias("size_bytes"))
    )
    state = (
        when(bool_and("is_live"), "new")
        .when(bool_or("is_live"), "kept")
        .otherwise("deprecated")
    )
    return files.groupBy("table_path", *PARTITION_COLUMNS).agg(
        substring_index("table_path", "/", 1).alias("layer"),
        state.alias("crawl_state"),
        count_if("is_live").alias("data_files"),
        coalesce(F.sum("size_bytes"), lit(0)).alias("total_bytes"),
    )


def merge_schemas(listing: DataFrame) -> DataFrame:
    """Merge each table's file schemas across all snapshots, keeping each column's earliest type.

    A ``type_count`` above 1 indicates a type conflict; ``live_files`` of 0 means a dropped column.
    """
    # Many files share a schema, so aggregate by schema before exploding the columns.
    schemas = (
        data_files(listing)
        .groupBy("table_path", "file_columns")
        .agg(
            count_distinct(when(col("is_live"), col("object_key"))).alias("live_files"),
            F.min("modified_at").alias("first_written"),
        )
        .withColumn(
            "names", transform("file_columns", lambda field: lower(field["col_name"]))
        )
    )
    columns = (
        schemas.select("*", posexplode("file_columns").alias("position", "entry"))
        .withColumns(
            {"column_name": lower("entry.col_name"), "type": col("entry.col_type")}
        )
        .dropna(subset="column_name")
    )
    # Count a file only once, even if it has column names that differ only in case.
    is_first_occurrence = (
        array_position("names", col("column_name")) == col("position") + 1
    )
    column_types = columns.groupBy("table_path", "column_name", "type").agg(
        F.min("first_written").alias("first_written"),
        F.sum(when(is_first_occurrence, col("live_files")).otherwise(0)).alias(
            "live_files"
        ),
    )
    timestamped_type = when(col("type").isNotNull(), struct("first_written", "type"))
    return column_types.groupBy("table_path", "column_name").agg(
        F.min(timestamped_type)["type"].alias("data_type"),
        count("type").alias("type_count"),
        F.sum("live_files").alias("live_files"),
    )


def audit_month_staleness(listing: DataFrame) -> DataFrame:
    """Report each layer's last write time and the layer to rerun from, per dataset and month."""
    dataset = split_part("table_path", lit("/"), lit(2))
    tables = {
        "bronze_at": ("bronze/", ""),
        "silver_at": ("silver/", ""),
        "daily_at": ("gold/", f"/{DAILY_SUMMARY.name}"),
        "hourly_at": ("gold/", f"/{HOURLY_DEMAND.name}"),
    }
    written_at = [
        when(
            col("table_path") == concat(lit(prefix), col("data_set"), lit(suffix)),
            col("modified_at").cast("timestamp"),
        ).alias(name)
        for name, (prefix, suffix) in tables.items()
    ]
    months = (
        data_files(listing)
        .filter("is_live")
        .groupBy("table_path", *PARTITION_COLUMNS)
        .agg(F.max("modified_at").alias("modified_at"), dataset.alias("data_set"))
        .select("data_set", *PARTITION_COLUMNS, *written_at)
        .groupBy("data_set", *PARTITION_COLUMNS)
        .agg(*(F.max(name).alias(name) for name in tables))
        .dropna(subset=PARTITION_COLUMNS)
        .dropna("all", subset=list(tables))
    )

    def is_stale(layer_col: str, upstream_col: str) -> Column:
        return col(layer_col).isNull() | (col(layer_col) < col(upstream_col))

    rerun_from = (
        when(col("bronze_at").isNull(), "bronze")
        .when(is_stale("silver_at", "bronze_at"), "silver")
        .when(
            is_stale("daily_at", "silver_at") | is_stale("hourly_at", "silver_at"),
            "gold",
        )
        .otherwise("none")
    )
    return months.withColumn("rerun_from", rerun_from)


def is_latest_snapshot(listing: DataFrame) -> Column:
    """Match rows in the latest snapshot, collecting its date first to enable predicate pushdown."""
    return col("listed_on") == lit(listing.agg(F.max("listed_on")).first()[0])
