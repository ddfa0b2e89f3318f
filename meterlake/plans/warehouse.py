"""Load the warehouse: one typed catalog table per Gold summary, partitioned by month."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    lit,
    raise_error,
    struct,
    when,
)

from meterlake.months import Month
from meterlake.operators.summaries import SUMMARIES, SummarySpec, get_summary_spec
from meterlake.schemas import PICKUP_MONTH_COLUMNS
from meterlake.session import run_concurrently
from meterlake.sources.lake import Lake
from meterlake.sources.metastore import ExternalTable, create_database
from meterlake.sources.month_table import MonthTable

log = logging.getLogger(__name__)

# Check constraints enforced on load. Each applies only to tables that have the column.
CONSTRAINTS = {
    "pickup_dayofweek": "pickup_dayofweek BETWEEN 1 AND 7",
    "pickup_hour": "pickup_hour BETWEEN 0 AND 23",
    "total_trips": "total_trips > 0",
}


def set_up_warehouse(lake: Lake) -> None:
    """Create the schema and both summary tables if they don't exist, preserving existing data."""
    ensure_tables(lake, {summary.name: summary.types for summary in SUMMARIES})


def ensure_tables(lake: Lake, tables: Mapping[str, Mapping[str, str]]) -> None:
    """Create the schema and month-partitioned ``tables`` (name to column types) if they don't exist.

    A new table registers the partitions already at its location, so losing the catalog loses no data.
    Raises ``ValueError`` if a table with the same name points elsewhere, such as at another lake.
    """
    description = f"Reporting tables of the data set {lake.data_set}"
    create_database(
        lake.spark, lake.warehouse_schema, description, lake.folder("warehouse")
    )
    for name, types in tables.items():
        table = _external_table(lake, name)
        if table.create_if_missing(types):
            table.add_partitions(_as_month_table(table, types).folders())
        elif table.registered_folder() != table.folder:
            raise ValueError(f"{table.name} exists but is not stored in {table.folder}")


def read_warehouse(lake: Lake, name: str) -> DataFrame:
    """Refresh and read a warehouse table, with the partition columns first."""
    table = _external_table(lake, name)
    table.refresh()
    df = lake.spark.table(table.name)
    return df.select(*PICKUP_MONTH_COLUMNS, *df.drop(*PICKUP_MONTH_COLUMNS).columns)


def describe_table(lake: Lake, name: str) -> DataFrame:
    """Return one row per column of a warehouse table, with its declared type and non-null count."""
    df = read_warehouse(lake, name)
    column_stats = [
        struct(
            lit(name).alias("table_name"),
            lit(column).alias("column_name"),
            lit(data_type).alias("data_type"),
            count(column).alias("filled_rows"),
        )
        for column, data_type in df.dtypes
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def load_table_month(lake: Lake, name: str, year: int, month: int) -> None:
    """Run ``load_table`` for a single month."""
    load_table(lake, name, [Month.of(year, month)])


def load_warehouse_month(lake: Lake, year: int, month: int) -> None:
    """Run ``load_warehouse`` for a single month."""
    load_warehouse(lake, [Month.of(year, month)])


def load_warehouse(lake: Lake, months: Sequence[Month]) -> None:
    """Load ``months`` into every table. If one table fails, the others are still loaded."""
    set_up_warehouse(lake)
    load_tasks = [
        partial(load_table, lake, summary.name, months) for summary in SUMMARIES
    ]
    run_concurrently(lake.spark, load_tasks)


def load_table(lake: Lake, name: str, months: Sequence[Month]) -> None:
    """Atomically overwrite ``months`` in one table from the corresponding Gold partitions.

    An unknown table name or a month missing from Gold raises an error before anything is written.
    If any row violates ``CONSTRAINTS``, the load fails and the existing data is preserved.
    """
    summary = get_summary_spec(name)
    gold = lake.gold(summary)
    gold.require(months)
    try:
        replace_months(
            lake, name, _validate_and_sort(summary, gold.read(months)), months
        )
    except Exception:
        log.error("The load of %s failed; the table keeps its previous rows", name)
        raise
    log.info("Loaded %d months into %s", len(months), name)


def replace_months(
    lake: Lake, name: str, df: DataFrame, months: Sequence[Month]
) -> None:
    """Overwrite the ``months`` partitions with the matching rows of ``df``, cast to the declared types.

    ``INSERT OVERWRITE`` alone is not atomic: it deletes a static partition before it starts
    writing, and a dynamic partition during a commit that can fail partway through.
    """
    table = stored_table(lake, name)
    table.rewrite(months, lambda _existing_df: df)
    register_months(lake, name, {month: table.folder(month) for month in months})


def stored_table(lake: Lake, name: str) -> MonthTable:
    """Return a ``MonthTable`` over a warehouse table's files, using its declared types."""
    table = _external_table(lake, name)
    return _as_month_table(table, dict(lake.spark.table(table.name).dtypes))


def register_months(
    lake: Lake, name: str, partition_paths: Mapping[Month, str]
) -> None:
    """Register newly written partitions in the catalog and refresh the table so readers see them."""
    table = _external_table(lake, name)
    table.add_partitions(partition_paths)
    table.refresh()


def _external_table(lake: Lake, name: str) -> ExternalTable:
    path = f"{lake.folder('warehouse')}/{name}"
    return ExternalTable(
        lake.spark, f"{lake.warehouse_schema}.{name}", path, PICKUP_MONTH_COLUMNS
    )


def _as_month_table(table: ExternalTable, types: Mapping[str, str]) -> MonthTable:
    return MonthTable(table.spark, table.folder, types, PICKUP_MONTH_COLUMNS)


def _validate_and_sort(summary: SummarySpec, df: DataFrame) -> DataFrame:
    """Enforce ``CONSTRAINTS`` and sort by the summary keys.

    Gold has one file per month, so sorting within partitions is enough to keep each month sorted.
    """
    constraint = " AND ".join(
        CONSTRAINTS[name] for name in summary.types if name in CONSTRAINTS
    )
    error = raise_error(f"A row for {summary.name} breaks the rule {constraint}")
    validated_total = when(expr(constraint), col("total_trips")).otherwise(error)
    return df.sortWithinPartitions(*summary.keys).withColumn(
        "total_trips", validated_total
    )
