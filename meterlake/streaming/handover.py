"""Serve provisional hourly demand from the vendor feed until a month's published file is loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterlake.functions import rules
from meterlake.functions.times import month_index
from meterlake.operators.cleaning import enrich, standardize
from meterlake.operators.summaries import HOURLY_DEMAND, aggregate_totals
from meterlake.plans import warehouse
from meterlake.plans.load import Gate, LoadResult, run_month
from meterlake.schemas import PICKUP_MONTH_COLUMNS
from meterlake.sources.feeds import Feed
from meterlake.sources.lake import Lake
from meterlake.sources.metastore import define_view
from meterlake.streaming.sinks import StreamJob, add_totals

PROVISIONAL_DEMAND = f"provisional_{HOURLY_DEMAND.name}"
SERVED_DEMAND = f"served_{HOURLY_DEMAND.name}"

_DEMAND_TYPES = {
    name: data_type
    for name, data_type in HOURLY_DEMAND.types.items()
    if name not in HOURLY_DEMAND.means
}


def track_provisional_demand(lake: Lake, source: DataFrame) -> StreamJob:
    """Create a job that updates the warehouse view ``SERVED_DEMAND`` for months not yet loaded.

    Feed trips are aggregated by pickup time and included only if they fall after the latest loaded
    month. The totals go to a separate table, so data for loaded months is never modified.
    """
    publish_served_demand(lake)
    table = warehouse.stored_table(lake, PROVISIONAL_DEMAND)

    def write_batch(batch_df: DataFrame, token: str) -> None:
        provisional_df = batch_df.filter(
            month_index(*PICKUP_MONTH_COLUMNS) > publish_served_demand(lake)
        )
        months = add_totals(
            table,
            aggregate_totals(provisional_df, HOURLY_DEMAND.keys).select(*_DEMAND_TYPES),
            HOURLY_DEMAND.keys,
            token,
        )
        warehouse.register_months(
            lake, PROVISIONAL_DEMAND, {m: table.folder(m) for m in months}
        )

    trips_df = enrich(standardize(source).filter(rules.is_valid_feed_trip()))
    return StreamJob(lake, PROVISIONAL_DEMAND, trips_df, "append", write_batch)


def finalize_month(
    lake: Lake, feed: Feed, year: int, month: int, quality_gate: Gate = Gate.WARN
) -> LoadResult:
    """Load a month's file, superseding its provisional totals even if it has no clean trips."""
    result = run_month(lake, feed, year, month, quality_gate)
    publish_served_demand(lake)
    return result


def publish_served_demand(lake: Lake) -> int:
    """Define the view over loaded and provisional months; return the last loaded ``Month.number``.

    The view resolves the latest warehouse month at query time, so the swap that loads a month also
    hides its provisional rows. Readers never see both versions or neither.
    """
    warehouse.ensure_tables(
        lake,
        {HOURLY_DEMAND.name: HOURLY_DEMAND.types, PROVISIONAL_DEMAND: _DEMAND_TYPES},
    )
    loaded_months = warehouse.stored_table(lake, HOURLY_DEMAND.name).months()
    latest_month_index = max((month.number for month in loaded_months), default=-1)
    schema = lake.warehouse_schema
    columns = ", ".join(_DEMAND_TYPES)
    month_index_sql = "{} * 12 + {} - 1"
    month_index_sql = month_index_sql.format(*PICKUP_MONTH_COLUMNS)
    query = f"""
        SELECT {columns}, false AS provisional FROM {schema}.{HOURLY_DEMAND.name}
        UNION ALL
        SELECT {columns}, true FROM {schema}.{PROVISIONAL_DEMAND}
        WHERE {month_index_sql} > (SELECT greatest(max({month_index_sql}), {latest_month_index}) FROM {schema}.{HOURLY_DEMAND.name})
    """
    define_view(lake.spark, f"{schema}.{SERVED_DEMAND}", query)
    return latest_month_index


def read_served_demand(lake: Lake) -> DataFrame:
    """Refresh the underlying tables and read the ``SERVED_DEMAND`` view."""
    for name in (HOURLY_DEMAND.name, PROVISIONAL_DEMAND):
        lake.spark.catalog.refreshTable(f"{lake.warehouse_schema}.{name}")
    served_df = lake.spark.table(f"{lake.warehouse_schema}.{SERVED_DEMAND}")
    return served_df.select(
        *HOURLY_DEMAND.keys, "provisional", "total_trips", "total_revenue"
    )
