"""Recover paid trips rejected only for passenger count or distance, using median imputation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    min_by,
    posexplode,
    size,
    struct,
    when,
)

from meterlake.functions import rules
from meterlake.functions.casts import to_int
from meterlake.functions.numbers import finite_sum, is_finite
from meterlake.months import Month
from meterlake.operators.cleaning import clean_trips
from meterlake.operators.matching import broadcast_if_small
from meterlake.operators.ranking import exact_percentiles
from meterlake.plans.landing import read_current_source
from meterlake.schemas import FILE_MONTH_COLUMNS, RAW_TYPES, ROUTE_COLUMNS
from meterlake.sources.lake import Lake
from meterlake.sources.month_table import MonthTable
from meterlake.sources.scratch import written

# Keys that match a rejected trip to its donors (the clean trips it is imputed from), in fallback
# order. The first level with any donors is used.
IMPUTATION_LEVELS = {
    "route": (*FILE_MONTH_COLUMNS, *ROUTE_COLUMNS),
    "zone": (*FILE_MONTH_COLUMNS, "pulocationid"),
    "month": FILE_MONTH_COLUMNS,
}

_RECOVERED_TYPES = {
    **dict.fromkeys(FILE_MONTH_COLUMNS, "int"),
    **RAW_TYPES,
    "passenger_count": "int",
    "passengers_filled": "boolean",
    "distance_filled": "boolean",
    "donor_level": "string",
}


def recovered_table(lake: Lake) -> MonthTable:
    """Return the recovered trips table. Its values are estimates, so Silver and Gold exclude it."""
    path = f"{lake.folder('quarantine')}/recovered_trips"
    return MonthTable(lake.spark, path, _RECOVERED_TYPES, FILE_MONTH_COLUMNS)


def recover_rejected(lake: Lake, months: Sequence[Month]) -> None:
    """Rebuild the recovered trips for ``months`` from their stored rejected rows.

    Donors are read from Bronze because Silver does not preserve IDs that exceed 32 bits.
    """
    lake.rejected.require(months)
    if months:
        donors = clean_trips(read_current_source(lake, months))
        trips = impute_rejected_trips(lake.rejected.read(months), donors)
        recovered_table(lake).replace(
            trips.hint("rebalance", *FILE_MONTH_COLUMNS), months
        )


def impute_rejected_trips(rejected_df: DataFrame, clean_df: DataFrame) -> DataFrame:
    """Impute invalid values for the paid trips in ``rejected_df`` that fall in their file's month.

    Each invalid value is replaced with the lower median of the ``clean_df`` trips that have a
    finite distance, using the first of ``IMPUTATION_LEVELS`` with any donors. Null IDs never match.
    """
    medians = written(
        _compute_group_medians(clean_df.filter(is_finite("trip_distance"))), "donors"
    )
    num_groups = medians.count()
    trips = rejected_df.filter(~col("bad_total") & rules.in_file_month())
    for level, columns in IMPUTATION_LEVELS.items():
        median_struct = struct(
            lit(level).alias("level"), "passengers", "distance"
        ).alias(level)
        lookup = medians.filter(size("group") == len(columns)).select(
            "group", median_struct
        )
        join_condition = _group_key(columns) == col("group")
        trips = trips.join(
            broadcast_if_small(lookup, num_groups), join_condition, "left"
        ).drop("group")

    def impute_column(flag_col: str, median_field: str, value_col: str) -> Column:
        return when(col(flag_col), col(f"donors.{median_field}")).otherwise(
            col(value_col)
        )

    imputed_columns = {
        "passenger_count": to_int(
            impute_column("bad_passengers", "passengers", "passenger_count")
        ),
        "trip_distance": impute_column("bad_distance", "distance", "trip_distance"),
        "passengers_filled": col("bad_passengers"),
        "distance_filled": col("bad_distance"),
        "donor_level": col("donors.level"),
    }
    with_donors = trips.withColumn("donors", coalesce(*IMPUTATION_LEVELS)).dropna(
        subset="donors"
    )
    return with_donors.withColumns(imputed_columns).select(*_RECOVERED_TYPES)


def summarize_recovery(lake: Lake, months: Sequence[Month] | None = None) -> DataFrame:
    """Return monthly rejected and recovered counts, and the recovered revenue that Gold omits."""
    rejected = lake.rejected.read(months).groupBy(*FILE_MONTH_COLUMNS)
    recovered = recovered_table(lake).read(months).groupBy(*FILE_MONTH_COLUMNS)
    revenue = finite_sum("total_amount").alias("recovered_revenue")
    recovery_aggs = count("*").alias("recovered_trips"), revenue
    return (
        rejected.agg(count("*").alias("rejected_rows"))
        .join(recovered.agg(*recovery_aggs), list(FILE_MONTH_COLUMNS), "left")
        .fillna(0)
        .withColumn("still_rejected", col("rejected_rows") - col("recovered_trips"))
    )


def _group_key(columns: Sequence[str]) -> Column:
    return array(*columns).cast("array<bigint>")


def _compute_group_medians(donors: DataFrame) -> DataFrame:
    """Compute the median ``passengers`` and ``distance`` per ``group`` at every imputation level.

    Values are pre-aggregated by route, so coarser levels sum counts rather than individual trips.
    """
    values = posexplode(array("passenger_count", "trip_distance")).alias(
        "measure", "value"
    )
    route_values = donors.select(*FILE_MONTH_COLUMNS, *ROUTE_COLUMNS, values)
    group_keys = explode(array(*map(_group_key, IMPUTATION_LEVELS.values())))
    value_counts = (
        route_values.groupBy(*route_values.columns)
        .count()
        .withColumn("group", group_keys)
    )
    non_null_groups = value_counts.filter(size(array_compact("group")) == size("group"))
    medians = exact_percentiles(
        non_null_groups, ["group", "measure"], "value", {"median": 50}, "count"
    )
    return medians.groupBy("group").agg(
        min_by("median", "measure").alias("passengers"),
        max_by("median", "measure").alias("distance"),
    )
