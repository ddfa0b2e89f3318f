"""Distribution audits: per-file column profiles, monthly drift and per-route fare outliers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    first,
    greatest,
    least,
    lit,
    log,
    map_from_entries,
    sequence,
    stddev_samp,
    struct,
    try_element_at,
)

from meterlake.functions.numbers import finite, is_finite
from meterlake.functions.times import month_index
from meterlake.operators.matching import broadcast_if_small
from meterlake.operators.ranking import exact_percentiles
from meterlake.schemas import (
    FILE_MONTH_COLUMNS,
    DURATION_COL,
    PICKUP_COL,
    PICKUP_MONTH_COLUMNS,
    ROUTE_COLUMNS,
)
from meterlake.sources.scratch import checkpoint_eagerly

PROFILED_COLUMNS = (
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "total_amount",
)

# Histogram bin width for each measure. The first and last bins are open-ended.
BIN_WIDTHS = {"trip_distance": 1, "total_amount": 5, DURATION_COL: 3}
BINS = 21


def profile(source: DataFrame, columns: Sequence[str] = PROFILED_COLUMNS) -> DataFrame:
    """Profile numeric columns per file, with value counts and exact statistics of finite values."""
    unpivoted = source.unpivot(
        list(FILE_MONTH_COLUMNS), list(columns), "column_name", "raw"
    )
    value = col("value")
    return (
        # Adding zero normalizes -0.0 to 0.0.
        unpivoted.withColumn("value", finite("raw") + 0.0)
        .groupBy(*FILE_MONTH_COLUMNS, "column_name")
        .agg(
            (count("*") - count("raw")).alias("null_rows"),
            (count("raw") - count(value)).alias("nonfinite_rows"),
            count(value).alias("finite_rows"),
            count_distinct(value).alias("distinct_values"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            avg(value).alias("mean_value"),
            stddev_samp(value).alias("stddev_value"),
        )
    )


def monthly_drift(
    trips: DataFrame, bin_widths: Mapping[str, float] = BIN_WIDTHS
) -> DataFrame:
    """Compute each measure's population stability index (PSI) against the previous calendar month.

    Add-one smoothing prevents empty bins from making the index infinite. As a rule of thumb,
    below 0.1 is stable and above 0.25 is a significant shift.
    """
    scaled = trips.select(
        *PICKUP_MONTH_COLUMNS,
        *((col(name) / width).alias(name) for name, width in bin_widths.items()),
    )
    bin_index = greatest(lit(0.0), least("scaled", lit(BINS - 1.0))).cast("int")
    histograms = (
        scaled.unpivot(
            list(PICKUP_MONTH_COLUMNS), list(bin_widths), "measure", "scaled"
        )
        .filter(is_finite("scaled"))
        .groupBy(*PICKUP_MONTH_COLUMNS, "measure", bin_index.alias("bin"))
        .count()
        .groupBy(*PICKUP_MONTH_COLUMNS, "measure")
        .agg(
            F.sum("count").alias("value_count"),
            map_from_entries(collect_list(struct("bin", "count"))).alias("bins"),
        )
    )
    previous_month_window = (
        Window.partitionBy("measure")
        .orderBy(month_index(*PICKUP_MONTH_COLUMNS))
        .rangeBetween(-1, -1)
    )
    histogram_pairs = histograms.withColumns(
        {
            "previous_count": first("value_count").over(previous_month_window),
            "previous_bins": first("bins").over(previous_month_window),
        }
    ).dropna(subset="previous_count")

    def add_psi_term(acc: Column, index: Column) -> Column:
        current_share, previous_share = (
            (coalesce(try_element_at(bins_col, index), lit(0)) + 1)
            / (col(count_col) + BINS)
            for bins_col, count_col in (
                ("bins", "value_count"),
                ("previous_bins", "previous_count"),
            )
        )
        return acc + (current_share - previous_share) * log(
            current_share / previous_share
        )

    psi = aggregate(sequence(lit(0), lit(BINS - 1)), lit(0.0), add_psi_term)
    return histogram_pairs.select(
        *PICKUP_MONTH_COLUMNS,
        "measure",
        "value_count",
        "previous_count",
        psi.alias("drift"),
    )


def fare_outliers(
    trips: DataFrame, factor: float = 2.0, min_route_trips: int = 5
) -> DataFrame:
    """Return trips whose fare exceeds ``factor`` times the exact median fare for their route.

    The medians are computed first. As long as they are small enough to broadcast, the trip rows
    are never shuffled.
    """
    fare = col("fare_amount")
    positive_fare_trips = trips.filter(is_finite(fare) & (fare > 0))
    medians = checkpoint_eagerly(
        exact_percentiles(
            positive_fare_trips, ROUTE_COLUMNS, "fare_amount", {"median_fare": 50}
        )
        .withColumnRenamed("value_count", "route_trips")
        .filter(col("route_trips") >= min_route_trips)
    )
    output_columns = (
        "vendorid",
        PICKUP_COL,
        *ROUTE_COLUMNS,
        "trip_distance",
        "fare_amount",
    )
    return (
        positive_fare_trips.join(
            broadcast_if_small(medians, medians.count()), list(ROUTE_COLUMNS)
        )
        .filter(fare > col("median_fare") * factor)
        .select(*output_columns, "route_trips", "median_fare")
    )
