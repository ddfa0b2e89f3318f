"""Gold summary definitions and aggregations.

Every measure is derived from *totals*: additive counts and sums. The trips are scanned once into
hourly totals, which roll up to every coarser summary with means weighted by trip count.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from meterlake.schemas import DURATION_COL, PICKUP_MONTH_COLUMNS

# Maps each mean to the trip column it averages.
MEAN_SOURCE_COLUMNS = {
    "avg_trip_duration_min": DURATION_COL,
    "avg_tip_amount": "tip_amount",
    "avg_passengers": "passenger_count",
}


def aggregate_totals(
    trips: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate enriched trips by ``keys`` into additive totals, plus any ``extra_aggs``.

    Nulls are ignored; NaN propagates.
    """
    return trips.groupBy(*keys).agg(
        count("*").alias("total_trips"),
        F.sum("total_amount").alias("total_revenue"),
        *(
            F.sum(column).alias(f"{column}_sum")
            for column in MEAN_SOURCE_COLUMNS.values()
        ),
        *(
            count(column).alias(f"{column}_count")
            for column in MEAN_SOURCE_COLUMNS.values()
        ),
        *extra_aggs,
    )


def rollup_aggregates() -> list[Column]:
    """Return the expressions that roll ``aggregate_totals`` output up to a coarser grain."""
    mean_components = [
        f"{column}_{suffix}"
        for suffix in ("sum", "count")
        for column in MEAN_SOURCE_COLUMNS.values()
    ]
    return [
        F.sum(name).alias(name)
        for name in ("total_trips", "total_revenue", *mean_components)
    ]


def measure_columns(means: Sequence[str] = tuple(MEAN_SOURCE_COLUMNS)) -> list[Column]:
    """Return the trip count, revenue and ``means`` columns for ``aggregate_totals`` output."""
    return [
        col("total_trips"),
        col("total_revenue"),
        *(
            try_divide(
                f"{MEAN_SOURCE_COLUMNS[name]}_sum", f"{MEAN_SOURCE_COLUMNS[name]}_count"
            ).alias(name)
            for name in means
        ),
    ]


@dataclass(frozen=True)
class SummarySpec:
    """A summary table definition shared by Gold, the catalog, the warehouse and the streams."""

    name: str
    keys: tuple[str, ...]
    means: tuple[str, ...]

    @property
    def types(self) -> dict[str, str]:
        return {
            **dict.fromkeys(self.keys, "int"),
            "total_trips": "bigint",
            "total_revenue": "double",
            **dict.fromkeys(self.means, "double"),
        }

    def of_trips(self, trips: DataFrame) -> DataFrame:
        """Summarize a batch or streaming DataFrame of enriched trips."""
        return aggregate_totals(trips, self.keys).select(
            *self.keys, *measure_columns(self.means)
        )

    def of_totals(self, totals: DataFrame) -> DataFrame:
        """Roll up ``totals`` of the same or a finer grain, in storage order, with one shuffle."""
        rolled_up = (
            totals.repartition(*PICKUP_MONTH_COLUMNS)
            .groupBy(*self.keys)
            .agg(*rollup_aggregates())
        )
        return rolled_up.select(
            *self.keys, *measure_columns(self.means)
        ).sortWithinPartitions(*self.keys)


DAILY_SUMMARY = SummarySpec(
    "daily_summary",
    (*PICKUP_MONTH_COLUMNS, "pickup_dayofweek"),
    tuple(MEAN_SOURCE_COLUMNS),
)
HOURLY_DEMAND = SummarySpec(
    "hourly_demand", (*DAILY_SUMMARY.keys, "pickup_hour"), ("avg_trip_duration_min",)
)
SUMMARIES = (DAILY_SUMMARY, HOURLY_DEMAND)


def get_summary_spec(name: str) -> SummarySpec:
    """Look up a summary by table name, raising ``ValueError`` if it is unknown."""
    specs_by_name = {summary.name: summary for summary in SUMMARIES}
    if name not in specs_by_name:
        raise ValueError(
            f"No summary table is called {name!r}; choose from {list(specs_by_name)}"
        )
    return specs_by_name[name]
