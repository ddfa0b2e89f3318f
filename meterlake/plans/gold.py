"""Build the Gold summaries from Silver."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from meterlake.months import Month
from meterlake.operators.summaries import (
    HOURLY_DEMAND,
    SUMMARIES,
    SummarySpec,
    aggregate_totals,
)
from meterlake.session import run_concurrently
from meterlake.sources.lake import Lake
from meterlake.sources.scratch import checkpoint_eagerly


def build_gold_month(lake: Lake, year: int, month: int) -> None:
    """Run ``build_gold`` for a single month."""
    build_gold(lake, [Month.of(year, month)])


def build_gold(lake: Lake, months: Sequence[Month]) -> None:
    """Overwrite ``months`` in both Gold tables, reading only those Silver partitions.

    Fails if a month was never built in Silver, so a mistyped month isn't treated as empty.
    """
    lake.silver.require(months)
    store_summaries(lake, lake.silver.read(months), months)


def store_summaries(lake: Lake, trips: DataFrame, months: Sequence[Month]) -> None:
    """Overwrite ``months`` in both Gold tables from one scan of the enriched ``trips``."""
    if months:
        hourly = aggregate_hourly_totals(trips)
        writes = [
            partial(store_summary, lake, summary, hourly, months)
            for summary in SUMMARIES
        ]
        run_concurrently(lake.spark, writes)


def aggregate_hourly_totals(trips: DataFrame) -> DataFrame:
    """Aggregate trips into the hourly totals used by every summary (at most 168 rows per month)."""
    return checkpoint_eagerly(aggregate_totals(trips, HOURLY_DEMAND.keys))


def store_summary(
    lake: Lake, summary: SummarySpec, hourly: DataFrame, months: Sequence[Month]
) -> None:
    """Overwrite ``months`` in one Gold table from ``hourly`` totals, one sorted file per month."""
    lake.gold(summary).replace(summary.of_totals(hourly), months)
