"""Merge late-arriving trips into their pickup month's partition."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from meterlake.functions.times import in_months
from meterlake.months import Month
from meterlake.operators import quality
from meterlake.operators.cleaning import to_silver_schema, enrich
from meterlake.operators.matching import find_distinct_new_rows
from meterlake.operators.summaries import DAILY_SUMMARY
from meterlake.plans.gold import store_summaries
from meterlake.plans.load import Gate
from meterlake.plans.silver import mark_merged
from meterlake.schemas import PICKUP_MONTH_COLUMNS, SOURCE_COLUMNS
from meterlake.sources.lake import Lake
from meterlake.sources.scratch import written
from meterlake.sources.tables import collect_distinct_months, count_rows_per_month

log = logging.getLogger(__name__)


class LateMergeResult(NamedTuple):
    """The trips that a merge inserted into Silver, and the months that it rebuilt in Gold."""

    inserted: DataFrame
    rebuilt: list[Month]


def merge_late_trips(lake: Lake, gate: Gate = Gate.WARN) -> LateMergeResult:
    """Deduplicate late trips and insert those not already present in their Silver month.

    Only months that are loaded and not withdrawn are eligible, and only those with new trips are
    written. Affected months that exist in Gold are rebuilt there if the merged data passes the
    quality ``gate``. The stray trips table is not modified, so the merge can be rerun after a month
    is rebuilt from its source file; that rebuild warns that a rerun is needed.
    """
    lake.silver.recover()
    latest_files = {file.month: file for file in lake.bronze.landed()}
    withdrawn_months = {
        month for month, file in latest_files.items() if lake.bronze.is_withdrawn(file)
    }
    active_months = set(lake.silver.months()) - withdrawn_months
    late_trips = (
        lake.strays.read().filter(col("reason") == "late").select(*SOURCE_COLUMNS)
    )
    candidates = to_silver_schema(enrich(late_trips)).filter(
        in_months(PICKUP_MONTH_COLUMNS, active_months)
    )
    candidate_counts = count_rows_per_month(candidates, PICKUP_MONTH_COLUMNS)
    existing_trips = lake.silver.read(list(candidate_counts))
    new_trips = written(
        find_distinct_new_rows(
            candidates, existing_trips, sum(candidate_counts.values())
        ),
        "new-trips",
    )
    affected_months = collect_distinct_months(new_trips, PICKUP_MONTH_COLUMNS)
    months_to_rebuild = list(filter(lake.gold(DAILY_SUMMARY).has, affected_months))
    if Gate(gate) is Gate.FAIL:
        merged = lake.silver.read(months_to_rebuild).unionByName(new_trips)
        results = quality.check_results(merged, by=PICKUP_MONTH_COLUMNS)
        passing_months = collect_distinct_months(
            results.filter(col("status") == quality.PASSED), PICKUP_MONTH_COLUMNS
        )
        months_to_rebuild = [
            month for month in months_to_rebuild if month in passing_months
        ]
    if affected_months:
        # Write Gold first so that a retry after a failure between the writes still sees these trips
        # as new. If Silver were written first, the retry would skip them and Gold would stay stale.
        store_summaries(
            lake,
            lake.silver.read(months_to_rebuild).unionByName(new_trips),
            months_to_rebuild,
        )
        mark_merged(lake, affected_months)
        lake.silver.append(
            new_trips.hint("rebalance", *PICKUP_MONTH_COLUMNS), affected_months
        )
    log.info("Merged late trips into %d months", len(affected_months))
    return LateMergeResult(new_trips, months_to_rebuild)
