"""Process queued run requests for the monthly load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, min_by, struct, when

from meterlake.functions.times import in_months
from meterlake.operators.summaries import DAILY_SUMMARY
from meterlake.plans.load import Gate, load_files
from meterlake.plans.warehouse import read_warehouse
from meterlake.schemas import PICKUP_MONTH_COLUMNS
from meterlake.sources.feeds import Feed
from meterlake.sources.lake import Lake
from meterlake.sources.tables import collect_distinct_months, create_local_df

RUN_MONTH = ["run_year", "run_month"]


def process_run_requests(
    lake: Lake, feed: Feed, requests: DataFrame, gate: Gate = Gate.WARN
) -> DataFrame:
    """Load the months in ``requests`` and return each request's outcome.

    A request is ``invalid`` if it has no valid calendar month and ``no_file`` if nothing was
    published for that month; neither writes anything. Loads are idempotent, so all other requests
    share a single load: each month's earliest is its ``first_run`` and the rest are ``rerun``.
    """
    is_valid = col("run_year").isNotNull() & col("run_month").between(1, 12)
    available_files = sorted({*feed.files(), *lake.bronze.landed()})
    runnable_requests = requests.filter(
        is_valid & in_months(RUN_MONTH, {file.month for file in available_files})
    )
    months = collect_distinct_months(runnable_requests, RUN_MONTH)

    statuses = {}
    trip_counts = create_local_df(
        lake.spark, [], "run_year int, run_month int, total_trips bigint"
    )
    if months:
        files = [file for file in available_files if file.month in months]
        statuses = load_files(lake, feed, files, gate).statuses
        daily = read_warehouse(lake, DAILY_SUMMARY.name).filter(
            in_months(PICKUP_MONTH_COLUMNS, months)
        )
        trip_counts = (
            daily.groupBy(*PICKUP_MONTH_COLUMNS)
            .sum("total_trips")
            .toDF(*trip_counts.columns)
        )

    first_request = min_by("request_id", struct("requested_at", "request_id"))
    month_results = (
        create_local_df(
            lake.spark,
            [(*month, status) for month, status in statuses.items()],
            "run_year int, run_month int, quality_status string",
        )
        .join(
            runnable_requests.groupBy(*RUN_MONTH).agg(
                first_request.alias("first_request")
            ),
            RUN_MONTH,
        )
        .join(trip_counts, RUN_MONTH, "left")
        .fillna({"total_trips": 0})
    )
    outcome = (
        when(col("request_id") == col("first_request"), "first_run")
        .when(col("first_request").isNotNull(), "rerun")
        .when(is_valid, "no_file")
        .otherwise("invalid")
    )
    return requests.join(month_results, RUN_MONTH, "left").select(
        "request_id",
        *RUN_MONTH,
        outcome.alias("outcome"),
        "total_trips",
        "quality_status",
    )
