"""Load jobs exposed as queries over a directory of input tables.

Each query creates a scratch lake in the session's shared working directory, runs a job in it, and
returns the job's stored output. These are dry runs on real data: no production lake is touched.
Months without a source file are skipped and have no rows in the result.
"""

from __future__ import annotations

from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from meterlake.functions.times import in_months
from meterlake.months import FIRST_REVISION, Month
from meterlake.operators.cleaning import clean_trips
from meterlake.operators.matching import union_all
from meterlake.operators.summaries import DAILY_SUMMARY, HOURLY_DEMAND, SUMMARIES
from meterlake.plans import gold, recovery, silver, star, warehouse
from meterlake.plans.feed_matching import feed_links_table, match_feed_month
from meterlake.plans.landing import (
    NotPublishedError,
    land_month,
    land_new_months,
    verify_landed,
)
from meterlake.plans.late_trips import merge_late_trips
from meterlake.plans.repair import repair
from meterlake.plans.requests import process_run_requests
from meterlake.plans.trials import (
    SAMPLE_MONTH,
    create_lake_with_stale_warehouse,
    create_gold_lake,
    create_silver_lake,
    create_warehouse_lake,
    land_reissues,
    create_table_feed,
    restate_gold,
)
from meterlake.plans.trip_history import history_table, update_history
from meterlake.schemas import FILE_MONTH_COLUMNS, PICKUP_COL, PICKUP_MONTH_COLUMNS
from meterlake.session import run_concurrently
from meterlake.sources.lake import Lake
from meterlake.sources.scratch import checkpoint_eagerly
from meterlake.sources.tables import (
    collect_distinct_months,
    read_table,
    create_local_df,
)


def run_requested_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process ``run_requests`` and return the outcome of each request."""
    requests = read_table(spark, data_dir, "run_requests")
    return process_run_requests(
        Lake.scratch(spark), create_table_feed(spark, data_dir), requests
    )


def bronze_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to land all original files, then all reissues; each month's key is written only once."""
    table_names = ("raw_trips", "reissued_trips")
    feeds = {name: create_table_feed(spark, data_dir, name) for name in table_names}
    return land_new_months(Lake.scratch(spark), feeds)


def bronze_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every revision of every month, and compare each copy with its source by checksum."""
    lake = Lake.scratch(spark)
    feeds = [
        create_table_feed(spark, data_dir, name)
        for name in ("raw_trips", "reissued_trips")
    ]
    run_concurrently(
        spark, [partial(lake.bronze.land, feed, feed.files()) for feed in feeds]
    )
    return union_all(verify_landed(lake, feed) for feed in feeds)


def silver_month_build(
    spark: SparkSession, data_dir: str, month: Month = SAMPLE_MONTH
) -> DataFrame:
    """Land one month and build Silver from it; return the stored trips."""
    lake = Lake.scratch(spark)
    with suppress(NotPublishedError):
        land_month(lake, create_table_feed(spark, data_dir), *month)
        silver.build_silver_month(lake, *month)
    return lake.silver.read([month])


def silver_month_check(
    spark: SparkSession, data_dir: str, month: Month = SAMPLE_MONTH
) -> DataFrame:
    """Load all clean trips into Silver and return the quality check results for one month."""
    lake = create_silver_lake(spark, data_dir)
    return silver.check_silver_month(lake, *month).results


def silver_replace_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the reissued months in a populated Silver table; return its totals per date."""
    lake = create_silver_lake(spark, data_dir)
    months = land_reissues(lake, data_dir)
    silver.build_silver(lake, months)
    revisions = create_local_df(
        spark,
        [(*file.month, file.revision) for file in lake.bronze.current(months)],
        "pickup_year int, pickup_month int, revision int",
    )
    trips = lake.silver.read()
    daily_totals = trips.groupBy(*PICKUP_MONTH_COLUMNS, "pickup_date").agg(
        count("*").alias("total_trips"),
        F.sum("passenger_count").alias("total_passengers"),
        F.sum("total_amount").alias("total_revenue"),
    )
    return (
        daily_totals.join(revisions, list(PICKUP_MONTH_COLUMNS), "left")
        .fillna({"revision": FIRST_REVISION})
        .select(
            "pickup_date",
            "revision",
            "total_trips",
            "total_passengers",
            "total_revenue",
        )
    )


def stray_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine valid trips that fall outside their file's month; return the stored rows."""
    lake = Lake.scratch(spark)
    raw = read_table(spark, data_dir, "raw_trips")
    silver.store_strays(lake, raw, collect_distinct_months(raw))
    return lake.strays.read()


def rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows that fail a cleaning rule; return the stored rows."""
    lake = Lake.scratch(spark)
    raw = read_table(spark, data_dir, "raw_trips")
    silver.store_rejects(lake, raw, collect_distinct_months(raw))
    return lake.rejected.read()


def late_trip_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late trips into a populated lake; return the daily summary with insert counts."""
    lake = Lake.scratch(spark)
    raw = read_table(spark, data_dir, "raw_trips")
    months = collect_distinct_months(raw)
    run_concurrently(
        spark,
        [
            partial(silver.store_clean_trips, lake, raw, months),
            partial(silver.store_strays, lake, raw, months),
            partial(gold.store_summaries, lake, clean_trips(raw), months),
        ],
    )
    inserted = merge_late_trips(lake).inserted
    insert_counts = inserted.groupBy(*DAILY_SUMMARY.keys).agg(
        count("*").alias("inserted_trips")
    )
    daily = (
        lake.gold(DAILY_SUMMARY)
        .read()
        .join(insert_counts, list(DAILY_SUMMARY.keys), "left")
    )
    return daily.fillna({"inserted_trips": 0}).select(
        *DAILY_SUMMARY.keys, "total_trips", "inserted_trips", "total_revenue"
    )


def warehouse_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun setup on a loaded warehouse; return its columns and their non-null counts."""
    lake = create_warehouse_lake(spark, data_dir)
    warehouse.set_up_warehouse(lake)
    return union_all(
        warehouse.describe_table(lake, summary.name) for summary in SUMMARIES
    )


def feed_file_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the latest file's trips against the vendor feed; return the stored links."""
    lake = Lake.scratch(spark)
    feed = create_table_feed(spark, data_dir)
    for file in lake.bronze.land(feed, feed.files()[-1:]):
        match_feed_month(lake, read_table(spark, data_dir, "trip_feed"), *file.month)
    return feed_links_table(lake).read().drop(*FILE_MONTH_COLUMNS)


def rejected_trip_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute trips rejected only for passenger count or distance; return the stored rows."""
    lake = Lake.scratch(spark)
    feed = create_table_feed(spark, data_dir)
    months = [file.month for file in lake.bronze.land(feed, feed.files())]
    silver.store_rejects(lake, read_table(spark, data_dir, "raw_trips"), months)
    recovery.recover_rejected(lake, months)
    return recovery.recovered_table(lake).read()


def silver_trip_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the original files, then merge in their revisions; return the stored history."""
    lake = Lake.scratch(spark)
    feed = create_table_feed(spark, data_dir)
    lake.bronze.land(feed, feed.files())
    update_history(lake)
    update_history(lake, land_reissues(lake, data_dir))
    return history_table(lake).read().drop(*PICKUP_MONTH_COLUMNS)


def warehouse_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema and return the facts joined to their dimensions.

    Earlier months are loaded first, then the latest month is loaded twice.
    """
    lake = Lake.scratch(spark)
    feed = create_table_feed(spark, data_dir)
    months = [file.month for file in lake.bronze.land(feed, feed.files())]
    zones = read_table(spark, data_dir, "zones")
    for batch_months in (months[:-1], months[-1:], months[-1:]):
        star.load_star(lake, zones, batch_months)
    return star.read_star(lake).selectExpr(
        *(
            "trip_key",
            "vendor_key",
            "payment_key",
            "pickup_zone_key",
            "dropoff_zone_key",
            PICKUP_COL,
        ),
        "date.date AS pickup_date",
        "date.dayofweek AS pickup_dayofweek",
        "vendor.vendorid",
        "payment.payment_type",
        "pickup_zone.locationid AS pulocationid",
        "pickup_zone.district AS pickup_district",
        "dropoff_zone.locationid AS dolocationid",
        "dropoff_zone.district AS dropoff_district",
        "total_amount",
    )
