"""Streaming jobs exposed as queries over a directory of input tables.

Each query replays its tables into a new lake, restarting the job between runs, and returns the
job's final output. Monthly files arrive in random order, and the vendor feed arrives in delivery
order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, pmod, rand, to_date, unix_micros

from meterlake.functions.numbers import sum_columns
from meterlake.operators.matching import union_all
from meterlake.plans.trials import create_table_feed
from meterlake.plans.warehouse import read_warehouse
from meterlake.reports.measures import trips_and_revenue
from meterlake.schemas import FILE_MONTH_COLUMNS, PICKUP_COL
from meterlake.sources.lake import Lake
from meterlake.sources.scratch import checkpoint_eagerly
from meterlake.sources.tables import read_as_published
from meterlake.streaming import aggregates, handover, trips, windows
from meterlake.streaming.inbox import replay
from meterlake.streaming.sinks import StreamJob

REPLAY_RUNS = 3


def stream_silver_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Silver table built by streaming ingestion."""
    return _replay_into_lake(
        spark, data_dir, trips.ingest_silver, _run_index_by_row()
    ).silver.read()


def stream_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips and revenue per date after deduplicating repeated and redelivered trips."""
    lake = _replay_into_lake(spark, data_dir, trips.keep_distinct_trips, _by_file())
    trips_df = trips.distinct_trips_table(lake).read()
    return trips_df.groupBy(to_date(PICKUP_COL).alias("pickup_date")).agg(
        *trips_and_revenue()
    )


def stream_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly demand aggregated from the file stream."""
    lake = _replay_into_lake(
        spark, data_dir, aggregates.track_hourly_demand, _run_index_by_row()
    )
    return aggregates.live_demand_table(lake).read()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running Bronze quality check counts and status per file and vendor."""
    lake = _replay_into_lake(
        spark, data_dir, aggregates.monitor_quality, _run_index_by_row()
    )
    return aggregates.vendor_monitor_table(lake).read()


def stream_zone_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pickups, passengers and revenue per zone in sliding one-hour windows."""
    lake = _replay_into_lake(spark, data_dir, windows.track_zone_windows, _by_file())
    windows_df = windows.zone_windows_table(lake).read()
    total_columns = "total_trips", "total_passengers", "total_revenue"
    return windows_df.select(
        "pulocationid", "window_start", "window_end", *total_columns
    )


def stream_reissue_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily summary of each month's latest revision, with revisions interleaved."""
    tables = "raw_trips", "reissued_trips"
    lake = _replay_into_lake(
        spark, data_dir, aggregates.follow_revisions, _run_index_by_row(), tables
    )
    return read_warehouse(lake, aggregates.LIVE_DAILY_SUMMARY)


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the feed's zone windows closed by the watermark, along with late-arriving trips."""
    delivery_times = _collect_delivery_times(spark, data_dir)
    restart_times = [
        delivery_times[len(delivery_times) * i // REPLAY_RUNS]
        for i in range(1, REPLAY_RUNS)
        if delivery_times
    ]
    job = windows.close_zone_windows
    run_index_col = _run_index_by_delivery(restart_times)
    return windows.read_window_summary(
        _replay_into_lake(spark, data_dir, job, run_index_col, ["trip_feed"])
    )


def _run_index_by_row() -> Column:
    """Assign each row a random run index, so every file spans all runs."""
    return floor(rand(seed=0) * REPLAY_RUNS)


def _by_file() -> Column:
    return pmod(F.hash(*FILE_MONTH_COLUMNS), lit(REPLAY_RUNS))


def _run_index_by_delivery(restart_times: Sequence[int]) -> Column:
    """Assign run indexes by delivery time, starting a new run at each of ``restart_times``."""
    return sum_columns(
        [lit(0), *((_delivery_time() >= time).cast("int") for time in restart_times)]
    )


def _delivery_time() -> Column:
    return unix_micros(col("delivered_at").cast("timestamp"))


def _collect_delivery_times(spark: SparkSession, data_dir: str) -> list[int]:
    times_df = (
        read_as_published(spark, data_dir, "trip_feed")
        .select(_delivery_time())
        .distinct()
    )
    return sorted(time for (time,) in times_df.collect())


def _replay_into_lake(
    spark: SparkSession,
    data_dir: str,
    job: Callable[[Lake, DataFrame], StreamJob],
    sitting: Column,
    tables: Sequence[str] = ("raw_trips",),
) -> Lake:
    lake = Lake.scratch(spark)
    archives = [read_as_published(spark, data_dir, t) for t in tables]
    replay(archives, partial(job, lake), sitting, REPLAY_RUNS)
    return lake
