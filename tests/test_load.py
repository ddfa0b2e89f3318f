"""Tests for the load pipeline from source files to the warehouse."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from meterlake.operators.matching import union_all
from meterlake.operators.quality import run_file_checks
from meterlake.operators.summaries import DAILY_SUMMARY, HOURLY_DEMAND
from meterlake.plans import gold
from meterlake.plans.landing import land_month
from meterlake.plans.requests import process_run_requests
from meterlake.plans.silver import build_silver, build_silver_month, check_silver_month
from meterlake.plans.trials import create_warehouse_lake, create_table_feed
from meterlake.plans.warehouse import read_warehouse
from meterlake.sources.tables import read_table
from tests.builders import (
    FEBRUARY,
    MARCH,
    feed,
    to_local_path,
    parquet_files,
    publish,
    trip,
)
from tests.compare import assert_rows_equal

ROWS = [
    trip("2024-01-10 08:00:00"),
    trip("2024-02-04 10:00:00"),
    trip("2024-02-05 11:00:00", seconds=None),
    trip("2024-01-31 23:59:59", file=FEBRUARY),
    trip("2024-02-06 12:00:00", passenger_count=0.0),
    trip("2024-03-01 00:00:00"),
]


def count_warehouse_trips(lake):
    daily_df = read_warehouse(lake, DAILY_SUMMARY.name)
    return dict(daily_df.groupBy("pickup_month").sum("total_trips").collect())


def test_gold_build_fails_when_silver_month_is_missing(lake):
    with pytest.raises(FileNotFoundError, match="2024-02"):
        gold.build_gold_month(lake, 2024, 2)


def test_only_requested_months_are_loaded(spark, lake, odd_dir):
    requests_df = read_table(spark, odd_dir, "run_requests")
    rejected_df = process_run_requests(
        lake, feed(spark, *ROWS), requests_df.filter("run_month > 3")
    )
    assert {row.outcome for row in rejected_df.collect()} == {"invalid", "no_file"}
    assert not to_local_path(lake.folder("runs")).parents[1].exists()
    process_run_requests(lake, feed(spark, *ROWS), requests_df.filter("run_month >= 3"))
    assert (
        [file.month for file in lake.bronze.landed()] == lake.silver.months() == [MARCH]
    )


def test_silver_build_returns_and_stores_quality_checks(spark, lake):
    land_month(lake, feed(spark, *ROWS), 2024, 2)
    reports = build_silver_month(lake, 2024, 2)
    assert (reports.raw.total_rows, reports.passing_rows) == (4, 3)
    assert reports.raw.null_counts["tpep_dropoff_datetime"] == 1
    assert_rows_equal(
        lake.file_checks.read().filter("bad_rows > 0").select("layer", "column_name"),
        [("Bronze", "tpep_dropoff_datetime"), ("Silver", "trip_duration_minutes")],
    )
    assert check_silver_month(lake, 2024, 2)[:3] == (2024, 2, "WARNINGS")


def test_stored_checks_match_full_file_checks_across_source_schemas(
    spark, lake, odd_dir
):
    tables = "raw_trips", "text_trips"
    for source_feed in (create_table_feed(spark, odd_dir, name) for name in tables):
        lake.bronze.land(source_feed, source_feed.files())
    build_silver(lake, [file.month for file in lake.bronze.landed()])
    expected = union_all(
        run_file_checks(read_table(spark, odd_dir, name)) for name in tables
    )
    assert_rows_equal(lake.file_checks.read().select(*expected.columns), expected)


@pytest.mark.parametrize("open_files", [0, 4])
def test_summaries_are_stored_as_one_sorted_file_per_month(
    spark, small_dir, open_files
):
    session = spark.newSession()
    session.conf.set("spark.sql.maxConcurrentOutputFileWriters", open_files)
    lake = create_warehouse_lake(session, small_dir)
    for layer in ("gold", "warehouse"):
        (file,) = parquet_files(
            f"{lake.folder(layer)}/{HOURLY_DEMAND.name}/pickup_year=2024/pickup_month=2"
        )
        rows = pq.ParquetFile(file).read().to_pylist()
        sort_keys = [(row["pickup_dayofweek"], row["pickup_hour"]) for row in rows]
        assert len(sort_keys) > 50 and sort_keys == sorted(sort_keys)
