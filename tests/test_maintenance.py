"""Tests for merging late-arriving trips, repairing layers and compacting files."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from meterlake.operators.cleaning import to_silver_schema, filter_valid_trips
from meterlake.operators.summaries import DAILY_SUMMARY, HOURLY_DEMAND
from meterlake.plans.compaction import compact_silver, get_silver_file_stats
from meterlake.plans.late_trips import merge_late_trips
from meterlake.plans.repair import repair
from meterlake.plans.silver import build_silver
from meterlake.schemas import PICKUP_COL, PICKUP_MONTH_COLUMNS
from meterlake.sources.tables import collect_distinct_months
from meterlake.sources.trips import read_clean_trips
from tests.builders import (
    FEBRUARY,
    JANUARY,
    MARCH,
    NAN,
    feed,
    parquet_files,
    create_source_df,
    trip,
)
from tests.compare import assert_rows_equal

ON_TIME_TRIP = trip("2024-01-10 08:00:00", tip_amount=NAN, vendorid=None)
LATE_TRIP = trip("2024-01-11 09:00:00", file=MARCH)
ROWS = [
    ON_TIME_TRIP,
    ON_TIME_TRIP | {"file_month": 3},
    LATE_TRIP,
    LATE_TRIP,
    trip(),
    trip() | {"file_month": 3},
]


def count_january_trips(lake):
    summaries = (
        lake.gold(summary).read([JANUARY]).collect()
        for summary in (DAILY_SUMMARY, HOURLY_DEMAND)
    )
    gold_counts = (sum(row.total_trips for row in rows) for rows in summaries)
    return lake.silver.read([JANUARY]).count(), *gold_counts


@pytest.fixture
def scattered(spark, lake, odd_dir):
    trips_df = to_silver_schema(read_clean_trips(spark, odd_dir))
    lake.silver.replace(
        trips_df.repartition(8), collect_distinct_months(trips_df, PICKUP_MONTH_COLUMNS)
    )
    return trips_df


def read_pickups_per_file(lake, month):
    files = parquet_files(lake.silver.folder(month))
    return sorted(pq.ParquetFile(file).read()[PICKUP_COL].to_pylist() for file in files)


def test_small_partitions_are_compacted_once_into_one_sorted_file(lake, scattered):
    report = compact_silver(lake).collect()
    assert {(row.files_before, row.files_after) for row in report} == {(8, 1)}
    assert_rows_equal(lake.silver.read(), scattered)
    (pickups,) = read_pickups_per_file(lake, FEBRUARY)
    assert pickups == sorted(pickups)
    files = parquet_files(lake.silver.folder(FEBRUARY))
    compact_silver(lake)
    assert parquet_files(lake.silver.folder(FEBRUARY)) == files


def test_large_partition_is_split_evenly_by_pickup_time_despite_duplicates(
    lake, scattered
):
    total_bytes = sum(
        file.stat().st_size for file in parquet_files(lake.silver.folder(FEBRUARY))
    )
    compact_silver(lake, target_file_bytes=total_bytes // 4 + 1)
    pickups_per_file = read_pickups_per_file(lake, FEBRUARY)
    all_pickups = [pickup for pickups in pickups_per_file for pickup in pickups]
    assert len(pickups_per_file) == 4 and all_pickups == sorted(all_pickups)
    assert max(map(len, pickups_per_file)) < len(all_pickups) / 2
    assert_rows_equal(lake.silver.read(), scattered)


def test_partition_slightly_over_target_file_count_is_compacted_once(lake, scattered):
    lake.silver.replace(scattered.repartition(6), [FEBRUARY])
    total_bytes = sum(
        file.stat().st_size for file in parquet_files(lake.silver.folder(FEBRUARY))
    )
    files_per_run = []
    for _ in range(2):
        compact_silver(lake, target_file_bytes=total_bytes // 4 + 1)
        files_per_run.append(lake.silver.file_names(FEBRUARY))
    assert len(files_per_run[0]) == 4 and files_per_run[0] == files_per_run[1]
    assert all(
        pickups == sorted(pickups) for pickups in read_pickups_per_file(lake, FEBRUARY)
    )


def test_multi_pass_compaction_produces_same_result(lake, scattered):
    total_bytes = sum(row.total_bytes for row in get_silver_file_stats(lake).collect())
    assert {
        row.files_after
        for row in compact_silver(lake, pass_bytes=total_bytes // 2).collect()
    } == {1}
    assert_rows_equal(lake.silver.read(), scattered)


def test_externally_written_silver_table_can_be_compacted_and_repaired(spark, lake):
    trips_df = to_silver_schema(
        filter_valid_trips(create_source_df(spark, trip(), trip(), trip(pickup=None)))
    )
    external_writer = trips_df.withColumnRenamed("vendorid", "VendorID").write.option(
        "maxRecordsPerFile", 1
    )
    external_writer.partitionBy(*PICKUP_MONTH_COLUMNS).parquet(lake.silver.path)
    assert_rows_equal(
        compact_silver(lake).select("files_before", "files_after"), [(2, 1)]
    )
    assert repair(lake) == [FEBRUARY]
    assert_rows_equal(
        spark.read.parquet(lake.silver.path).selectExpr("count(vendorid)"), [(3,)]
    )


def test_maintenance_is_noop_on_empty_lake(lake):
    assert compact_silver(lake).isEmpty()
    assert merge_late_trips(lake).inserted.isEmpty()
