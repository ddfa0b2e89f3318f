"""Tests that per-task memory in loads and compaction does not grow with table size."""

from __future__ import annotations

from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from meterlake import Lake, Month, TableFeed
from meterlake.months import month_range
from meterlake.operators.cleaning import to_silver_schema, filter_valid_trips
from meterlake.plans.compaction import compact_silver
from meterlake.plans.landing import verify_landed
from meterlake.schemas import PICKUP_COL
from tests.builders import (
    FEBRUARY,
    JANUARY,
    MARCH,
    NAN,
    parquet_files,
    create_source_df,
    trip,
)
from tests.compare import assert_rows_equal
from tests.events import (
    max_task_memory_bytes,
    max_task_shuffle_rows,
    recorded_events,
    get_planned_writes,
)

MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture
def session(spark):
    """Return a session with Spark's default writer config, as if not built by ``build_session``."""
    default_session = spark.newSession()
    default_session.conf.unset(MAX_WRITERS_CONF)
    return default_session


def make_unsorted_lake(session, row_counts):
    """Return a lake and its trips: ``row_counts`` rows per month, unsorted and with duplicates."""
    overrides = [
        {},
        {"tip_amount": NAN},
        {"vendorid": None, "seconds": None},
        {"seconds": 0.000001},
    ]
    rows = [
        trip(
            datetime(*month, 1) + timedelta(minutes=index * 37 % 200),
            **overrides[index % 4],
        )
        for month, row_count in row_counts.items()
        for index in range(row_count)
    ]
    lake = Lake.scratch(session)
    trips_df = to_silver_schema(filter_valid_trips(create_source_df(session, *rows)))
    lake.silver.replace(trips_df.repartition(4), list(row_counts))
    return lake, trips_df


def count_sorted_files(lake, month):
    """Assert a month's files are sorted by pickup time and don't overlap; return their count."""
    paths = parquet_files(lake.silver.folder(month))
    pickups_by_file = sorted(
        pq.ParquetFile(path).read()[PICKUP_COL].to_pylist() for path in paths
    )
    pickups = [pickup for file_pickups in pickups_by_file for pickup in file_pickups]
    assert pickups == sorted(pickups)
    return len(pickups_by_file)


def test_multi_month_write_does_not_sort(session, tmp_path):
    with recorded_events(session, tmp_path) as events:
        make_unsorted_lake(session, {JANUARY: 10, FEBRUARY: 10})
    assert {has_sort for _, has_sort in get_planned_writes(events)} == {False}


def test_landing_many_interleaved_months_in_one_task_does_not_sort(session, tmp_path):
    months = month_range(Month(2021, 1), MARCH)
    rows = [trip(datetime(*month, day)) for day in (1, 2, 3) for month in months]
    lake = Lake.scratch(session)
    feed = TableFeed(create_source_df(session, *rows).coalesce(1))
    files = feed.files()
    with recorded_events(session, tmp_path) as events:
        lake.bronze.land(feed, files)
    assert max_task_memory_bytes(events) == 0
    assert_rows_equal(
        verify_landed(lake, feed), [(*month, 1, 3, 3, True) for month in months]
    )


def test_compaction_uses_one_task_per_small_month(session, tmp_path):
    lake, _ = make_unsorted_lake(
        session, dict.fromkeys(month_range(JANUARY, Month(2024, 12)), 100)
    )
    with recorded_events(session, tmp_path) as events:
        compact_silver(lake)
    assert max_task_shuffle_rows(events) == 100


def test_compaction_writes_one_sorted_file_per_month_with_bounded_sort_size(
    session, tmp_path
):
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 30)
    lake, trips_df = make_unsorted_lake(
        session, {JANUARY: 50, FEBRUARY: 1000, MARCH: 400}
    )
    with recorded_events(session, tmp_path) as events:
        compact_silver(lake, sort_rows=100)
    assert max_task_shuffle_rows(events) <= 150
    assert [
        count_sorted_files(lake, month) for month in (JANUARY, FEBRUARY, MARCH)
    ] == [1, 1, 1]
    assert_rows_equal(lake.silver.read(), trips_df)


@pytest.mark.parametrize("open_files", ["0", "8"])
def test_files_merged_from_sorted_runs_have_non_overlapping_time_ranges(
    session, open_files
):
    session.conf.set(MAX_WRITERS_CONF, open_files)
    lake, trips_df = make_unsorted_lake(session, {FEBRUARY: 600, MARCH: 600})
    partition_bytes = sum(
        file.stat().st_size for file in parquet_files(lake.silver.folder(FEBRUARY))
    )
    compact_silver(lake, target_file_bytes=partition_bytes * 2 // 5, sort_rows=100)
    assert [count_sorted_files(lake, month) for month in (FEBRUARY, MARCH)] == [3, 3]
    assert_rows_equal(lake.silver.read(), trips_df)
    assert session.conf.get(MAX_WRITERS_CONF) == open_files
