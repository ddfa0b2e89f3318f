"""Tests for landing source files in the bronze layer."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from meterlake import FolderFeed, Lake, TableFeed
from meterlake.months import SourceFile
from meterlake.plans.landing import land_month, verify_landed
from meterlake.sources.tables import read_as_published
from tests.builders import (
    FEBRUARY,
    JANUARY,
    feed,
    to_local_path,
    parquet_files,
    publish,
    raw_table,
    create_source_df,
    trip,
)
from tests.compare import assert_rows_equal

FILE = SourceFile(FEBRUARY)


def test_landed_file_matches_source(spark, lake, odd_dir):
    raw_df = read_as_published(spark, odd_dir, "raw_trips")
    key = land_month(lake, TableFeed(raw_df), 2024, 2)
    landed_df = spark.read.parquet(lake.bronze.path(FILE))
    assert key == "bronze/trips/year=2024/month=02/yellow_tripdata_2024-02.parquet"
    assert landed_df.schema == raw_df.schema
    assert_rows_equal(landed_df, raw_df.filter("file_year = 2024 AND file_month = 2"))
    assert lake.bronze.landed() == [FILE]


def test_landed_month_is_not_overwritten(spark, lake):
    land_month(lake, feed(spark, trip()), 2024, 2)
    files_before = parquet_files(lake.bronze.path(FILE))
    land_month(lake, feed(spark, trip(), trip()), 2024, 2)
    assert parquet_files(lake.bronze.path(FILE)) == files_before


def test_partial_write_is_ignored_and_overwritten(spark, lake):
    partial_dir = to_local_path(lake.bronze.path(FILE))
    partial_dir.mkdir(parents=True)
    pq.write_table(raw_table([trip(vendorid=9)]), partial_dir / "part-0.parquet")
    assert lake.bronze.landed() == []
    land_month(lake, feed(spark, trip(), trip()), 2024, 2)
    assert_rows_equal(lake.bronze.read([FILE])[0].select("vendorid"), [(1,), (1,)])


def test_externally_uploaded_file_counts_as_landed(spark, lake):
    publish(
        to_local_path(lake.bronze.path(FILE)).parent,
        FEBRUARY,
        raw_table([trip(vendorid=9)]),
    )
    land_month(lake, feed(spark), 2024, 2)
    (landed_df,) = lake.bronze.read(lake.bronze.landed())
    assert_rows_equal(
        landed_df.select("vendorid", "file_year", "file_month"), [(9, 2024, 2)]
    )


def test_highest_revision_is_current_regardless_of_arrival_order(spark, lake):
    for revision in (10, 1, 2):
        source_feed = feed(spark, trip(), revision=revision)
        lake.bronze.land(source_feed, source_feed.files())
    assert lake.bronze.current([FEBRUARY]) == [SourceFile(FEBRUARY, 10)]
    with pytest.raises(FileNotFoundError, match="2024-01"):
        lake.bronze.current([JANUARY, FEBRUARY])


def test_folder_feed_ignores_invalid_file_names(spark, tmp_path):
    path = publish(tmp_path, FEBRUARY, raw_table([trip()]))
    invalid_names = [
        f"yellow_tripdata_2024-{month}.parquet" for month in ("3", "13", "00")
    ]
    for name in ("notes.txt", f"{path.name}.tmp", *invalid_names):
        (tmp_path / name).touch()
    assert FolderFeed(spark, str(tmp_path)).files() == [FILE]
    assert FolderFeed(spark, str(tmp_path)).files([JANUARY]) == []


def test_bronze_supports_custom_root(spark, tmp_path):
    lake = Lake(
        spark, str(tmp_path / "main"), "green", roots={"bronze": str(tmp_path / "cold")}
    )
    key = land_month(lake, feed(spark, trip()), 2024, 2)
    assert key.startswith("bronze/green/") and (tmp_path / "cold" / key).is_dir()
    assert not (tmp_path / "main").exists()


def test_verification_detects_changes_but_ignores_row_order(spark, lake):
    def make_trip(month, **overrides):
        return trip(f"2024-0{month}-04 10:00:00", **overrides)

    landed_rows = [make_trip(1), make_trip(1, vendorid=2), make_trip(2), make_trip(2)]
    landed_rows += [make_trip(3, pulocationid=None, dolocationid=7)]
    source_rows = [
        make_trip(1, vendorid=2),
        make_trip(1),
        *[make_trip(2, meter_note="")] * 2,
    ]
    source_rows += [make_trip(3, pulocationid=7, dolocationid=None), make_trip(4)]
    lake.bronze.land(feed(spark, *landed_rows), feed(spark, *landed_rows).files())
    assert_rows_equal(
        verify_landed(lake, feed(spark, *source_rows)).drop("file_year", "revision"),
        [(1, 2, 2, True), (2, 2, 2, False), (3, 1, 1, False), (4, 1, 0, False)],
    )


def test_task_retry_does_not_duplicate_rows(spark, lake):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError

    source_df = create_source_df(
        spark, *(trip(vendorid=vendor_id) for vendor_id in range(50))
    ).coalesce(2)
    flaky_df = source_df.mapInArrow(fail_at_end_of_first_attempt, source_df.schema)
    lake.bronze.land(TableFeed(flaky_df), [FILE])
    assert_rows_equal(spark.read.parquet(lake.bronze.path(FILE)), source_df)
