"""Tests for streaming jobs across micro-batches, failures and restarts."""

from __future__ import annotations

import itertools

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from meterlake.operators.summaries import DAILY_SUMMARY
from meterlake.plans.gold import build_gold_month
from meterlake.plans.warehouse import read_warehouse
from meterlake.sources.partitioned import PartitionedTable
from meterlake.streaming import aggregates, trips, windows
from meterlake.streaming.inbox import read_file_stream
from tests.builders import (
    FEBRUARY,
    JANUARY,
    MARCH,
    NAN,
    feed,
    to_local_path,
    parquet_files,
    raw_table,
    trip,
)
from tests.compare import assert_rows_equal


class StreamInputDirectory:
    def __init__(self, spark, folder):
        self.stream = read_file_stream(spark, str(folder))
        self._paths = (folder / f"{index}.parquet" for index in itertools.count())

    def drop(self, *rows, revision=1):
        revisions = pa.array([revision] * len(rows), pa.int32())
        pq.write_table(
            raw_table(rows).append_column("revision", revisions), next(self._paths)
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamInputDirectory(spark, tmp_path)


def run_and_fail_before_commit(job, write_method, monkeypatch):
    """Run the job, failing after the batch writes its output but before the checkpoint commit."""
    original_write = getattr(PartitionedTable, write_method)

    def write_then_fail(*args):
        original_write(*args)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(PartitionedTable, write_method, write_then_fail)
        job.catch_up()


def test_silver_ingestion_is_idempotent_on_batch_replay(lake, inbox, monkeypatch):
    job = trips.ingest_silver(lake, inbox.stream)
    inbox.drop(
        trip(),
        trip(),
        trip("2024-01-31 23:00:00", file=FEBRUARY),
        trip(total_amount=0.0),
    )
    run_and_fail_before_commit(job, "append_once", monkeypatch)
    inbox.drop(trip())
    job.catch_up()
    assert_rows_equal(lake.strays.read().select("file_month", "reason"), [(2, "late")])
    assert_rows_equal(
        lake.rejected.read().select("file_month", "bad_total"), [(2, True)]
    )
    build_gold_month(lake, 2024, 2)
    assert_rows_equal(
        lake.gold(DAILY_SUMMARY).read().select("pickup_month", "total_trips"), [(2, 3)]
    )


def test_replayed_batch_is_counted_once_and_rewrites_only_affected_months(
    lake, inbox, monkeypatch
):
    job = aggregates.track_hourly_demand(lake, inbox.stream)
    table = aggregates.live_demand_table(lake)
    inbox.drop(trip("2024-01-10 08:00:00"), trip(), trip("2024-02-04 11:00:00"))
    job.catch_up()
    january_files = parquet_files(table.folder(JANUARY))
    inbox.drop(trip())
    run_and_fail_before_commit(job, "rewrite", monkeypatch)
    job.catch_up()
    counts_df = table.read().select("pickup_month", "pickup_hour", "total_trips")
    assert_rows_equal(counts_df, [(1, 8, 1), (2, 10, 2), (2, 11, 1)])
    assert parquet_files(table.folder(JANUARY)) == january_files


def test_deduplicates_trips_across_batches_and_files(lake, inbox):
    job = trips.keep_distinct_trips(lake, inbox.stream)
    edge_case_trip = trip(vendorid=None, tip_amount=NAN, fare_amount=0.0)
    inbox.drop(trip(), trip(), edge_case_trip, trip(pickup=None))
    job.catch_up()
    late_trip = trip("2002-06-01 10:00:00", file=MARCH)
    inbox.drop(
        trip(file=MARCH),
        edge_case_trip | {"fare_amount": -0.0},
        trip(passenger_count=1.5),
        late_trip,
    )
    job.catch_up()
    assert trips.distinct_trips_table(lake).read().count() == 4


def test_quality_monitor_publishes_after_every_batch(lake, inbox):
    job = aggregates.monitor_quality(lake, inbox.stream)
    for row, expected in [
        (trip(), (1, "PASSED")),
        (trip(pickup=None), (2, "WARNINGS")),
    ]:
        inbox.drop(row)
        job.catch_up()
        counts_df = aggregates.vendor_monitor_table(lake).read()
        assert_rows_equal(counts_df.select("total_rows", "status"), [expected])


@pytest.mark.parametrize(
    ("make_job", "table_of", "write"),
    [
        (windows.track_zone_windows, windows.zone_windows_table, "rewrite"),
        (trips.keep_distinct_trips, trips.distinct_trips_table, "append_once"),
    ],
)
def test_single_day_batch_reads_only_its_partition(
    lake, inbox, monkeypatch, make_job, table_of, write
):
    job = make_job(lake, inbox.stream)
    table = table_of(lake)
    inbox.drop(trip(), trip("2024-02-20 10:00:00"))
    job.catch_up()
    (other_day_file,) = parquet_files(table.folder((2024, 2, 20)))
    other_day_file.write_text("deliberately corrupted, so that any reader would fail")
    inbox.drop(trip(total_amount=5.0))
    run_and_fail_before_commit(job, write, monkeypatch)
    job.catch_up()
    day_df = table.read([(2024, 2, 4)])
    if "total_trips" in table.types:
        assert_rows_equal(
            day_df.select("total_trips", "total_revenue"), [(2, 25.0)] * 2
        )
    assert day_df.count() == 2 and other_day_file.exists()
    assert not list(to_local_path(lake.folder("runs")).rglob("state"))


def test_only_newer_revision_overwrites_month(lake, inbox):
    job = aggregates.follow_revisions(lake, inbox.stream)
    sunday_trip = trip("2024-02-04 10:00:00")
    monday_trip = trip("2024-02-05 10:00:00")
    for revision, rows, expected in [
        (None, [sunday_trip], [(1, 1, 1)]),
        (1, [monday_trip], [(1, 1, 1), (2, 1, 1)]),
        (3, [monday_trip], [(2, 3, 1)]),
        (2, [sunday_trip], [(2, 3, 1)]),
        (3, [monday_trip], [(2, 3, 2)]),
        (4, [monday_trip | {"total_amount": 0.0}], []),
    ]:
        inbox.drop(*rows, revision=revision)
        job.catch_up()
        summary_df = read_warehouse(lake, aggregates.LIVE_DAILY_SUMMARY)
        assert_rows_equal(
            summary_df.select("pickup_dayofweek", "revision", "total_trips"), expected
        )


def test_stream_preserves_session_shuffle_partitions(spark, lake, inbox):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    inbox.drop(trip())
    aggregates.track_hourly_demand(lake, inbox.stream, state_partitions=3).catch_up()
    assert len(list(to_local_path(lake.folder("runs")).rglob("state/0/[0-9]"))) == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions
