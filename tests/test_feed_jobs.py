"""Tests for vendor feed jobs: window closing, feed-to-file handover and record matching."""

from __future__ import annotations

import itertools
import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from meterlake.operators import pairing
from meterlake.plans import queries
from meterlake.sources.tables import create_local_df
from meterlake.streaming import handover, windows
from meterlake.streaming.inbox import read_file_stream
from tests.builders import feed_record, feed, feed_table, trip
from tests.compare import assert_rows_equal, select
from tests.test_streaming import run_and_fail_before_commit


class FeedDirectory:
    def __init__(self, spark, folder):
        self.stream = read_file_stream(spark, str(folder))
        self._folder = folder

    def drop(self, day, *rows):
        records = [feed_record(row, datetime(2024, 6, day)) for row in rows]
        pq.write_table(feed_table(records), self._folder / f"{day}.parquet")


@pytest.fixture
def deliveries(spark, tmp_path):
    return FeedDirectory(spark, tmp_path)


def timestamp_at(time_of_day):
    return datetime.fromisoformat(f"2024-02-04 {time_of_day}")


@pytest.mark.parametrize("last_write", ["append_once", "rewrite"])
def test_window_closes_exactly_once_and_late_trips_are_retained(
    lake, deliveries, monkeypatch, last_write
):
    job = windows.close_zone_windows(lake, deliveries.stream, timedelta(minutes=30))
    tables = windows.WindowTables.of(lake)
    deliveries.drop(
        1,
        trip(timestamp_at("10:10")),
        trip("2087-01-01"),
        trip(timestamp_at("20:00"), pulocationid=None),
    )
    job.catch_up()
    assert tables.closed.read().isEmpty() and tables.quarantine.read().count() == 2

    deliveries.drop(2, trip(timestamp_at("10:20")), trip(timestamp_at("11:00")))
    run_and_fail_before_commit(job, last_write, monkeypatch)
    deliveries.drop(3, trip(timestamp_at("10:15")))
    job.catch_up()
    closed_windows_df = tables.closed.read().select(
        "window_start", "total_trips", "closed_at"
    )
    assert_rows_equal(
        closed_windows_df, [(timestamp_at("09:30"), 2, datetime(2024, 6, 2))]
    )
    open_windows_df = tables.open.read().select("window_start", "total_trips")
    assert_rows_equal(
        open_windows_df,
        [
            (timestamp_at("10:00"), 3),
            (timestamp_at("10:30"), 1),
            (timestamp_at("11:00"), 1),
        ],
    )
    assert_rows_equal(
        tables.late_trips.read().selectExpr("explode(missed_windows)"),
        [(timestamp_at("09:30"),)],
    )


def read_served_totals(lake):
    return handover.read_served_demand(lake).select(
        "pickup_month", "provisional", "total_trips"
    )


def reference_nearest_matches(left, right, max_gap):
    """Greedily match rows per key, smallest time gap first. Input rows are (*keys, time, value)."""
    right_by_key = {}
    for row in right:
        right_by_key.setdefault(row[:-2], []).append(row)
    candidates = [
        (a, b)
        for a in left
        for b in right_by_key.get(a[:-2], ())
        if abs(a[-2] - b[-2]) <= max_gap
    ]
    left, right = set(left), set(right)
    for a, b in sorted(
        candidates, key=lambda p: (abs(p[0][-2] - p[1][-2]), p[0][-2], p[1][-2])
    ):
        if a in left and b in right:
            left.remove(a)
            right.remove(b)
            yield *a[:-1], b[-2], a[-1], b[-1], "matched"
    yield from ((*a[:-1], None, a[-1], None, "file_only") for a in left)
    yield from ((*b[:-2], None, b[-2], None, b[-1], "feed_only") for b in right)


def test_matches_nearest_pairs_first_across_slices_and_buckets(spark, monkeypatch):
    monkeypatch.setattr(pairing, "_EVENTS_PER_BUCKET", 500)
    rng, sides = random.Random(4), []
    for side in (0, 1):
        random_events = itertools.product(
            [1, None], rng.sample(range(-2000, 2000), 900)
        )
        tied_events = ((7, time + 2 * side) for time in range(-1000, 1000, 4))
        sides.append(
            [(key, time, rng.random()) for key, time in [*random_events, *tied_events]]
        )
    input_dfs = (
        create_local_df(spark, rows, "key long, time long, value double")
        for rows in sides
    )
    expected = [row[:-1] for row in reference_nearest_matches(*sides, 3)]
    assert_rows_equal(pairing.match_nearest_in_time(*input_dfs, ["key"], 3), expected)


def test_matches_latest_file_to_feed(spark, data_dir):
    query_template = """
        SELECT vendorid, pulocationid, dolocationid, pickup,
            max(total_amount) FILTER (isfinite(total_amount))
        FROM {}
            AND (year(pickup), month(pickup)) = (SELECT max((file_year, file_month)) FROM raw_files)
        GROUP BY ALL"""
    sources = "clean_trips WHERE true", "feed_rows WHERE passes"
    sides = [select(data_dir, query_template.format(source)) for source in sources]
    expected = reference_nearest_matches(*sides, timedelta(minutes=1))
    assert_rows_equal(queries.feed_file_matching(spark, data_dir), expected)
