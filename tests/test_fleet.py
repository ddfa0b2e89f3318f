"""Tests for the fleet sweep-line algorithms against brute-force reference implementations."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest

from meterlake.operators.cleaning import clean_trips
from meterlake.reports import fleet, queries
from meterlake.schemas import DROPOFF_COL, PICKUP_COL, ROUTE_COLUMNS
from tests.builders import create_source_df, trip
from tests.compare import assert_rows_equal, select


def min_fleet_size(trips):
    """Return the trip count minus the size of a maximum matching of trips to successors."""
    successors = [
        [
            index
            for index, (pickup, _, origin, _) in enumerate(trips)
            if origin == destination
            and dropoff <= pickup <= dropoff + timedelta(minutes=15)
        ]
        for _, dropoff, _, destination in trips
    ]
    predecessor = {}

    def augment(index, visited):
        for successor in successors[index]:
            if successor not in visited:
                visited.add(successor)
                if successor not in predecessor or augment(
                    predecessor[successor], visited
                ):
                    predecessor[successor] = index
                    return True
        return False

    return len(trips) - sum(augment(index, set()) for index in range(len(trips)))


def reference_fleet_sizes(trips):
    trips_by_day = defaultdict(list)
    for row in trips:
        trips_by_day[row[0].date()].append(row)
    return [
        (day, len(rows), min_fleet_size(rows)) for day, rows in trips_by_day.items()
    ]


def make_dense_trips(seed, step_seconds):
    """Generate many trips around midnight between two zones, often on or near a time boundary."""
    rng, rows = random.Random(seed), []
    for day in range(1, 25):
        for _ in range(rng.choice([5, 40, 200])):
            offset = rng.randrange(0, 7200, step_seconds) + rng.choice([0, 0, 0, 1e-6])
            rows.append(
                trip(
                    datetime(2024, 2, day, 22, 30) + timedelta(seconds=offset),
                    rng.randrange(step_seconds, 1800, step_seconds),
                    pulocationid=rng.choice([1, 1, 2]),
                    dolocationid=rng.choice([1, 2, 2] if day % 2 else [1, 1, 2]),
                )
            )
    return rows


@pytest.mark.parametrize("step_seconds", [1, 60, 300])
def test_minimum_fleet_agrees_with_maximum_matching(spark, step_seconds):
    rows = make_dense_trips(step_seconds, step_seconds)
    trips = [
        tuple(row[name] for name in (PICKUP_COL, DROPOFF_COL, *ROUTE_COLUMNS))
        for row in rows
    ]
    assert_rows_equal(
        fleet.minimum_fleet(clean_trips(create_source_df(spark, *rows))),
        reference_fleet_sizes(trips),
    )


def test_minimum_fleet_size(spark, data_dir):
    trips = select(
        data_dir,
        """SELECT pickup, dropoff, pulocationid, dolocationid
        FROM routed_trips WHERE dropoff > pickup""",
    )
    assert_rows_equal(
        queries.minimum_fleet_size(spark, data_dir), reference_fleet_sizes(trips)
    )


def test_cab_is_reused_within_inclusive_fifteen_minute_window(spark):
    next_pickup_times = ["10:09:59.999999", "10:10:00", "10:25:00", "10:25:00.000001"]
    rows = []
    for day, time in enumerate(next_pickup_times, start=1):
        rows.append(trip(f"2024-02-0{day} 10:00:00", 600))
        rows.append(trip(f"2024-02-0{day} {time}", pulocationid=20))
    assert_rows_equal(
        fleet.minimum_fleet(clean_trips(create_source_df(spark, *rows))),
        [
            (date(2024, 2, day), 2, cabs)
            for day, cabs in enumerate([2, 1, 1, 2], start=1)
        ],
    )


def test_peak_in_progress_matches_brute_force_count(spark):
    rows = make_dense_trips(9, 300)[:300] + [trip("2024-02-29 22:15:00", 4.75 * 3600)]
    intervals = [(row[PICKUP_COL], row[DROPOFF_COL]) for row in rows]
    hours = {datetime(2024, 2, 1) + timedelta(hours=hour) for hour in range(31 * 24)}
    peaks = {}
    for timestamp in sorted(hours | {start for start, _ in intervals}):
        hour = timestamp.replace(minute=0, second=0, microsecond=0)
        active_count = sum(start <= timestamp < end for start, end in intervals)
        if active_count > peaks.get(hour, (0,))[0]:
            peaks[hour] = (active_count, timestamp)
    expected = [(hour, *peak) for hour, peak in peaks.items()]
    assert_rows_equal(
        fleet.peak_in_progress(clean_trips(create_source_df(spark, *rows))), expected
    )
