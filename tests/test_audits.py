"""Tests for audit scenarios not covered by the input tables."""

from __future__ import annotations

import itertools
import random
from datetime import datetime, timedelta

from meterlake import Month
from meterlake.audits.alerts import compute_rate_alerts
from meterlake.audits.completeness import arrival_delays
from meterlake.audits.copies import duplicates
from meterlake.audits.vendors import longest_gaps
from meterlake.months import month_range
from meterlake.operators.cleaning import clean_trips
from meterlake.schemas import CHECK_TYPES, to_ddl
from meterlake.sources.tables import create_local_df
from tests.builders import FEBRUARY, MARCH, create_source_df, trip
from tests.compare import assert_rows_equal


def test_finds_high_volume_vendor_gaps_within_and_across_periods(spark):
    rng = random.Random(2)
    start = datetime(2024, 2, 4, 23, 30)
    pickup_times = sorted(
        {start + timedelta(seconds=rng.randrange(3600)) for _ in range(900)}
    )
    gaps = sorted(
        itertools.pairwise(pickup_times), key=lambda gap: (gap[0] - gap[1], gap[0])
    )
    expected = [
        (1, rank, gap_start, gap_end, (gap_end - gap_start).total_seconds())
        for rank, (gap_start, gap_end) in enumerate(gaps[:10], start=1)
    ]
    assert_rows_equal(
        longest_gaps(
            clean_trips(create_source_df(spark, *map(trip, pickup_times * 2)))
        ),
        expected,
    )


def test_counts_duplicates_across_many_years_of_files(spark):
    file_months = month_range(Month(2009, 1), MARCH)
    duplicates_df = duplicates(
        create_source_df(spark, *(trip(file=month) for month in file_months * 2))
    )
    assert_rows_equal(
        duplicates_df.select("copies", "file_count", "first_file", "last_file"),
        [(366, 183, "2009-01", "2024-03")],
    )


def test_arrival_delays_ignore_resent_trips_and_out_of_range_timestamps(spark):
    on_time_trip = trip("2024-01-10 08:00:00")
    late_trip = trip("2024-01-11 08:00:00", file=MARCH)
    resent_trip = on_time_trip | {"file_month": 2}
    out_of_range_trip = trip("2002-01-01", file=FEBRUARY)
    delays_df = arrival_delays(
        create_source_df(
            spark, on_time_trip, resent_trip, late_trip, late_trip, out_of_range_trip
        )
    )
    assert_rows_equal(delays_df, [(2024, 1, 0, 1, 1, 0.5), (2024, 1, 2, 1, 2, 1.0)])


def test_alert_requires_large_and_statistically_significant_increase(spark):
    monthly_counts_by_case = {
        "jump": [(10, 1000), (10, 1000), (60, 1000)],
        "first fault": [(0, 1000), (0, 1000), (20, 1000)],
        "trifle": [(10**7, 10**9), (10**7, 10**9), (11 * 10**6, 10**9)],
        "chance": [(1, 100), (0, 100), (3, 100)],
        "as dirty as before a spotless file": [
            (400, 10_000),
            (0, 10_000),
            (410, 10_000),
        ],
        "spotless": [(0, 1000), (0, 0), (0, 1000)],
    }
    rows = [
        (2024, month, "range", name, "Bronze", bad_rows, total_rows, "PASSED")
        for name, counts in monthly_counts_by_case.items()
        for month, (bad_rows, total_rows) in enumerate(counts, start=1)
    ]
    alerts_df = compute_rate_alerts(
        create_local_df(spark, rows, to_ddl(CHECK_TYPES))
    ).filter("is_alert")
    assert_rows_equal(
        alerts_df.select("file_month", "column_name"), [(3, "jump"), (3, "first fault")]
    )
