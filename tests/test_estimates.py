"""Tests that approximate results stay within their error bounds of the exact values."""

from __future__ import annotations

import math

from pyspark.sql.functions import col, lit, when

from meterlake.reports import estimates, queries
from tests.compare import select, to_tuples


def test_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact = select(
        data_dir,
        """SELECT pickup_year, pickup_month, measure, list_sort(list(value)) FROM clean_trips
        UNPIVOT (value FOR measure IN (trip_distance, total_amount, trip_duration_minutes))
        WHERE isfinite(value) GROUP BY ALL""",
    )
    actual = {
        row[:4]: row[4:]
        for row in to_tuples(queries.approx_trip_percentiles(spark, data_dir))
    }
    assert len(actual) == 3 * len(exact)
    for *key, values in exact:
        for percentile in (50, 90, 99):
            count, estimate = actual[*key, percentile]
            min_rank = max(1, math.floor((percentile / 100 - 0.005) * count))
            max_rank = min(count, math.ceil((percentile / 100 + 0.005) * count))
            assert count == len(values)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_distinct_routes_are_within_five_percent(spark, data_dir):
    exact = select(
        data_dir,
        """SELECT time_span, count(*), count(DISTINCT (pulocationid, dolocationid)) FROM (
            SELECT *, unnest([strftime(pickup, '%Y-%m'), strftime(pickup, '%Y'), 'all'])
                AS time_span
            FROM routed_trips
        ) GROUP BY ALL""",
    )
    actual = sorted(to_tuples(queries.approx_distinct_routes(spark, data_dir)))
    for estimate_row, (time_span, trip_count, route_count) in zip(
        actual, sorted(exact), strict=True
    ):
        assert estimate_row[:2] == (time_span, trip_count)
        assert abs(estimate_row[2] - route_count) <= max(2, 0.05 * route_count)


def assert_frequent_routes(actual, exact_counts):
    total = sum(exact_counts.values())
    estimates_by_route = {row[:2]: row[2:] for row in actual}
    assert len(estimates_by_route) == len(actual)
    assert {
        route for route, count in exact_counts.items() if count >= 0.002 * total
    } <= set(estimates_by_route)
    for route, (reported_total, estimate) in estimates_by_route.items():
        assert reported_total == total and exact_counts[route] >= 0.001 * total
        assert abs(estimate - exact_counts[route]) <= 0.001 * total


def test_frequent_routes(spark, data_dir):
    exact = select(
        data_dir,
        "SELECT pulocationid, dolocationid, count(*) FROM routed_trips GROUP BY ALL",
    )
    actual = to_tuples(queries.approx_frequent_routes(spark, data_dir))
    assert_frequent_routes(actual, {row[:2]: row[2] for row in exact})


def test_frequent_routes_when_cardinality_far_exceeds_sketch_capacity(spark):
    is_evenly_spread = col("id") % 500 == 0
    is_burst = col("id") < 1300
    is_below_threshold = col("id") % 1100 == 1
    injected_zone_id = (
        when(is_evenly_spread, -1).when(is_burst, -2).when(is_below_threshold, -3)
    )
    pickup_zone_id = injected_zone_id.otherwise(col("id"))
    trips_df = spark.range(0, 600_000, 1, 2).select(
        pickup_zone_id.alias("pulocationid"), lit(2**40).alias("dolocationid")
    )
    exact_counts = {
        row[:2]: row[2]
        for row in to_tuples(trips_df.groupBy(*trips_df.columns).count())
    }
    actual = to_tuples(estimates.frequent_routes(trips_df))
    assert_frequent_routes(actual, exact_counts)
    assert {row[0] for row in actual} == {-1, -2}


def test_gold_preview_is_within_five_standard_errors(spark, data_dir):
    exact = select(
        data_dir,
        """SELECT file_year, file_month, count(pickup), coalesce(sum(finite_total), 0),
            coalesce(sum(finite_total * finite_total), 0)
        FROM raw_files LEFT JOIN clean_trips USING (file_year, file_month) GROUP BY ALL""",
    )
    actual = sorted(to_tuples(queries.approx_gold_preview(spark, data_dir)))
    for estimate_row, (*file_key, trip_count, revenue, sum_of_squares) in zip(
        actual, sorted(exact), strict=True
    ):
        *actual_file_key, sample_size, trips_estimate, revenue_estimate = estimate_row
        assert actual_file_key == file_key and trips_estimate == 10 * sample_size
        assert abs(trips_estimate - trip_count) <= 15 * math.sqrt(trip_count)
        assert abs(revenue_estimate - revenue) <= 15 * math.sqrt(sum_of_squares)
