"""Tests for row-level cleaning."""

from __future__ import annotations

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    hour,
    lit,
    timestamp_micros,
    timestamp_seconds,
    to_date,
)

from meterlake.functions.casts import parse_number, parse_timestamp, to_int
from meterlake.functions.times import HOUR_MICROS, trip_minutes, utc_date, utc_hour
from meterlake.operators import cleaning
from meterlake.operators.summaries import DAILY_SUMMARY, HOURLY_DEMAND, aggregate_totals
from meterlake.schemas import DROPOFF_COL, DURATION_COL, PICKUP_COL, SILVER_TYPES
from meterlake.sources.tables import read_table, create_local_df
from tests.builders import FEBRUARY, INF, NAN, raw_table, create_source_df, trip
from tests.compare import assert_rows_equal

# Each edge case is identified by its 1-based index, stored in vendorid.
EDGE_CASES = [
    row | {"vendorid": case_id}
    for case_id, row in enumerate(
        [
            trip(),
            trip(passenger_count=None),
            trip(passenger_count=0.0),
            trip(passenger_count=0.9),
            trip(passenger_count=1.9),
            trip(passenger_count=NAN),
            trip(trip_distance=NAN),
            trip(total_amount=-20.0),
            trip(seconds=-600),
            trip(seconds=None),
            trip(pickup=None),
            trip("2024-01-31 23:59:59", 601, file=FEBRUARY),
            trip("2024-02-10 23:00:00", 20, tip_amount=None),
            trip("2024-02-04 10:00:00.9", 0.2),
            trip(total_amount=NAN),
        ],
        start=1,
    )
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_edge_case_filtering_is_independent_of_ansi_mode(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    silver_df = cleaning.to_silver_schema(
        cleaning.filter_valid_trips(create_source_df(session, *EDGE_CASES))
    )
    assert silver_df.dtypes == list(SILVER_TYPES.items())
    assert_rows_equal(
        silver_df.select(
            "vendorid",
            "passenger_count",
            "pickup_dayofweek",
            "pickup_hour",
            DURATION_COL,
        ),
        [
            (1, 1, 1, 10, 12.57),
            (5, 1, 1, 10, 12.57),
            (7, 1, 1, 10, 12.57),
            (9, 1, 1, 10, -10.0),
            (10, 1, 1, 10, None),
            (11, 1, None, None, None),
            (12, 1, 4, 23, 10.02),
            (13, 1, 7, 23, 0.33),
            (14, 1, 1, 10, 0.02),
            (15, 1, 1, 10, 12.57),
        ],
    )


def test_nan_propagates_to_revenue_and_null_tips_yield_null_average(spark):
    daily_df = DAILY_SUMMARY.of_trips(
        cleaning.clean_trips(create_source_df(spark, *EDGE_CASES))
    )
    assert_rows_equal(
        daily_df,
        [
            (2024, 2, 1, 7, NAN, 40.3 / 6, 1.5, 1.0),
            (2024, 2, 7, 1, 20.0, 0.33, None, 1.0),
        ],
    )


def test_rollup_of_hourly_totals_matches_direct_aggregation(spark, odd_dir):
    trips_df = cleaning.clean_trips(read_table(spark, odd_dir, "raw_trips"))
    assert_rows_equal(
        DAILY_SUMMARY.of_totals(aggregate_totals(trips_df, HOURLY_DEMAND.keys)),
        DAILY_SUMMARY.of_trips(trips_df),
    )


@pytest.mark.parametrize("table", ["raw_trips", "reissued_trips", "text_trips"])
def test_every_row_is_clean_out_of_month_or_rejected(spark, odd_dir, table):
    source_df = read_table(spark, odd_dir, table)
    row_filters = (cleaning.clean_trips, cleaning.strays, cleaning.rejects)
    counts = [row_filter(source_df).count() for row_filter in row_filters]
    assert all(counts) and sum(counts) == source_df.count()


def test_cleaning_is_independent_of_session_time_zone(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    dst_gap_table = raw_table([trip("2024-03-10 02:30:00", 3600)])
    pq.write_table(dst_gap_table, tmp_path / "trips.parquet")
    trips_df = cleaning.clean_trips(session.read.parquet(str(tmp_path)))
    assert_rows_equal(
        trips_df.select("pickup_date", "pickup_hour", DURATION_COL),
        [(date(2024, 3, 10), 2, 60.0)],
    )


def test_column_names_are_case_insensitive(spark):
    source_df = create_source_df(spark, trip()).withColumnsRenamed(
        {"vendorid": "VendorID"}
    )
    assert cleaning.to_silver_schema(
        cleaning.filter_valid_trips(source_df)
    ).columns == list(SILVER_TYPES)


def test_rejects_source_missing_required_column(spark):
    with pytest.raises(ValueError, match="lacks required columns: tip_amount"):
        cleaning.filter_valid_trips(create_source_df(spark, trip()).drop("tip_amount"))


def test_parquet_predicate_pushdown_does_not_drop_nan_rows(spark, tmp_path):
    rows = [trip(trip_distance=NAN), trip(trip_distance=-1.0)]
    pq.write_table(raw_table(rows), tmp_path / "raw_trips.parquet")
    assert (
        cleaning.clean_trips(read_table(spark, str(tmp_path), "raw_trips")).count() == 1
    )


def test_trip_minutes_matches_half_up_rounding(spark):
    seconds_df = spark.range(-200_000, 200_000).union(
        spark.range(-(10**10), 10**10, 999_983)
    )
    trips_df = seconds_df.withColumns(
        {PICKUP_COL: timestamp_seconds(lit(0)), DROPOFF_COL: timestamp_seconds("id")}
    )
    assert trips_df.filter(trip_minutes() != F.round(col("id") / 60, 2)).isEmpty()


def test_utc_date_and_hour_match_builtin_functions(spark):
    hours_df = spark.range(-100, 100).union(spark.range(-17_000_000, 70_000_000, 9973))
    boundary_micros = explode(
        array(*(col("id") * HOUR_MICROS + offset for offset in (-1, 0, 1)))
    )
    timestamps_df = hours_df.select(boundary_micros).select(
        timestamp_micros("col").alias("time")
    )
    is_mismatch = (utc_date("time") != to_date("time")) | (
        utc_hour("time") != hour("time")
    )
    assert timestamps_df.filter(is_mismatch).isEmpty()


def test_parses_numeric_strings(spark):
    # Synthetic meter output; some values are intentionally malformed.
    expected = [
        (" +2 ", 2.0, 2),
        ("-1.9", -1.9, -1),
        (".5e1", 5.0, 5),
        ("NaN", NAN, None),
        ("1e400", INF, None),
        ("-2147483648.5", -2147483648.5, -2147483648),
        ("2147483648", 2147483648.0, None),
        *(
            (text, None, None)
            for text in ("", "nan", "inf", "1d", "1,5", "２", "2\n", None)
        ),
    ]
    text_df = create_local_df(spark, [row[:1] for row in expected], "text string")
    number = parse_number(col("text"))
    assert_rows_equal(text_df.select("text", number, to_int(number)), expected)


def test_parses_timestamp_strings(spark):
    expected = [
        ("2023-03-04T17:07:57.25 ", datetime(2023, 3, 4, 17, 7, 57, 250_000)),
        ("2024-02-29 00:00:00", datetime(2024, 2, 29)),
        ("2023-02-29 00:00:00", None),
        ("2023-03-04 24:00:00", None),
        ("2023-03-04 17:07:57+01:00", None),
        ("2023-03-04", None),
    ]
    text_df = create_local_df(spark, [row[:1] for row in expected], "text string")
    assert_rows_equal(text_df.select("text", parse_timestamp(col("text"))), expected)
