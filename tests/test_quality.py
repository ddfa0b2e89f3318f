"""Tests for the data quality checks."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql.functions import col

from meterlake import QualityReport, check
from meterlake.operators import quality
from meterlake.operators.cleaning import to_silver_schema, filter_valid_trips
from meterlake.sources.tables import read_table, create_local_df
from tests.builders import NAN, create_source_df, trip
from tests.compare import assert_rows_equal
from tests.test_cleaning import EDGE_CASES


def test_quality_report_for_edge_cases(spark):
    assert check(
        to_silver_schema(filter_valid_trips(create_source_df(spark, *EDGE_CASES)))
    ) == QualityReport(
        layer="Silver",
        total_rows=10,
        null_counts={
            "pickup_date": 1,
            "pickup_year": 1,
            "pickup_month": 1,
            "passenger_count": 0,
            "trip_distance": 1,
            "total_amount": 1,
            "trip_duration_minutes": 2,
        },
        range_counts={
            "total_amount": 0,
            "trip_duration_minutes": 1,
            "trip_distance": 0,
        },
        status="WARNINGS",
    )


def test_single_pass_null_counts_match_per_column_counts(spark, odd_dir):
    raw_df = read_table(spark, odd_dir, "raw_trips")
    expected = {
        name: raw_df.filter(
            col(name).isNull() | (col(name).cast("string") == "NaN")
        ).count()
        for name in quality.BRONZE_CRITICAL_COLUMNS
    }
    assert check(raw_df, "Bronze").null_counts == expected


def test_range_violations_do_not_change_status(spark):
    report = check(
        create_source_df(spark, trip(total_amount=-1.0, trip_distance=0.0)), "Bronze"
    )
    assert report.range_counts == {"total_amount": 1, "trip_distance": 1}
    assert report.status == "PASSED"


def test_custom_rule_violations_are_counted_but_do_not_change_status(spark):
    df = create_source_df(spark, trip(), trip(tip_amount=99.0), trip(tip_amount=None))
    report = check(df, "Bronze", conditions={"modest tip": "tip_amount <= fare_amount"})
    assert (report.rule_counts, report.status) == ({"modest tip": 1}, "PASSED")


def test_empty_input_passes(spark):
    report = check(create_source_df(spark), "Bronze")
    assert (report.total_rows, report.status) == (0, "PASSED")
    assert set(report.null_counts.values()) == {0}


def test_missing_columns_are_skipped_with_warning(spark, caplog):
    report = check(spark.range(3), "Gold", ["total_trips"])
    assert report == QualityReport("Gold", total_rows=3)
    assert "total_trips" in caplog.text


def test_empty_column_list_does_not_fall_back_to_defaults(spark):
    assert check(spark.range(3), "Bronze", []) == QualityReport("Bronze", total_rows=3)
    assert (
        check(create_source_df(spark, trip(pickup=None)), "Bronze", []).status
        == "PASSED"
    )


def test_unknown_layer_defaults_to_silver_columns(spark):
    report = check(create_source_df(spark, trip(fare_amount=None)), "bronze")
    assert set(report.null_counts) == {
        "passenger_count",
        "trip_distance",
        "total_amount",
    }


def test_columns_of_any_name_and_type_can_be_checked(spark):
    df = create_local_df(
        spark,
        [("NaN", NAN, Decimal(1), [1], "-3"), (None, 1.0, None, None, "junk")],
        "`a.b` string, Ratio float, price decimal(5, 2), tags array<int>, total_amount string",
    )
    report = check(df, "Any", ["a.b", "ratio", "price", "tags", "tags"])
    assert report.null_counts == {"a.b": 1, "ratio": 1, "price": 1, "tags": 1}
    assert report.range_counts == {"total_amount": 1}


def test_file_check_cast_failure_counts_match_detailed_report(spark, odd_dir):
    text_df = read_table(spark, odd_dir, "text_trips")
    cast_checks_df = quality.run_file_checks(text_df).filter(
        col("check_name") == "bad_cast"
    )
    assert_rows_equal(
        cast_checks_df.select("file_month", "column_name", "bad_rows"),
        quality.count_cast_failures(text_df).select(
            "file_month", "column_name", "bad_cast_rows"
        ),
    )
