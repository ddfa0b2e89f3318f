"""Tests that Spark's physical plans have the properties the jobs need to scale."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from meterlake.audits import queries as audits
from meterlake.models import queries as models
from meterlake.months import SourceFile
from meterlake.operators import queries as operators
from meterlake.operators.matching import broadcast_if_small
from meterlake.operators.quality import Faults
from meterlake.plans.trials import create_silver_lake, create_table_feed
from meterlake.reports import queries as reports
from meterlake.sources.tables import read_table
from tests.builders import FEBRUARY, feed

# Maximum number of shuffles allowed for each single-scan query.
EXPECTED_SHUFFLES = {
    operators.silver_trips: 0,
    operators.silver_from_text: 0,
    operators.gold_daily_summary: 1,
    operators.gold_hourly_demand: 1,
    operators.qc_bronze_report: 1,
    operators.qc_silver_report: 1,
    operators.qc_business_rules: 1,
    operators.qc_bad_casts: 1,
    audits.duplicate_trips: 1,
    audits.vendor_quality_scorecard: 1,
    audits.column_profile: 2,
    reports.gold_rollup: 2,
    reports.zone_hourly_balance: 1,
    reports.peak_trips_in_progress: 3,
    reports.minimum_fleet_size: 4,
    models.fare_regression: 1,
}


def explain_plan(df, mode="formatted"):
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def count_plan_nodes(plan, name):
    return len(re.findall(rf"^\(\d+\) {name}", plan, re.MULTILINE))


@pytest.mark.parametrize("query", EXPECTED_SHUFFLES, ids=lambda query: query.__name__)
def test_plan_has_single_scan_bounded_shuffles_and_no_python_udfs(
    spark, small_dir, query
):
    plan = explain_plan(query(spark, small_dir))
    assert count_plan_nodes(plan, "Scan parquet") == 1
    assert count_plan_nodes(plan, "Exchange") <= EXPECTED_SHUFFLES[query]
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python|meter_note", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = explain_plan(operators.gold_hourly_demand(spark, small_dir))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(passenger_count,1.0\)", plan
    )
    assert "pulocationid" not in plan and "tip_amount" not in plan


def test_summary_pushes_down_month_filter(spark, small_dir):
    february_df = operators.gold_daily_summary(spark, small_dir).filter(
        "pickup_month = 2"
    )
    assert re.search(
        r"PushedFilters: .*EqualTo\(file_month,2\)", explain_plan(february_df)
    )


def test_each_text_value_is_parsed_once(spark, small_dir):
    assert (
        explain_plan(operators.silver_from_text(spark, small_dir)).count("RLIKE") == 10
    )


def test_landing_pushes_down_month_filter(spark, small_dir):
    (february_df,) = create_table_feed(spark, small_dir).read([SourceFile(FEBRUARY)])
    assert re.search(
        r"PushedFilters: .*EqualTo\(file_month,2\)", explain_plan(february_df)
    )


def test_month_read_lists_only_files_in_its_partition(spark, small_dir):
    files = create_silver_lake(spark, small_dir).silver.read([FEBRUARY]).inputFiles()
    assert files and all("/pickup_year=2024/pickup_month=2/" in file for file in files)


def test_only_trips_with_reversals_are_grouped_by_value(spark, small_dir):
    plan = explain_plan(audits.reversed_charges(spark, small_dir))
    assert (
        count_plan_nodes(plan, "BroadcastHashJoin") == 1
        and count_plan_nodes(plan, "Exchange") == 2
    )
    assert not re.search(r"hashpartitioning\(.*tpep_pickup_datetime#", plan)


def test_percentiles_shuffle_values_by_band_at_most_once(spark, small_dir):
    plan = explain_plan(reports.route_duration_percentiles(spark, small_dir))
    band_shuffles = re.findall(
        r"Input .*seconds#.*\nArguments: hashpartitioning\(.*band#", plan
    )
    assert len(band_shuffles) == 1 and "REPARTITION_BY_COL" not in plan


@pytest.mark.parametrize("table", ["raw_trips", "reissued_trips", "text_trips"])
def test_flagged_rows_codegen_stays_below_jit_method_size_limit(
    spark, small_dir, table
):
    plan = explain_plan(
        Faults.among([read_table(spark, small_dir, table)]).rows, "codegen"
    )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan))) < 8000


def test_top_routes_applies_partial_limit_before_shuffle(spark, small_dir):
    assert re.search(
        r"row_number\(\), 20, Partial",
        explain_plan(reports.top_routes(spark, small_dir)),
    )


@pytest.mark.parametrize(
    "query", [audits.route_fare_outliers, models.trip_anomaly_scores]
)
def test_small_lookup_joins_avoid_shuffle_with_auto_broadcast_disabled(
    spark, small_dir, query
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    assert count_plan_nodes(explain_plan(query(session, small_dir)), "Exchange") == 0


def test_lookup_above_row_limit_is_not_broadcast(spark):
    lookup_df = broadcast_if_small(spark.range(10**9), 10**9)
    assert "Broadcast" not in explain_plan(spark.range(10**10).join(lookup_df, "id"))
