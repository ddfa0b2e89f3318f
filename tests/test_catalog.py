"""Tests for the lake's catalog tables and the warehouse."""

from __future__ import annotations

import pytest

from meterlake import Lake
from meterlake.operators.cleaning import clean_trips
from meterlake.operators.summaries import DAILY_SUMMARY, HOURLY_DEMAND
from meterlake.plans import warehouse
from meterlake.plans.gold import store_summaries
from meterlake.plans.silver import store_clean_trips
from meterlake.schemas import PICKUP_MONTH_COLUMNS, to_ddl
from meterlake.sources.tables import create_local_df
from tests.builders import FEBRUARY, JANUARY, create_source_df, trip


def make_lake_with_same_names(lake, root):
    names = {
        "catalog_database": lake.catalog_database,
        "warehouse_schema": lake.warehouse_schema,
    }
    return Lake(lake.spark, str(root), **names)


def store_gold(lake, *rows):
    store_summaries(lake, clean_trips(create_source_df(lake.spark, *rows)), [FEBRUARY])


def count_summary_trips(lake, summary):
    return sum(
        row.total_trips
        for row in warehouse.read_warehouse(lake, summary.name).collect()
    )


def test_failed_table_load_preserves_rows_and_does_not_block_other_tables(spark, lake):
    store_gold(lake, trip())
    warehouse.load_warehouse_month(lake, 2024, 2)
    store_gold(lake, trip(), trip())
    invalid_hour_df = create_local_df(
        spark, [(2024, 2, 7, 24, 1, 1.0, 1.0)], to_ddl(HOURLY_DEMAND.types)
    )
    lake.gold(HOURLY_DEMAND).append(invalid_hour_df, [FEBRUARY])
    with pytest.raises(Exception, match="pickup_hour BETWEEN 0 AND 23"):
        warehouse.load_warehouse_month(lake, 2024, 2)
    assert (
        count_summary_trips(lake, DAILY_SUMMARY),
        count_summary_trips(lake, HOURLY_DEMAND),
    ) == (2, 1)


def test_load_rejects_unknown_tables_and_missing_months(lake):
    store_gold(lake, trip())
    warehouse.set_up_warehouse(lake)
    with pytest.raises(ValueError, match="weekly_summary"):
        warehouse.load_table_month(lake, "weekly_summary", 2024, 2)
    with pytest.raises(FileNotFoundError, match="2024-01"):
        warehouse.load_table(lake, DAILY_SUMMARY.name, [JANUARY, FEBRUARY])
    assert count_summary_trips(lake, DAILY_SUMMARY) == 0
    warehouse.load_table_month(lake, DAILY_SUMMARY.name, 2024, 2)
    assert (
        count_summary_trips(lake, DAILY_SUMMARY),
        count_summary_trips(lake, HOURLY_DEMAND),
    ) == (1, 0)


def test_setup_rejects_warehouse_owned_by_another_lake(lake, tmp_path):
    warehouse.set_up_warehouse(lake)
    with pytest.raises(ValueError, match="is not stored in"):
        warehouse.set_up_warehouse(make_lake_with_same_names(lake, tmp_path))


def test_warehouse_recovers_after_catalog_loss(spark, lake, tmp_path):
    original_lake = make_lake_with_same_names(lake, tmp_path)
    store_gold(original_lake, trip())
    warehouse.load_warehouse_month(original_lake, 2024, 2)
    recovered_lake = make_lake_with_same_names(Lake.scratch(spark), tmp_path)
    warehouse.set_up_warehouse(recovered_lake)
    assert count_summary_trips(recovered_lake, HOURLY_DEMAND) == 1
