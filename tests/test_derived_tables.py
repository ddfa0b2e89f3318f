"""Tests for trip history, recovered trips and the star schema."""

from __future__ import annotations
from meterlake.plans import queries, star
from meterlake.plans.trip_history import read_as_of, update_history
from meterlake.sources.tables import read_table
from meterlake.sqltext import build_statement
from tests.builders import feed, trip
from tests.compare import assert_matches_sql, to_tuples

JANUARY_TRIP = trip("2024-01-10 08:00:00")


def test_fact_table_has_one_row_per_trip_with_consistent_surrogate_keys(
    spark, data_dir
):
    facts_df = queries.warehouse_star_load(spark, data_dir)
    key_columns = [name for name in facts_df.columns if name.endswith("_key")]
    assert_matches_sql(
        facts_df.drop(*key_columns),
        data_dir,
        build_statement("meterlake.plans", "described_facts"),
    )
    assert (
        facts_df.dropna(subset=key_columns).select("trip_key").distinct().count()
        == facts_df.count()
    )
    zone_keys_df = facts_df.select("pickup_zone_key", "pulocationid")
    zone_keys_df = zone_keys_df.union(
        facts_df.select("dropoff_zone_key", "dolocationid")
    )
    for keys_df in (
        zone_keys_df,
        facts_df["vendor_key", "vendorid"],
        facts_df["payment_key", "payment_type"],
    ):
        key_pairs = to_tuples(keys_df.distinct())
        assert (
            len(key_pairs) == len(dict(key_pairs)) == len(set(dict(key_pairs).values()))
        )
