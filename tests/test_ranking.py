"""Tests for exact percentiles against a sort-based reference implementation."""

from __future__ import annotations

import random

from meterlake.operators.ranking import exact_percentiles
from meterlake.sources.tables import create_local_df
from tests.compare import assert_rows_equal

PERCENTILES = (1, 25, 50, 99, 100)


def test_percentiles_match_nearest_rank_in_sorted_list(spark):
    rng = random.Random(1)
    groups = {
        "single": [4.0],
        "pair": [1.0, 2.0],
        "ties": [float(rng.randint(-2, 2)) for _ in range(200)] + [-0.0],
        "narrow": [1000 + rng.random() / 1000 for _ in range(500)],
        "wide": [
            rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(500)
        ],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    null_rows = [("pair", None), ("only nulls", None), (None, 1.0)]
    df = create_local_df(spark, rows + null_rows, "name string, value double")
    actual = exact_percentiles(
        df, ["name"], "value", {f"p{p}": p for p in PERCENTILES}
    ).collect()
    expected = [
        (
            name,
            len(values),
            *(sorted(values)[(p * len(values) + 99) // 100 - 1] for p in PERCENTILES),
        )
        for name, values in groups.items()
    ]
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_empty_input_returns_no_groups(spark):
    df = create_local_df(spark, [], "name string, value double")
    assert_rows_equal(exact_percentiles(df, ["name"], "value", {"median": 50}), [])
