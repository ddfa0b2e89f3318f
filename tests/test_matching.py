"""Tests for matching rows by value."""

from __future__ import annotations

import pytest

from meterlake.operators.matching import MAX_BROADCAST_ROWS, find_distinct_new_rows
from meterlake.sources.tables import create_local_df
from tests.builders import NAN
from tests.compare import assert_rows_equal


@pytest.mark.parametrize("count", [6, MAX_BROADCAST_ROWS + 1], ids=["few", "many"])
def test_finds_same_new_rows_with_and_without_broadcast(spark, count):
    existing = [(1.0, None), (NAN, NAN), (0.0, 5.0), (9.0, 9.0)] * 2
    # Hash collision: (None, 1.0) hashes like the existing (1.0, None) but is a different row.
    candidates = [
        (1.0, None),
        (None, 1.0),
        (NAN, NAN),
        (-0.0, 5.0),
        (2.0, 2.0),
        (2.0, 2.0),
    ]
    dfs = (
        create_local_df(spark, rows, "a double, b double")
        for rows in (candidates, existing)
    )
    assert_rows_equal(find_distinct_new_rows(*dfs, count), [(None, 1.0), (2.0, 2.0)])
