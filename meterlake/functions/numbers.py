"""Arithmetic over meter values, which may be null, NaN or infinite."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from meterlake.schemas import CHARGE_COLUMNS


def is_finite(value: Column | str) -> Column:
    """Check whether the value is finite, returning null for null input.

    Spark orders NaN above infinity, so the comparison is also false for NaN.
    """
    return F.abs(value) < float("inf")


def finite(value: Column | str) -> Column:
    """Replace non-finite values with null so that aggregations skip them."""
    value = col(value) if isinstance(value, str) else value
    return when(is_finite(value), value)


def finite_sum(value: Column | str) -> Column:
    """Sum the finite values in a group, returning 0 if there are none."""
    return coalesce(F.sum(finite(value)), lit(0.0))


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of ``columns``."""
    return reduce(operator.add, columns)


def itemized_total() -> Column:
    """Return the expected ``total_amount``: the sum of the charges, treating nulls as 0."""
    return sum_columns(coalesce(charge_col, lit(0.0)) for charge_col in CHARGE_COLUMNS)
