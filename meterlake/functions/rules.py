"""Validation rules for rows already cast by ``operators.cleaning.standardize``.

Rules never evaluate to null, so every row matches either a rule or its negation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, month, year

from meterlake.functions.casts import INT_LIMIT
from meterlake.functions.times import utc_date
from meterlake.schemas import DURATION_COL, PICKUP_COL

MIN_MINUTES, MAX_MINUTES = 1, 180
MAX_MILES = 100

_HAS_PASSENGERS = f"passenger_count IS NOT NULL AND passenger_count >= 1 AND passenger_count < {INT_LIMIT}"
# NaN > 0 is true in Spark, but Parquet statistics exclude NaN. A plain '> 0' predicate would be
# pushed down and could skip a row group whose only matching values are NaN.
_HAS_DISTANCE = (
    "trip_distance IS NOT NULL AND (trip_distance > 0 OR isnan(trip_distance))"
)
_HAS_TOTAL = "total_amount IS NOT NULL AND (total_amount > 0 OR isnan(total_amount))"
_IS_VALID_TRIP = f"{_HAS_PASSENGERS} AND {_HAS_DISTANCE} AND {_HAS_TOTAL}"


def has_passengers() -> Column:
    """Check that the passenger count truncates to a positive 32-bit integer."""
    return expr(_HAS_PASSENGERS)


def has_distance() -> Column:
    """Check that the distance is positive. NaN is allowed so quality checks can report it."""
    return expr(_HAS_DISTANCE)


def has_total() -> Column:
    """Check that the total amount is positive. NaN is allowed so quality checks can report it."""
    return expr(_HAS_TOTAL)


def is_valid_trip() -> Column:
    """Check that the row passes the passenger count, distance and total amount rules."""
    return expr(_IS_VALID_TRIP)


def in_file_month() -> Column:
    """Check that the pickup falls within the month of the row's source file."""
    pickup_date = utc_date(PICKUP_COL)
    same_month = (year(pickup_date) == col("file_year")) & (
        month(pickup_date) == col("file_month")
    )
    return isnotnull(PICKUP_COL) & same_month


def is_clean() -> Column:
    """Check that the row qualifies for Silver: a valid trip with a pickup in its file's month."""
    return is_valid_trip() & in_file_month()


def is_valid_feed_trip() -> Column:
    """Check that a vendor feed row is a valid trip with a pickup no later than ``received_at``."""
    return is_valid_trip() & coalesce(col(PICKUP_COL) <= col("received_at"), lit(False))


def is_plausible() -> Column:
    """Check that an enriched trip's duration and distance are plausible for model training."""
    minutes = col(DURATION_COL)
    miles = col("trip_distance")
    in_range = minutes.between(MIN_MINUTES, MAX_MINUTES) & (miles <= MAX_MILES)
    return minutes.isNotNull() & miles.isNotNull() & in_range
