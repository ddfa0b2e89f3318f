"""Estimate each month's effective tariff by least squares regression on its metered trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    greatest,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from meterlake.functions.rules import is_plausible
from meterlake.schemas import DURATION_COL, PICKUP_MONTH_COLUMNS

METERED_RATE_CODE = 1
MAX_METERED_FARE = 500

# Miles and minutes are treated as collinear if 1 - correlation^2 is within floating-point error.
_COLLINEARITY_TOLERANCE = 1e-12


def monthly_tariffs(trips: DataFrame, min_trips: int = 10) -> DataFrame:
    """Fit ``fare = base_fare + per_mile * miles + per_minute * minutes`` for every month at once.

    One aggregation computes each month's means and covariances, from which the coefficients are
    solved in closed form. The fit is null if miles and minutes are collinear or either is constant.
    """
    fare_col = "fare_amount"
    miles_col = "trip_distance"
    metered_df = trips.filter(
        (col("rate_code") == METERED_RATE_CODE)
        & is_plausible()
        & (col(fare_col) > 0)
        & (col(fare_col) <= MAX_METERED_FARE)
    )
    moments_df = metered_df.groupBy(*PICKUP_MONTH_COLUMNS).agg(
        count("*").alias("total_trips"),
        *(avg(name).alias(name) for name in (fare_col, miles_col, DURATION_COL)),
        var_pop(fare_col).alias("fare_fare"),
        var_pop(miles_col).alias("miles_miles"),
        var_pop(DURATION_COL).alias("minutes_minutes"),
        covar_pop(miles_col, DURATION_COL).alias("miles_minutes"),
        covar_pop(fare_col, miles_col).alias("fare_miles"),
        covar_pop(fare_col, DURATION_COL).alias("fare_minutes"),
        (
            (F.min(miles_col) < F.max(miles_col))
            & (F.min(DURATION_COL) < F.max(DURATION_COL))
        ).alias("both_vary"),
    )
    variance_product = col("miles_miles") * col("minutes_minutes")
    determinant = variance_product - col("miles_minutes") ** 2
    has_unique_solution = col("both_vary") & (
        determinant > variance_product * _COLLINEARITY_TOLERANCE
    )

    def solve_coefficient(feature: str, other_feature: str) -> Column:
        direct_term = col(f"fare_{feature}") * col(f"{other_feature}_{other_feature}")
        cross_term = col(f"fare_{other_feature}") * col("miles_minutes")
        return when(
            has_unique_solution, try_divide(direct_term - cross_term, determinant)
        )

    per_mile = solve_coefficient("miles", "minutes")
    per_minute = solve_coefficient("minutes", "miles")
    base_fare = (
        col(fare_col) - per_mile * col(miles_col) - per_minute * col(DURATION_COL)
    )
    explained_variance = per_mile * col("fare_miles") + per_minute * col("fare_minutes")
    residual_variance = greatest(col("fare_fare") - explained_variance, lit(0.0))
    return moments_df.filter(col("total_trips") >= min_trips).select(
        *PICKUP_MONTH_COLUMNS,
        "total_trips",
        base_fare.alias("base_fare"),
        per_mile.alias("per_mile"),
        per_minute.alias("per_minute"),
        when(has_unique_solution, sqrt(residual_variance)).alias("rmse"),
    )
