"""Tip reports. These take ``clean_trips`` output because Silver has no ``payment_type``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, when

from meterlake.functions.numbers import finite
from meterlake.schemas import PICKUP_MONTH_COLUMNS


def rates_by_payment(trips: DataFrame) -> DataFrame:
    """Compute tip metrics per month and payment type.

    Cash tips aren't recorded, which biases the overall average downward. A trip counts toward
    ``rated_trips`` if it has a positive fare and a non-negative tip, both finite.
    """
    has_valid_amounts = (finite("fare_amount") > 0) & (finite("tip_amount") >= 0)
    tip, fare = (
        when(has_valid_amounts, col(name)) for name in ("tip_amount", "fare_amount")
    )
    group_keys = (*PICKUP_MONTH_COLUMNS, "payment_type")
    tip_stats = trips.groupBy(*group_keys).agg(
        count("*").alias("total_trips"),
        count(tip).alias("rated_trips"),
        count_if(tip > 0).alias("tipped_trips"),
        avg(tip).alias("avg_tip_amount"),
        (F.sum(tip) / F.sum(fare)).alias("tip_rate"),
    )
    trip_share = col("total_trips") / F.sum("total_trips").over(
        Window.partitionBy(*PICKUP_MONTH_COLUMNS)
    )
    return tip_stats.select(
        *(*group_keys, "total_trips", trip_share.alias("trip_share")),
        *("rated_trips", "tipped_trips", "avg_tip_amount", "tip_rate"),
    )
