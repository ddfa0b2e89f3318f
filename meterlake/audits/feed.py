"""Audits of vendor feed latency and of late data dropped by streaming watermarks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    struct,
    unix_micros,
    when,
)

from meterlake.functions import rules
from meterlake.functions.times import HOUR_MICROS, SECOND_MICROS, floor_to
from meterlake.operators.cleaning import standardize
from meterlake.operators.ranking import exact_percentiles
from meterlake.schemas import DROPOFF_COL, PICKUP_COL, SOURCE_COLUMNS
from meterlake.sources.scratch import written
from meterlake.streaming.windows import SLIDE_MICROS

LATENESS_HOURS = (0, 1, 2, 6, 24, 72, 168, 336, 720)


def compute_vendor_delays(
    feed: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute distinct record counts, resent record counts and delay percentiles per vendor.

    Delay is the time from dropoff to first receipt, in whole seconds. A record received before its
    pickup time indicates clock skew and is excluded from the percentiles.
    """
    records = (
        standardize(feed)
        .groupBy(*SOURCE_COLUMNS)
        .agg(
            count("*").alias("copies"),
            F.min("received_at").cast("timestamp").alias("received"),
        )
    )
    is_clock_ahead = coalesce(col(PICKUP_COL) > col("received"), lit(False))
    delay = floor((unix_micros("received") - unix_micros(DROPOFF_COL)) / SECOND_MICROS)
    count_exprs = {
        "records": count("*"),
        "resent_records": count_if(col("copies") > 1),
        "clock_ahead_records": count_if(is_clock_ahead),
    }
    # Wrap the vendor id in a struct to make the join key null-safe.
    keys = struct("vendorid").alias("vendor"), when(~is_clock_ahead, delay).alias(
        "delay"
    )
    histogram = records.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    histogram = written(histogram, "delays")

    percentile_columns = {
        f"p{percentile}_seconds": percentile for percentile in percentiles
    }
    delays = exact_percentiles(
        histogram, ["vendor"], "delay", percentile_columns, copies="records"
    )
    totals = histogram.groupBy("vendor").agg(
        *(F.sum(name).alias(name) for name in count_exprs)
    )
    return totals.join(delays, "vendor", "left").select(
        "vendor.vendorid", *count_exprs, *percentile_columns
    )


def compute_lateness_curve(
    feed: DataFrame, lateness_hours: Sequence[int] = LATENESS_HOURS
) -> DataFrame:
    """Count the trips ``close_zone_windows`` treats as late for each value in ``lateness_hours``.

    Trips are pre-aggregated by delivery and half-hour slot, so one scan covers all thresholds.
    """
    pickup_micros = unix_micros(PICKUP_COL)
    first_window_end = (floor_to(pickup_micros, SLIDE_MICROS) + SLIDE_MICROS).alias(
        "first_end"
    )
    slots = written(
        standardize(feed)
        .filter(rules.is_valid_feed_trip() & col("pulocationid").isNotNull())
        .groupBy("delivered_at", first_window_end)
        .agg(count("*").alias("trips"), F.max(pickup_micros).alias("latest")),
        "delivered-slots",
    )
    preceding_window = Window.orderBy("delivered_at").rowsBetween(
        Window.unboundedPreceding, -1
    )
    deliveries = slots.groupBy("delivered_at").agg(F.max("latest").alias("latest"))
    max_event_times = deliveries.select(
        "delivered_at", F.max("latest").over(preceding_window).alias("known")
    )

    watermark = col("known") - col("lateness_hours").cast("bigint") * HOUR_MICROS
    late_count = F.sum(when(col("first_end") <= watermark, col("trips")).otherwise(0))
    return (
        slots.join(max_event_times, "delivered_at")
        .withColumn("lateness_hours", explode(lit(list(lateness_hours))))
        .groupBy("lateness_hours")
        .agg(
            late_count.alias("late_trips"),
            (late_count / F.sum("trips")).alias("late_share"),
        )
    )
