"""Audits of data quality and reporting gaps per meter vendor."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    lead,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
)

from meterlake.functions import rules
from meterlake.functions.numbers import finite, itemized_total
from meterlake.functions.times import DAY_MICROS, MINUTE_MICROS, SECOND_MICROS, floor_to
from meterlake.operators.cleaning import standardize
from meterlake.operators.ranking import top_n_per_group
from meterlake.schemas import DROPOFF_COL, FILE_MONTH_COLUMNS, PICKUP_COL
from meterlake.sources.scratch import checkpoint_eagerly, written

HALF_A_CENT = 0.005

_PERIOD_MICROS = 5 * MINUTE_MICROS


def scorecard(source: DataFrame) -> DataFrame:
    """Count rows that pass cleaning and rows that violate each rule, per file and vendor."""
    violations = {
        "bad_passenger_rows": ~rules.has_passengers(),
        "bad_distance_rows": ~rules.has_distance(),
        "bad_total_rows": ~rules.has_total(),
        "off_month_rows": ~rules.in_file_month(),
        "backward_rows": col(DROPOFF_COL) < col(PICKUP_COL),
        "mismatch_rows": F.abs(finite("total_amount") - finite(itemized_total()))
        > HALF_A_CENT,
    }
    total_rows = F.count("*")
    passed_rows = count_if(rules.is_valid_trip())
    return (
        standardize(source)
        .groupBy(*FILE_MONTH_COLUMNS, "vendorid")
        .agg(
            total_rows.alias("total_rows"),
            passed_rows.alias("passed_rows"),
            (passed_rows / total_rows).alias("pass_rate"),
            *(
                count_if(condition).alias(name)
                for name, condition in violations.items()
            ),
        )
    )


def longest_gaps(trips: DataFrame, count: int = 10) -> DataFrame:
    """Return each vendor's ``count`` longest gaps between consecutive pickups.

    Trips can be heavily skewed toward one vendor, so its pickups are never sorted as a whole. Each
    five-minute period is aggregated to its first and last pickup, which gives all gaps between
    periods. Individual pickups are shuffled only for periods that could contain a longer gap.
    """
    pickups = (
        trips.dropna(subset="vendorid")
        .select(
            "vendorid",
            *(unix_micros(PICKUP_COL).alias(bound) for bound in ("first", "last")),
        )
        .withColumn("period", floor_to(col("first"), _PERIOD_MICROS))
    )
    periods = checkpoint_eagerly(_aggregate_pickup_spans(pickups, "period"))
    periods = periods.withColumn("day", floor_to(col("period"), DAY_MICROS))
    inter_period_gaps = _find_gaps(periods, "day").union(
        _find_gaps(_aggregate_pickup_spans(periods, "day"))
    )
    candidate_gaps = checkpoint_eagerly(_get_longest_gaps(inter_period_gaps, count))

    gap_thresholds = candidate_gaps.filter(col("gap_rank") == count).select(
        "vendorid", "length"
    )
    candidate_periods = (
        periods.join(gap_thresholds, "vendorid", "left")
        .filter(col("last") - col("first") >= coalesce("length", lit(1)))
        .select("vendorid", "period")
    )
    candidate_periods = written(candidate_periods, "busy-periods")
    intra_period_gaps = _find_gaps(
        pickups.join(
            candidate_periods, candidate_periods.columns, "left_semi"
        ).distinct(),
        "period",
    )
    return _get_longest_gaps(
        candidate_gaps.drop("gap_rank").unionByName(intra_period_gaps), count
    ).select(
        "vendorid",
        "gap_rank",
        timestamp_micros("start").alias("gap_start"),
        timestamp_micros(col("start") + col("length")).alias("gap_end"),
        (col("length") / SECOND_MICROS).alias("gap_seconds"),
    )


def silent_days(trips: DataFrame) -> DataFrame:
    """Find days with no trips in each vendor's active date range and estimate the missing trips.

    The estimate is the vendor's daily average times ``demand_level``, the ratio of the other
    vendors' trips that day to their combined daily averages. If no vendor reported, it falls back
    to the daily average.
    """
    daily_counts = (
        trips.dropna(subset="vendorid").groupBy("vendorid", "pickup_date").count()
    )
    vendor_window = Window.partitionBy("vendorid")
    window_columns = {
        "usual_trips": avg("count").over(vendor_window),
        "resumed": lead("pickup_date").over(vendor_window.orderBy("pickup_date")),
    }
    daily_counts = checkpoint_eagerly(daily_counts.withColumns(window_columns))
    demand_level = (F.sum("count") / F.sum("usual_trips")).alias("demand_level")
    missing_dates = explode(
        sequence(date_add("pickup_date", 1), date_sub("resumed", 1))
    )
    return (
        daily_counts.filter(datediff("resumed", "pickup_date") > 1)
        .select("vendorid", missing_dates.alias("pickup_date"), "usual_trips")
        .join(
            daily_counts.groupBy("pickup_date").agg(demand_level), "pickup_date", "left"
        )
        .select("vendorid", "pickup_date", "usual_trips", "demand_level")
        .withColumn(
            "missing_trips", col("usual_trips") * coalesce("demand_level", lit(1))
        )
    )


def _aggregate_pickup_spans(spans: DataFrame, period_col: str) -> DataFrame:
    """Aggregate spans to the ``first`` and ``last`` pickup per vendor and ``period_col``."""
    bounds = (F.min("first").alias("first"), F.max("last").alias("last"))
    return spans.groupBy("vendorid", period_col).agg(*bounds)


def _find_gaps(spans: DataFrame, *partition_columns: str) -> DataFrame:
    """Return the ``start`` and ``length`` of each gap between consecutive spans."""
    next_start = lead("first").over(
        Window.partitionBy("vendorid", *partition_columns).orderBy("first")
    )
    length = (next_start - col("last")).alias("length")
    return spans.select("vendorid", col("last").alias("start"), length).dropna(
        subset="length"
    )


def _get_longest_gaps(gaps: DataFrame, count: int) -> DataFrame:
    return top_n_per_group(
        gaps, ["vendorid"], [desc("length"), "start"], count, "gap_rank"
    )
