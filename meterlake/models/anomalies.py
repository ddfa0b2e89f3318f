"""Score trips for meter faults and fraud.

Each trip is compared with a peer group on several *signals*: distance against its route, pace
against the hour, fare against the month's tariff, and so on. A group's baseline is its median, with
a spread derived from the interquartile range, so both are robust to outliers in the training data.
Deviations are robust z-scores. Groups too small for reliable quartiles fall back to a coarser
group, and ultimately to all trips, so every trip is scored.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    element_at,
    first,
    greatest,
    inline,
    isnull,
    least,
    lit,
    log,
    posexplode,
    rint,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from meterlake.functions import rules
from meterlake.functions.numbers import sum_columns, finite, is_finite, itemized_total
from meterlake.functions.times import is_weekend, month_index
from meterlake.models.tariff import METERED_RATE_CODE, monthly_tariffs
from meterlake.operators.cleaning import clean_trips, enrich, standardize
from meterlake.operators.matching import broadcast_if_small
from meterlake.operators.ranking import exact_percentiles
from meterlake.schemas import (
    FILE_MONTH_COLUMNS,
    DURATION_COL,
    PICKUP_MONTH_COLUMNS,
    ROUTE_COLUMNS,
    SOURCE_COLUMNS,
)
from meterlake.sources.scratch import written

ANOMALY_THRESHOLD = 6.0

# Deviation assigned to a missing or invalid required value. Also the cap on any deviation.
FAULT_DEVIATION = 25.0

# Smaller groups fall back to a coarser group, since outliers could determine their quartiles.
_MIN_TRIPS_FOR_QUARTILES = 8

# Pace is compared within distance bands. The outer bands are open-ended (below 0.5 and above 6
# miles), so that extreme distances can't form a band of their own.
_DISTANCE_BANDS = (-2, 4)

_IQR_IN_SIGMAS = 1.349

# Histogram bin width, as a fraction of the signal's minimum spread.
_RESOLUTION = 0.25

_BASELINE_SCHEMA = "struct<centre: double, spread: double>"


class Signal(NamedTuple):
    """A ``value`` that is compared across trips with the same ``group`` key.

    Fallback groups use successively shorter prefixes of ``group``. ``least_spread`` is a floor on
    the spread, so that low-variance groups don't inflate small differences. A missing value counts
    as a fault if the signal is ``required``, and is ignored otherwise.
    """

    value: Column
    group: tuple[Column | str, ...]
    least_spread: float
    required: bool = True

    def group_keys(self) -> Column:
        """Return an array with one hash key per grouping level, coarsest first."""
        prefixes = (self.group[:depth] for depth in range(len(self.group) + 1))
        # xxhash64 skips nulls, so also hash a null indicator for each column.
        return array(
            *(xxhash64(lit(0), *cols, *map(isnull, cols)) for cols in prefixes)
        )


class AnomalyModel(NamedTuple):
    """The fitted tariffs and a baseline ``norm`` (centre and spread) per signal and group."""

    tariffs: DataFrame
    norms: DataFrame


def build_signals() -> dict[str, Signal]:
    """Return the signals by name, defined over enriched trips joined to their month's tariff."""
    miles = col("trip_distance")
    minutes = col(DURATION_COL)
    fare = col("fare_amount")
    expected_fare = (
        col("base_fare") + col("per_mile") * miles + col("per_minute") * minutes
    )
    is_metered = coalesce("rate_code", lit(METERED_RATE_CODE)) == METERED_RATE_CODE
    reference_fare = when(is_metered & (expected_fare > 0), expected_fare).otherwise(
        1.0
    )
    weekend = is_weekend(col("pickup_dayofweek")).cast("int")
    total_residual = when(rules.has_total(), col("total_amount") - itemized_total())
    min_band, max_band = map(lit, _DISTANCE_BANDS)
    distance_band = least(greatest(rint(log(miles) * 2), min_band), max_band)
    time_slot = weekend * 24 + col("pickup_hour")
    return {
        "clock": Signal(
            month_index(*FILE_MONTH_COLUMNS) - month_index(*PICKUP_MONTH_COLUMNS),
            (),
            1.0,
        ),
        "distance": Signal(log(miles), ROUTE_COLUMNS, 0.25),
        "pace": Signal(log(minutes) - log(miles), (distance_band, time_slot), 0.2),
        "fare": Signal(
            log(fare / reference_fare),
            ("rate_code", month_index(*FILE_MONTH_COLUMNS)),
            0.08,
        ),
        "total": Signal(total_residual, (isnull("congestion_fee").cast("int"),), 0.5),
        "tip": Signal(
            try_divide("tip_amount", fare), ("payment_type",), 0.1, required=False
        ),
        "passengers": Signal(col("passenger_count"), (), 1.5, required=False),
    }


def fit_anomaly_model(trips: DataFrame) -> AnomalyModel:
    """Fit tariffs and baselines to ``clean_trips`` output. Size scales with zones and months."""
    price_cols = ("base_fare", "per_mile", "per_minute")
    tariffs_df = (
        monthly_tariffs(trips)
        .select(*PICKUP_MONTH_COLUMNS, *price_cols)
        .toDF(*FILE_MONTH_COLUMNS, *price_cols)
    )
    tariffs_df = written(tariffs_df, "tariffs")
    tariffs_df = broadcast_if_small(tariffs_df, tariffs_df.count())
    signal_structs = [
        struct(
            lit(signal_id).alias("signal"),
            signal.group_keys().alias("groups"),
            rint(signal.value / (signal.least_spread * _RESOLUTION)).alias("steps"),
        )
        for signal_id, signal in enumerate(build_signals().values())
    ]
    values_df = trips.join(tariffs_df, list(FILE_MONTH_COLUMNS), "left").select(
        inline(array(*signal_structs))
    )
    histogram_df = (
        values_df.filter(is_finite("steps"))
        .groupBy("signal", "groups", "steps")
        .count()
    )
    quartiles_df = exact_percentiles(
        histogram_df.select("*", posexplode("groups").alias("depth", "group")),
        ["signal", "depth", "group"],
        "steps",
        {"lower": 25, "middle": 50, "upper": 75},
        copies="count",
    )
    spread = (col("upper") - col("lower")) * _RESOLUTION / _IQR_IN_SIGMAS
    # Centre and spread are in units of the signal's minimum spread.
    baseline = struct(
        (col("middle") * _RESOLUTION).alias("centre"),
        greatest(spread, lit(1.0)).alias("spread"),
    )
    eligible_df = quartiles_df.filter(
        f"depth = 0 OR value_count >= {_MIN_TRIPS_FOR_QUARTILES}"
    )
    baselines_df = eligible_df.select(
        "signal", "depth", "group", baseline.alias("norm")
    )
    return AnomalyModel(tariffs_df, written(baselines_df, "trip-norms"))


def score(model: AnomalyModel, source: DataFrame) -> DataFrame:
    """Score every row of ``source``, including rows that cleaning would drop.

    ``anomaly_score`` is the L2 norm of the deviations, ``is_anomaly`` flags scores of at least
    ``ANOMALY_THRESHOLD``, and ``main_signal`` names the signal with the largest deviation.
    """
    signals = build_signals()
    output_cols = (*FILE_MONTH_COLUMNS, *SOURCE_COLUMNS)
    scaled_values = array(
        *(signal.value / signal.least_spread for signal in signals.values())
    )
    features_df = (
        enrich(standardize(source))
        .join(model.tariffs, list(FILE_MONTH_COLUMNS), "left")
        .select(
            struct(*output_cols).alias("trip"),
            # Higher-order functions don't support whole-stage codegen. Using one here keeps the
            # signals and joins from compiling into one method too large for the JVM to optimize.
            transform(scaled_values, finite).alias("values"),
            array(*(signal.group_keys() for signal in signals.values())).alias(
                "groups"
            ),
        )
    )
    level_stats = (
        model.norms.groupBy("signal", "depth")
        .agg(F.count("*"), first("norm"))
        .collect()
    )
    group_counts = {
        (signal_id, depth): count for signal_id, depth, count, _ in level_stats
    }
    global_baselines = {
        signal_id: baseline
        for signal_id, depth, _, baseline in level_stats
        if depth == 0
    }
    deviations = []
    for signal_id, (name, signal) in enumerate(signals.items()):
        baseline = struct(
            *map(lit, global_baselines.get(signal_id, (None, None)))
        ).cast(_BASELINE_SCHEMA)
        for depth in range(1, len(signal.group) + 1):
            baselines_df = model.norms.filter(
                f"signal = {signal_id} AND depth = {depth}"
            )
            baselines_df = baselines_df.select(
                "group", col("norm").alias(f"{name}_{depth}")
            )
            baselines_df = broadcast_if_small(
                baselines_df, group_counts.get((signal_id, depth), 0)
            )
            join_condition = col("groups")[signal_id][depth] == col("group")
            features_df = features_df.join(baselines_df, join_condition, "left").drop(
                "group"
            )
            baseline = coalesce(f"{name}_{depth}", baseline)
        deviations.append(
            _robust_z_score(col("values")[signal_id], baseline, signal).alias(name)
        )
    anomaly_score = sqrt(sum_columns(col(name) * col(name) for name in signals))
    main_signal_index = array_position(array(*signals), greatest(*signals)).cast("int")
    return features_df.select("trip", *deviations).select(
        "trip.*",
        anomaly_score.alias("anomaly_score"),
        (anomaly_score >= ANOMALY_THRESHOLD).alias("is_anomaly"),
        element_at(lit(list(signals)), main_signal_index).alias("main_signal"),
    )


def learn_and_score(source: DataFrame) -> DataFrame:
    """Fit the model to the clean trips in ``source``, then score every row of ``source``."""
    return score(fit_anomaly_model(clean_trips(source)), source)


def _robust_z_score(value: Column, baseline: Column, signal: Signal) -> Column:
    """Return the capped absolute robust z-score, defaulting to 0 if there was no training data."""
    z_score = coalesce(F.abs(value - baseline["centre"]) / baseline["spread"], lit(0.0))
    missing_score = FAULT_DEVIATION if signal.required else 0.0
    return when(value.isNull(), missing_score).otherwise(
        least(z_score, lit(FAULT_DEVIATION))
    )
