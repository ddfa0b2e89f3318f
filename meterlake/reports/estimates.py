"""Low-cost approximate aggregates with known error, using Spark's built-in sketches and sampling."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    rand,
    split,
    struct,
    when,
    xxhash64,
)

from meterlake.functions import rules
from meterlake.functions.numbers import finite, finite_sum
from meterlake.functions.times import month_index, month_label
from meterlake.months import Month
from meterlake.operators.cleaning import standardize
from meterlake.schemas import (
    FILE_MONTH_COLUMNS,
    DURATION_COL,
    PICKUP_MONTH_COLUMNS,
    ROUTE_COLUMNS,
)
from meterlake.sources.lake import Lake
from meterlake.sources.month_table import MonthTable
from meterlake.sources.scratch import checkpoint_eagerly

MEASURES = ("trip_distance", "total_amount", DURATION_COL)

# 2^14 registers: at most 16 KB per month, with a standard error below 1%.
_SKETCH_BITS = 14
_SKETCH_TYPES = {
    **dict.fromkeys(PICKUP_MONTH_COLUMNS, "int"),
    "total_trips": "bigint",
    "routes": "binary",
}


def percentiles(
    trips: DataFrame, percents: Sequence[int] = (50, 90, 99), rank_error: float = 0.001
) -> DataFrame:
    """Estimate monthly percentiles of finite ``MEASURES`` values, with rank error up to ``rank_error``."""
    fractions = [percent / 100 for percent in percents]
    accuracy = math.ceil(1 / rank_error)
    summaries = [
        struct(
            lit(name).alias("measure"),
            count(name).alias("value_count"),
            percentile_approx(name, fractions, accuracy).alias("estimates"),
        )
        for name in MEASURES
    ]
    estimates_by_percent = map_from_arrays(lit(list(percents)), "estimates")
    return (
        trips.withColumns({name: finite(name) for name in MEASURES})
        .groupBy(*PICKUP_MONTH_COLUMNS)
        .agg(array(*summaries).alias("summaries"))
        .select(*PICKUP_MONTH_COLUMNS, inline("summaries"))
        .select("*", explode(estimates_by_percent).alias("pct", "estimate"))
        .select(*PICKUP_MONTH_COLUMNS, "measure", "pct", "value_count", "estimate")
    )


def route_sketches_table(lake: Lake) -> MonthTable:
    """Return the Gold table that stores one HyperLogLog sketch of routes per month."""
    path = f"{lake.folder('gold')}/route_sketches"
    return MonthTable(lake.spark, path, _SKETCH_TYPES, PICKUP_MONTH_COLUMNS)


def store_route_sketches(lake: Lake, trips: DataFrame, months: Sequence[Month]) -> None:
    """Build route sketches from ``trips`` and overwrite the partitions for ``months``."""
    route_hash = xxhash64(*(col(column).cast("bigint") for column in ROUTE_COLUMNS))
    sketches = (
        trips.dropna(subset=ROUTE_COLUMNS)
        .groupBy(*PICKUP_MONTH_COLUMNS)
        .agg(
            count("*").alias("total_trips"),
            hll_sketch_agg(route_hash, _SKETCH_BITS).alias("routes"),
        )
    )
    route_sketches_table(lake).replace(sketches, months)


def estimate_distinct_routes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct route counts per month, per year and overall, using only the sketches."""
    time_spans = array(
        month_label(month_index(*PICKUP_MONTH_COLUMNS)),
        format_string("%04d", "pickup_year"),
        lit("all"),
    )
    return (
        sketches.withColumn("time_span", explode(time_spans))
        .groupBy("time_span")
        .agg(
            F.sum("total_trips").alias("total_trips"),
            hll_sketch_estimate(hll_union_agg("routes")).alias("route_estimate"),
        )
    )


def frequent_routes(
    trips: DataFrame, share: float = 0.002, shard_count: int | None = None
) -> DataFrame:
    """Find heavy hitters: every route with at least ``share`` of all trips, and none below half that.

    Each task keeps a fixed number of counters (Misra-Gries), regardless of route cardinality. With
    k counters the count error is less than 3/k of the trips for any row order, which here is a
    quarter of ``share``. Routes are sharded so that no single task merges all counters; the default
    is one shard per cluster core.
    """
    shard_count = shard_count or trips.sparkSession.sparkContext.defaultParallelism
    share_threshold = 0.75 * share
    num_counters = math.ceil(12 / share)
    route = concat_ws(">", *ROUTE_COLUMNS)
    shards = checkpoint_eagerly(
        trips.dropna(subset=ROUTE_COLUMNS)
        .groupBy(pmod(xxhash64(*ROUTE_COLUMNS), lit(shard_count)).alias("shard"))
        .agg(
            count("*").alias("trips"),
            call_function(
                "approx_top_k", route, lit(num_counters), lit(num_counters)
            ).alias("top"),
        )
    )
    location_ids = split("item", ">").cast("array<bigint>")
    return (
        shards.select(inline("top"))
        .select(
            location_ids[0].alias("pulocationid"),
            location_ids[1].alias("dolocationid"),
            shards.agg(F.sum("trips")).scalar().alias("all_trips"),
            col("count").alias("trips_estimate"),
        )
        .filter(col("trips_estimate") >= col("all_trips") * share_threshold)
    )


def estimate_file_totals(
    source: DataFrame, scale_factor: int = 10, seed: int = 0
) -> DataFrame:
    """Estimate each file's clean trip count and revenue from a ``1 / scale_factor`` random sample.

    Sampling happens inside the aggregation, so a file appears even if none of its rows is sampled,
    and the cleaning rules are evaluated only for sampled rows.
    """
    flagged_df = standardize(source).withColumn(
        "counts", (rand(seed) < 1 / scale_factor) & rules.is_clean()
    )
    sample_count = count_if("counts")
    sample_revenue = finite_sum(when(col("counts"), col("total_amount")))
    return flagged_df.groupBy(*FILE_MONTH_COLUMNS).agg(
        sample_count.alias("sampled_trips"),
        (sample_count * scale_factor).alias("trips_estimate"),
        (sample_revenue * scale_factor).alias("revenue_estimate"),
    )
