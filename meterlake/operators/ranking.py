"""Exact percentiles and top-N per group that are robust to data skew."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, log1p, signum, when

# Values are bucketed on a log scale, so a bucket's width is about 1/32 (3%) of their magnitude.
_BUCKETS_PER_LOG_UNIT = 32


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank in ``rank_col``.

    Spark also applies the ``row_number`` filter in each task before the shuffle, so a large group
    is never shuffled in full to a single partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    copies: str | None = None,
) -> DataFrame:
    """Return ``value_count`` and one column per percentile for each group of non-null ``keys``.

    The P-th percentile of n values is the value at ascending rank ceil(P * n / 100). To avoid
    sorting whole groups, a bucketed histogram locates the bucket containing each target rank, and
    only the distinct values in those buckets are sorted. Each row counts once, unless ``copies``
    names a frequency weight column.
    """
    signed_log = signum(value_col) * log1p(F.abs(value_col))
    histogram = (
        df.dropna(subset=[*keys, value_col])
        .groupBy(*keys, value_col)
        .agg((F.sum(copies) if copies else F.count("*")).alias("copies"))
        # Already never null; coalesce marks it non-nullable, which keeps null checks out of the
        # join and lets both sides share one scan.
        .withColumn("band", coalesce(floor(signed_log * _BUCKETS_PER_LOG_UNIT), lit(0)))
    )

    def reaches_percentile(count: Column, percentile: int) -> Column:
        return count * 100 >= col("value_count") * percentile

    group_window = Window.partitionBy(*keys)
    buckets = (
        histogram.groupBy(*keys, "band")
        .agg(F.sum("copies").alias("in_band"))
        .withColumns(
            {
                "value_count": F.sum("in_band").over(group_window),
                "below": F.sum("in_band").over(group_window.orderBy("band"))
                - col("in_band"),
            }
        )
    )
    count_below = col("below")
    count_through = col("below") + col("in_band")
    contains_percentile = (
        ~reaches_percentile(count_below, p) & reaches_percentile(count_through, p)
        for p in percentiles.values()
    )
    target_buckets = buckets.filter(reduce(operator.or_, contains_percentile))

    cumulative_count = count_below + F.sum("copies").over(
        Window.partitionBy(*keys, "band").orderBy(value_col)
    )
    return (
        histogram.join(target_buckets, [*keys, "band"])
        .withColumn("position", cumulative_count)
        .groupBy(*keys, "value_count")
        .agg(
            *(
                F.min(
                    when(
                        reaches_percentile(col("position"), percentile), col(value_col)
                    )
                ).alias(name)
                for name, percentile in percentiles.items()
            )
        )
    )
