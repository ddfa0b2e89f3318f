"""Alerts for files whose quality check failure rates exceed the recent baseline.

Nearly every real file has a few nulls, so the status alone is ``WARNINGS`` month after month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sqrt, struct, try_divide

from meterlake.functions.times import month_index
from meterlake.schemas import FILE_MONTH_COLUMNS

_CHECK_KEY_COLUMNS = ("layer", "check_name", "column_name")


def compute_rate_alerts(
    results: DataFrame,
    lookback_months: int = 3,
    factor: float = 1.5,
    min_z_score: float = 4.0,
) -> DataFrame:
    """Compare each file's failure rate with the highest rate in the previous ``lookback_months``.

    ``results`` holds per-file check results, such as those each load writes to
    ``Lake.file_checks``. The mean would be a poor baseline: one error-free file would make normal
    files look anomalous. An alert requires a rate of at least ``factor`` times the baseline, which
    suppresses negligible increases in large files, and a two-proportion ``z_score`` of at least
    ``min_z_score``, which suppresses noise in small files. Files without history never alert.
    """
    lookback_window = (
        Window.partitionBy(*_CHECK_KEY_COLUMNS)
        .orderBy(month_index(*FILE_MONTH_COLUMNS))
        .rangeBetween(-lookback_months, -1)
    )
    bad_rows = col("bad_rows")
    total_rows = col("total_rows")
    bad_rate = col("bad_rate")
    baseline = col("worst")
    pooled_rate = (bad_rows + baseline["bad_rows"]) / (
        total_rows + baseline["total_rows"]
    )
    standard_error = sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / total_rows + 1 / baseline["total_rows"])
    )
    z_score = try_divide(bad_rate - baseline["bad_rate"], standard_error)
    is_alert = (bad_rate >= baseline["bad_rate"] * factor) & (z_score >= min_z_score)
    return (
        results.filter(bad_rows.isNotNull() & (total_rows > 0))
        .withColumn("bad_rate", bad_rows / total_rows)
        .withColumn(
            "worst", F.max(struct(bad_rate, total_rows, bad_rows)).over(lookback_window)
        )
        .select(
            *FILE_MONTH_COLUMNS,
            *_CHECK_KEY_COLUMNS,
            bad_rows,
            bad_rate,
            baseline["bad_rate"].alias("worst_recent_rate"),
            z_score.alias("z_score"),
            coalesce(is_alert, lit(False)).alias("is_alert"),
        )
    )
