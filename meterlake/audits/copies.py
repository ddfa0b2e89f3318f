"""Audits for duplicate, reversed and corrected records. Trips have no id and are matched by value.

Matching uses aggregation instead of self-joins, so partial aggregation reduces a million duplicates
of a trip to one row per task before the shuffle. In a grouping key, null equals null, NaN equals
NaN and 0 equals -0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    floor,
    least,
    lit,
    pmod,
    struct,
    when,
    zeroifnull,
)

from meterlake.functions.numbers import sum_columns, finite, finite_sum, is_finite
from meterlake.functions.times import in_files, in_months, month_index, month_label
from meterlake.months import Month
from meterlake.operators.cleaning import clean_trips, standardize
from meterlake.operators.matching import broadcast_if_small
from meterlake.schemas import (
    FILE_MONTH_COLUMNS,
    PICKUP_COL,
    PICKUP_MONTH_COLUMNS,
    ROUTE_COLUMNS,
    SOURCE_COLUMNS,
)
from meterlake.sources.feeds import TableFeed
from meterlake.sources.scratch import written
from meterlake.sources.tables import collect_distinct_months

_MONTHS_PER_MASK = 64


def duplicates(source: DataFrame) -> DataFrame:
    """Return one row per duplicated record, with its file count and first and last file."""
    file_month_index = month_index(*FILE_MONTH_COLUMNS)
    return (
        standardize(source)
        .groupBy(*SOURCE_COLUMNS)
        .agg(
            count("*").alias("copies"),
            _count_distinct_months(
                file_month_index, collect_distinct_months(source)
            ).alias("file_count"),
            F.min(file_month_index).alias("first_file"),
            F.max(file_month_index).alias("last_file"),
        )
        .filter(col("copies") > 1)
        .withColumns(
            {name: month_label(col(name)) for name in ("first_file", "last_file")}
        )
    )


def _count_distinct_months(month_index_col: Column, months: Sequence[Month]) -> Column:
    """Build a bitmask aggregate that counts how many of ``months`` occur in ``month_index_col``.

    ``count_distinct`` would shuffle all records a second time.
    """
    month_bit = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(month_index_col, _MONTHS_PER_MASK)
    )
    masks = (
        bit_or(
            when(
                floor(month_index_col / _MONTHS_PER_MASK) == mask_index, month_bit
            ).otherwise(0)
        )
        for mask_index in sorted({month.number // _MONTHS_PER_MASK for month in months})
    )
    return sum_columns([lit(0).cast("bigint"), *map(bit_count, masks)])


def voided_revenue(source: DataFrame) -> DataFrame:
    """Compute how much of each month's Gold revenue was later reversed.

    A reversal has the same vendor, pickup time and route as the original trip, with the total
    negated. Cleaning drops the reversal but keeps the charge. Each reversal voids at most one clean
    trip. Only trips with a reversal are grouped by charge key; the rest form one group per month.
    """
    total = col("total_amount")
    standardized = standardize(source)
    abs_amount = finite(F.abs(total))
    charge_key = struct(
        "vendorid", PICKUP_COL, *ROUTE_COLUMNS, abs_amount.alias("amount")
    )
    reversals = standardized.filter(is_finite(total) & (total < 0)).groupBy(
        charge_key.alias("charge")
    )
    reversals = written(reversals.agg(count("*").alias("reversals")), "reversals")
    reversals = broadcast_if_small(reversals, reversals.count())
    charges = (
        clean_trips(standardized)
        .join(reversals, charge_key == col("charge"), "left")
        .groupBy(*PICKUP_MONTH_COLUMNS, "charge", "reversals")
        .agg(count("*").alias("trips"), finite_sum(total).alias("gross"))
    )
    trip_count = col("trips")
    charge_amount = col("charge.amount")
    voided_count = least(trip_count, zeroifnull("reversals"))
    return charges.groupBy(*PICKUP_MONTH_COLUMNS).agg(
        F.sum(trip_count).alias("total_trips"),
        F.sum(voided_count).alias("voided_trips"),
        F.sum("gross").alias("gross_revenue"),
        F.sum(voided_count * zeroifnull(charge_amount)).alias("voided_revenue"),
        F.sum(coalesce((trip_count - voided_count) * charge_amount, "gross")).alias(
            "net_revenue"
        ),
    )


def diff_revisions(original: DataFrame, reissued: DataFrame) -> DataFrame:
    """Return records whose counts differ between a month's original file and its latest revision.

    A corrected trip appears as one ``removed`` and one ``added`` record. Only the files being
    compared are read.
    """
    latest_files = {file.month: file for file in TableFeed(reissued).files()}
    versions = (
        original.filter(in_months(FILE_MONTH_COLUMNS, latest_files)),
        reissued.filter(in_files(col("revision"), latest_files.values())),
    )
    keys = (*FILE_MONTH_COLUMNS, *SOURCE_COLUMNS)
    old_records, new_records = (
        standardize(df).select(*keys, lit(is_new).alias("is_new"))
        for df, is_new in zip(versions, (False, True), strict=True)
    )
    old_count = count_if(~col("is_new"))
    new_count = count_if("is_new")
    change_kind = (
        when(old_count == 0, "added")
        .when(new_count == 0, "removed")
        .otherwise("recounted")
    )
    return (
        old_records.union(new_records)
        .groupBy(*keys)
        .agg(
            old_count.alias("old_copies"),
            new_count.alias("new_copies"),
            change_kind.alias("change_kind"),
        )
        .filter(col("old_copies") != col("new_copies"))
    )
