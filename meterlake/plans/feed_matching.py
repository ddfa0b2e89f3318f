"""Match trips in a published monthly file to those received earlier from the vendor feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    isnull,
    lit,
    make_timestamp,
    timestamp_micros,
    unix_micros,
    when,
)

from meterlake.functions import rules
from meterlake.functions.numbers import finite
from meterlake.functions.times import SECOND_MICROS
from meterlake.months import Month
from meterlake.operators.cleaning import standardize
from meterlake.operators.pairing import match_nearest_in_time
from meterlake.plans.landing import read_current_source
from meterlake.schemas import FILE_MONTH_COLUMNS, PICKUP_COL, ROUTE_COLUMNS
from meterlake.sources.lake import Lake
from meterlake.sources.month_table import MonthTable

MAX_CLOCK_SKEW_SECONDS = 60

_MATCH_KEYS = ("vendorid", *ROUTE_COLUMNS)
_LINK_TYPES = {
    **dict.fromkeys(FILE_MONTH_COLUMNS, "int"),
    **dict.fromkeys(_MATCH_KEYS, "bigint"),
    **dict.fromkeys(("file_pickup", "feed_pickup"), "timestamp"),
    **dict.fromkeys(("file_total", "feed_total"), "double"),
    "outcome": "string",
}


def feed_links_table(lake: Lake) -> MonthTable:
    """Return the table that lists each trip once as ``matched``, ``file_only`` or ``feed_only``."""
    return MonthTable(
        lake.spark,
        f"{lake.folder('quality')}/feed_links",
        _LINK_TYPES,
        FILE_MONTH_COLUMNS,
    )


def match_feed_month(
    lake: Lake,
    feed_df: DataFrame,
    year: int,
    month: int,
    max_skew_seconds: int = MAX_CLOCK_SKEW_SECONDS,
) -> None:
    """Match a month's current Bronze file against ``feed_df`` and overwrite its links.

    Trips have no ID, and the file corrects for meter clock skew. Trips with the same vendor and
    route are therefore matched, closest first, if their pickups are within ``max_skew_seconds``.
    """
    target_month = Month.of(year, month)
    match_inputs = (
        _prepare_trips_for_matching(df, target_month)
        for df in (read_current_source(lake, [target_month]), feed_df)
    )
    pairs = match_nearest_in_time(
        *match_inputs, _MATCH_KEYS, max_skew_seconds * SECOND_MICROS
    )
    outcome = when(isnull("right_time"), "file_only").when(
        isnull("left_time"), "feed_only"
    )
    links = pairs.select(
        *(
            lit(value).alias(name)
            for name, value in zip(FILE_MONTH_COLUMNS, target_month, strict=True)
        ),
        *_MATCH_KEYS,
        timestamp_micros("left_time").alias("file_pickup"),
        timestamp_micros("right_time").alias("feed_pickup"),
        col("left_value").alias("file_total"),
        col("right_value").alias("feed_total"),
        outcome.otherwise("matched").alias("outcome"),
    )
    feed_links_table(lake).replace(links, [target_month])


def summarize_vendor_differences(links: DataFrame) -> DataFrame:
    """Count matches, matches with differing totals, and unmatched trips per month and vendor."""
    outcomes = ("matched", "file_only", "feed_only")
    totals_differ = expr(
        "outcome = 'matched' AND file_total IS DISTINCT FROM feed_total"
    )
    return links.groupBy(*FILE_MONTH_COLUMNS, "vendorid").agg(
        *(count_if(col("outcome") == name).alias(f"{name}_trips") for name in outcomes),
        count_if(totals_differ).alias("differing_totals"),
    )


def _prepare_trips_for_matching(df: DataFrame, month: Month) -> DataFrame:
    """Return the valid trips in ``month``, deduplicated by match keys and pickup time."""
    month_start = make_timestamp(*map(lit, (*month, 1, 0, 0, 0)))
    in_month = (col(PICKUP_COL) >= month_start) & (
        col(PICKUP_COL) < month_start + expr("INTERVAL 1 MONTH")
    )
    return (
        standardize(df)
        .filter(rules.is_valid_trip() & in_month)
        .groupBy(*_MATCH_KEYS, unix_micros(PICKUP_COL).alias("time"))
        .agg(F.max(finite("total_amount")).alias("value"))
    )
