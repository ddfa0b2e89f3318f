"""Transform source rows into Silver trips.

Every source row falls into exactly one of three categories:

* *rejected*: it violates a cleaning rule;
* *out-of-month* (``strays``): it is valid, but its pickup is null or outside its file's month;
* *clean*: it is valid and belongs to its file's month.

All transformations are row-level, need no shuffle, and also work on streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    dayofweek,
    expr,
    inline_outer,
    month,
    struct,
    when,
    year,
)
from pyspark.sql.types import DataType, StringType

from meterlake.functions import rules
from meterlake.functions.casts import convert, to_int
from meterlake.functions.times import month_index, trip_minutes, utc_date, utc_hour
from meterlake.schemas import (
    FILE_MONTH_COLUMNS,
    DURATION_COL,
    PICKUP_COL,
    PICKUP_MONTH_COLUMNS,
    RAW_TYPES,
    REJECTED_TYPES,
    ROUTE_COLUMNS,
    SILVER_TYPES,
    SOURCE_COLUMNS,
    OUT_OF_MONTH_TYPES,
    quote_identifier,
)
from meterlake.session import use_utc


def get_source_types(source: DataFrame) -> dict[str, DataType]:
    """Return the data types of the ten source columns. Raise ``ValueError`` if any is missing."""
    types = {field.name.lower(): field.dataType for field in source.schema}
    if missing := [name for name in SOURCE_COLUMNS if name not in types]:
        raise ValueError(f"The source lacks required columns: {', '.join(missing)}")
    return {name: types[name] for name in SOURCE_COLUMNS}


def standardize(source: DataFrame) -> DataFrame:
    """Cast the ten source columns to ``RAW_TYPES`` and lower-case their names; keep all others.

    Files differ in column name casing, in numeric types, and in whether values were written as
    strings. A value that can't be cast becomes null.
    """
    use_utc(source.sparkSession)
    types = get_source_types(source)
    converted = {
        name: convert(col(name), data_type, RAW_TYPES[name])
        for name, data_type in types.items()
        if name not in source.columns or data_type.simpleString() != RAW_TYPES[name]
    }
    if StringType() not in types.values():
        return source.withColumns(converted) if converted else source
    # Catalyst pushes a filter through a projection by inlining its expressions, which would reparse
    # the strings for every comparison. A generator acts as a barrier to this predicate pushdown.
    parsed = array(struct(*(value.alias(name) for name, value in converted.items())))
    passthrough_columns = [
        quote_identifier(name)
        for name in source.columns
        if name.lower() not in converted
    ]
    # A separate projection makes codegen split the parsing from the filters, into a smaller method.
    with_parsed = source.select(parsed.alias("parsed values"), *passthrough_columns)
    return with_parsed.select(inline_outer("parsed values"), *passthrough_columns)


def enrich(df: DataFrame) -> DataFrame:
    """Truncate the passenger count of standardized rows; add pickup date parts and duration."""
    date = utc_date(PICKUP_COL)
    return df.withColumns(
        {
            "passenger_count": to_int(col("passenger_count")),
            "pickup_date": date,
            "pickup_year": year(date),
            "pickup_month": month(date),
            "pickup_dayofweek": dayofweek(date),
            "pickup_hour": utc_hour(PICKUP_COL),
            DURATION_COL: trip_minutes(),
        }
    )


def filter_valid_trips(source: DataFrame) -> DataFrame:
    """Return the enriched valid trips, regardless of month. File columns aren't required."""
    return enrich(standardize(source).filter(rules.is_valid_trip()))


def clean_trips(source: DataFrame) -> DataFrame:
    """Return the enriched clean trips, keeping 64-bit ids and any extra source columns."""
    trips = enrich(standardize(source).filter(rules.is_clean()))
    # Pickup month equals file month here. Using the latter lets a filter on either prune files.
    return trips.withColumns(
        {"pickup_year": expr("int(file_year)"), "pickup_month": expr("int(file_month)")}
    )


def to_silver_schema(trips: DataFrame) -> DataFrame:
    """Project enriched trips onto the fixed Silver schema."""
    return downcast_ids(trips).select(*SILVER_TYPES)


def strays(source: DataFrame) -> DataFrame:
    """Return the out-of-month trips, with the number of months from pickup to publication."""
    trips = enrich(
        standardize(source).filter(rules.is_valid_trip() & ~rules.in_file_month())
    )
    months_late = month_index(*FILE_MONTH_COLUMNS) - month_index(*PICKUP_MONTH_COLUMNS)
    reason = (
        when(months_late > 0, "late")
        .when(months_late < 0, "early")
        .otherwise("no_pickup")
    )
    labelled = trips.withColumns({"months_late": months_late, "reason": reason})
    return downcast_ids(labelled).select(*OUT_OF_MONTH_TYPES)


def rejects(source: DataFrame) -> DataFrame:
    """Return the rejected rows with their raw values and a violation flag for each rule."""
    flags = {
        "bad_passengers": ~rules.has_passengers(),
        "bad_distance": ~rules.has_distance(),
        "bad_total": ~rules.has_total(),
    }
    return (
        standardize(source)
        .filter(~rules.is_valid_trip())
        .withColumns(flags)
        .select(*REJECTED_TYPES)
    )


def downcast_ids(trips: DataFrame) -> DataFrame:
    """Cast the vendor and zone ids to their 32-bit Silver type. Ids that overflow become null."""
    return trips.withColumns(
        {name: to_int(col(name)) for name in ("vendorid", *ROUTE_COLUMNS)}
    )
