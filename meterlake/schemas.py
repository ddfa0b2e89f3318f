"""Column names and schemas of the stored trip tables."""

from __future__ import annotations

from collections.abc import Mapping

PICKUP_COL = "tpep_pickup_datetime"
DROPOFF_COL = "tpep_dropoff_datetime"
DURATION_COL = "trip_duration_minutes"

FILE_MONTH_COLUMNS = ("file_year", "file_month")
PICKUP_MONTH_COLUMNS = ("pickup_year", "pickup_month")
PICKUP_DAY_COLUMNS = (*PICKUP_MONTH_COLUMNS, "pickup_day")
ROUTE_COLUMNS = ("pulocationid", "dolocationid")

# The ten columns required in every source file, with their Silver types.
SOURCE_TYPES = {
    "vendorid": "int",
    PICKUP_COL: "timestamp",
    DROPOFF_COL: "timestamp",
    "passenger_count": "int",
    "trip_distance": "double",
    "pulocationid": "int",
    "dolocationid": "int",
    "fare_amount": "double",
    "tip_amount": "double",
    "total_amount": "double",
}
SOURCE_COLUMNS = tuple(SOURCE_TYPES)

# The same columns with types widened to fit raw values, such as 1.5 passengers or a 64-bit ID.
RAW_TYPES = {
    **SOURCE_TYPES,
    "vendorid": "bigint",
    "passenger_count": "double",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
}

# Vendor feed timestamps: when the vendor received a record and when it was delivered to the lake.
FEED_TIME_COLUMNS = ("received_at", "delivered_at")

# The charges that should add up to total_amount.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra_amount",
    "tax_amount",
    "tip_amount",
    "tolls_amount",
    "congestion_fee",
    "airport_fee",
)

SILVER_TYPES = {
    **SOURCE_TYPES,
    "pickup_date": "date",
    "pickup_year": "int",
    "pickup_month": "int",
    "pickup_dayofweek": "int",
    "pickup_hour": "int",
    DURATION_COL: "double",
}

_FILE_TYPES = dict.fromkeys(FILE_MONTH_COLUMNS, "int")

OUT_OF_MONTH_TYPES = {
    **_FILE_TYPES,
    **SOURCE_TYPES,
    "months_late": "int",
    "reason": "string",
}

REJECTED_TYPES = {
    **_FILE_TYPES,
    **RAW_TYPES,
    "bad_passengers": "boolean",
    "bad_distance": "boolean",
    "bad_total": "boolean",
}

CHECK_TYPES = {
    **_FILE_TYPES,
    "check_name": "string",
    "column_name": "string",
    "layer": "string",
    "bad_rows": "bigint",
    "total_rows": "bigint",
    "status": "string",
}


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(types: Mapping[str, str]) -> str:
    """Build a DDL column list for ``CREATE TABLE`` or a reader's ``schema``."""
    return ", ".join(
        f"{quote_identifier(name)} {data_type}" for name, data_type in types.items()
    )
