"""Builders for small source tables. All trips are synthetic test data."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from meterlake import Month, TableFeed
from meterlake.schemas import DROPOFF_COL, FEED_TIME_COLUMNS, PICKUP_COL, SOURCE_COLUMNS

NAN, INF = float("nan"), float("inf")
JANUARY = Month(2024, 1)
FEBRUARY = Month(2024, 2)
MARCH = Month(2024, 3)

RAW_SCHEMA = pa.schema(
    {
        "vendorid": pa.int64(),
        PICKUP_COL: pa.timestamp("us"),
        DROPOFF_COL: pa.timestamp("us"),
        "passenger_count": pa.float64(),
        "trip_distance": pa.float64(),
        "rate_code": pa.float64(),
        "offline_flag": pa.string(),
        "pulocationid": pa.int64(),
        "dolocationid": pa.int64(),
        "payment_type": pa.int32(),
        "fare_amount": pa.float64(),
        "extra_amount": pa.float64(),
        "tax_amount": pa.float64(),
        "tip_amount": pa.float64(),
        "tolls_amount": pa.float64(),
        "congestion_fee": pa.float64(),
        "airport_fee": pa.float64(),
        "total_amount": pa.float64(),
        "meter_note": pa.string(),
        "file_year": pa.int32(),
        "file_month": pa.int32(),
    }
)


def trip(
    pickup: str | datetime | None = "2024-02-04 10:00:00",
    seconds: float | None = 754,
    file: Month | None = None,
    **values: object,
) -> dict:
    """Build a typical trip lasting ``seconds``. The file month defaults to the pickup month."""
    start = datetime.fromisoformat(pickup) if isinstance(pickup, str) else pickup
    year, month = file or ((start.year, start.month) if start else FEBRUARY)
    return {
        "vendorid": 1,
        PICKUP_COL: start,
        DROPOFF_COL: (
            start + timedelta(seconds=seconds)
            if start and seconds is not None
            else None
        ),
        "passenger_count": 1.0,
        "trip_distance": 2.5,
        "rate_code": 1.0,
        "offline_flag": "N",
        "pulocationid": 10,
        "dolocationid": 20,
        "payment_type": 1,
        "fare_amount": 18.5,
        "extra_amount": 0.0,
        "tax_amount": 0.0,
        "tip_amount": 1.5,
        "tolls_amount": 0.0,
        "congestion_fee": 0.0,
        "airport_fee": 0.0,
        "total_amount": 20.0,
        "meter_note": None,
        "file_year": year,
        "file_month": month,
        **values,
    }


def raw_table(rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), RAW_SCHEMA)


def feed_record(row: dict, delivered_at: datetime) -> dict:
    """Convert a trip to a vendor feed record, both received and delivered at ``delivered_at``."""
    return row | dict.fromkeys(FEED_TIME_COLUMNS, delivered_at)


def feed_table(rows: Iterable[dict]) -> pa.Table:
    time_fields = [(name, pa.timestamp("us")) for name in FEED_TIME_COLUMNS]
    schema = pa.schema([*map(RAW_SCHEMA.field, SOURCE_COLUMNS), *time_fields])
    return pa.Table.from_pylist(list(rows), schema)


def create_source_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return spark.createDataFrame(raw_table(rows))


def feed(spark: SparkSession, *rows: dict, revision: int | None = None) -> TableFeed:
    df = create_source_df(spark, *rows)
    return TableFeed(df.selectExpr("*", f"{revision} AS revision") if revision else df)


def publish(folder: Path, month: Month, table: pa.Table) -> Path:
    """Write a monthly file under the publisher's file name, without the ``file_*`` columns."""
    folder.mkdir(parents=True, exist_ok=True)
    path = folder / f"yellow_tripdata_{month}.parquet"
    pq.write_table(table.drop_columns(["file_year", "file_month"]), path)
    return path


def to_local_path(uri: str) -> Path:
    return Path(urlparse(uri).path)


def parquet_files(uri: str) -> list[Path]:
    """List the Parquet data files in a local lake directory, non-recursively."""
    return sorted(to_local_path(uri).glob("[!_.]*.parquet"))
