"""Parquet I/O helpers. An input table is a file or directory named ``NAME.parquet``."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

from meterlake.months import Month
from meterlake.schemas import DROPOFF_COL, FILE_MONTH_COLUMNS, PICKUP_COL
from meterlake.session import use_unsorted_writes, use_utc

_PARQUET_OPTIONS = {
    "compression": "zstd",
    # Trip timestamps are nearly unique, so Parquet would build a dictionary only to discard it.
    f"parquet.enable.dictionary#{PICKUP_COL}": "false",
    f"parquet.enable.dictionary#{DROPOFF_COL}": "false",
}


def read_as_published(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` with its original data types, for copying."""
    use_utc(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` for processing, interpreting timezone-naive timestamps as UTC."""
    schema = with_utc_times(read_as_published(spark, data_dir, name).schema)
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")


def with_utc_times(schema: StructType) -> StructType:
    """Return a Parquet read schema that interprets timezone-naive timestamps as UTC.

    Both timestamp types store the same value, so this has no runtime cost, whereas a cast looks up
    the time zone rules for every value.
    """
    ntz_type = TimestampNTZType()
    return StructType(
        [
            (
                StructField(field.name, TimestampType())
                if field.dataType == ntz_type
                else field
            )
            for field in schema
        ]
    )


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer with the lake's compression and encodings that skips the partition sort."""
    use_unsorted_writes(df.sparkSession)
    return df.write.options(**_PARQUET_OPTIONS)


def collect_distinct_months(
    df: DataFrame, columns: Sequence[str] = FILE_MONTH_COLUMNS
) -> list[Month]:
    """Return the sorted distinct (year, month) values. Low cardinality makes the collect safe."""
    return sorted(Month(*row) for row in df.select(*columns).distinct().collect())


def count_rows_per_month(df: DataFrame, columns: Sequence[str]) -> dict[Month, int]:
    """Return the row count for each distinct month, in ascending month order."""
    counts = df.groupBy(*columns).count().collect()
    return {Month(year, month): count for year, month, count in sorted(counts)}


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small local relation that has size statistics and needs no Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))
