"""Feeds that provide the published monthly source files."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from meterlake.functions.times import in_files, in_months
from meterlake.months import FIRST_REVISION, Month, SourceFile
from meterlake.schemas import FILE_MONTH_COLUMNS
from meterlake.session import MAX_CONCURRENT_WRITERS, run_concurrently
from meterlake.sources.files import HadoopFileSystem
from meterlake.sources.tables import parquet_writer

# The publisher's file naming convention. Format with (year, month).
FILE_NAME_TEMPLATE = "yellow_tripdata_%04d-%02d.parquet"
FILE_NAME_PATTERN = re.compile(r"/yellow_tripdata_([0-9]{4})-(0[1-9]|1[0-2])\.parquet$")


class ParquetCopy(NamedTuple):
    """An unmodified copy of a source file's rows in a Parquet directory."""

    file: SourceFile
    folder: str
    schema: StructType


class Feed(Protocol):
    """Interface that a source must implement for Bronze ingestion."""

    def files(self, months: Sequence[Month] | None = None) -> list[SourceFile]:
        """List the available files in sorted order, optionally filtered to ``months``."""

    def copy(self, files: Sequence[SourceFile], folder: str) -> list[ParquetCopy]:
        """Copy each of ``files`` to a separate subdirectory of ``folder``."""

    def read(self, files: Sequence[SourceFile]) -> list[DataFrame]:
        """Read ``files`` into single-schema DataFrames with ``file_year`` and ``file_month``."""


class TableFeed:
    """A table-backed feed, keyed by ``file_year``, ``file_month`` and an optional ``revision``."""

    def __init__(self, rows: DataFrame):
        self.schema = rows.schema
        self._rows = rows
        self._revision = (
            col("revision") if "revision" in rows.columns else lit(FIRST_REVISION)
        )

    def files(self, months: Sequence[Month] | None = None) -> list[SourceFile]:
        df = (
            self._rows
            if months is None
            else self._rows.filter(in_months(FILE_MONTH_COLUMNS, months))
        )
        file_keys = df.select(*FILE_MONTH_COLUMNS, self._revision).distinct().collect()
        return sorted(
            SourceFile(Month(year, month), revision)
            for year, month, revision in file_keys
        )

    def copy(self, files: Sequence[SourceFile], folder: str) -> list[ParquetCopy]:
        """Copy ``files`` with no shuffle or sort and one scan per ``MAX_CONCURRENT_WRITERS`` files.

        A task may see rows from every file in a batch, so the writer limit caps the batch size.
        """
        # partitionBy drops its columns from the data files, so partition by a dedicated column.
        file_id = _encode_file_id(
            *map(col, FILE_MONTH_COLUMNS), self._revision.cast("bigint")
        )
        copies = []
        for start in range(0, len(files), MAX_CONCURRENT_WRITERS):
            batch = files[start : start + MAX_CONCURRENT_WRITERS]
            path = f"{folder}/{start}"
            (df,) = self.read(batch)
            parquet_writer(df.withColumn("copy_of", file_id)).partitionBy(
                "copy_of"
            ).parquet(path)
            for file in batch:
                partition_path = (
                    f"{path}/copy_of={_encode_file_id(*file.month, file.revision)}"
                )
                copies.append(ParquetCopy(file, partition_path, self.schema))
        return copies

    def read(self, files: Sequence[SourceFile]) -> list[DataFrame]:
        return [self._rows.filter(in_files(self._revision, files))]


class FolderFeed:
    """A feed backed by a directory of files that follow the publisher's naming convention.

    Each file has its own schema. Use a higher ``revision`` for a directory of corrected files.
    """

    def __init__(self, spark: SparkSession, path: str, revision: int = FIRST_REVISION):
        self._spark = spark
        self._path = path.rstrip("/")
        self._revision = revision

    def files(self, months: Sequence[Month] | None = None) -> list[SourceFile]:
        matches = map(
            FILE_NAME_PATTERN.search,
            HadoopFileSystem(self._spark).data_files(self._path),
        )
        available_months = {
            Month(int(match[1]), int(match[2])) for match in matches if match
        }
        selected_months = (
            available_months
            if months is None
            else available_months.intersection(months)
        )
        return [SourceFile(month, self._revision) for month in sorted(selected_months)]

    def copy(self, files: Sequence[SourceFile], folder: str) -> list[ParquetCopy]:
        return run_concurrently(
            self._spark, [partial(self._copy_one, file, folder) for file in files]
        )

    def read(self, files: Sequence[SourceFile]) -> list[DataFrame]:
        return [
            self._open(file).withColumns(
                dict(zip(FILE_MONTH_COLUMNS, map(lit, file.month), strict=True))
            )
            for file in files
        ]

    def _copy_one(self, file: SourceFile, folder: str) -> ParquetCopy:
        df = self._open(file)
        parquet_writer(df).parquet(f"{folder}/{file}")
        return ParquetCopy(file, f"{folder}/{file}", df.schema)

    def _open(self, file: SourceFile) -> DataFrame:
        return self._spark.read.parquet(
            f"{self._path}/{FILE_NAME_TEMPLATE % file.month}"
        )


def _encode_file_id(year, month, revision):
    """Encode revision, year and month as one numeric ID. Accepts integers or Columns."""
    return revision * 1_000_000 + year * 100 + month
