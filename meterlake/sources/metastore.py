"""External tables and views in the session's catalog. All operations are metadata-only."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from meterlake.schemas import to_ddl
from meterlake.sources.files import HadoopFileSystem

log = logging.getLogger(__name__)

DEPRECATED_PROPERTY = "meterlake.deprecated_partitions"


def sql_string_literal(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(
    spark: SparkSession, name: str, description: str, folder: str
) -> None:
    """Create a database if it doesn't exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {name}"
        f" COMMENT {sql_string_literal(description)} LOCATION {sql_string_literal(folder)}"
    )


def define_view(spark: SparkSession, name: str, query: str) -> None:
    """Create a view, or alter it atomically so that it stays available to readers."""
    exists = spark.catalog.tableExists(name)
    spark.sql(
        f"{'ALTER VIEW' if exists else 'CREATE VIEW IF NOT EXISTS'} {name} AS {query}"
    )


class ExternalTable:
    """An external table backed by a Parquet directory."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        folder: str,
        partition_columns: Sequence[str],
    ):
        self.spark = spark
        self.name = name
        self.folder = folder
        self.partition_columns = partition_columns

    def create_if_missing(self, types: Mapping[str, str]) -> bool:
        """Create the table if it doesn't exist and return whether it was created.

        Dynamic partition overwrite is set as a table option, so ``INSERT OVERWRITE`` replaces only
        the partitions it writes, regardless of the writer's session config.
        """
        if self.spark.catalog.tableExists(self.name):
            return False
        # Spark logs a stack trace if the table location doesn't exist yet.
        HadoopFileSystem(self.spark).make_folder(self.folder)
        partition_cols = ", ".join(self.partition_columns)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({to_ddl(types)}) USING parquet"
            " OPTIONS (partitionOverwriteMode 'dynamic')"
            f"{partition_cols and f' PARTITIONED BY ({partition_cols})'}"
            f" LOCATION {sql_string_literal(self.folder)}"
        )
        return True

    def create_or_update(self, types: Mapping[str, str]) -> None:
        """Create the table or add new columns to it. Existing columns are left unchanged."""
        if not self.create_if_missing(types):
            existing_cols = {
                name.lower() for name in self.spark.table(self.name).columns
            }
            if new_cols := {
                name: types[name] for name in types if name.lower() not in existing_cols
            }:
                log.info("Adding columns to %s: %s", self.name, ", ".join(new_cols))
                self._alter(f"ADD COLUMNS ({to_ddl(new_cols)})")

    def registered_folder(self) -> str:
        """Return the table location registered in the catalog."""
        metadata_rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
        return {row.col_name: row.data_type for row in metadata_rows}["Location"]

    def partitions(self) -> set[tuple[int, ...]]:
        """Return the registered partitions as integer tuples, skipping non-numeric partitions."""
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        raw_partitions = (
            [part.partition("=")[2] for part in row[0].split("/")]
            for row in partition_rows
        )
        return {
            tuple(map(int, values))
            for values in raw_partitions
            if all(map(str.isdecimal, values))
        }

    def properties(self) -> dict[str, str]:
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())

    def add_partitions(self, locations: Mapping[tuple[int, ...], str]) -> None:
        """Register the given partitions in one statement, skipping any that already exist."""
        if locations:
            clauses = (
                f"{self._clause(key)} LOCATION {sql_string_literal(locations[key])}"
                for key in locations
            )
            self._alter(f"ADD IF NOT EXISTS {' '.join(clauses)}")

    def refresh(self) -> None:
        """Invalidate the session's cached file listing for the table."""
        self.spark.catalog.refreshTable(self.name)

    def sync_partitions(self, locations: Mapping[tuple[int, ...], str]) -> None:
        """Sync the catalog with the partition ``locations`` discovered in storage.

        New partitions are registered. Partitions missing from storage are not dropped, but are
        listed in ``DEPRECATED_PROPERTY`` until they reappear. If the registered table location
        differs from ``self.folder``, it is updated. Changes are visible to readers on return.
        """
        registered = self.partitions()
        if self.registered_folder() != self.folder:
            for values in sorted(registered.intersection(locations)):
                self._alter(
                    f"{self._clause(values)} SET LOCATION {sql_string_literal(locations[values])}"
                )
            self._alter(f"SET LOCATION {sql_string_literal(self.folder)}")
        self.add_partitions(
            {
                values: locations[values]
                for values in sorted(set(locations) - registered)
            }
        )
        if registered:
            self._deprecate(sorted(registered - set(locations)))
        self.refresh()

    def _deprecate(self, missing_partitions: Sequence[tuple[int, ...]]) -> None:
        names = ",".join("-".join(map(str, values)) for values in missing_partitions)
        if names:
            log.warning(
                "Partitions of %s that have vanished from the store: %s",
                self.name,
                names,
            )
        if self.properties().get(DEPRECATED_PROPERTY, "") != names:
            self._alter(
                f"SET TBLPROPERTIES ({sql_string_literal(DEPRECATED_PROPERTY)} = {sql_string_literal(names)})"
            )

    def _clause(self, values: Sequence[int]) -> str:
        """Build the SQL ``PARTITION`` clause for the given partition values."""
        pairs = zip(self.partition_columns, values, strict=True)
        return (
            f"PARTITION ({', '.join(f'{name} = {value:d}' for name, value in pairs)})"
        )

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} {clause}")
