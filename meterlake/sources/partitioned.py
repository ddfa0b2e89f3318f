"""Parquet tables with an explicit schema and partition-level writes."""

from __future__ import annotations

import json
import logging
import posixpath
import re
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import groupby
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from meterlake.schemas import to_ddl
from meterlake.session import run_concurrently
from meterlake.sources.files import HadoopFileSystem
from meterlake.sources.tables import parquet_writer

log = logging.getLogger(__name__)

# The partition column values that identify one partition.
PartitionKey = tuple[int, ...]


class PartitionedTable:
    """A Parquet table that lists and writes only the partitions an operation targets.

    Jobs may write different partitions concurrently, but each partition supports only one writer
    at a time. An unpartitioned table has a single partition with the key ``()``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        types: Mapping[str, str],
        partition_columns: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.types = types
        self.partition_columns = tuple(partition_columns)
        self._files = HadoopFileSystem(spark)

    def folder(self, key: Sequence[int | str]) -> str:
        """Return the partition's directory path. Key values may be glob patterns."""
        pairs = zip(self.partition_columns, key, strict=True)
        return f"{self.path}/{'/'.join(f'{name}={value}' for name, value in pairs) or 'rows'}"

    def has(self, key: PartitionKey) -> bool:
        """Return whether the partition exists, even if it is empty."""
        return self._files.exists(self.folder(key))

    def keys(self) -> list[PartitionKey]:
        """Return the sorted keys of all existing partitions."""
        key_pattern = re.compile(
            "".join(f"/{name}=(-?[0-9]+)" for name in self.partition_columns) + "$"
        )
        paths = self._files.glob(self.folder("*" * len(self.partition_columns)))
        return sorted(
            tuple(map(int, m.groups())) for m in map(key_pattern.search, paths) if m
        )

    def keys_in(self, df: DataFrame) -> list[PartitionKey]:
        """Collect the distinct partition keys in ``df``, in sorted order."""
        return sorted(
            map(tuple, df.select(*self.partition_columns).distinct().collect())
        )

    def file_names(self, key: PartitionKey) -> list[str]:
        """Return the sorted names of the partition's current data files."""
        return sorted(map(posixpath.basename, self._files.data_files(self.folder(key))))

    def note(self, key: PartitionKey) -> Any:
        """Return the metadata that ``rewrite`` stored with the partition, or ``None``."""
        return json.loads(
            self._files.read_text_if_there(f"{self.folder(key)}/_NOTE") or "null"
        )

    def read(self, keys: Sequence[PartitionKey] | None = None) -> DataFrame:
        """Read the whole table or the given partitions, treating missing paths as empty."""
        if keys is None:
            paths = [self._root] if self._files.exists(self._root) else []
        else:
            paths = [self.folder(key) for key in sorted(set(keys)) if self.has(key)]
        if not paths:
            return self._no_rows()
        reader = self.spark.read.schema(to_ddl(self.types)).option(
            "basePath", self._root
        )
        # Other writers may have left a directory for rows with a null partition key.
        not_null_filter = " AND ".join(
            f"{name} IS NOT NULL" for name in self.partition_columns
        )
        return (
            reader.parquet(*paths)
            .filter(not_null_filter or "true")
            .selectExpr(*self.types)
        )

    def replace(self, df: DataFrame, keys: Sequence[PartitionKey]) -> None:
        """Overwrite the partitions in ``keys`` with ``df``, in one job and without a shuffle.

        Spark stages the new files and commits them only after all tasks have succeeded, so a
        failed job leaves the old data intact. Partitions that receive no rows are truncated. Use
        this only for data that can be recomputed, because Spark's commit itself is not atomic.
        """
        if not keys:
            return
        self.recover(keys)
        old_files = {key: self._any_file(key) for key in keys}
        self._write(
            df.filter(self._within(keys)), "overwrite", partitionOverwriteMode="dynamic"
        )
        # Dynamic overwrite skips partitions that receive no rows, so they still have their old files.
        self._clear(
            [
                key
                for key, old_file in old_files.items()
                if self._any_file(key) == old_file
            ]
        )

    def empty(self, keys: Sequence[PartitionKey]) -> None:
        """Truncate the given partitions, skipping any that don't exist."""
        self.replace(self._no_rows(), list(filter(self.has, keys)))

    def append(self, df: DataFrame, keys: Sequence[PartitionKey]) -> None:
        """Append the rows of ``df`` that belong to ``keys``, leaving existing files unchanged."""
        self.recover(keys)
        self._write(df.filter(self._within(keys)), "append")

    def append_once(self, df: DataFrame, token: str) -> None:
        """Append ``df`` exactly once per idempotency ``token``, even if interrupted or retried.

        The data is written to a per-token staging directory, hidden from readers, and then moved
        into place. If staging has already completed, a retry moves only the remaining files.
        """
        staging_table = self._at(f"{self.path}/_staged/{token}")
        if not self._files.exists(complete_marker := f"{staging_table.path}/_COMPLETE"):
            staging_table._write(df, "overwrite", partitionOverwriteMode="static")
            self._files.write_text(complete_marker, "")
        keys = staging_table.keys()
        self.recover(keys)
        run_concurrently(
            self.spark, [partial(self._take_files, staging_table, key) for key in keys]
        )

    def rewrite(
        self,
        keys: Sequence[PartitionKey],
        transform: Callable[[DataFrame], DataFrame],
        token: str | None = None,
        note: Callable[[PartitionKey, list[str]], Any] | None = None,
    ) -> None:
        """Rewrite partitions with ``transform``, all-or-nothing and only once per ``token``.

        The output is written once to a staging directory and then swapped in by renaming. A failed
        swap is rolled back immediately, or by ``recover`` if the application crashed. The old
        directories are kept under ``_replaced``. ``note`` receives a partition's key and new file
        names, and returns metadata that is committed with those files.
        """
        commit_marker = token and f"{self.path}/_applied/{token}"
        if not keys or (commit_marker and self._files.exists(commit_marker)):
            return
        keys = sorted(set(keys))
        self.recover(keys)
        with self._files.own_folder(f"{self.path}/_rewrites") as temp_dir:
            rewrite_id = posixpath.basename(temp_dir)
            staging_table = self._at(f"{temp_dir}/new")
            staging_table._write(
                transform(self.read(keys)).filter(self._within(keys)), "error"
            )
            staging_table._clear(sorted(set(keys) - set(staging_table.keys())))
            for key in keys if note else ():
                metadata_json = json.dumps(note(key, staging_table.file_names(key)))
                self._files.write_text(
                    f"{staging_table.folder(key)}/_NOTE", metadata_json
                )

            existed_by_key = {key: self.has(key) for key in keys}
            backup = self._backup(rewrite_id)
            swap_marker = f"{self.path}/_swapping/{rewrite_id}"
            self._files.write_text(
                swap_marker, json.dumps(list(existed_by_key.items()))
            )
            try:
                for key in keys:
                    if existed_by_key[key]:
                        self._files.move(self.folder(key), backup.folder(key))
                    self._files.move(staging_table.folder(key), self.folder(key))
                self._files.move(swap_marker, commit_marker or f"{backup.path}/_DONE")
            except Exception:
                self.recover(keys)
                raise

    def recover(self, keys: Sequence[PartitionKey] | None = None) -> None:
        """Roll back any ``rewrite`` of ``keys`` (default: all partitions) interrupted mid-swap.

        Every write calls this first, so a stale backup can never overwrite newer data.
        """
        for swap_marker in self._files.data_files(f"{self.path}/_swapping"):
            # The writer of another partition may have finished since the listing.
            entries = json.loads(self._files.read_text_if_there(swap_marker) or "[]")
            existed_by_key = {tuple(key): existed for key, existed in entries}
            if existed_by_key and (keys is None or existed_by_key.keys() & set(keys)):
                backup = self._backup(posixpath.basename(swap_marker))
                log.warning(
                    "Restoring %d partitions from %s", len(existed_by_key), backup.path
                )
                for key, existed in existed_by_key.items():
                    self._restore(key, existed, backup)
                self._files.move(swap_marker, f"{backup.path}/_UNDONE")

    @property
    def _root(self) -> str:
        return self.path if self.partition_columns else self.folder(())

    def _restore(
        self, key: PartitionKey, existed: bool, backup: PartitionedTable
    ) -> None:
        if self.has(key) and (backup.has(key) or not existed):
            self._files.move(
                self.folder(key), self._at(f"{backup.path}/_undone").folder(key)
            )
        if backup.has(key):
            self._files.move(backup.folder(key), self.folder(key))

    def _clear(self, keys: Sequence[PartitionKey]) -> None:
        """Overwrite each partition with one empty Parquet file, so schema inference still works."""

        def write_empty_partition(key: PartitionKey) -> None:
            empty_df = self._no_rows().drop(*self.partition_columns)
            empty_df.write.mode("overwrite").parquet(self.folder(key))

        run_concurrently(
            self.spark, [partial(write_empty_partition, key) for key in keys]
        )

    def _take_files(self, staging_table: PartitionedTable, key: PartitionKey) -> None:
        for name in staging_table.file_names(key):
            if not self._files.exists(target := f"{self.folder(key)}/{name}"):
                self._files.move(f"{staging_table.folder(key)}/{name}", target)

    def _at(self, path: str) -> PartitionedTable:
        return PartitionedTable(self.spark, path, self.types, self.partition_columns)

    def _backup(self, rewrite_id: str) -> PartitionedTable:
        return self._at(f"{self.path}/_replaced/{rewrite_id}")

    def _within(self, keys: Sequence[PartitionKey]) -> Column:
        """Build a filter for ``keys`` from simple comparisons that prune partitions and row groups."""
        if not self.partition_columns:
            return lit(bool(keys))
        *prefix_columns, last_column = self.partition_columns
        predicates = []
        for prefix, group_keys in groupby(sorted(keys), key=lambda key: key[:-1]):
            equalities = [
                f"{name} = {value:d}"
                for name, value in zip(prefix_columns, prefix, strict=True)
            ]
            in_list = ", ".join(f"{key[-1]:d}" for key in group_keys)
            predicates.append(
                " AND ".join([*equalities, f"{last_column} IN ({in_list})"])
            )
        return expr(" OR ".join(predicates) or "false")

    def _write(self, df: DataFrame, mode: str, **options: str) -> None:
        casts = (
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in self.types.items()
        )
        writer = parquet_writer(df.selectExpr(*casts)).options(**options)
        writer.parquet(self._root, mode, list(self.partition_columns))

    def _no_rows(self) -> DataFrame:
        nulls = (
            f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in self.types.items()
        )
        return self.spark.range(0).selectExpr(*nulls).filter("false")

    def _any_file(self, key: PartitionKey) -> str | None:
        return next(self._files.data_files(self.folder(key)), None)
