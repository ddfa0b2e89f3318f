"""Bronze layer: immutable raw copies of every published source file."""

from __future__ import annotations

import json
import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from meterlake.months import FIRST_REVISION, Month, SourceFile
from meterlake.session import run_concurrently
from meterlake.sources.feeds import (
    FILE_NAME_TEMPLATE,
    FILE_NAME_PATTERN,
    ParquetCopy,
    Feed,
)
from meterlake.sources.files import HadoopFileSystem
from meterlake.sources.tables import with_utc_times

log = logging.getLogger(__name__)

# A month's object key, relative to the dataset prefix. Format with (year, month, year, month).
MONTH_KEY_TEMPLATE = "year=%04d/month=%02d/" + FILE_NAME_TEMPLATE

_COMMIT_MARKER = "_landed.json"


class BronzeStore:
    """Bronze storage for the source files of one dataset.

    Each file is stored as a directory of Parquet part files so that tasks can write it in parallel.
    It counts as landed once its commit marker exists; the marker is written last and holds the
    schema. A single Parquet object uploaded to the same key by another tool also counts as landed.
    """

    def __init__(self, spark: SparkSession, root: str, data_set: str):
        self._spark = spark
        self._files = HadoopFileSystem(spark)
        self._root = root
        self._data_set = data_set

    def _prefix(self, revision: int | str) -> str:
        if revision == FIRST_REVISION:
            return f"bronze/{self._data_set}"
        return f"bronze/{self._data_set}_reissued/revision={revision}"

    def folder(self, revision: int = FIRST_REVISION) -> str:
        """Return the base directory for all months of a revision."""
        return f"{self._root}/{self._prefix(revision)}"

    def key(self, file: SourceFile) -> str:
        """Return the file's object key, relative to the storage root."""
        return f"{self._prefix(file.revision)}/{MONTH_KEY_TEMPLATE % (*file.month, *file.month)}"

    def path(self, file: SourceFile) -> str:
        return f"{self._root}/{self.key(file)}"

    def has(self, file: SourceFile) -> bool:
        """Return whether the file has landed completely."""
        path = self.path(file)
        return self._files.is_file(path) or self._files.exists(
            f"{path}/{_COMMIT_MARKER}"
        )

    def landed(self, months: Sequence[Month] | None = None) -> list[SourceFile]:
        """List landed files of all revisions in sorted order, optionally filtered to ``months``."""
        revision_dirs = self._files.glob(f"{self._root}/{self._prefix('[0-9]*')}")
        revisions = [
            FIRST_REVISION,
            *(int(path.rpartition("=")[2]) for path in revision_dirs),
        ]
        candidates = {
            SourceFile(month, revision)
            for revision in revisions
            for month in (self._listed_months(revision) if months is None else months)
        }
        return sorted(filter(self.has, candidates))

    def _listed_months(self, revision: int) -> list[Month]:
        paths = self._files.data_files(f"{self.folder(revision)}/year=*/month=*")
        matches = map(FILE_NAME_PATTERN.search, paths)
        return [Month(int(match[1]), int(match[2])) for match in matches if match]

    def current(self, months: Sequence[Month]) -> list[SourceFile]:
        """Return the latest landed revision for each of ``months``."""
        latest_by_month = {file.month: file for file in self.landed(months)}
        if missing := [str(month) for month in months if month not in latest_by_month]:
            raise FileNotFoundError(f"Bronze has no file for {', '.join(missing)}")
        return list(latest_by_month.values())

    def land(self, feed: Feed, files: Sequence[SourceFile]) -> list[SourceFile]:
        """Ingest ``files`` from ``feed``, skipping any already landed, and return those copied."""
        return self._land(feed, {file: file for file in files})

    def land_first_offers(
        self, feed: Feed, files: Sequence[SourceFile]
    ) -> list[SourceFile]:
        """Ingest only the earliest revision of each new month and return the files copied."""
        earliest_by_month = {file.month: file for file in sorted(files, reverse=True)}
        return self._land(
            feed, {file: SourceFile(month) for month, file in earliest_by_month.items()}
        )

    def _land(
        self, feed: Feed, targets: Mapping[SourceFile, SourceFile]
    ) -> list[SourceFile]:
        pending = sorted(
            file for file, target in targets.items() if not self.has(target)
        )
        log.info(
            "Landing %d files, skipping %d", len(pending), len(targets) - len(pending)
        )
        if pending:
            with self._files.own_folder(f"{self._root}/bronze/_landing") as staging_dir:
                staged_copies = feed.copy(pending, f"{staging_dir}/files")
                to_commit = [
                    copy._replace(file=targets[copy.file]) for copy in staged_copies
                ]
                run_concurrently(
                    self._spark,
                    [partial(self._put_in_place, copy) for copy in to_commit],
                )
        return pending

    def _put_in_place(self, copy: ParquetCopy) -> None:
        path = self.path(copy.file)
        if self.has(copy.file):
            raise FileExistsError(f"{path} has landed already")
        if self._files.exists(path):
            log.warning("Replacing the unfinished landing at %s", path)
            staged_df = self._spark.read.schema(copy.schema).parquet(copy.folder)
            staged_df.write.mode("overwrite").parquet(path)
        else:
            self._files.move(copy.folder, path)
        self._files.write_text(f"{path}/{_COMMIT_MARKER}", copy.schema.json())

    def withdraw(self, file: SourceFile) -> None:
        """Mark a file as withdrawn by writing a tombstone. The file itself is kept."""
        if not self.is_withdrawn(file):
            self._files.write_text(self._withdrawal(file), self.key(file))

    def is_withdrawn(self, file: SourceFile) -> bool:
        return self._files.exists(self._withdrawal(file))

    def _withdrawal(self, file: SourceFile) -> str:
        return f"{self.folder()}/_withdrawn/{file}"

    def schema(self, file: SourceFile) -> StructType:
        """Return the schema that the file was published with."""
        path = self.path(file)
        if self._files.is_file(path):
            return self._spark.read.parquet(path).schema
        return StructType.fromJson(
            json.loads(self._files.read_text(f"{path}/{_COMMIT_MARKER}"))
        )

    def read(self, files: Sequence[SourceFile]) -> list[DataFrame]:
        """Read only ``files``, returning one DataFrame per combination of revision and schema.

        ``file_year`` and ``file_month`` come from the partition path, so the files may omit them.
        """
        path_groups = defaultdict(list)
        for file in files:
            path_groups[file.revision, self.schema(file)].append(self.path(file))
        return [
            self._spark.read.schema(with_utc_times(schema))
            .option("basePath", self.folder(revision))
            .parquet(*paths)
            .withColumns({"file_year": col("year"), "file_month": col("month")})
            .drop("year", "month")
            for (revision, schema), paths in path_groups.items()
        ]
