"""Lake layout: storage locations and names for each layer of a dataset."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping

from pyspark.sql import SparkSession

from meterlake import schemas
from meterlake.operators.summaries import SummarySpec
from meterlake.session import use_utc
from meterlake.sources.bronze import BronzeStore
from meterlake.sources.files import HadoopFileSystem
from meterlake.sources.month_table import MonthTable
from meterlake.sources.scratch import new_scratch_path

AREAS = (
    "bronze",
    "silver",
    "gold",
    "quarantine",
    "quality",
    "warehouse",
    "catalog",
    "runs",
)


class Lake:
    """The storage layers of one dataset under ``root``. Creating a ``Lake`` writes nothing.

    ``roots`` overrides the root of individual ``AREAS``, e.g. to put Bronze in a separate bucket.
    The catalog database and warehouse schema are named after the dataset by default.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        data_set: str = "trips",
        *,
        roots: Mapping[str, str] | None = None,
        catalog_database: str | None = None,
        warehouse_schema: str | None = None,
    ):
        roots = roots or {}
        if unknown_areas := sorted(set(roots) - set(AREAS)):
            raise ValueError(
                f"Unknown areas {unknown_areas}; choose from {list(AREAS)}"
            )
        use_utc(spark)
        self.spark = spark
        self.files = HadoopFileSystem(spark)
        self.data_set = _validate_identifier(data_set)
        self.catalog_database = _validate_identifier(
            catalog_database or f"{data_set}_lake"
        )
        self.warehouse_schema = _validate_identifier(
            warehouse_schema or f"{data_set}_warehouse"
        )
        self._roots = {
            area: self.files.absolute(roots.get(area, root)) for area in AREAS
        }

        self.bronze = BronzeStore(spark, self._roots["bronze"].rstrip("/"), data_set)
        self.silver = MonthTable(
            spark,
            self.folder("silver"),
            schemas.SILVER_TYPES,
            schemas.PICKUP_MONTH_COLUMNS,
        )
        self.strays = self._by_file(
            "quarantine", "stray_trips", schemas.OUT_OF_MONTH_TYPES
        )
        self.rejected = self._by_file(
            "quarantine", "rejected_trips", schemas.REJECTED_TYPES
        )
        self.file_checks = self._by_file("quality", "file_checks", schemas.CHECK_TYPES)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Return an empty lake with unique database names in the session's shared scratch space."""
        suffix = uuid.uuid4().hex[:12]
        return cls(
            spark,
            new_scratch_path(spark, "lake"),
            catalog_database=f"trips_lake_{suffix}",
            warehouse_schema=f"trips_warehouse_{suffix}",
        )

    def folder(self, area: str) -> str:
        """Return the dataset's directory in one of the ``AREAS``."""
        return f"{self._roots[area].rstrip('/')}/{area}/{self.data_set}"

    def gold(self, summary: SummarySpec) -> MonthTable:
        path = f"{self.folder('gold')}/{summary.name}"
        return MonthTable(self.spark, path, summary.types, schemas.PICKUP_MONTH_COLUMNS)

    def _by_file(self, area: str, name: str, types: Mapping[str, str]) -> MonthTable:
        return MonthTable(
            self.spark, f"{self.folder(area)}/{name}", types, schemas.FILE_MONTH_COLUMNS
        )


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(
            f"{name!r} can't name a table or database: use letters, digits and _"
        )
    return name
