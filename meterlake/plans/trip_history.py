"""SCD Type 2 history of clean trips across the revisions of each month's source file."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from meterlake.functions.times import in_months
from meterlake.months import Month, SourceFile
from meterlake.operators.cleaning import clean_trips, downcast_ids
from meterlake.operators.matching import union_all
from meterlake.schemas import PICKUP_MONTH_COLUMNS, SOURCE_COLUMNS, SOURCE_TYPES
from meterlake.sources.lake import Lake
from meterlake.sources.month_table import MonthTable

_TRIP_KEY_COLUMNS = (*PICKUP_MONTH_COLUMNS, *SOURCE_COLUMNS)
_VERSION_TYPES = {"copies": "bigint", "from_revision": "int", "to_revision": "int"}


def history_table(lake: Lake) -> MonthTable:
    """Return the history table: one row per distinct trip and revision range with constant ``copies``.

    ``to_revision`` is exclusive, and is null for current rows.
    """
    types = {
        **SOURCE_TYPES,
        **_VERSION_TYPES,
        **dict.fromkeys(PICKUP_MONTH_COLUMNS, "int"),
    }
    return MonthTable(
        lake.spark, f"{lake.folder('silver')}_history", types, PICKUP_MONTH_COLUMNS
    )


def update_history(
    lake: Lake, months: Sequence[Month] | None = None
) -> list[SourceFile]:
    """Merge unprocessed Bronze files into the history, optionally only for ``months``; return them.

    Each month's metadata tracks its applied revisions, so reruns are idempotent. If an older revision
    arrives late, its month is rebuilt. One job applies the next pending revision of every month.
    """
    table = history_table(lake)
    revisions_by_month = defaultdict(list)
    merged_files = []
    table.recover(months)
    for file in lake.bronze.landed(months):
        revisions_by_month[file.month].append(file.revision)
    while True:
        batch = {}
        for month, revisions in revisions_by_month.items():
            applied = table.note(month) or []
            if applied != revisions:
                batch[month] = revisions[
                    : len(applied) + 1 if applied == revisions[: len(applied)] else 1
                ]
        if not batch:
            return merged_files
        merged_files += _merge_revisions(lake, batch)


def read_as_of(lake: Lake, year: int, month: int, revision: int) -> DataFrame:
    """Return a month's distinct clean trips and their ``copies`` counts as of ``revision``."""
    table = history_table(lake)
    months = [Month.of(year, month)]
    table.require(months)
    as_of_filter = f"from_revision <= {revision:d} AND (to_revision IS NULL OR to_revision > {revision:d})"
    return table.read(months).filter(as_of_filter).select(*SOURCE_COLUMNS, "copies")


def _merge_revisions(lake: Lake, batch: Mapping[Month, list[int]]) -> list[SourceFile]:
    """Merge each month's last revision in ``batch`` into the history of its earlier revisions."""
    files = [SourceFile(month, revisions[-1]) for month, revisions in batch.items()]
    incremental_months = [
        month for month, revisions in batch.items() if len(revisions) > 1
    ]
    revision = coalesce(
        *(when(in_months(PICKUP_MONTH_COLUMNS, [f.month]), f.revision) for f in files)
    )
    incoming_dfs = [
        downcast_ids(clean_trips(df)).select(
            *_TRIP_KEY_COLUMNS, lit(True).alias("is_new")
        )
        for df in lake.bronze.read(files)
    ]

    def build_version(*values: Column) -> Column:
        return struct(
            *(value.alias(name) for name, value in zip(_VERSION_TYPES, values))
        )

    def merge(existing_df: DataFrame) -> DataFrame:
        existing_df = existing_df.filter(
            in_months(PICKUP_MONTH_COLUMNS, incremental_months)
        )
        old_count = zeroifnull(F.sum("copies"))
        new_count = count("is_new")
        versions = array(
            build_version(
                old_count,
                F.max("from_revision"),
                when(old_count != new_count, revision),
            ),
            build_version(
                when(old_count != new_count, new_count), revision, lit(None).cast("int")
            ),
        )
        updated_df = (
            union_all([existing_df.filter("to_revision IS NULL"), *incoming_dfs])
            .groupBy(*_TRIP_KEY_COLUMNS)
            .agg(versions.alias("versions"))
            .select(*_TRIP_KEY_COLUMNS, inline("versions"))
        )
        return existing_df.filter("to_revision IS NOT NULL").unionByName(
            updated_df.filter("copies > 0")
        )

    history_table(lake).rewrite(
        list(batch), merge, note=lambda month, _files: batch[month]
    )
    return files
