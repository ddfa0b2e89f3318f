"""Build Silver from Bronze and run data quality checks on the stored data."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count_if

from meterlake.months import Month
from meterlake.operators import cleaning, quality
from meterlake.operators.matching import union_all
from meterlake.operators.quality import QualityReport
from meterlake.operators.summaries import HOURLY_DEMAND, aggregate_totals
from meterlake.plans.landing import read_current_by_schema
from meterlake.plans.recovery import recovered_table
from meterlake.schemas import FILE_MONTH_COLUMNS, PICKUP_MONTH_COLUMNS, SOURCE_COLUMNS
from meterlake.session import run_concurrently
from meterlake.sources.lake import Lake
from meterlake.sources.scratch import cached, checkpoint_eagerly
from meterlake.sources.tables import count_rows_per_month, create_local_df

log = logging.getLogger(__name__)


class FileQualityReports(NamedTuple):
    """Quality reports for one file, before and after cleaning."""

    raw: QualityReport
    cleaned: QualityReport

    @property
    def passing_rows(self) -> int:
        return self.cleaned.total_rows


class MonthCheckResult(NamedTuple):
    """Quality check result for a stored month, passed to the downstream task."""

    year: int
    month: int
    quality_status: str
    results: DataFrame


class InspectionResult(NamedTuple):
    """Trip counts, quality statuses and hourly totals from a single scan of stored months."""

    trips: dict[Month, int]
    statuses: dict[Month, str]
    hourly_totals: DataFrame


def build_silver_month(lake: Lake, year: int, month: int) -> FileQualityReports:
    """Run ``build_silver`` for a single month."""
    target_month = Month.of(year, month)
    return build_silver(lake, [target_month])[target_month]


def build_silver(
    lake: Lake,
    months: Sequence[Month],
    count_stored_trips: Callable[[], Mapping[Month, int]] | None = None,
) -> dict[Month, FileQualityReports]:
    """Rebuild ``months`` from their current Bronze files and return each file's quality reports.

    Clean trips overwrite the month's Silver partition. Out-of-month trips, rejected rows and check
    results overwrite that month in their own tables, so every source row is accounted for. The
    number of Spark jobs is independent of the number of months, and clean trips are never shuffled.
    Trips recovered from the previously rejected rows are deleted along with those rows.

    Bronze is scanned twice: once for clean trips, and once for the few flagged rows that feed the
    other outputs. A caller that already reads the rebuilt months can supply their trip counts
    through ``count_stored_trips``.
    """
    if not months:
        return {}
    bronze_dfs = read_current_by_schema(lake, months)
    if merged := [
        str(month)
        for month in months
        if lake.files.exists(_merge_marker_path(lake, month))
    ]:
        log.warning(
            "Rebuilding %s drops the late trips merged in; merge again",
            ", ".join(merged),
        )
    source = union_all(
        cleaning.standardize(df).select(*FILE_MONTH_COLUMNS, *SOURCE_COLUMNS)
        for df in bronze_dfs
    )
    flagged = quality.Faults.among(bronze_dfs)
    recovered_table(lake).empty(months)

    def store_and_check() -> dict[Month, FileQualityReports]:
        store_clean_trips(lake, source, months)
        if count_stored_trips:
            return _check_files(lake, flagged, count_stored_trips(), months)
        counts = count_rows_per_month(lake.silver.read(months), PICKUP_MONTH_COLUMNS)
        return _check_files(lake, flagged, counts, months)

    with cached(flagged.rows) as flagged_df:
        quarantine_tasks = [
            partial(store, lake, flagged_df, months)
            for store in (store_strays, store_rejects)
        ]
        return run_concurrently(lake.spark, [store_and_check, *quarantine_tasks])[0]


def mark_merged(lake: Lake, months: Sequence[Month]) -> None:
    """Mark ``months`` as containing trips from other months' files. A rebuild clears the marker."""
    for month in months:
        if not lake.files.exists(marker_path := _merge_marker_path(lake, month)):
            lake.files.write_text(marker_path, "")


def store_clean_trips(lake: Lake, source: DataFrame, months: Sequence[Month]) -> None:
    """Overwrite the Silver partitions for ``months`` with the clean trips from ``source``."""
    lake.silver.replace(cleaning.to_silver_schema(cleaning.clean_trips(source)), months)


def store_strays(lake: Lake, source: DataFrame, months: Sequence[Month]) -> None:
    """Overwrite the out-of-month (stray) trips for the given file months.

    They are partitioned by file month. If they were partitioned by pickup month, a single
    late-arriving trip would overwrite that month's entire partition.
    """
    lake.strays.replace(_rebalance_for_write(cleaning.strays(source)), months)


def store_rejects(lake: Lake, source: DataFrame, months: Sequence[Month]) -> None:
    """Overwrite the rejected rows for the given file months."""
    lake.rejected.replace(_rebalance_for_write(cleaning.rejects(source)), months)


def check_silver_month(lake: Lake, year: int, month: int) -> MonthCheckResult:
    """Run quality checks on one stored month. Warnings are logged and returned, not raised."""
    target_month = Month.of(year, month)
    results = checkpoint_eagerly(
        quality.check_results(lake.silver.read([target_month]))
    )
    report = QualityReport.of(results.collect())
    report.log(f"stored month {target_month}")
    return MonthCheckResult(year, month, report.status, results)


def check_silver(lake: Lake, months: Sequence[Month]) -> dict[Month, str]:
    """Return each stored month's quality status using a single scan. Empty months pass."""
    return inspect_silver(lake, months).statuses


def inspect_silver(lake: Lake, months: Sequence[Month]) -> InspectionResult:
    """Run quality checks and compute summary totals for stored months in a single aggregation."""
    trips = lake.silver.read(months)
    checks = quality.build_layer_checks(trips.schema, quality.SILVER)
    violations = array(*(count_if(check.offends) for check in checks))
    hourly_df = checkpoint_eagerly(
        aggregate_totals(trips, HOURLY_DEMAND.keys, violations.alias("offenders"))
    )

    counts = defaultdict(list)
    for row in hourly_df.select(
        *PICKUP_MONTH_COLUMNS, "total_trips", "offenders"
    ).collect():
        counts[Month(*row[:2])].append([row.total_trips, *row.offenders])
    trip_counts = {}
    statuses = dict.fromkeys(months, quality.PASSED)
    for month in sorted(counts):
        row_count, *violation_counts = map(sum, zip(*counts[month], strict=True))
        report = QualityReport.of_counts(
            quality.SILVER, row_count, zip(checks, violation_counts, strict=True)
        )
        report.log(f"stored month {month}")
        trip_counts[month], statuses[month] = row_count, report.status
    return InspectionResult(trip_counts, statuses, hourly_df.drop("offenders"))


def _merge_marker_path(lake: Lake, month: Month) -> str:
    """Return the marker path in the strays partition, which rebuilds overwrite and compaction skips."""
    return f"{lake.strays.folder(month)}/_MERGED"


def _rebalance_for_write(df: DataFrame) -> DataFrame:
    """Rebalance by file month to avoid a small file per task while still splitting skewed months."""
    return df.hint("rebalance", *FILE_MONTH_COLUMNS)


def _check_files(
    lake: Lake,
    flagged: quality.Faults,
    clean_counts: Mapping[Month, int],
    months: Sequence[Month],
) -> dict[Month, FileQualityReports]:
    rows = [(*month, trip_count) for month, trip_count in clean_counts.items()]
    counts_df = create_local_df(
        lake.spark, rows, "file_year int, file_month int, clean_trips bigint"
    )
    lake.file_checks.replace(flagged.check_results(counts_df), months)
    stored_reports = _collect_reports(lake.file_checks.read(months), FILE_MONTH_COLUMNS)
    reports = {}
    for month in months:
        layers = (quality.BRONZE, quality.SILVER)
        reports[month] = FileQualityReports(
            *(
                stored_reports.get((month, layer), QualityReport(layer))
                for layer in layers
            )
        )
        for report in reports[month]:
            report.log(f"file {month}")
    return reports


def _collect_reports(
    results: DataFrame, month_columns: Sequence[str]
) -> dict[tuple[Month, str], QualityReport]:
    """Collect check results (a few dozen rows per month) into reports keyed by month and layer."""
    groups = defaultdict(list)
    for row in results.collect():
        groups[Month(*(row[name] for name in month_columns)), row.layer].append(row)
    return {key: QualityReport.of(groups[key]) for key in sorted(groups)}
