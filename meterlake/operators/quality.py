"""Data quality checks, run in a single scan regardless of the number of checks, layers and files.

Results are in long format: one row per group, layer, check and column, with bad and total row
counts. A layer's status is ``WARNINGS`` if a critical column has a null or NaN, else ``PASSED``.
Range violations, cast failures and rule violations are reported but never change the status.
"""

from __future__ import annotations

import logging
import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_zip,
    col,
    count,
    count_if,
    expr,
    inline,
    inline_outer,
    isnull,
    length,
    lit,
    struct,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import DataType, DoubleType, FloatType, StructType

from meterlake.functions import rules
from meterlake.functions.casts import convert
from meterlake.operators.cleaning import (
    enrich,
    downcast_ids,
    get_source_types,
    standardize,
)
from meterlake.operators.matching import union_all
from meterlake.schemas import (
    FILE_MONTH_COLUMNS,
    PICKUP_COL,
    PICKUP_MONTH_COLUMNS,
    SOURCE_COLUMNS,
    quote_identifier,
)

log = logging.getLogger(__name__)

BRONZE, SILVER = "Bronze", "Silver"
PASSED, WARNINGS = "PASSED", "WARNINGS"
NULL_OR_NAN = "null_or_nan"
RANGE = "range"
BAD_CAST = "bad_cast"
RULE = "rule"

# Columns that must not be null or NaN: one list for raw files, one for every later layer.
BRONZE_CRITICAL_COLUMNS = (
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "total_amount",
)
SILVER_CRITICAL_COLUMNS = (
    "pickup_date",
    "pickup_year",
    "pickup_month",
    "passenger_count",
    "trip_distance",
    "total_amount",
    "trip_duration_minutes",
)

# Each predicate is applied only if the table has the column.
OUT_OF_RANGE_PREDICATES: dict[str, Callable[[Column], Column]] = {
    "total_amount": lambda amount: amount < 0,
    "trip_duration_minutes": lambda minutes: minutes < 0,
    "trip_distance": lambda miles: miles <= 0,
}

# Checks on these columns can never fail for a clean trip.
_COLUMNS_VALID_AFTER_CLEANING = (
    PICKUP_COL,
    "pickup_date",
    *PICKUP_MONTH_COLUMNS,
    "passenger_count",
)

_RESULTS_TYPE = (
    "array<struct<check_name: string, column_name: string, bad_rows: bigint>>"
)
_HAS_MISSING_SQL = (
    f"exists(results, r -> r.check_name = '{NULL_OR_NAN}' AND r.bad_rows > 0)"
)


class QualityCheck(NamedTuple):
    """A single check. ``offends`` is true for a violation, or ``None`` if the column is absent."""

    name: str
    column: str
    offends: Column | None


class CheckSuite(NamedTuple):
    """The checks for one layer, optionally limited to rows where the column ``scope`` is true.

    The ``total_rows`` aggregate is needed only if rows without violations were filtered out first.
    """

    layer: str
    checks: Sequence[QualityCheck]
    scope: str | None = None
    total_rows: Column | None = None


@dataclass(frozen=True)
class QualityReport:
    """One layer's results as Python values, keyed by column. Absent columns are omitted."""

    layer: str
    total_rows: int = 0
    null_counts: dict[str, int] = field(default_factory=dict)
    range_counts: dict[str, int] = field(default_factory=dict)
    bad_cast_counts: dict[str, int] = field(default_factory=dict)
    rule_counts: dict[str, int] = field(default_factory=dict)
    status: str = PASSED

    @classmethod
    def of(cls, results: Sequence[Row]) -> QualityReport:
        """Build a report from the result rows of one group and layer."""
        counts = {NULL_OR_NAN: {}, RANGE: {}, BAD_CAST: {}, RULE: {}}
        for result in results:
            if result.bad_rows is not None:
                counts[result.check_name][result.column_name] = result.bad_rows
        first = results[0]
        return cls(first.layer, first.total_rows, *counts.values(), first.status)

    @classmethod
    def of_counts(
        cls,
        layer: str,
        total_rows: int,
        violation_counts: Iterable[tuple[QualityCheck, int]],
    ) -> QualityReport:
        """Build a report from precomputed violation counts."""
        counts = {NULL_OR_NAN: {}, RANGE: {}, BAD_CAST: {}, RULE: {}}
        for quality_check, bad_rows in violation_counts:
            counts[quality_check.name][quality_check.column] = bad_rows
        status = WARNINGS if any(counts[NULL_OR_NAN].values()) else PASSED
        return cls(layer, total_rows, *counts.values(), status)

    def log(self, subject: object) -> None:
        """Log a one-line summary, as a warning that lists the violations if there are any."""
        violations = [
            f"{column}: {bad_rows} {label}"
            for label, counts in (
                ("missing", self.null_counts),
                ("out of range", self.range_counts),
                ("not convertible", self.bad_cast_counts),
                ("against the rule", self.rule_counts),
            )
            for column, bad_rows in counts.items()
            if bad_rows
        ]
        summary = (
            f"{self.layer} checks of {subject}: {self.status} on {self.total_rows} rows"
        )
        log.log(
            logging.WARNING if violations else logging.INFO,
            "; ".join([summary, *violations]),
        )


def is_missing(column: str, data_type: DataType) -> Column:
    """Check for null, or NaN in floating-point columns. Empty strings don't count as missing."""
    if isinstance(data_type, (DoubleType, FloatType)):
        return expr(f"{column} IS NULL OR isnan({column})")
    return isnull(column)


def status_from_missing_counts(count_columns: Iterable[str]) -> Column:
    """Derive the quality status from columns that hold missing-value counts."""
    return _quality_status(array_max(array(*count_columns)) > 0)


def build_layer_checks(
    schema: StructType, layer: str, columns: Sequence[str] | None = None
) -> list[QualityCheck]:
    """Build the null and range checks for a table with ``schema``.

    ``columns`` defaults to Bronze's critical columns for the ``Bronze`` layer and to Silver's for
    any other. A listed column that isn't in the schema logs a warning instead of raising an error.
    """
    if columns is None:
        columns = (
            BRONZE_CRITICAL_COLUMNS if layer == BRONZE else SILVER_CRITICAL_COLUMNS
        )
    types = {column.name.lower(): column.dataType for column in schema}
    present = {name: types[name.lower()] for name in columns if name.lower() in types}
    absent = [name for name in dict.fromkeys(columns) if name not in present]
    if absent:
        log.warning(
            "%s checks pass over columns that the data lacks: %s",
            layer,
            ", ".join(absent),
        )
    return [
        *(
            QualityCheck(
                NULL_OR_NAN, name, is_missing(quote_identifier(name), present[name])
            )
            for name in present
        ),
        *(QualityCheck(NULL_OR_NAN, name, None) for name in absent),
        *(
            QualityCheck(
                RANGE, name, is_out_of_range(convert(col(name), types[name], "double"))
            )
            for name, is_out_of_range in OUT_OF_RANGE_PREDICATES.items()
            if name in types
        ),
    ]


def build_rule_checks(conditions: Mapping[str, str]) -> list[QualityCheck]:
    """Build a check per named SQL condition. As in a CHECK constraint, only false violates it."""
    return [
        QualityCheck(RULE, name, ~expr(condition))
        for name, condition in conditions.items()
    ]


def run_suites(
    df: DataFrame, suites: Sequence[CheckSuite], by: Sequence[str] = ()
) -> DataFrame:
    """Count the violations of all ``suites`` in one aggregation, grouped by the ``by`` columns."""
    return (
        df.groupBy(*by)
        .agg(array(*map(_aggregate_suite_results, suites)).alias("layers"))
        .select(*by, inline("layers"))
        .withColumn("status", _quality_status(expr(_HAS_MISSING_SQL)))
        .select(*by, "layer", inline_outer("results"), "total_rows", "status")
    )


def check_results(
    df: DataFrame,
    layer: str = SILVER,
    columns: Sequence[str] | None = None,
    by: Sequence[str] = (),
    conditions: Mapping[str, str] | None = None,
) -> DataFrame:
    """Check any table as one ``layer``; see ``build_layer_checks`` and ``build_rule_checks``."""
    checks = [
        *build_layer_checks(df.schema, layer, columns),
        *build_rule_checks(conditions or {}),
    ]
    return run_suites(df, [CheckSuite(layer, checks)], by)


def check(
    df: DataFrame,
    layer: str = SILVER,
    columns: Sequence[str] | None = None,
    conditions: Mapping[str, str] | None = None,
) -> QualityReport:
    """Collect ``check_results`` into a ``QualityReport``, log it and return it."""
    report = QualityReport.of(
        check_results(df, layer, columns, conditions=conditions).collect()
    )
    report.log("the table")
    return report


def run_file_checks(
    source: DataFrame, layers: Sequence[str] = (BRONZE, SILVER)
) -> DataFrame:
    """Check each file before and after cleaning.

    ``Bronze`` covers all rows with their raw values, and also counts the values that can't be cast
    to their Silver type. ``Silver`` covers the valid rows, including out-of-month trips, so its
    ``total_rows`` is the number of valid rows, even if that is 0.
    """
    df, suites = _build_file_suites(source)
    return run_suites(df, [suites[layer] for layer in layers], FILE_MONTH_COLUMNS)


class Faults(NamedTuple):
    """The small subset of source ``rows`` that aren't clean trips or that fail a file check.

    They are standardized, and are the only rows needed for quarantine and the per-file checks.
    """

    rows: DataFrame
    suites: Mapping[str, CheckSuite]

    @classmethod
    def among(cls, source_dfs: Sequence[DataFrame]) -> Faults:
        flagged_dfs = []
        for df, suites in map(_build_file_suites, source_dfs):
            checks = [
                quality_check
                for suite in suites.values()
                for quality_check in suite.checks
            ]
            violations = (
                quality_check.offends
                for quality_check in checks
                if quality_check.column not in _COLUMNS_VALID_AFTER_CLEANING
            )
            is_clean = col("passes") & rules.in_file_month()
            flagged = df.filter(reduce(operator.or_, violations, ~is_clean))
            flags = map(_violation_flags, suites.values())
            flagged_dfs.append(
                flagged.select(*FILE_MONTH_COLUMNS, "standardized.*", "passes", *flags)
            )
        return cls(union_all(flagged_dfs), suites)

    def check_results(self, clean_counts: DataFrame) -> DataFrame:
        """Return the same results as ``run_file_checks``, given per-file ``clean_trips`` counts."""
        out_of_month_count = count_if(col("passes") & ~rules.in_file_month())
        valid_count = zeroifnull(F.sum("clean_trips")) + out_of_month_count
        totals = {BRONZE: valid_count + count_if(~col("passes")), SILVER: valid_count}
        suites = []
        for layer, suite in self.suites.items():
            precomputed_checks = [
                quality_check._replace(offends=col(layer)[i])
                for i, quality_check in enumerate(suite.checks)
            ]
            suites.append(
                suite._replace(checks=precomputed_checks, total_rows=totals[layer])
            )
        return run_suites(
            union_all([self.rows, clean_counts]), suites, FILE_MONTH_COLUMNS
        )


def count_cast_failures(source: DataFrame) -> DataFrame:
    """Count raw nulls and failed casts to the Silver type, per file and source column.

    ``longest_bad`` is the length of the longest failed value, to tell typos from corrupt data.
    """

    def build_column_stats(name: str) -> Column:
        raw_value = col(f"published.{name}")
        failed_length = when(_is_cast_failure(name), length(raw_value.cast("string")))
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("total_rows"),
            count_if(raw_value.isNull()).alias("null_rows"),
            count(failed_length).alias("bad_cast_rows"),
            F.max(failed_length).alias("longest_bad"),
        )

    return (
        _cast_keeping_originals(source)
        .groupBy(*FILE_MONTH_COLUMNS)
        .agg(array(*map(build_column_stats, SOURCE_COLUMNS)).alias("columns"))
        .select(*FILE_MONTH_COLUMNS, inline("columns"))
    )


def _build_file_suites(source: DataFrame) -> tuple[DataFrame, dict[str, CheckSuite]]:
    types = get_source_types(source)
    df = _cast_keeping_originals(source)
    bronze_checks = [
        *(
            QualityCheck(
                NULL_OR_NAN, name, is_missing(f"published.{name}", types[name])
            )
            for name in BRONZE_CRITICAL_COLUMNS
        ),
        *(
            QualityCheck(RANGE, name, is_out_of_range(col(name)))
            for name, is_out_of_range in OUT_OF_RANGE_PREDICATES.items()
            if name in types
        ),
        *(QualityCheck(BAD_CAST, name, _is_cast_failure(name)) for name in types),
    ]
    return df, {
        BRONZE: CheckSuite(BRONZE, bronze_checks),
        SILVER: CheckSuite(
            SILVER, build_layer_checks(df.schema, SILVER), scope="passes"
        ),
    }


def _violation_flags(suite: CheckSuite) -> Column:
    """Build an array with one violation flag per check in ``suite``.

    Lambdas are excluded from whole-stage codegen, so the identity transform keeps the flags and the
    preceding filter from being fused into a single method too large for the JVM to optimize.
    """
    violations = array(*(quality_check.offends for quality_check in suite.checks))
    return transform(violations, lambda flag: flag).alias(suite.layer)


def _aggregate_suite_results(suite: CheckSuite) -> Column:
    """Build an aggregate struct of a suite's ``layer``, ``results`` and ``total_rows`` checked."""

    def count_in_scope(condition: Column | None) -> Column:
        if condition is None:
            return lit(None)
        return count_if(col(suite.scope) & condition if suite.scope else condition)

    results = arrays_zip(
        lit([quality_check.name for quality_check in suite.checks]),
        lit([quality_check.column for quality_check in suite.checks]),
        array(
            *(count_in_scope(quality_check.offends) for quality_check in suite.checks)
        ),
    )
    total_rows = (
        count_in_scope(lit(True)) if suite.total_rows is None else suite.total_rows
    )
    return struct(
        lit(suite.layer).alias("layer"),
        results.cast(_RESULTS_TYPE).alias("results"),
        total_rows.alias("total_rows"),
    )


def _quality_status(has_missing_values: Column) -> Column:
    return when(has_missing_values, WARNINGS).otherwise(PASSED)


def _cast_keeping_originals(source: DataFrame) -> DataFrame:
    """Cast all rows to Silver types, keeping raw and standardized values and adding ``passes``."""
    df = standardize(source.withColumn("published", struct(*get_source_types(source))))
    audit_columns = {
        "standardized": struct(*SOURCE_COLUMNS),
        "passes": rules.is_valid_trip(),
    }
    return downcast_ids(enrich(df.withColumns(audit_columns)))


def _is_cast_failure(name: str) -> Column:
    return expr(f"published.{name} IS NOT NULL AND {name} IS NULL")
