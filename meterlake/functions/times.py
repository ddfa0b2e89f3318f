"""Column expressions for dates, hours, trip durations and month arithmetic."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    day,
    expr,
    floor,
    format_string,
    lit,
    make_date,
    pmod,
    rint,
    unix_timestamp,
)

from meterlake.months import Month, SourceFile
from meterlake.schemas import DROPOFF_COL, FILE_MONTH_COLUMNS, PICKUP_COL

SECOND_MICROS = 1_000_000
MINUTE_MICROS = 60 * SECOND_MICROS
HOUR_MICROS = 60 * MINUTE_MICROS
DAY_MICROS = 24 * HOUR_MICROS


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of ``timestamp_col``.

    ``to_date`` and ``hour`` look up the session time zone rules for every row, which would account
    for about a third of a summary's cost. In UTC, integer division gives the same result.
    """
    midnight_micros = f"unix_micros({timestamp_col}) - pmod(unix_micros({timestamp_col}), {DAY_MICROS})"
    return expr(f"date_from_unix_date(int(({midnight_micros}) DIV {DAY_MICROS}))")


def utc_hour(timestamp_col: str) -> Column:
    """Return the UTC hour (0 to 23) of ``timestamp_col``."""
    return expr(
        f"int(pmod(unix_micros({timestamp_col}), {DAY_MICROS}) DIV {HOUR_MICROS})"
    )


def utc_date_parts(timestamp_col: str, names: Sequence[str]) -> dict[str, Column]:
    """Map up to three ``names`` to the UTC year, month and day of ``timestamp_col``, in order."""
    return {
        name: extract(utc_date(timestamp_col))
        for name, extract in zip(names, (F.year, F.month, day))
    }


def trip_seconds() -> Column:
    """Return dropoff minus pickup, each truncated to whole seconds. The result may be negative."""
    return unix_timestamp(DROPOFF_COL) - unix_timestamp(PICKUP_COL)


def trip_minutes() -> Column:
    """Return ``trip_seconds`` in minutes, rounded to two decimal places.

    A whole number of seconds never falls halfway between two hundredths of a minute, so ``rint``
    matches ``round(x, 2)`` here while avoiding its per-row BigDecimal allocation.
    """
    return rint(trip_seconds() * 100 / 60) / 100


def is_weekend(day_of_week: Column) -> Column:
    """Check whether ``day_of_week`` is Sunday (1) or Saturday (7)."""
    return day_of_week.isin(1, 7)


def floor_to(micros: Column, interval_micros: int) -> Column:
    """Round ``micros`` down to a multiple of ``interval_micros`` using exact integer arithmetic."""
    return micros - pmod(micros, lit(interval_micros))


def month_index(year: Column | str, month: Column | str) -> Column:
    """Return ``Month.number`` as a column. Consecutive months differ by 1, even across years."""
    year, month = (
        col(part) if isinstance(part, str) else part for part in (year, month)
    )
    return year * 12 + month - 1


def month_label(index: Column) -> Column:
    """Format a ``month_index`` as ``YYYY-MM``."""
    return format_string("%04d-%02d", floor(index / 12), pmod(index, lit(12)) + 1)


def first_day(year_col: str, month_col: str) -> Column:
    """Return the first day of the month as a date."""
    return make_date(year_col, month_col, lit(1))


def in_months(columns: Sequence[str], months: Iterable[Month]) -> Column:
    """Check whether the year and month ``columns`` match any of ``months``.

    Uses only simple comparisons to allow partition pruning and Parquet row group skipping.
    """
    year_col, month_col = columns
    year_predicates = [
        f"({year_col} = {year:d} AND {month_col} IN ({', '.join(f'{m.month:d}' for m in year_months)}))"
        for year, year_months in groupby(
            sorted(months), key=operator.attrgetter("year")
        )
    ]
    return expr(" OR ".join(year_predicates) or "false")


def in_files(revision: Column, files: Iterable[SourceFile]) -> Column:
    """Check whether ``file_year``, ``file_month`` and ``revision`` match any of ``files``."""
    revision_key = operator.attrgetter("revision")
    revision_predicates = [
        (revision == revision_number)
        & in_months(FILE_MONTH_COLUMNS, [file.month for file in revision_files])
        for revision_number, revision_files in groupby(
            sorted(files, key=revision_key), key=revision_key
        )
    ]
    return (
        reduce(operator.or_, revision_predicates) if revision_predicates else lit(False)
    )
