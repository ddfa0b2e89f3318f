"""Land source files in Bronze."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, xxhash64

from meterlake.functions.times import in_months
from meterlake.months import Month, SourceFile
from meterlake.operators.cleaning import standardize
from meterlake.operators.matching import union_all
from meterlake.schemas import FILE_MONTH_COLUMNS, RAW_TYPES, to_ddl, quote_identifier
from meterlake.sources.feeds import Feed
from meterlake.sources.lake import Lake
from meterlake.sources.tables import create_local_df

_LANDING_ATTEMPT_SCHEMA = (
    "source_table string, file_year int, file_month int, revision int,"
    " bronze_key string, outcome string"
)
_CHECKSUM_SCHEMA = (
    "file_year int, file_month int, revision int,"
    " source_rows bigint, landed_rows bigint, checksum bigint"
)


class NotPublishedError(FileNotFoundError):
    """Raised when the feed has not published a file for the requested month."""


def land_month(lake: Lake, feed: Feed, year: int, month: int) -> str:
    """Land a month and return its Bronze key. The feed isn't queried if it is already landed."""
    file = SourceFile(Month.of(year, month))
    if not lake.bronze.has(file):
        available_files = feed.files([file.month])
        if not available_files:
            raise NotPublishedError(f"No file has been published for {file.month}")
        lake.bronze.land_first_offers(feed, available_files)
    return lake.bronze.key(file)


def land_new_months(lake: Lake, feeds: Mapping[str, Feed]) -> DataFrame:
    """Process the named ``feeds`` in order, landing only the first file seen for each month.

    Returns one row per source file, with its outcome and the row count now stored under the
    month's key.
    """
    attempts = []
    for name, feed in feeds.items():
        files = feed.files()
        landed_files = lake.bronze.land_first_offers(feed, files)
        attempts += [
            (name, file, "landed" if file in landed_files else "skipped")
            for file in files
        ]
    rows = [
        (
            name,
            *file.month,
            file.revision,
            lake.bronze.key(SourceFile(file.month)),
            outcome,
        )
        for name, file, outcome in attempts
    ]
    bronze_files = sorted({SourceFile(file.month) for _, file, _ in attempts})
    stored_counts = (
        read_landed_rows(lake, bronze_files)
        .groupBy(*FILE_MONTH_COLUMNS)
        .agg(count("*").alias("stored_rows"))
    )
    attempts_df = create_local_df(lake.spark, rows, _LANDING_ATTEMPT_SCHEMA)
    joined = attempts_df.join(stored_counts, list(FILE_MONTH_COLUMNS), "left").fillna(
        {"stored_rows": 0}
    )
    return joined.select(*attempts_df.columns, "stored_rows")


def verify_landed(
    lake: Lake, feed: Feed, months: Sequence[Month] | None = None
) -> DataFrame:
    """Compare each file in the feed with its Bronze copy, optionally limited to ``months``.

    Landing skips existing months, so it cannot detect a file that changed without a new revision,
    or a copy with a missing part. Both sides are reduced to a row count and an order-independent
    checksum, so only aggregates are shuffled.
    """
    available_files = feed.files(months)
    zero_rows = [(*file.month, file.revision, 0, 0, 0) for file in available_files]
    checksum_dfs = [create_local_df(lake.spark, zero_rows, _CHECKSUM_SCHEMA)]
    for revision in sorted({file.revision for file in available_files}):
        files = [file for file in available_files if file.revision == revision]
        bronze_dfs = lake.bronze.read(list(filter(lake.bronze.has, files)))
        checksum_dfs += [
            _count_and_checksum(df, revision, "source_rows", 1)
            for df in feed.read(files)
        ]
        checksum_dfs += [
            _count_and_checksum(df, revision, "landed_rows", -1) for df in bronze_dfs
        ]
    source_count = F.sum("source_rows")
    landed_count = F.sum("landed_rows")
    return (
        union_all(checksum_dfs)
        .groupBy(*FILE_MONTH_COLUMNS, "revision")
        .agg(
            source_count.alias("source_rows"),
            landed_count.alias("landed_rows"),
            ((source_count == landed_count) & (F.sum("checksum") == 0)).alias(
                "is_identical"
            ),
        )
    )


def _count_and_checksum(
    df: DataFrame, revision: int, count_col: str, sign: int
) -> DataFrame:
    columns = [
        quote_identifier(name) for name in sorted(df.drop(*FILE_MONTH_COLUMNS).columns)
    ]
    # xxhash64 skips nulls, so hash the null flags too. Cast to decimal so the sum can't overflow.
    row_hash = xxhash64(*columns, *map(isnull, columns)).cast("decimal(28, 0)")
    return df.groupBy(*FILE_MONTH_COLUMNS).agg(
        lit(revision).alias("revision"),
        count("*").alias(count_col),
        (F.sum(row_hash) * sign).alias("checksum"),
    )


def read_current_by_schema(lake: Lake, months: Sequence[Month]) -> list[DataFrame]:
    """Read each month's current file into one DataFrame per schema, excluding withdrawn months."""
    files = lake.bronze.current(months)
    active_months = [file.month for file in files if not lake.bronze.is_withdrawn(file)]
    return [
        df.filter(in_months(FILE_MONTH_COLUMNS, active_months))
        for df in lake.bronze.read(files)
    ]


def read_current_source(
    lake: Lake, months: Sequence[Month], extra_columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Union ``read_current_by_schema`` into one standardized DataFrame of file and source columns.

    ``extra_columns`` maps additional column names to types. They are null where a file lacks them.
    """
    types = {
        **dict.fromkeys(FILE_MONTH_COLUMNS, "int"),
        **RAW_TYPES,
        **(extra_columns or {}),
    }

    def cast_columns(df: DataFrame) -> DataFrame:
        present_columns = set(map(str.lower, df.columns)) & set(types)
        return df.select(
            *(col(name).try_cast(types[name]).alias(name) for name in present_columns)
        )

    typed_dfs = (
        cast_columns(standardize(df)) for df in read_current_by_schema(lake, months)
    )
    return union_all([create_local_df(lake.spark, [], to_ddl(types)), *typed_dfs])


def read_landed_rows(lake: Lake, files: Sequence[SourceFile]) -> DataFrame:
    """Return ``file_year`` and ``file_month`` for each row in ``files``.

    Counting the result reads no data columns.
    """
    empty_df = create_local_df(lake.spark, [], "file_year int, file_month int")
    return union_all(
        [empty_df, *(df.select(*FILE_MONTH_COLUMNS) for df in lake.bronze.read(files))]
    )
