"""Union, join and deduplication helpers. Trips have no primary key and are compared by value."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, lit, xxhash64

# With a few numeric columns this is at most about 100 MB, including hash table overhead.
MAX_BROADCAST_ROWS = 1_000_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def broadcast_if_small(lookup: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a ``lookup`` of a few numeric columns if it is small enough.

    Up to ``MAX_BROADCAST_ROWS`` it is broadcast to avoid shuffling the trips. A larger one uses a
    shuffle join, in which adaptive query execution splits skewed partitions.
    """
    return broadcast(lookup) if row_count <= MAX_BROADCAST_ROWS else lookup


def null_safe_anti_join(
    rows: DataFrame, other_rows: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left anti join with null-safe equality. NaN also equals NaN, as in any Spark join."""
    join_conditions = [
        col(f"this.{key}").eqNullSafe(col(f"other.{key}")) for key in join_keys
    ]
    return rows.alias("this").join(
        other_rows.select(*join_keys).alias("other"), join_conditions, "left_anti"
    )


def find_distinct_new_rows(
    candidates: DataFrame, existing: DataFrame, candidate_count: int
) -> DataFrame:
    """Deduplicate ``candidates`` and drop those that match a row of ``existing`` on every column.

    Both are grouped in a single shuffle, with partial aggregation deduplicating within each task.
    If ``candidate_count`` is small enough, the candidates' hashes are broadcast first to prefilter
    ``existing``, so that only the likely matches in a large table are shuffled.
    """
    columns = candidates.columns
    if candidate_count <= MAX_BROADCAST_ROWS:
        row_hash = xxhash64(*columns)
        hashes = broadcast(candidates.select(row_hash.alias("candidate_hash")))
        existing = existing.join(hashes, row_hash == col("candidate_hash"), "left_semi")
    return (
        union_all([candidates, existing.select(*columns, lit(True).alias("is_stored"))])
        .groupBy(*columns)
        .agg(count("is_stored").alias("stored_copies"))
        .filter(col("stored_copies") == 0)
        .select(*columns)
    )
