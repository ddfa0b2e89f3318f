"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    explode,
    get,
    lit,
    sort_array,
    struct,
    transform,
    zip_with,
)


def document_key(id_col: str, text_col: str) -> Column:
    """Build a composite join key from the document ``id`` and a checksum of its text.

    The checksum distinguishes documents with null or duplicate ids. The key is a struct, so joins
    on it are null-safe.
    """
    checksum = F.hash(col(text_col).cast("string"))
    return struct(col(id_col).alias("id"), checksum.alias("checksum"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that is evaluated once, however many filters and fields use it.

    Otherwise, predicate pushdown would inline the expression into every filter.
    """
    return df.withColumn(name, explode(array(value)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once instead of at each use in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def span(start: Column, end: Column) -> Column:
    """Build a struct for a range of text; ``end`` is exclusive."""
    return struct(start.alias("start"), end.alias("end"))


def merged_spans(spans: Column) -> Column:
    """Sort ``spans`` and merge overlapping or adjacent ones. Null input gives an empty array."""

    def merge_sorted(starts: Column, ends: Column) -> Column:
        # With both arrays sorted, a new run begins where a start exceeds the previous end.
        run_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
        )
        run_ends = F.filter(
            ends, lambda end, i: coalesce(get(starts, i + 1) > end, lit(True))
        )
        return zip_with(run_starts, run_ends, span)

    merged = let(
        sort_array(spans["start"]),
        lambda starts: let(
            sort_array(spans["end"]), lambda ends: merge_sorted(starts, ends)
        ),
    )
    return coalesce(merged, array())


def total_span_length(spans: Column) -> Column:
    """Return the total length of ``spans``, which must not overlap."""
    zero = lit(0).cast("long")
    return aggregate(spans, zero, lambda acc, s: acc + s["end"] - s["start"])
