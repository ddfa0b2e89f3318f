"""Greedy one-to-one matching of events from two DataFrames by nearest time."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from meterlake.functions.times import floor_to
from meterlake.operators.matching import union_all
from meterlake.sources.scratch import written

# Width of a time slice, as a multiple of the maximum gap between matched events.
_GAPS_PER_SLICE = 240
# Target number of events per bucket when a slice is hash-partitioned by key.
_EVENTS_PER_BUCKET = 200_000


def match_nearest_in_time(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], max_gap: int
) -> DataFrame:
    """Match rows with equal ``join_keys`` whose ``time`` (a long) differs by at most ``max_gap``.

    Each side has one row per key and time, with a ``value``. Unmatched rows are paired greedily,
    nearest first, with ties going to the earlier rows; keys are null-safe. The result has the keys,
    ``left_time``, ``right_time``, ``left_value`` and ``right_value``, and each input row once.

    Mutual nearest neighbours match regardless of other rows, so even a heavily skewed key can be
    split into time slices. Each slice resolves the rows that can't depend on adjacent slices. The
    few remaining rows are retried in the next pass, with the slices shifted by half their width.
    """
    sides = zip((left, right), (True, False), strict=True)
    pending = union_all(
        df.select(*join_keys, "time", "value", lit(is_left).alias("is_left"))
        for df, is_left in sides
    )
    pending = written(pending, "events")
    slice_width = max(1, max_gap) * _GAPS_PER_SLICE
    slice_counts = pending.groupBy(floor_to(col("time"), slice_width)).count()
    num_buckets = (
        slice_counts.agg(F.max("count")).first()[0] or 0
    ) // _EVENTS_PER_BUCKET + 1
    schema = pending.selectExpr(
        "*", "time other_time", "value other_value", "true settled"
    ).schema

    def match_group(group_key: tuple[pa.Scalar, ...], events: pa.Table) -> pa.Table:
        events = events.drop_columns(["slice", "bucket"])
        return _match_slice(
            events, join_keys, group_key[0].as_py(), slice_width, max_gap
        )

    resolved_dfs = []
    for shift in itertools.cycle((0, slice_width // 2)):
        group_columns = {
            "slice": floor_to(col("time") + shift, slice_width) - shift,
            "bucket": pmod(F.hash(*join_keys), lit(num_buckets)),
        }
        groups = pending.withColumns(group_columns).groupBy(*group_columns)
        results = written(
            groups.applyInArrow(match_group, schema.toNullable()), "pairs"
        )
        resolved_dfs.append(results.filter("settled"))
        pending = results.filter("NOT settled").select(*pending.columns)
        if pending.isEmpty():
            break
    return union_all(resolved_dfs).selectExpr(
        *join_keys,
        "if(is_left, time, NULL) AS left_time",
        "if(is_left, other_time, time) AS right_time",
        "if(is_left, value, NULL) AS left_value",
        "if(is_left, other_value, value) AS right_value",
    )


def _match_slice(
    events: pa.Table,
    join_keys: Sequence[str],
    start: int,
    slice_width: int,
    max_gap: int,
) -> pa.Table:
    """Return each left row of a slice with its match, if any, plus the unmatched right rows."""
    events = events.sort_by([(name, "ascending") for name in (*join_keys, "time")])
    is_left = events["is_left"].to_numpy()
    offset = events["time"].to_numpy() - start
    boundary_distance = np.minimum(offset, slice_width - offset)
    # Map all keys onto one axis, spaced far enough apart that different keys can never match.
    key_ranks = [
        pc.rank(events[name], tiebreaker="dense").to_numpy() for name in join_keys
    ]
    positions = offset + 2 * slice_width * np.append(
        0, np.diff(key_ranks).any(axis=0).cumsum()
    )

    match_idx = np.full(len(positions), -1)
    is_resolved = np.zeros(len(positions), bool)
    while True:
        pending_idx = np.flatnonzero(~is_resolved)
        nearest, gap = _find_nearest_on_other_side(
            positions[pending_idx], is_left[pending_idx]
        )
        is_interior = np.minimum(gap, max_gap) < boundary_distance[pending_idx]
        is_matched = (
            is_interior
            & is_interior[nearest]
            & (gap <= max_gap)
            & (pending_idx[nearest[nearest]] == pending_idx)
        )
        match_idx[pending_idx[is_matched]] = pending_idx[nearest[is_matched]]
        is_resolved[pending_idx] = is_matched | (is_interior & (gap > max_gap))
        if not is_matched.any():
            break

    matches = events.take(pa.array(match_idx, mask=match_idx < 0))
    match_columns = {
        "other_time": matches["time"],
        "other_value": matches["value"],
        "settled": is_resolved,
    }
    results = pa.table(
        {**dict(zip(events.column_names, events.columns, strict=True)), **match_columns}
    )
    return results.filter(is_left | (match_idx < 0))


def _find_nearest_on_other_side(
    positions: np.ndarray, is_left: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each row's nearest neighbour on the other side, and the distance to it.

    ``positions`` must be sorted. Ties go to the earlier row.
    """
    nearest = np.zeros(len(positions), int)
    gap = np.full(len(positions), np.iinfo(np.int64).max)
    for side_mask in (is_left, ~is_left):
        if len(other_idx := np.flatnonzero(~side_mask)):
            insertion_idx = np.searchsorted(positions[other_idx], positions[side_mask])
            candidates = other_idx[
                np.clip([insertion_idx - 1, insertion_idx], 0, len(other_idx) - 1)
            ]
            gaps = np.abs(positions[candidates] - positions[side_mask])
            nearest[side_mask], gap[side_mask] = np.choose(
                gaps.argmin(axis=0), candidates
            ), gaps.min(axis=0)
    return nearest, gap
