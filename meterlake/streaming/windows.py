"""Streaming pickup counts per zone over one-hour windows that slide every 30 minutes.

There are too many windows to hold in memory, so the stored tables are these jobs' only state.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    lit,
    size,
    timestamp_micros,
    unix_micros,
    zeroifnull,
)

from meterlake.functions import rules
from meterlake.functions.numbers import finite
from meterlake.functions.times import HOUR_MICROS, utc_date_parts, floor_to
from meterlake.operators.cleaning import clean_trips, standardize
from meterlake.operators.matching import broadcast_if_small, union_all
from meterlake.schemas import (
    FEED_TIME_COLUMNS,
    PICKUP_COL,
    PICKUP_DAY_COLUMNS,
    PICKUP_MONTH_COLUMNS,
    RAW_TYPES,
)
from meterlake.session import run_concurrently
from meterlake.sources.lake import Lake
from meterlake.sources.partitioned import PartitionedTable
from meterlake.sources.scratch import cached
from meterlake.sources.tables import create_local_df
from meterlake.streaming.sinks import StreamJob, add_totals

ALLOWED_LATENESS = timedelta(hours=2)
SLIDE_MICROS = HOUR_MICROS // 2

_WINDOW_TYPES = {
    "window_start": "timestamp",
    "window_end": "timestamp",
    "pulocationid": "bigint",
}
_TOTAL_TYPES = {"total_trips": "bigint", "total_revenue": "double"}
_FEED_TYPES = {**RAW_TYPES, **dict.fromkeys(FEED_TIME_COLUMNS, "timestamp")}
_DELIVERY_SCHEMA = "delivered_at long, before long, watermark long"
_DELIVERY_MONTH = ("delivery_year", "delivery_month")


def zone_windows_table(lake: Lake) -> PartitionedTable:
    """Return the table of pickups per zone and window, partitioned by window start date."""
    types = {**_WINDOW_TYPES, **_TOTAL_TYPES, "total_passengers": "bigint"}
    return _partitioned_table(lake, "gold", "zone_windows", types, PICKUP_DAY_COLUMNS)


def track_zone_windows(lake: Lake, source: DataFrame) -> StreamJob:
    """Count each zone's pickups in sliding windows, with no limit on lateness.

    Open windows are published too. Each batch is merged into only the day partitions it affects.
    """
    table = zone_windows_table(lake)

    def write_batch(batch_df: DataFrame, batch_token: str) -> None:
        totals = _sum_by_window(_explode_into_windows(batch_df), "total_passengers")
        add_totals(
            table,
            _partition_by_time(totals, "window_start", table),
            tuple(_WINDOW_TYPES),
            batch_token,
        )

    trips = clean_trips(source).dropna(subset="pulocationid")
    passengers = col("passenger_count").alias("total_passengers")
    stream_df = trips.select("pulocationid", PICKUP_COL, "total_amount", passengers)
    return StreamJob(lake, "zone_window_totals", stream_df, "append", write_batch)


class WindowTables(NamedTuple):
    """The output and state tables written by ``close_zone_windows``."""

    closed: PartitionedTable
    open: PartitionedTable
    late_trips: PartitionedTable
    quarantine: PartitionedTable
    watermarks: PartitionedTable

    @classmethod
    def of(cls, lake: Lake) -> WindowTables:
        open_types = {**_WINDOW_TYPES, **_TOTAL_TYPES}
        closed_types = {**open_types, "closed_at": "timestamp"}
        late_types = {**_FEED_TYPES, "missed_windows": "array<timestamp>"}
        watermark_types = {
            "delivered_at": "timestamp",
            "watermark": "timestamp",
            "batch": "string",
        }
        return cls(
            _partitioned_table(
                lake, "gold", "closed_windows", closed_types, PICKUP_MONTH_COLUMNS
            ),
            _partitioned_table(lake, "runs", "open_windows", open_types),
            _partitioned_table(
                lake, "quarantine", "late_feed_trips", late_types, _DELIVERY_MONTH
            ),
            _partitioned_table(
                lake, "quarantine", "rejected_feed_rows", _FEED_TYPES, _DELIVERY_MONTH
            ),
            _partitioned_table(lake, "runs", "watermarks", watermark_types),
        )


def close_zone_windows(
    lake: Lake, source: DataFrame, lateness: timedelta = ALLOWED_LATENESS
) -> StreamJob:
    """Publish each zone window of the vendor feed once, when the watermark closes it.

    After each delivery, the watermark is the latest pickup so far minus ``lateness``. A trip
    delivered after one of its windows closed is stored with the windows it missed; Spark's built-in
    watermark would silently drop it. Invalid rows are quarantined, so a bad timestamp can't close
    windows. A batch may contain several deliveries, but a delivery must not span batches.
    """
    tables = WindowTables.of(lake)
    is_valid_trip = rules.is_valid_feed_trip() & col("pulocationid").isNotNull()

    def write_batch(batch_df: DataFrame, batch_token: str) -> None:
        trips = batch_df.filter(is_valid_trip)
        deliveries = list(
            _iter_delivery_watermarks(tables, trips, lateness, batch_token)
        )
        watermarks = create_local_df(lake.spark, deliveries, _DELIVERY_SCHEMA)
        watermarks = watermarks.select(
            *(timestamp_micros(name).alias(name) for name in watermarks.columns)
        )
        trips = trips.join(
            broadcast_if_small(watermarks, len(deliveries)), "delivered_at"
        )

        def is_missed(start: Column) -> Column:
            return coalesce(_window_end(start) <= col("before"), lit(False))

        late_trips = trips.withColumn(
            "missed_windows", F.filter(_window_starts(), is_missed)
        )
        late_trips = late_trips.filter(size("missed_windows") > 0)
        on_time_trips = _explode_into_windows(trips).filter(
            ~is_missed(col("window_start"))
        )
        tables.open.recover()
        running_totals = _sum_by_window(
            tables.open.read().unionByName(on_time_trips.select(*tables.open.types))
        )
        with cached(_with_closed_at(running_totals, watermarks)) as windows:
            closed_windows = windows.filter("closed_at IS NOT NULL")
            appends = {
                tables.closed: _partition_by_time(
                    closed_windows, "window_start", tables.closed
                ),
                tables.late_trips: _partition_by_time(
                    late_trips, "delivered_at", tables.late_trips
                ),
                tables.quarantine: _partition_by_time(
                    batch_df.filter(~is_valid_trip), "delivered_at", tables.quarantine
                ),
                tables.watermarks: watermarks.withColumn(
                    "batch", lit(batch_token)
                ).coalesce(1),
            }
            actions = [
                partial(table.append_once, df, batch_token)
                for table, df in appends.items()
            ]
            run_concurrently(lake.spark, actions)
            # Write this last: a batch replay derives all other outputs from the prior open windows.
            tables.open.rewrite(
                [()], lambda _: windows.filter("closed_at IS NULL"), batch_token
            )

    stream_df = standardize(source).select(*_FEED_TYPES)
    return StreamJob(lake, "closed_windows", stream_df, "append", write_batch)


def read_window_summary(lake: Lake) -> DataFrame:
    """Return every open or closed zone window that had trips, with its ``late_trips`` count."""
    tables = WindowTables.of(lake)
    missed_windows = tables.late_trips.read().selectExpr(
        "pulocationid", "explode(missed_windows) AS window_start", "1 AS late_trips"
    )
    missed_windows = missed_windows.withColumn(
        "window_end", _window_end(col("window_start"))
    )
    open_or_late = _sum_by_window(
        union_all([tables.open.read(), missed_windows]), "late_trips"
    )
    open_or_late = _with_closed_at(open_or_late, tables.watermarks.read())
    keys = "pulocationid", "window_start", "window_end", "closed_at"
    sums = (
        zeroifnull(F.sum(name)).alias(name) for name in (*_TOTAL_TYPES, "late_trips")
    )
    return union_all([tables.closed.read(), open_or_late]).groupBy(*keys).agg(*sums)


def _iter_delivery_watermarks(
    tables: WindowTables, trips: DataFrame, lateness: timedelta, batch_token: str
) -> Iterator[tuple[int, int | None, int]]:
    """Yield each delivery time in a batch with its previous and new watermark, in microseconds."""
    prior_watermarks = tables.watermarks.read().filter(col("batch") != batch_token)
    previous_watermark = prior_watermarks.agg(F.max(unix_micros("watermark"))).first()[
        0
    ]
    watermark_expr = F.max(unix_micros(PICKUP_COL)) - lateness // timedelta(
        microseconds=1
    )
    for delivered_at, candidate in sorted(
        trips.groupBy(unix_micros("delivered_at")).agg(watermark_expr).collect()
    ):
        new_watermark = (
            candidate
            if previous_watermark is None
            else max(previous_watermark, candidate)
        )
        yield delivered_at, previous_watermark, new_watermark
        previous_watermark = new_watermark


def _with_closed_at(windows: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Add ``closed_at``: the first delivery whose watermark reached the window's end, if any.

    Only the timeline is sorted globally; it has 48 window ends per day plus one row per delivery.
    """
    timeline = union_all(
        [
            windows.select("window_end")
            .distinct()
            .withColumn("time", col("window_end")),
            watermarks.select(col("watermark").alias("time"), "delivered_at"),
        ]
    )
    closed_at = F.min("delivered_at").over(Window.orderBy(desc("time")))
    return windows.join(
        timeline.select("window_end", closed_at.alias("closed_at")), "window_end"
    )


def _partitioned_table(
    lake: Lake,
    area: str,
    name: str,
    types: dict[str, str],
    partition_columns: tuple[str, ...] = (),
) -> PartitionedTable:
    types = types | dict.fromkeys(partition_columns, "int")
    return PartitionedTable(
        lake.spark, f"{lake.folder(area)}/{name}", types, partition_columns
    )


def _partition_by_time(
    df: DataFrame, time_col: str, table: PartitionedTable
) -> DataFrame:
    """Derive the table's partition columns from ``time_col`` and rebalance to avoid small files."""
    partition_columns = table.partition_columns
    return df.withColumns(utc_date_parts(time_col, partition_columns)).hint(
        "rebalance", *partition_columns
    )


def _window_starts() -> Column:
    latest_start = floor_to(unix_micros(PICKUP_COL), SLIDE_MICROS)
    return array(
        timestamp_micros(latest_start - SLIDE_MICROS), timestamp_micros(latest_start)
    )


def _window_end(start: Column) -> Column:
    return timestamp_micros(unix_micros(start) + HOUR_MICROS)


def _explode_into_windows(trips: DataFrame) -> DataFrame:
    """Explode each trip into its two windows, with its contribution to each window's totals."""
    return trips.withColumn("window_start", explode(_window_starts())).withColumns(
        {
            "window_end": _window_end(col("window_start")),
            "total_trips": lit(1),
            "total_revenue": zeroifnull(finite("total_amount")),
        }
    )


def _sum_by_window(df: DataFrame, *extra_columns: str) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in (*_TOTAL_TYPES, *extra_columns))
    return df.groupBy(*_WINDOW_TYPES).agg(*sums)
