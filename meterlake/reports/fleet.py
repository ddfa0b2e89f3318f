"""Fleet sizing reports: peak concurrent trips and the minimum number of cabs required.

Both use a sweep-line algorithm over time. To distribute the sweep, events are first counted per
timestamp, each short time slice is then aggregated independently, and only those partial
aggregates are merged in time order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    sequence,
    sort_array,
    stack,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from meterlake.functions.times import HOUR_MICROS, MINUTE_MICROS, floor_to
from meterlake.schemas import DROPOFF_COL, PICKUP_COL, ROUTE_COLUMNS

_ZONE_DAY_KEYS = ("pickup_date", "zone")


def peak_in_progress(trips: DataFrame, max_trip_hours: int = 24) -> DataFrame:
    """Return peak concurrency and when it first occurs, for each clock hour with an active trip.

    A trip is active over the half-open interval [pickup, dropoff). Records longer than
    ``max_trip_hours`` are treated as meters left running and are excluded.
    """
    start, end = col("start"), col("end")
    intervals = trips.select(
        unix_micros(PICKUP_COL).alias("start"), unix_micros(DROPOFF_COL).alias("end")
    )
    intervals = intervals.filter((end - start).between(1, max_trip_hours * HOUR_MICROS))
    # Emit a start event in every hour a trip overlaps, so each hour can be computed independently.
    hour = col("hour")
    hours = sequence(floor_to(start, HOUR_MICROS), end - 1, lit(HOUR_MICROS))
    events = array(
        struct(greatest(start, hour).alias("instant"), lit(1).alias("change")),
        struct(end.alias("instant"), lit(-1).alias("change")),
    )
    net_changes = (
        intervals.withColumn("hour", explode(hours))
        .select("hour", inline(events))
        .filter(col("instant") < hour + HOUR_MICROS)
        .groupBy(col("instant").alias("start"))
        .agg(F.sum("change").alias("change"))
        .withColumns({"peak": col("change"), "peak_at": start})
    )
    return _merge_peaks(_merge_peaks(net_changes, MINUTE_MICROS), HOUR_MICROS).select(
        timestamp_micros("start").alias("hour_start"),
        col("peak").alias("peak_trips"),
        timestamp_micros("peak_at").alias("peak_at"),
    )


def _merge_peaks(slices: DataFrame, period_micros: int) -> DataFrame:
    """Roll up slices (``start``, net ``change``, relative ``peak``, ``peak_at``) into longer periods."""
    window = Window.partitionBy("period").orderBy("start")
    level_at_start = F.sum("change").over(window) - col("change")
    earliest_peak = F.min(struct((-col("peak")).alias("depth"), "peak_at"))
    return (
        slices.withColumn("period", floor_to(col("start"), period_micros))
        .withColumn("peak", level_at_start + col("peak"))
        .groupBy("period")
        .agg(F.sum("change"), -earliest_peak["depth"], earliest_peak["peak_at"])
        .toDF("start", "change", "peak", "peak_at")
    )


def minimum_fleet(trips: DataFrame, max_wait_minutes: int = 15) -> DataFrame:
    """Compute the exact minimum number of cabs needed to serve all trips on each pickup date.

    After a dropoff, a cab waits in that zone for up to ``max_wait_minutes``. Assigning each pickup
    to the longest-waiting cab (FIFO) is optimal, and every unmatched pickup requires a new cab.

    Each zone-day is split into slices of ``max_wait_minutes``, so a slice's pickups can only use
    cabs that arrive in it or are ``carried`` over from the previous slice. The only state it needs
    is how many carried cabs are already assigned. Running sums reduce each slice to four values
    (``_summarize_slices``), and only these summaries, at most 96 per day for 15-minute slices, are
    merged in time order (``_add_slice``).
    """
    wait_micros = max_wait_minutes * MINUTE_MICROS
    slice_summary = struct(
        "start",
        (col("start") + wait_micros).alias("end"),
        "trips",
        "carried",
        "unclaimed",
        "shortfall",
    )
    day_state = aggregate(
        sort_array(collect_list(slice_summary)),
        _counter_struct(new_cabs=lit(0), taken=lit(0), end=lit(None)),
        _add_slice,
    )
    return (
        _summarize_slices(_count_pickups_and_arrivals(trips), wait_micros)
        .groupBy(*_ZONE_DAY_KEYS)
        .agg(F.sum("trips").alias("trips"), day_state["new_cabs"].alias("new_cabs"))
        .groupBy("pickup_date")
        .agg(F.sum("trips").alias("total_trips"), F.sum("new_cabs").alias("min_cabs"))
    )


def _count_pickups_and_arrivals(trips: DataFrame) -> DataFrame:
    """Count ``pickups`` and ``arrivals`` by pickup date, zone and timestamp."""
    pickup = unix_micros(PICKUP_COL)
    dropoff = unix_micros(DROPOFF_COL)
    events = stack(
        lit(2),
        *("pulocationid", pickup, lit(True)),
        *("dolocationid", dropoff, lit(False)),
    )
    return (
        trips.dropna(subset=ROUTE_COLUMNS)
        .filter(dropoff > pickup)
        .select("pickup_date", events.alias("zone", "instant", "is_pickup"))
        .groupBy(*_ZONE_DAY_KEYS, "instant")
        .agg(
            count_if("is_pickup").alias("pickups"),
            count_if(~col("is_pickup")).alias("arrivals"),
        )
    )


def _summarize_slices(event_counts: DataFrame, wait_micros: int) -> DataFrame:
    """Summarize each slice that has ``trips``, assuming all its ``carried`` cabs are still available.

    ``unclaimed`` counts the carried cabs that would time out before a pickup. ``shortfall`` is the
    maximum cumulative excess of pickups over cabs, ignoring timeouts.
    """
    instant = col("instant")
    zero = lit(0).cast("bigint")
    events = stack(
        lit(2),
        *(instant, "pickups", "arrivals", zero),
        *(instant + wait_micros, zero, zero, "arrivals"),
    )
    window = Window.partitionBy(*_ZONE_DAY_KEYS, "start").orderBy("instant")
    unclaimed = F.sum(col("timeouts") - col("pickups")).over(window)
    excess = F.sum(col("pickups") - col("arrivals")).over(window)
    return (
        event_counts.select(
            *_ZONE_DAY_KEYS, events.alias("instant", "pickups", "arrivals", "timeouts")
        )
        .filter(greatest("pickups", "arrivals", "timeouts") > 0)
        .withColumn("start", floor_to(instant, wait_micros))
        .withColumns({"unclaimed": unclaimed, "excess": excess})
        .groupBy(*_ZONE_DAY_KEYS, "start")
        .agg(
            F.sum("pickups").alias("trips"),
            # Cabs that arrived in the previous slice are exactly those that time out in this one.
            F.sum("timeouts").alias("carried"),
            F.max("unclaimed").alias("unclaimed"),
            (F.max("excess") - F.sum("timeouts")).alias("shortfall"),
        )
        .filter(col("trips") > 0)
    )


def _add_slice(day: Column, outcome: Column) -> Column:
    """Merge the next slice summary (``outcome``) into the zone-day accumulator (``day``).

    Cabs leave in FIFO order, so those assigned in the previous slice and those that time out
    overlap at the head of the queue. No cab times out after an unmatched pickup, because no carried
    cabs remain by then. Each unavailable cab therefore adds one to the shortfall.
    """
    previously_assigned = when(day["end"] == outcome["start"], day["taken"]).otherwise(
        0
    )
    unavailable = greatest(previously_assigned, outcome["unclaimed"])
    new_cabs = greatest(outcome["shortfall"] + unavailable, lit(0))
    assigned_arrivals = (outcome["trips"] - new_cabs) - (
        outcome["carried"] - unavailable
    )
    return _counter_struct(
        new_cabs=day["new_cabs"] + new_cabs,
        taken=greatest(assigned_arrivals, lit(0)),
        end=outcome["end"],
    )


def _counter_struct(**values: Column) -> Column:
    return struct(*(value.cast("bigint").alias(name) for name, value in values.items()))
