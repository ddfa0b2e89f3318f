"""Reports on routes (ordered pairs of pickup and dropoff zones) and the route graph."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, desc, inline, lit, struct

from meterlake.functions.times import trip_seconds
from meterlake.operators import graphs
from meterlake.operators.ranking import exact_percentiles, top_n_per_group
from meterlake.reports.measures import mean_duration, trips_and_revenue
from meterlake.schemas import PICKUP_MONTH_COLUMNS, ROUTE_COLUMNS
from meterlake.sources.scratch import checkpoint_eagerly

_FLOW_TYPE = "struct<source: bigint, main_destination: bigint, trips: bigint>"


def busiest(trips: DataFrame, zones: DataFrame, count: int = 20) -> DataFrame:
    """Return each month's top ``count`` routes by trip count, with their zone names."""
    route_totals = (
        trips.dropna(subset=ROUTE_COLUMNS)
        .groupBy(*PICKUP_MONTH_COLUMNS, *ROUTE_COLUMNS)
        .agg(*trips_and_revenue(), mean_duration())
    )
    ranked = top_n_per_group(
        route_totals,
        PICKUP_MONTH_COLUMNS,
        [desc("total_trips"), *ROUTE_COLUMNS],
        count,
        "route_rank",
    )
    for id_col, name_col in zip(
        ROUTE_COLUMNS, ("pickup_zone", "dropoff_zone"), strict=True
    ):
        ranked = ranked.join(
            zones.select("locationid", "zone_name").toDF(id_col, name_col),
            id_col,
            "left",
        )
    return ranked.select(
        *(
            *PICKUP_MONTH_COLUMNS,
            "route_rank",
            *ROUTE_COLUMNS,
            "pickup_zone",
            "dropoff_zone",
        ),
        *("total_trips", "total_revenue", "avg_trip_duration_min"),
    )


def duration_percentiles(
    trips: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact duration percentiles in seconds per route, using only positive durations."""
    durations = trips.select(*ROUTE_COLUMNS, trip_seconds().alias("seconds")).filter(
        col("seconds") > 0
    )
    percentile_cols = {f"p{percent}_seconds": percent for percent in percents}
    percentiles = exact_percentiles(
        durations, ROUTE_COLUMNS, "seconds", percentile_cols
    )
    return percentiles.withColumnRenamed("value_count", "total_trips")


def fastest_paths(trips: DataFrame, min_link_trips: int = 3) -> DataFrame:
    """Compute shortest paths by median duration over routes with at least ``min_link_trips`` trips.

    This covers zone pairs with too few direct trips and shows where an indirect path is faster.
    """
    edges = checkpoint_eagerly(
        duration_percentiles(_filter_interzone_trips(trips), [50])
        .filter(col("total_trips") >= min_link_trips)
        .select(*(col(name).cast("bigint") for name in (*ROUTE_COLUMNS, "p50_seconds")))
        .toDF("source", "target", "cost")
    )
    direct_routes = edges.withColumnRenamed("cost", "direct_seconds")
    return (
        graphs.shortest_paths(edges)
        .join(direct_routes, ["source", "target"], "left")
        .toDF(
            "from_locationid",
            "to_locationid",
            "total_seconds",
            "legs",
            "direct_seconds",
        )
    )


def flow_rank(trips: DataFrame) -> DataFrame:
    """Compute each zone's pickup count, dropoff count and trip-weighted PageRank."""
    by_route = trips.dropna(subset=ROUTE_COLUMNS).groupBy(
        *(col(name).cast("bigint") for name in ROUTE_COLUMNS)
    )
    edges = checkpoint_eagerly(by_route.count().toDF("source", "target", "weight"))
    endpoints = edges.select("source", "weight", lit(0)).union(
        edges.select("target", lit(0), "weight")
    )
    zone_counts = (
        endpoints.toDF("node", "pickups", "dropoffs")
        .groupBy("node")
        .agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"))
    )
    return zone_counts.join(graphs.pagerank(edges), "node").withColumnRenamed(
        "node", "locationid"
    )


def catchments(trips: DataFrame) -> DataFrame:
    """Find each month's connected components in the graph linking zones to their top destination.

    Each component is a catchment, identified by its smallest zone ID.
    """
    zone_keys = [*PICKUP_MONTH_COLUMNS, "source"]
    route_counts = (
        _filter_interzone_trips(trips)
        .groupBy(*PICKUP_MONTH_COLUMNS, *ROUTE_COLUMNS)
        .count()
    )
    # Include each dropoff zone with a null destination, which ranks below any real destination.
    endpoints = array(
        struct("pulocationid", "dolocationid", "count").cast(_FLOW_TYPE),
        struct("dolocationid", lit(None), lit(0)).cast(_FLOW_TYPE),
    )
    candidates = route_counts.select(*PICKUP_MONTH_COLUMNS, inline(endpoints))
    top_destinations = top_n_per_group(
        candidates, zone_keys, [desc("trips"), "main_destination"], 1, "choice"
    )
    top_destinations = checkpoint_eagerly(
        top_destinations.select(*zone_keys, "main_destination")
    )

    edges = top_destinations.select(
        *zone_keys, coalesce("main_destination", "source").alias("target")
    )
    components = graphs.find_pointer_components(edges, PICKUP_MONTH_COLUMNS)
    component_stats = components.groupBy(*PICKUP_MONTH_COLUMNS, "component").agg(
        F.min("source").alias("catchment_id"), F.count("*").alias("catchment_zones")
    )
    return (
        top_destinations.join(components, zone_keys)
        .join(component_stats, [*PICKUP_MONTH_COLUMNS, "component"])
        .select(*zone_keys, "main_destination", "catchment_id", "catchment_zones")
        .withColumnRenamed("source", "locationid")
    )


def _filter_interzone_trips(trips: DataFrame) -> DataFrame:
    return trips.filter(col("pulocationid") != col("dolocationid"))
