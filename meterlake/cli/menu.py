"""Registries of the streaming jobs, reports and queries available in the CLI, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from enum import Enum
from types import ModuleType

from meterlake.audits import completeness, copies, distributions, vendors
from meterlake.audits import queries as audit_queries
from meterlake.models import anomalies, tariff, zone_types
from meterlake.models import queries as model_queries
from meterlake.operators import queries as operator_queries
from meterlake.plans import queries as plan_queries
from meterlake.reports import estimates, fleet, periods, routes, tips, zones
from meterlake.reports import queries as report_queries
from meterlake.streaming import aggregates, handover, trips, windows
from meterlake.streaming import queries as stream_queries

# Each job factory takes a Lake and a streaming DataFrame.
STREAMS = {
    "silver": trips.ingest_silver,
    "distinct-trips": trips.keep_distinct_trips,
    "hourly-demand": aggregates.track_hourly_demand,
    "quality": aggregates.monitor_quality,
    "zone-windows": windows.track_zone_windows,
    "closed-windows": windows.close_zone_windows,
    "provisional-demand": handover.track_provisional_demand,
    "revisions": aggregates.follow_revisions,
}


class Input(Enum):
    """An input table required by a report."""

    SILVER = "the trips in Silver"
    SOURCE = "all rows of the current Bronze files"
    FULL_TRIPS = "the clean trips of those files, with the columns that Silver drops"
    ZONES = "the table of zones"


# Each entry is a report function followed by its input tables, in argument order.
REPORTS = {
    "rollup": (periods.rollup, Input.SILVER),
    "busiest-hours": (periods.busiest_hours, Input.SILVER),
    "typical-week": (periods.typical_week, Input.SILVER),
    "daily-trend": (periods.daily_trend, Input.SILVER),
    "zone-months": (zones.monthly_summary, Input.SILVER, Input.ZONES),
    "zone-growth": (zones.month_over_month, Input.SILVER),
    "revenue-bridge": (zones.revenue_bridge, Input.SILVER),
    "zone-balance": (zones.hourly_balance, Input.SILVER),
    "zone-types": (zone_types.cluster_zones, Input.SILVER),
    "spikes": (zones.spikes, Input.SILVER),
    "busiest-routes": (routes.busiest, Input.SILVER, Input.ZONES),
    "route-durations": (routes.duration_percentiles, Input.SILVER),
    "fastest-paths": (routes.fastest_paths, Input.SILVER),
    "flow-rank": (routes.flow_rank, Input.SILVER),
    "catchments": (routes.catchments, Input.SILVER),
    "peak-trips": (fleet.peak_in_progress, Input.SILVER),
    "fleet-size": (fleet.minimum_fleet, Input.SILVER),
    "percentiles": (estimates.percentiles, Input.SILVER),
    "frequent-routes": (estimates.frequent_routes, Input.SILVER),
    "tip-rates": (tips.rates_by_payment, Input.FULL_TRIPS),
    "tariffs": (tariff.monthly_tariffs, Input.FULL_TRIPS),
    "anomalies": (anomalies.learn_and_score, Input.SOURCE),
    "profile": (distributions.profile, Input.SOURCE),
    "drift": (distributions.monthly_drift, Input.SILVER),
    "fare-outliers": (distributions.fare_outliers, Input.SILVER),
    "duplicates": (copies.duplicates, Input.SOURCE),
    "voided-revenue": (copies.voided_revenue, Input.SOURCE),
    "arrival-delays": (completeness.arrival_delays, Input.SOURCE),
    "unlisted-zones": (completeness.unlisted_zones, Input.SILVER, Input.ZONES),
    "vendor-scorecard": (vendors.scorecard, Input.SOURCE),
    "vendor-gaps": (vendors.longest_gaps, Input.SILVER),
    "silent-days": (vendors.silent_days, Input.SILVER),
}


def _collect_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    return {
        name: func
        for module in modules
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__ and not name.startswith("_")
    }


# Each query takes a SparkSession and a folder of input tables.
QUERIES = _collect_public_functions(
    plan_queries,
    operator_queries,
    audit_queries,
    report_queries,
    stream_queries,
    model_queries,
)
