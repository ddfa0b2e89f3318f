"""Resync Gold and the warehouse with Silver."""

from __future__ import annotations

import logging

from meterlake.months import Month
from meterlake.plans.accounting import reconcile
from meterlake.plans.catalog import refresh_catalog
from meterlake.plans.gold import build_gold
from meterlake.plans.load import Gate
from meterlake.plans.silver import check_silver
from meterlake.plans.warehouse import load_warehouse, set_up_warehouse
from meterlake.schemas import PICKUP_MONTH_COLUMNS
from meterlake.sources.lake import Lake
from meterlake.sources.tables import collect_distinct_months

log = logging.getLogger(__name__)


def repair(lake: Lake, gate: Gate = Gate.WARN) -> list[Month]:
    """Rebuild the months in which the warehouse is out of sync with Silver, and return them.

    This recovers from an interrupted reload and publishes rows streamed into Silver. The quality
    gate applies as in any load. A month missing entirely from Silver is skipped, since the
    warehouse may hold its only remaining data; it must be reloaded from its source file.
    """
    set_up_warehouse(lake)
    lake.silver.recover()
    out_of_sync_months = collect_distinct_months(
        reconcile(lake).filter("NOT in_step"), PICKUP_MONTH_COLUMNS
    )
    statuses = check_silver(lake, list(filter(lake.silver.has, out_of_sync_months)))
    months = [month for month, status in statuses.items() if Gate(gate).admits(status)]
    if skipped_months := [
        str(month) for month in out_of_sync_months if month not in months
    ]:
        log.warning("Months that stay out of step: %s", ", ".join(skipped_months))
    if months:
        build_gold(lake, months)
        refresh_catalog(lake)
        load_warehouse(lake, months)
    return months
