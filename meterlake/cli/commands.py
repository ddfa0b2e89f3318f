"""CLI command handlers. Each returns True on success, and its docstring is used as help text."""

from __future__ import annotations

import inspect
from argparse import Namespace
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from meterlake.audits.alerts import compute_rate_alerts
from meterlake.cli.menu import QUERIES, REPORTS, STREAMS, Input
from meterlake.functions.times import in_months
from meterlake.months import Month
from meterlake.operators import quality
from meterlake.operators.cleaning import clean_trips, standardize
from meterlake.operators.matching import union_all
from meterlake.plans import (
    accounting,
    catalog,
    feed_matching,
    gold,
    landing,
    load,
    recovery,
    silver,
    star,
    trip_history,
    warehouse,
)
from meterlake.plans.compaction import compact_silver
from meterlake.plans.late_trips import merge_late_trips
from meterlake.plans.ledger import run_history
from meterlake.plans.repair import repair
from meterlake.plans.requests import process_run_requests
from meterlake.schemas import FILE_MONTH_COLUMNS
from meterlake.session import build_session
from meterlake.sources.feeds import Feed, FolderFeed, TableFeed
from meterlake.sources.lake import Lake
from meterlake.sources.scratch import checkpoint_eagerly
from meterlake.streaming.inbox import (
    read_file_stream,
    infer_inbox_schema,
    union_streams,
)

_MAX_DISPLAY_ROWS = 200


def run_month(options: Namespace) -> bool:
    """Load one month from its source file into the warehouse, or resume an interrupted load."""
    lake = _build_lake(options)
    feed = _build_feed(options)
    return _print_statuses(
        load.run_month(lake, feed, *options.month, options.gate, options.until)
    )


def backfill(options: Namespace) -> bool:
    """Backfill a range of months in one run. Use --revision to ingest republished files."""
    lake = _build_lake(options)
    feed = _build_feed(options)
    result = load.backfill(
        lake, feed, options.first, options.last, options.gate, options.until
    )
    return _print_statuses(result)


def serve(options: Namespace) -> bool:
    """Load the months listed in a table of run requests."""
    lake = _build_lake(options)
    requests_df = lake.spark.read.parquet(options.requests)
    return _write_or_show(
        process_run_requests(lake, _build_feed(options), requests_df, options.gate),
        options,
    )


def withdraw(options: Namespace) -> bool:
    """Delete a month's rows from Silver, Gold and the warehouse."""
    return _print_statuses(load.withdraw_month(_build_lake(options), *options.month))


def land(options: Namespace) -> bool:
    """Single task: ingest a month into Bronze unless it has already landed."""
    print(
        landing.land_month(_build_lake(options), _build_feed(options), *options.month)
    )
    return True


def build_silver(options: Namespace) -> bool:
    """Single task: rebuild a Silver month from Bronze."""
    reports = silver.build_silver_month(_build_lake(options), *options.month)
    print(
        f"{options.month}: {reports.passing_rows} of {reports.raw.total_rows} rows pass"
    )
    return True


def check(options: Namespace) -> bool:
    """Single task: run data quality checks on an existing Silver month."""
    lake = _build_lake(options)
    lake.silver.require([options.month])
    status = silver.check_silver_month(lake, *options.month).quality_status
    print(f"{options.month}: {status}")
    return options.gate.admits(status)


def build_gold(options: Namespace) -> bool:
    """Single task: rebuild a month of both Gold tables from Silver."""
    gold.build_gold_month(_build_lake(options), *options.month)
    return True


def refresh_catalog(options: Namespace) -> bool:
    """Single task: register each layer's tables and new monthly partitions in the catalog."""
    catalog.refresh_catalog(_build_lake(options))
    return True


def set_up_warehouse(options: Namespace) -> bool:
    """Single task: create the warehouse schema and tables if they do not exist."""
    warehouse.set_up_warehouse(_build_lake(options))
    return True


def load_warehouse(options: Namespace) -> bool:
    """Single task: overwrite a month in one or both warehouse tables with Gold data."""
    lake = _build_lake(options)
    if options.table:
        warehouse.set_up_warehouse(lake)
        warehouse.load_table_month(lake, options.table, *options.month)
    else:
        warehouse.load_warehouse_month(lake, *options.month)
    return True


def load_star(options: Namespace) -> bool:
    """Load clean trips from the landed months into the fact and dimension tables."""
    lake = _build_lake(options)
    star.load_star(
        lake, lake.spark.read.parquet(options.zones), _get_landed_months(lake, options)
    )
    return True


def update_trip_history(options: Namespace) -> bool:
    """Merge newly landed files and revisions into the history table of clean trips."""
    lake = _build_lake(options)
    print(
        f"{len(trip_history.update_history(lake, _get_landed_months(lake, options)))} files merged"
    )
    return True


def trips_as_of(options: Namespace) -> bool:
    """Read a month's clean trips as of a given revision."""
    return _write_or_show(
        trip_history.read_as_of(_build_lake(options), *options.month, options.revision),
        options,
    )


def recover_rejected(options: Namespace) -> bool:
    """Impute missing passenger counts and distances for paid trips; report what Gold excludes."""
    lake = _build_lake(options)
    months = _filter_months(lake.rejected.months(), options)
    recovery.recover_rejected(lake, months)
    return _write_or_show(recovery.summarize_recovery(lake, months), options)


def match_feed(options: Namespace) -> bool:
    """Match a landed month's trips to the vendor feed and report differences by vendor."""
    lake = _build_lake(options)
    feed_matching.match_feed_month(
        lake, lake.spark.read.parquet(options.records), *options.month
    )
    links_df = feed_matching.feed_links_table(lake).read([options.month])
    return _write_or_show(feed_matching.summarize_vendor_differences(links_df), options)


def merge_late(options: Namespace) -> bool:
    """Merge late-arriving trips into their pickup months, then update Gold and the warehouse."""
    lake = _build_lake(options)
    result = merge_late_trips(lake, options.gate)
    warehouse.load_warehouse(lake, result.rebuilt)
    print(
        f"{result.inserted.count()} trips added, {len(result.rebuilt)} months rebuilt"
    )
    return True


def compact(options: Namespace) -> bool:
    """Compact each Silver month into fewer files, sorted by time."""
    return _write_or_show(
        compact_silver(_build_lake(options), options.target_file_bytes), options
    )


def reconcile(options: Namespace) -> bool:
    """Reconcile Silver with the warehouse by month. Use --repair to fix mismatches first."""
    lake = _build_lake(options)
    warehouse.set_up_warehouse(lake)
    if options.repair:
        repair(lake, options.gate)
    return _write_or_show(accounting.reconcile(lake), options, expected="in_step")


def verify(options: Namespace) -> bool:
    """Compare the published files with their copies in Bronze."""
    comparison_df = landing.verify_landed(_build_lake(options), _build_feed(options))
    return _write_or_show(comparison_df, options, expected="is_identical")


def alerts(options: Namespace) -> bool:
    """Compare a month's stored quality check results with those of previous months."""
    alerts_df = compute_rate_alerts(_build_lake(options).file_checks.read())
    month_alerts_df = alerts_df.filter(in_months(FILE_MONTH_COLUMNS, [options.month]))
    return _write_or_show(month_alerts_df, options, expected="NOT is_alert")


def history(options: Namespace) -> bool:
    """List completed tasks, most recent first."""
    return _write_or_show(
        run_history(_build_lake(options)), options, order=[desc("started_at")]
    )


def check_table(options: Namespace) -> bool:
    """Run the built-in quality checks and custom rules on any Parquet table."""
    df = build_session().read.parquet(options.path)
    conditions = {condition: condition for condition in options.rule}
    results_df = quality.check_results(
        df, options.layer, options.column, conditions=conditions
    )
    pass_condition = f"status = '{quality.PASSED}' AND (check_name <> '{quality.RULE}' OR bad_rows = 0)"
    return _write_or_show(results_df, options, expected=pass_condition)


def stream(options: Namespace) -> bool:
    """Process files that have arrived in the inbox directories since the last run."""
    lake = _build_lake(options)
    job_factory = STREAMS[options.name]
    schemas = options.schema or [
        infer_inbox_schema(lake.spark, inbox) for inbox in options.inbox
    ]
    # The checkpoint identifies sources by position, so inbox order must be stable across runs.
    inboxes = sorted(
        zip(options.inbox, schemas, strict=True), key=lambda inbox: inbox[0]
    )
    source_df = union_streams(
        [
            read_file_stream(lake.spark, *inbox, options.max_batch_bytes)
            for inbox in inboxes
        ]
    )
    job_options = {
        "state_partitions": options.state_partitions,
        "lateness": options.lateness,
    }
    supported_options = (
        job_options.keys() & inspect.signature(job_factory).parameters.keys()
    )
    job = job_factory(
        lake,
        source_df,
        **{
            name: job_options[name]
            for name in supported_options
            if job_options[name] is not None
        },
    )
    if options.every:
        job.start(processingTime=options.every).awaitTermination()
    else:
        job.catch_up()
    return True


def report(options: Namespace) -> bool:
    """Run a report or audit on a lake, optionally limited to a range of months."""
    lake = _build_lake(options)
    report_func, *input_types = REPORTS[options.name]
    return _write_or_show(
        report_func(
            *(
                _read_report_input(lake, input_type, options)
                for input_type in input_types
            )
        ),
        options,
    )


def query(options: Namespace) -> bool:
    """Run a report, audit, model or dry run on a folder of input tables."""
    return _write_or_show(QUERIES[options.name](build_session(), options.data), options)


def list_names(_options: Namespace) -> bool:
    """List the names accepted by the stream, report and query commands."""
    reports = {name: func for name, (func, *_) in REPORTS.items()}
    for command, registry in (
        ("stream", STREAMS),
        ("report", reports),
        ("query", QUERIES),
    ):
        for name, func in registry.items():
            print(f"{command:7}{name:28}{inspect.getdoc(func).splitlines()[0]}")
    return True


def _build_lake(options: Namespace) -> Lake:
    return Lake(
        build_session(),
        options.lake,
        options.data_set,
        roots=dict(options.root),
        catalog_database=options.catalog_database,
        warehouse_schema=options.warehouse_schema,
    )


def _build_feed(options: Namespace) -> Feed:
    if options.feed_table:
        return TableFeed(build_session().read.parquet(options.feed_table))
    return FolderFeed(build_session(), options.feed_folder, options.revision)


def _filter_months(months: Iterable[Month], options: Namespace) -> list[Month]:
    return [
        month
        for month in sorted(months)
        if month.is_within(options.first, options.last)
    ]


def _get_landed_months(lake: Lake, options: Namespace) -> list[Month]:
    return _filter_months({file.month for file in lake.bronze.landed()}, options)


def _read_report_input(lake: Lake, input_type: Input, options: Namespace) -> DataFrame:
    if input_type is Input.SILVER:
        return lake.silver.read(_filter_months(lake.silver.months(), options))
    if input_type is Input.ZONES:
        if not options.zones:
            raise FileNotFoundError(
                f"This report needs {input_type.value}; name it with --zones"
            )
        return lake.spark.read.parquet(options.zones)
    bronze_dfs = landing.read_current_by_schema(lake, _get_landed_months(lake, options))
    if not bronze_dfs:
        raise FileNotFoundError("Bronze has no file for these months")
    source_df = union_all(map(standardize, bronze_dfs))
    return source_df if input_type is Input.SOURCE else clean_trips(source_df)


def _print_statuses(result: load.LoadResult) -> bool:
    for month, status in result.statuses.items():
        print(f"{month}: {status}{', held back' if month in result.blocked else ''}")
    return not result.blocked


def _write_or_show(
    df: DataFrame,
    options: Namespace,
    expected: str | None = None,
    order: list | None = None,
) -> bool:
    """Write ``df`` to Parquet, or show its first rows sorted by ``order``.

    Return False if any row violates the SQL predicate ``expected``, otherwise True.
    """
    if expected:
        df = checkpoint_eagerly(df)
    if options.output:
        df.write.parquet(options.output)
    else:
        df.orderBy(order or df.columns).show(_MAX_DISPLAY_ROWS, truncate=False)
    return not expected or df.filter(f"NOT ({expected})").isEmpty()
