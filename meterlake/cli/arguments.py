"""Parse command-line arguments and map command results to exit codes."""

from __future__ import annotations

import logging
import sys
from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Callable, Sequence
from datetime import timedelta

from meterlake.cli import commands
from meterlake.cli.menu import QUERIES, REPORTS, STREAMS
from meterlake.months import FIRST_REVISION, Month
from meterlake.operators.quality import SILVER
from meterlake.operators.summaries import SUMMARIES
from meterlake.plans.compaction import TARGET_FILE_BYTES
from meterlake.plans.load import Gate, Task
from meterlake.sources.lake import AREAS

OK, REFUSED, NEEDS_ATTENTION = 0, 2, 3

_EPILOG = (
    f"The exit status is {REFUSED} for bad parameters or missing input, and {NEEDS_ATTENTION} if a"
    " job ran but found something that needs attention. @FILE stands for the arguments in FILE,"
    " one per line."
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the command in ``argv`` and return its exit code."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command is commands.stream:
        if options.schema and len(options.schema) != len(options.inbox):
            parser.error("give a --schema for every --inbox, or for none")
        if options.name == "closed-windows" and options.max_batch_bytes:
            parser.error(
                "--max-batch-bytes could split a delivery, and so close its windows early"
            )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("meterlake").setLevel(logging.INFO)
    try:
        return OK if options.command(options) else NEEDS_ATTENTION
    except FileNotFoundError as error:
        print(f"meterlake: {error}", file=sys.stderr)
        return REFUSED


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="meterlake",
        description="Load, check, summarize and analyse monthly cab-trip files.",
        epilog=_EPILOG,
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable, *argument_adders: Callable
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for add_arguments in argument_adders:
            add_arguments(subparser)
        return subparser

    add_command(
        "run-month",
        commands.run_month,
        _add_month_argument,
        _add_lake_arguments,
        _add_feed_arguments,
        _add_gate_argument,
        _add_until_argument,
    )
    add_command(
        "backfill",
        commands.backfill,
        _add_month_range_arguments,
        _add_lake_arguments,
        _add_feed_arguments,
        _add_gate_argument,
        _add_until_argument,
    )
    serve_parser = add_command(
        "serve",
        commands.serve,
        _add_lake_arguments,
        _add_feed_arguments,
        _add_gate_argument,
        _add_output_argument,
    )
    serve_parser.add_argument(
        "--requests", required=True, metavar="URI", help="table of triggers"
    )
    add_command("withdraw", commands.withdraw, _add_month_argument, _add_lake_arguments)

    add_command(
        "land",
        commands.land,
        _add_month_argument,
        _add_lake_arguments,
        _add_feed_arguments,
    )
    add_command(
        "build-silver", commands.build_silver, _add_month_argument, _add_lake_arguments
    )
    add_command(
        "check",
        commands.check,
        _add_month_argument,
        _add_lake_arguments,
        _add_gate_argument,
    )
    add_command(
        "build-gold", commands.build_gold, _add_month_argument, _add_lake_arguments
    )
    add_command("refresh-catalog", commands.refresh_catalog, _add_lake_arguments)
    add_command("set-up-warehouse", commands.set_up_warehouse, _add_lake_arguments)
    load_parser = add_command(
        "load-warehouse",
        commands.load_warehouse,
        _add_month_argument,
        _add_lake_arguments,
    )
    load_parser.add_argument("--table", choices=[summary.name for summary in SUMMARIES])

    star_parser = add_command(
        "load-star", commands.load_star, _add_month_range_arguments, _add_lake_arguments
    )
    star_parser.add_argument(
        "--zones", required=True, metavar="URI", help="table of zones"
    )
    add_command(
        "update-trip-history",
        commands.update_trip_history,
        _add_month_range_arguments,
        _add_lake_arguments,
    )
    as_of_parser = add_command(
        "trips-as-of",
        commands.trips_as_of,
        _add_month_argument,
        _add_lake_arguments,
        _add_output_argument,
    )
    as_of_parser.add_argument("--revision", type=int, required=True)
    add_command(
        "recover-rejected",
        commands.recover_rejected,
        _add_month_range_arguments,
        _add_lake_arguments,
        _add_output_argument,
    )
    match_parser = add_command(
        "match-feed",
        commands.match_feed,
        _add_month_argument,
        _add_lake_arguments,
        _add_output_argument,
    )
    match_parser.add_argument(
        "--records", required=True, metavar="URI", help="the vendors' feed"
    )

    add_command(
        "merge-late", commands.merge_late, _add_lake_arguments, _add_gate_argument
    )
    compact_parser = add_command(
        "compact", commands.compact, _add_lake_arguments, _add_output_argument
    )
    compact_parser.add_argument(
        "--target-file-bytes", type=int, default=TARGET_FILE_BYTES
    )
    reconcile_parser = add_command(
        "reconcile",
        commands.reconcile,
        _add_lake_arguments,
        _add_gate_argument,
        _add_output_argument,
    )
    reconcile_parser.add_argument("--repair", action="store_true")
    add_command(
        "verify",
        commands.verify,
        _add_lake_arguments,
        _add_feed_arguments,
        _add_output_argument,
    )
    add_command(
        "alerts",
        commands.alerts,
        _add_month_argument,
        _add_lake_arguments,
        _add_output_argument,
    )
    add_command("history", commands.history, _add_lake_arguments, _add_output_argument)

    check_parser = add_command(
        "check-table", commands.check_table, _add_output_argument
    )
    check_parser.add_argument("path", metavar="URI")
    check_parser.add_argument(
        "--layer", default=SILVER, help="decides the default columns"
    )
    check_parser.add_argument(
        "--column", action="append", help="must be filled; may be repeated"
    )
    check_parser.add_argument(
        "--rule", action="append", default=[], metavar="SQL", help="may be repeated"
    )

    stream_parser = add_command("stream", commands.stream, _add_lake_arguments)
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--inbox",
        action="append",
        required=True,
        metavar="URI",
        help="one for each file layout",
    )
    stream_parser.add_argument(
        "--schema",
        action="append",
        help="of each inbox, as a column list; default: its files'",
    )
    stream_parser.add_argument(
        "--state-partitions", type=int, help="for the jobs that keep state"
    )
    stream_parser.add_argument(
        "--lateness", type=_parse_minutes, metavar="MINUTES", help="of windows"
    )
    stream_parser.add_argument(
        "--max-batch-bytes", type=int, help="spreads a backlog over batches"
    )
    stream_parser.add_argument(
        "--every", metavar="INTERVAL", help="keep running, such as '1 minute'"
    )

    report_parser = add_command(
        "report",
        commands.report,
        _add_month_range_arguments,
        _add_lake_arguments,
        _add_output_argument,
    )
    report_parser.add_argument("name", choices=REPORTS, metavar="NAME")
    report_parser.add_argument(
        "--zones", metavar="URI", help="table of zones, for the reports with names"
    )
    query_parser = add_command("query", commands.query, _add_output_argument)
    query_parser.add_argument("name", choices=QUERIES, metavar="NAME")
    query_parser.add_argument(
        "--data", required=True, metavar="URI", help="folder of input tables"
    )
    add_command("list", commands.list_names)
    return parser


def _add_lake_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--lake", required=True, metavar="URI", help="root folder of the lake"
    )
    parser.add_argument("--data-set", default="trips", help="default: trips")
    parser.add_argument(
        "--catalog-database", metavar="NAME", help="default: DATA_SET_lake"
    )
    parser.add_argument(
        "--warehouse-schema", metavar="NAME", help="default: DATA_SET_warehouse"
    )
    parser.add_argument(
        "--root",
        action="append",
        default=[],
        type=_parse_area_root,
        metavar="AREA=URI",
        help="another root for one area, such as bronze; may be repeated",
    )


def _add_feed_arguments(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--feed-folder", metavar="URI", help="folder with one file per month"
    )
    source_group.add_argument(
        "--feed-table", metavar="URI", help="table with file_year and file_month"
    )
    parser.add_argument(
        "--revision", type=int, default=FIRST_REVISION, help="of a folder's files"
    )


def _add_month_argument(parser: ArgumentParser) -> None:
    parser.add_argument("month", type=_parse_month, metavar="YYYY-MM")


def _add_month_range_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("--first", type=_parse_month, metavar="YYYY-MM")
    parser.add_argument("--last", type=_parse_month, metavar="YYYY-MM")


def _add_gate_argument(parser: ArgumentParser) -> None:
    help_text = (
        "whether a month with quality warnings goes on (warn) or is held back (fail)"
    )
    parser.add_argument(
        "--gate", type=Gate, choices=list(Gate), default=Gate.WARN, help=help_text
    )


def _add_until_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--until",
        type=Task,
        choices=list(Task),
        default=Task.WAREHOUSE,
        help="last task to run",
    )


def _add_output_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", metavar="URI", help="write Parquet to this new folder"
    )


def _parse_area_root(text: str) -> tuple[str, str]:
    area, _, root = text.partition("=")
    if area not in AREAS or not root:
        raise ArgumentTypeError(
            f"expected AREA=URI, with AREA one of {', '.join(AREAS)}"
        )
    return area, root


def _parse_minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _parse_month(text: str) -> Month:
    try:
        return Month.parse(text)
    except ValueError as error:
        raise ArgumentTypeError(str(error)) from error
