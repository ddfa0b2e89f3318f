"""Run one corpus query: ``python -m meterlake.llm NAME --data FOLDER --output URI``."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from meterlake.llm import queries
from meterlake.session import build_session

QUERIES = (
    queries.source_mixture,
    queries.nearest_vectors,
    queries.archived_pages,
    queries.near_duplicate_groups,
    queries.personal_data_spans,
    queries.document_licenses,
    queries.texts_without_repeats,
    queries.predicted_languages,
    queries.benchmark_overlaps,
    queries.secret_spans,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="meterlake.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=inspect.getdoc(query))
        subparser.add_argument(
            "--data", required=True, metavar="URI", help="folder of input tables"
        )
        subparser.add_argument(
            "--output", required=True, metavar="URI", help="new Parquet folder"
        )
        subparser.set_defaults(query=query)
    options = parser.parse_args(argv)
    options.query(build_session(), options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
