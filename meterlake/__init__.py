"""A Spark data lake for monthly taxi trip files: ingestion, validation, aggregation, analytics."""

from meterlake.months import Month
from meterlake.operators.quality import QualityReport, check
from meterlake.session import build_session
from meterlake.sources.feeds import FolderFeed, TableFeed
from meterlake.sources.lake import Lake

__all__ = [
    "FolderFeed",
    "Lake",
    "Month",
    "QualityReport",
    "TableFeed",
    "build_session",
    "check",
]
