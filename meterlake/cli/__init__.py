"""Command-line interface with one command per job, for interactive and scheduled runs."""

from meterlake.cli.arguments import main

__all__ = ["main"]
