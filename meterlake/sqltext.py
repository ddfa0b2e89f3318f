"""Reference SQL (DuckDB dialect) that defines the expected result of each query.

Each package keeps its statements in its ``sql`` directory. They are written for clarity rather than
scale, and the tests validate the Spark jobs against them.
"""

from __future__ import annotations

from importlib.resources import files


def read_sql(package: str, name: str) -> str:
    """Return the raw text of the SQL statement ``name`` in ``package``."""
    return (files(package) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def build_statement(package: str, name: str) -> str:
    """Return the SQL statement ``name`` in ``package``, ready to run against the input tables."""
    return with_shared_views(read_sql(package, name))


def with_shared_views(sql: str) -> str:
    """Prepend the shared view definitions, such as ``clean_trips``, to ``sql``."""
    return f"{read_sql('meterlake.operators', 'shared_views')}\nSELECT * FROM (\n{sql})"
