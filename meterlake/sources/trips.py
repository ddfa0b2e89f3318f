"""Read clean trips directly from the input tables, for jobs that don't need a lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators.cleaning import clean_trips
from meterlake.sources.tables import read_table


def read_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read, clean and enrich ``raw_trips`` as the input for reports and models."""
    return clean_trips(read_table(spark, data_dir, "raw_trips"))
