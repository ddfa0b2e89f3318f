"""Time-based holdout evaluation: train on earlier months and test on the latest month."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from meterlake.functions.times import in_months
from meterlake.months import Month
from meterlake.operators.cleaning import clean_trips
from meterlake.schemas import FILE_MONTH_COLUMNS
from meterlake.sources.tables import collect_distinct_months

log = logging.getLogger(__name__)


class DataSplit(NamedTuple):
    """The months in a train or test split and their clean trips."""

    months: list[Month]
    trips: DataFrame


class Evaluation(NamedTuple):
    """Predictions and metrics for held-out data. A metric is ``None`` if it has no data."""

    predictions: DataFrame
    metrics: dict[str, float | None]

    def logged(self, model: str) -> Evaluation:
        log.info("%s on the held-out month: %s", model, self.metrics)
        return self


def split_train_test(source: DataFrame) -> tuple[DataSplit, DataSplit]:
    """Split the clean trips into train and test sets, holding out the latest file month."""
    months = collect_distinct_months(source)
    trips_df = clean_trips(source)
    train_months = months[:-1]
    test_months = months[-1:]
    return (
        DataSplit(
            train_months, trips_df.filter(in_months(FILE_MONTH_COLUMNS, train_months))
        ),
        DataSplit(
            test_months, trips_df.filter(in_months(FILE_MONTH_COLUMNS, test_months))
        ),
    )
