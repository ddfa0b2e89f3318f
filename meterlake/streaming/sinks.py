"""Streaming jobs with idempotent ``foreachBatch`` handlers for exactly-once output."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterlake.operators.matching import null_safe_anti_join
from meterlake.sources.lake import Lake
from meterlake.sources.partitioned import PartitionKey, PartitionedTable
from meterlake.sources.scratch import cached

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """Calls ``handle(batch_df, token)`` per micro-batch of ``rows`` and checkpoints to the lake.

    The idempotency token is the same when a batch is replayed after a restart, and differs for
    every other batch, even if the job starts over with a new checkpoint.

    A stream keeps one state store per shuffle partition for its lifetime and commits all of them
    in every batch. ``state_partitions`` lets a job with few groups avoid the thousands of
    partitions configured for the session's batch jobs.
    """

    lake: Lake
    name: str
    rows: DataFrame
    output_mode: str
    handle: Callable[[DataFrame, str], None]
    state_partitions: int | None = None

    def start(self, **trigger: object) -> StreamingQuery:
        """Start from the checkpoint, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        writer = (
            self.rows.writeStream.outputMode(self.output_mode)
            .option(
                "checkpointLocation", f"{self.lake.folder('runs')}/streams/{self.name}"
            )
            .foreachBatch(self._handle_batch)
            .trigger(**trigger)
        )
        # A streaming query copies the session config on start, so the override can be temporary.
        conf = self.rows.sparkSession.conf
        with _START_LOCK:
            original_partitions = conf.get(_SHUFFLE_PARTITIONS_CONF)
            conf.set(
                _SHUFFLE_PARTITIONS_CONF, self.state_partitions or original_partitions
            )
            try:
                return writer.start()
            finally:
                conf.set(_SHUFFLE_PARTITIONS_CONF, original_partitions)

    def catch_up(self) -> None:
        """Start from the checkpoint, process all available data, and stop."""
        self.start(availableNow=True).awaitTermination()

    def _handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        self.handle(batch_df, f"{self.name}-{query_id}/{batch_id}")


def upsert(
    table: PartitionedTable, updates_df: DataFrame, keys: Sequence[str], token: str
) -> None:
    """Upsert ``updates_df`` into ``table`` on ``keys``, rewriting only the affected partitions."""

    def merge(existing_df: DataFrame) -> DataFrame:
        return _rebalance_and_sort(
            table,
            null_safe_anti_join(existing_df, updates_df, keys).unionByName(updates_df),
            keys,
        )

    with cached(updates_df):
        table.rewrite(table.keys_in(updates_df), merge, token)


def add_totals(
    table: PartitionedTable, totals_df: DataFrame, keys: Sequence[str], token: str
) -> list[PartitionKey]:
    """Add a batch's ``totals_df`` to the rows with matching ``keys``, exactly once per ``token``.

    The table holds the running totals, so the stream needs no other state. Only the affected
    partitions are read and rewritten, and their keys are returned.
    """
    group_columns = dict.fromkeys([*table.partition_columns, *keys])
    sums = [
        F.sum(name).alias(name) for name in table.types if name not in group_columns
    ]

    def merge(existing_df: DataFrame) -> DataFrame:
        return _rebalance_and_sort(
            table,
            existing_df.unionByName(totals_df).groupBy(*group_columns).agg(*sums),
            keys,
        )

    with cached(totals_df):
        affected_partitions = table.keys_in(totals_df)
        table.rewrite(affected_partitions, merge, token)
    return affected_partitions


def _rebalance_and_sort(
    table: PartitionedTable, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    sort_columns = dict.fromkeys([*table.partition_columns, *keys])
    return df.hint("rebalance", *table.partition_columns).sortWithinPartitions(
        *sort_columns
    )
