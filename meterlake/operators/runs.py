"""Concatenate adjacent partitions so that consecutive sorted runs form one sorted partition."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, spark_partition_id

from meterlake.operators.matching import union_all


class PartitionedRuns(NamedTuple):
    """A DataFrame split into ``groups`` groups of ``per_group`` adjacent partitions each."""

    rows: DataFrame
    groups: int
    per_group: int


def concatenate_runs(run_sets: Sequence[PartitionedRuns]) -> DataFrame:
    """Concatenate each group in ``run_sets`` into one partition, preserving run and row order.

    ``coalesce`` does not guarantee that it combines adjacent partitions or preserves their order.
    Rows are therefore shuffled as numbered, compressed Arrow blocks. Each group's task sorts only
    the blocks and deserializes them one at a time.
    """
    if all(run_set.per_group == 1 for run_set in run_sets):
        return union_all(run_set.rows for run_set in run_sets)

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for batch_index, batch in enumerate(batches):
            block = pa.BufferOutputStream()
            with pa.ipc.new_stream(block, batch.schema, options=options) as stream:
                stream.write_batch(batch)
            yield pa.record_batch(
                {"number": [batch_index], "block": [block.getvalue().to_pybytes()]}
            )

    def deserialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch["block"]:
                yield from pa.ipc.open_stream(block.as_py())

    block_dfs, num_groups = [], 0
    for run_set in run_sets:
        serialized = run_set.rows.mapInArrow(
            serialize_batches, "number bigint, block binary"
        )
        run_id = spark_partition_id()
        target_partition = (num_groups + floor(run_id / run_set.per_group)).cast("int")
        block_dfs.append(
            serialized.withColumns({"run": run_id, "target": target_partition})
        )
        num_groups += run_set.groups
    repartitioned = union_all(block_dfs).repartitionById(num_groups, "target")
    sorted_blocks = repartitioned.sortWithinPartitions("run", "number")
    return sorted_blocks.mapInArrow(deserialize_batches, run_sets[0].rows.schema)
