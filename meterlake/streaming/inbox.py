"""Stream files from an inbox (landing) directory, and replay archived tables through one."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterlake.operators.cleaning import standardize
from meterlake.operators.matching import union_all
from meterlake.schemas import FEED_TIME_COLUMNS, FILE_MONTH_COLUMNS, RAW_TYPES, to_ddl
from meterlake.sources.files import HadoopFileSystem
from meterlake.sources.scratch import get_checkpoint_folder
from meterlake.sources.tables import parquet_writer, with_utc_times
from meterlake.streaming.sinks import StreamJob

# The columns the streaming jobs require, with the publisher's usual types. Only republished files
# have a revision, and the vendor feed has two timestamp columns instead of the file month.
_ARRIVAL_TYPES = {
    **RAW_TYPES,
    **dict.fromkeys((*FILE_MONTH_COLUMNS, "revision"), "int"),
    **dict.fromkeys(FEED_TIME_COLUMNS, "timestamp"),
}
ARRIVAL_SCHEMA = to_ddl(_ARRIVAL_TYPES)


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str = ARRIVAL_SCHEMA,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``folder`` and its subdirectories with an explicit schema.

    ``max_batch_bytes`` spreads a backlog over several micro-batches.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    # By default Spark ignores files more than a week older than the newest one it has seen.
    return reader.option("maxFileAge", "36500d").parquet(folder)


def infer_inbox_schema(spark: SparkSession, folder: str) -> StructType | str:
    """Infer the schema of the files under ``folder``, or return ``ARRIVAL_SCHEMA`` if it is empty."""
    reader = spark.read.option("recursiveFileLookup", True)
    if not reader.format("binaryFile").load(folder).inputFiles():
        return ARRIVAL_SCHEMA
    return with_utc_times(reader.parquet(folder).schema)


def union_streams(streams: Sequence[DataFrame]) -> DataFrame:
    """Standardize and union streams with different schemas, keeping the columns the jobs need."""

    def select_required_columns(stream: DataFrame) -> DataFrame:
        return stream.select(
            *(name for name in _ARRIVAL_TYPES if name in stream.columns)
        )

    return union_all(select_required_columns(standardize(stream)) for stream in streams)


def replay(
    archives: Sequence[DataFrame],
    make_job: Callable[[DataFrame], StreamJob],
    run_index_col: Column,
    num_runs: int,
    after_run: Callable[[int], object] | None = None,
) -> None:
    """Replay archived tables as a file stream through the job ``make_job(stream)``.

    ``run_index_col`` assigns each row to a zero-based run. After each run the job stops and
    ``after_run`` is called with the run index. The job then restarts for the next run.
    """
    spark = archives[0].sparkSession
    fs = HadoopFileSystem(spark)
    with fs.own_folder(f"{get_checkpoint_folder(spark)}/meterlake/replays") as folder:
        streams = []
        for table_index, archive_df in enumerate(archives):
            archive_df = archive_df.drop(*set(archive_df.columns) - set(_ARRIVAL_TYPES))
            writer = parquet_writer(archive_df.withColumn("sitting", run_index_col))
            writer.partitionBy("sitting").parquet(f"{folder}/waiting/{table_index}")
            fs.make_folder(f"{folder}/inbox/{table_index}")
            schema = with_utc_times(archive_df.schema)
            streams.append(
                read_file_stream(spark, f"{folder}/inbox/{table_index}", schema)
            )
        job = make_job(union_streams(streams))
        for run_index in range(num_runs):
            for table_index in range(len(archives)):
                if fs.exists(
                    pending_dir := f"{folder}/waiting/{table_index}/sitting={run_index}"
                ):
                    fs.move(pending_dir, f"{folder}/inbox/{table_index}/{run_index}")
            job.catch_up()
            if after_run:
                after_run(run_index)
