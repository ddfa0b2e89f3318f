"""Read and write WARC archives in which each record is a separate gzip member.

Tasks open the files through Arrow's file systems, so the folder can be on any storage accessible to
both Spark and Arrow.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    nullif,
    regexp_extract,
    sequence,
    sha2,
    substring,
    url_decode,
    url_encode,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterlake.llm import warc_records
from meterlake.operators.matching import broadcast_if_small
from meterlake.session import run_concurrently
from meterlake.sources.files import HadoopFileSystem
from meterlake.sources.scratch import written

SPLIT_BYTES = 64 << 20

RECORD_SCHEMA = """
    file string, offset long, length long, record_type string,
    headers map<string, string>, http_headers map<string, string>, payload binary
"""

_BATCH_BYTES = 4 << 20


def write_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
) -> None:
    """Atomically write ``pages`` as WARC files to ``folder``, which must not exist.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the smallest id
    becomes a ``response`` record, and the others become ``revisit`` records that refer to it. Text
    is stored as UTF-8, a null payload as empty and a null URL as ``about:blank``. Duplicate rows
    produce duplicate records, a row with a null id is always a response, extra columns are ignored,
    and empty input produces an empty folder. Only files of successful task attempts are committed.
    """
    fs = HadoopFileSystem(pages.sparkSession)
    folder = fs.absolute(folder)
    if fs.exists(folder):
        raise FileExistsError(folder)
    payload = coalesce(col(payload_col).cast("binary"), lit(b""))
    hashed_df = pages.select(
        col(id_col).alias("id"),
        col(url_col).cast("string").alias("url"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    revisits_df = _find_revisits(
        hashed_df.where(length("payload") >= min_revisit_bytes)
    )
    records_df = hashed_df.join(revisits_df, ["id", "digest"], "left").select(
        _build_record_id(col("id")).alias("record_id"),
        when(col("original").isNotNull(), _build_record_id(col("original"))).alias(
            "refers_to"
        ),
        "url",
        "digest",
        "payload",
    )
    with fs.own_folder(f"{posixpath.dirname(folder)}/_writing") as staging_dir:
        write_partition = partial(
            _write_file, folder=staging_dir, date=captured_at or datetime.now(UTC)
        )
        file_names = records_df.mapInArrow(write_partition, "name string").collect()
        fs.make_folder(f"{staging_dir}/done")
        moves = (
            partial(
                fs.move,
                f"{staging_dir}/{name}",
                f"{staging_dir}/done/pages-{index:05d}.warc.gz",
            )
            for index, (name,) in enumerate(file_names)
        )
        run_concurrently(pages.sparkSession, moves)
        fs.move(f"{staging_dir}/done", folder)


def read_records(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the ``.warc.gz`` files at ``path`` into one ``RECORD_SCHEMA`` row per record.

    Files are divided into splits of ``split_bytes``. Each task reads the records that start in its
    split, so the result is independent of the split size. Header names are lowercased. ``payload``
    is the body of an HTTP record and the whole block of any other. Each corrupt byte range is
    reported as one row of type ``damaged``, and reading resumes after it.
    """
    if split_bytes < 1:
        raise ValueError("A split needs at least one byte")
    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )
    start_offsets = sequence(lit(0), col("length") - 1, lit(split_bytes))
    splits_df = files_df.where("length > 0").select(
        "path", explode(start_offsets).alias("start")
    )
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))
    read_partition = partial(_read_ranges, split_bytes=split_bytes, schema=schema)
    partitioned_df = splits_df.repartitionByRange(
        max(1, splits_df.count()), "path", "start"
    )
    return partitioned_df.mapInArrow(read_partition, RECORD_SCHEMA)


def extract_page_id(record_id: Column) -> Column:
    """Extract the page id as a string from a ``write_pages`` record id, or null if it has none."""
    page_id = regexp_extract(record_id, r"^<urn:page:([^:]*):", 1)
    return url_decode(nullif(page_id, lit("")))


def _build_record_id(page_id: Column) -> Column:
    encoded_id = url_encode(coalesce(page_id.cast("string"), lit("")))
    return concat(
        lit("<urn:page:"), encoded_id, lit(":"), substring("digest", 1, 16), lit(">")
    )


def _find_revisits(rows: DataFrame) -> DataFrame:
    """Return the ``id`` and ``digest`` of each duplicate, with the id of its ``original``."""
    digests_df = written(rows.select("id", "digest").distinct(), "payload-digests")
    originals_df = (
        digests_df.groupBy("digest")
        .agg(F.min("id").alias("original"), F.max("id").alias("last"))
        .where(col("last") > col("original"))
    )
    duplicates_df = digests_df.join(written(originals_df, "originals"), "digest").where(
        "id > original"
    )
    duplicates_df = written(
        duplicates_df.select("id", "digest", "original"), "revisits"
    )
    # The digest makes each row about twice the size that the broadcast threshold assumes.
    return broadcast_if_small(duplicates_df, 2 * duplicates_df.count())


def _locate(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(path, safe=":/@"))


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: str, date: datetime
) -> Iterator[pa.RecordBatch]:
    """Write a partition's records to a file unique to this task attempt and yield its name."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    file_name = f"{uuid.uuid4().hex}.open"
    fs, path = _locate(f"{folder}/{file_name}")
    with fs.open_output_stream(path, compression=None, buffer_size=1 << 20) as file:
        for batch in chain([first_batch], batches):
            for row in zip(*batch.columns):
                file.write(
                    warc_records.encode_page_record(
                        *(value.as_py() for value in row), date
                    )
                )
    yield pa.record_batch({"name": [file_name]})


def _read_ranges(
    batches: Iterator[pa.RecordBatch], split_bytes: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        fs, path = _locate(split["path"])
        with fs.open_input_file(path) as file:
            reader = warc_records.WarcReader(file)
            rows, buffered_bytes = [], 0
            for record in reader.records(split["start"], split["start"] + split_bytes):
                rows.append({"file": split["path"], **record._asdict()})
                buffered_bytes += len(record.payload) + record.length
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)
